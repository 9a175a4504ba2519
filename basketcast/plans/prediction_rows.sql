with l as (select * from (select *, row_number() over (partition by customer_id order by predicted_at desc nulls last, prediction_id desc) as k
                          from prediction_log) x where k = 1 and is_cold_start = false and predicted_next_category is not null),
t as (select * from {{top_n_products}} y),
lists as (select customer_id, list({'product_id': product_id, 'product_name': product_name, 'rank_score': score} order by rank) as top5,
                 arg_min(product_id, rank) as pid, arg_min(product_name, rank) as pname, arg_min(score, rank) as score
          from t group by customer_id)
select l.customer_id, l.predicted_next_category, cast(l.category_confidence as double) as category_confidence, l.top3_categories,
       lists.pid as recommended_product_id, lists.pname as recommended_product_name, lists.score as rank_score,
       lists.top5 as top5_products, false as is_cold_start, cast(null as varchar) as cold_start_strategy
from lists join l on l.customer_id = lists.customer_id
