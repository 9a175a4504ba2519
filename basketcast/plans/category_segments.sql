with l as (select * from (select *, row_number() over (partition by customer_id order by predicted_at desc nulls last, prediction_id desc) as k
                          from prediction_log) x where k = 1 and is_cold_start = false and predicted_next_category is not null)
select predicted_next_category, predicted_next_category || '_segment' as segment_label, count(*) as customer_count,
       list_sort(list(customer_id)) as customer_ids, avg(cast(category_confidence as double)) as avg_confidence,
       avg(cast(rank_score as double)) as avg_rank_score, arg_min(recommended_product_id, customer_id) as recommended_product_id,
       arg_min(recommended_product_name, customer_id) as recommended_product_name
from l group by predicted_next_category
