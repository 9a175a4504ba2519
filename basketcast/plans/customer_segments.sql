with l as (select * from (select *, row_number() over (partition by customer_id order by predicted_at desc nulls last, prediction_id desc) as k
                          from prediction_log) x where k = 1),
r as (select l.*, p.base_price from l left join product_dim p on p.product_id = l.recommended_product_id
      where l.recommended_product_name is not null and l.predicted_next_category is not null)
select is_cold_start, predicted_next_category, recommended_product_name,
       predicted_next_category || ' > ' || recommended_product_name as segment_label, count(*) as customer_count,
       list_sort(list(customer_id)) as customer_ids,
       case when is_cold_start = false then avg(cast(category_confidence as double)) end as avg_confidence,
       case when is_cold_start = false then avg(cast(rank_score as double)) end as avg_rank_score,
       case when is_cold_start = false then avg(cast(base_price as double)) end as avg_product_price
from r group by is_cold_start, predicted_next_category, recommended_product_name
