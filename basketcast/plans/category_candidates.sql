with l as (select * from (select *, row_number() over (partition by customer_id order by predicted_at desc nulls last, prediction_id desc) as k
                          from prediction_log) x where k = 1 and is_cold_start = false and predicted_next_category is not null),
c as (select * from {{product_catalog}} y),
lost as (select * from l where predicted_next_category not in (select category from c where category is not null))
select l.customer_id, c.product_id, false as fallback from l join c on c.category = l.predicted_next_category
union all
select customer_id, product_id, true from (
  select lost.customer_id, c.product_id, row_number() over (partition by lost.customer_id
         order by ('0x' || substr(md5(lost.customer_id || ':' || c.product_id), 1, 8))::ubigint, c.product_id) as r
  from lost cross join c) z where r <= 5
