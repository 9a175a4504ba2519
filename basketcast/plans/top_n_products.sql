-- Candidates of each warm customer's latest prediction (category products, else 5 hashed fallbacks), top 5 by popularity.
with l as (select * from (select *, row_number() over (partition by customer_id order by predicted_at desc nulls last, prediction_id desc) as k
                          from prediction_log) x where k = 1 and is_cold_start = false and predicted_next_category is not null),
c as (select * from {{product_catalog}} y),
matched as (select l.customer_id, c.product_id from l join c on c.category = l.predicted_next_category),
lost as (select * from l where predicted_next_category not in (select category from c where category is not null)),
fb as (select customer_id, product_id from (
         select lost.customer_id, c.product_id, row_number() over (partition by lost.customer_id
                order by ('0x' || substr(md5(lost.customer_id || ':' || c.product_id), 1, 8))::ubigint, c.product_id) as r
         from lost cross join c) z where r <= 5),
cand as (select * from matched union all select * from fb),
ranked as (select cand.customer_id, c.product_id, c.product_name, cast(c.popularity as double) as score,
                  row_number() over (partition by cand.customer_id order by c.popularity desc, c.total_orders desc, c.product_id) as rank
           from cand join c on c.product_id = cand.product_id)
select customer_id, cast(rank as integer) as rank, product_id, product_name, score from ranked where rank <= 5
