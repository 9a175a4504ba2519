with r as (select * from {{route_customers}} x where route = 'cold'),
h as (select customer_id, max(category) as category from {{purchase_history}} y group by 1),
top as (select product_id, product_name, popularity, row_number() over (order by popularity desc, product_id) as rank
        from {{product_catalog}} z qualify rank <= 5)
select r.customer_id, cast(top.rank as integer) as rank, h.category as predicted_category, 0.0 as confidence, top.product_id,
       top.product_name, top.popularity, 'demographic_popularity' as strategy
from r join h on h.customer_id = r.customer_id, top
