with p as (select *, row_number() over (partition by customer_id order by event_id) as k
           from shopper_events where event_type = 'purchase'),
m as (select customer_id, max(purchase_number) as last_no from order_facts group by 1)
select p.event_id, p.customer_id, cast(p.created_at as date) as purchase_date,
       cast(coalesce(m.last_no, 0) + p.k as integer) as purchase_number, p.traffic_source,
       cast(null as decimal(12,2)) as total_amount
from p left join m on m.customer_id = p.customer_id
