with ids as (select customer_id from shopper_dim union select customer_id from shopper_events),
n as (select customer_id, count(*) as n_rows from {{purchase_history}} h group by customer_id)
select ids.customer_id, coalesce(n.n_rows, 0) as n_rows,
       case when coalesce(n.n_rows, 0) = 0 then 'not_found' when n.n_rows = 1 then 'cold' else 'warm' end as route
from ids left join n on n.customer_id = ids.customer_id
