select customer_id, cast(arg_min_null(created_at, event_id) as date) as signup_date, cast(null as integer) as age,
       cast(null as varchar) as gender, cast(null as varchar) as city, cast(null as varchar) as state,
       cast(null as varchar) as email, cast(null as varchar) as phone
from shopper_events where customer_id not in (select customer_id from shopper_dim where customer_id is not null)
group by customer_id
