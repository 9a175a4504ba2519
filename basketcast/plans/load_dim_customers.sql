with v as (select * from {{_valid_export}} x),
s as (select *, case when signup_date is not null and regexp_full_match(signup_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     then cast(try_strptime(signup_date, '%Y-%m-%d') as date) end as sd from v)
select customer_id, arg_min(age, ord) filter (where age is not null) as age,
       arg_min(gender, ord) filter (where gender is not null) as gender,
       arg_min(city, ord) filter (where city is not null) as city,
       arg_min(state, ord) filter (where state is not null) as state,
       coalesce(arg_min(sd, ord) filter (where sd is not null), min(cast(purchase_date as date))) as signup_date,
       lower(customer_id) || '@example.com' as email, cast(null as varchar) as phone,
       customer_id not in (select customer_id from shopper_dim where customer_id is not null) as inserted
from s group by customer_id
