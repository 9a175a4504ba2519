with o as (select customer_id, cast(date_trunc('month', purchase_date) as date) as month from order_facts),
f as (select customer_id, min(month) as cohort from o group by customer_id),
s as (select cohort, count(*) as cohort_size from f group by cohort)
select f.cohort, cast(date_diff('month', f.cohort, o.month) as integer) as months_later, s.cohort_size,
       count(distinct o.customer_id) as customers, count(distinct o.customer_id) / s.cohort_size as retention
from o join f on f.customer_id = o.customer_id join s on s.cohort = f.cohort group by f.cohort, months_later, s.cohort_size
