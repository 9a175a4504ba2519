with f as (select * from {{pit_features}} x), s(segment) as (values ('cold'), ('warm'))
select s.segment, count(f.customer_id) as n_rows, count(distinct f.customer_id) as n_customers
from s left join f on (case when f.is_cold_start then 'cold' else 'warm' end) = s.segment
group by s.segment
