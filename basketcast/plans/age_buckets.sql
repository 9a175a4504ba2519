select customer_id, age, case when age > 0 and age <= 25 then '<25' when age > 25 and age <= 35 then '25-35'
  when age > 35 and age <= 45 then '35-45' when age > 45 and age <= 60 then '45-60'
  when age > 60 and age <= 100 then '60+' end as age_group
from shopper_dim
