with h as (select *, case when age > 0 and age <= 25 then '<25' when age > 25 and age <= 35 then '25-35'
  when age > 35 and age <= 45 then '35-45' when age > 45 and age <= 60 then '45-60'
  when age > 60 and age <= 100 then '60+' end as age_group from {{purchase_history}} x),
c as (select age_group, gender, category, count(distinct order_id) as demo_order_count from h
      where age_group is not null and gender is not null group by all)
select *, cast(row_number() over (partition by age_group, gender order by demo_order_count desc, category nulls first) as integer) as rank from c
