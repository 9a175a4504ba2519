with st as (select * from {{latest_state}} x where cum_orders_so_far = 0),
cust as (select customer_id, gender, case when age > 0 and age <= 25 then '<25' when age > 25 and age <= 35 then '25-35'
  when age > 35 and age <= 45 then '35-45' when age > 45 and age <= 60 then '45-60' when age > 60 and age <= 100 then '60+' end as age_group from st),
d as (select * from {{demo_popularity}} y),
g as (select category, cast(row_number() over (order by demo_order_count desc, age_group, gender, category) as integer) as position
      from d order by demo_order_count desc, age_group, gender, category limit 5),
lists as (select cust.customer_id, d.rank as position, d.category from cust join d on d.age_group = cust.age_group and d.gender = cust.gender and d.rank <= 5
          union all
          select cust.customer_id, g.position, g.category from cust, g
          where not exists (select 1 from d where d.age_group = cust.age_group and d.gender = cust.gender and d.rank <= 5)),
best as (select category, arg_min(product_name, (-prod_global_popularity, product_name)) as product_name
         from {{product_stats_by_name}} z where category is not null group by category)
select lists.customer_id, cast(lists.position as integer) as position, lists.category as predicted_category,
       best.product_name as recommended_product, 'cold_start_demographic' as strategy
from lists join best on best.category = lists.category
