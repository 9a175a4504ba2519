with h as (select * from {{purchase_history}} x),
f as (select product_name, product_id, category, subcategory, brand,
             row_number() over (partition by product_name order by purchase_date nulls first, order_id nulls first,
                                order_item_id nulls first, session_id nulls first) as k from h),
s as (select product_name, avg(cast(price as double)) as price, avg(cast(product_rating as double)) as prod_global_avg_rating,
             max(product_popularity) as prod_global_popularity, count(distinct order_id) as prod_total_orders,
             avg(cast(discount as double)) as prod_avg_discount_given, avg(cast(quantity as double)) as prod_avg_qty_sold
      from h group by product_name)
select s.product_name, f.product_id, f.category, f.subcategory, f.brand, s.price, s.prod_global_avg_rating,
       s.prod_global_popularity, s.prod_total_orders, s.prod_avg_discount_given, s.prod_avg_qty_sold
from s join f on f.product_name is not distinct from s.product_name and f.k = 1
