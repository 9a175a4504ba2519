select p.product_id, p.product_name, p.brand, p.category, p.subcategory, p.base_price as price,
       cast(p.product_rating as double) as prod_global_avg_rating, p.product_popularity as prod_global_popularity,
       count(distinct l.order_id) as prod_total_orders, avg(cast(l.discount_pct as double)) as prod_avg_discount_given,
       avg(cast(l.quantity as double)) as prod_avg_qty_sold
from product_dim p left join order_line_facts l on l.product_id = p.product_id
group by all
