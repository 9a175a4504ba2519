select product_id, product_name, category, subcategory, brand, avg(cast(price as double)) as price,
       avg(cast(product_rating as double)) as avg_rating, max(product_popularity) as popularity,
       count(distinct order_id) as total_orders, avg(cast(discount as double)) as avg_discount,
       avg(cast(quantity as double)) as avg_qty
from {{purchase_history}} h group by all
