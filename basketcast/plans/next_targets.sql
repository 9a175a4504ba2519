-- The following row's category, subcategory, product name and id; rows without a next purchase dropped.
select a.customer_id, a.order_item_id, a.session_id, b.category as next_category,
       b.subcategory as next_subcategory, b.product_name as next_product_name, b.product_id as next_product_id
from {{_history_positions}} a join {{_history_positions}} b on b.customer_id = a.customer_id and b.pos = a.pos + 1
where b.category is not null and b.product_name is not null
