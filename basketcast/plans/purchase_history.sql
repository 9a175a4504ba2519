-- One row per order line and matching closed session of the order.
select o.customer_id, c.age, c.gender, c.city, c.state, c.signup_date, l.order_id, o.purchase_date,
       o.purchase_number, l.order_item_id, l.product_id, p.product_name, p.brand, p.category, p.subcategory,
       l.unit_price as price, l.discount_pct as discount, l.quantity,
       cast(round(l.unit_price * l.quantity * (1 - l.discount_pct * 0.01), 2) as decimal(12,2)) as net_amount,
       p.product_rating, p.product_popularity, s.session_id, s.device, s.traffic_source, s.search_keyword,
       s.pages_viewed, s.wishlist_items, s.cart_items, s.interaction_score
from order_line_facts l
join order_facts o on o.order_id = l.order_id
left join session_facts s on s.order_id = l.order_id
join product_dim p on p.product_id = l.product_id
join shopper_dim c on c.customer_id = o.customer_id
