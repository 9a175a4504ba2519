-- Point-in-time features of every history row (no next-purchase filter).
with p as (select * from {{_history_positions}} x),
agg as (
  select a.customer_id, a.order_item_id, a.session_id, a.pos,
         sum(b.net_amount) as cum_spent_so_far, avg(cast(b.price as double)) as cum_avg_price_so_far,
         avg(cast(b.discount as double)) as cum_avg_discount_so_far,
         avg(cast(b.product_rating as double)) as cum_avg_rating_so_far
  from p a left join p b on b.customer_id = a.customer_id and b.pos < a.pos
  group by a.customer_id, a.order_item_id, a.session_id, a.pos),
prev as (select a.customer_id, a.pos, b.category as prev_category, b.subcategory as prev_subcategory,
                b.brand as prev_brand
         from p a left join p b on b.customer_id = a.customer_id and b.pos = a.pos - 1),
mc as (select * from {{running_mode_category}} q),
mb as (select * from {{running_mode_brand}} q),
nd as (select * from {{running_distinct_categories}} q),
gp as (select * from {{purchase_gaps}} q)
select p.customer_id, p.order_item_id, p.session_id, p.pos, p.age, p.gender, p.city, p.state,
       cast(p.pos - 1 as integer) as cum_orders_so_far, agg.cum_spent_so_far, agg.cum_avg_price_so_far,
       agg.cum_avg_discount_so_far, agg.cum_avg_rating_so_far, gp.days_since_prev_purchase,
       gp.avg_gap_between_purchases, cast(p.purchase_date - p.signup_date as integer) as days_since_signup,
       cast(month(p.purchase_date) as integer) as purchase_month, cast(quarter(p.purchase_date) as integer) as purchase_quarter,
       cast(isodow(p.purchase_date) - 1 as integer) as purchase_dayofweek,
       mc.most_frequent_category_so_far, mb.most_frequent_brand_so_far, prev.prev_category, prev.prev_subcategory,
       prev.prev_brand, nd.n_unique_categories_so_far, p.pos = 1 as is_cold_start, p.pages_viewed, p.wishlist_items,
       p.cart_items, p.interaction_score, p.device, p.traffic_source, p.search_keyword
from p
join agg on agg.customer_id = p.customer_id and agg.pos = p.pos
join prev on prev.customer_id = p.customer_id and prev.pos = p.pos
join mc on mc.customer_id = p.customer_id and mc.order_item_id = p.order_item_id and mc.session_id is not distinct from p.session_id
join mb on mb.customer_id = p.customer_id and mb.order_item_id = p.order_item_id and mb.session_id is not distinct from p.session_id
join nd on nd.customer_id = p.customer_id and nd.order_item_id = p.order_item_id and nd.session_id is not distinct from p.session_id
join gp on gp.customer_id = p.customer_id and gp.order_item_id = p.order_item_id and gp.session_id is not distinct from p.session_id
