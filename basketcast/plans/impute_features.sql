-- Numeric nulls take the column median over all rows, categorical nulls 'Unknown'.
with f as (select * from {{pit_features}} x), m as (select median(cast(age as double)) as m_age, median(cast(cum_orders_so_far as double)) as m_cum_orders_so_far, median(cast(cum_spent_so_far as double)) as m_cum_spent_so_far, median(cast(cum_avg_price_so_far as double)) as m_cum_avg_price_so_far, median(cast(cum_avg_discount_so_far as double)) as m_cum_avg_discount_so_far, median(cast(cum_avg_rating_so_far as double)) as m_cum_avg_rating_so_far, median(cast(days_since_prev_purchase as double)) as m_days_since_prev_purchase, median(cast(avg_gap_between_purchases as double)) as m_avg_gap_between_purchases, median(cast(days_since_signup as double)) as m_days_since_signup, median(cast(purchase_month as double)) as m_purchase_month, median(cast(purchase_quarter as double)) as m_purchase_quarter, median(cast(purchase_dayofweek as double)) as m_purchase_dayofweek, median(cast(n_unique_categories_so_far as double)) as m_n_unique_categories_so_far, median(cast(pages_viewed as double)) as m_pages_viewed, median(cast(wishlist_items as double)) as m_wishlist_items, median(cast(cart_items as double)) as m_cart_items, median(cast(interaction_score as double)) as m_interaction_score from f)
select f.customer_id, f.order_item_id, f.session_id, coalesce(cast(f.age as double), m.m_age) as age, coalesce(cast(f.cum_orders_so_far as double), m.m_cum_orders_so_far) as cum_orders_so_far, coalesce(cast(f.cum_spent_so_far as double), m.m_cum_spent_so_far) as cum_spent_so_far, coalesce(cast(f.cum_avg_price_so_far as double), m.m_cum_avg_price_so_far) as cum_avg_price_so_far, coalesce(cast(f.cum_avg_discount_so_far as double), m.m_cum_avg_discount_so_far) as cum_avg_discount_so_far, coalesce(cast(f.cum_avg_rating_so_far as double), m.m_cum_avg_rating_so_far) as cum_avg_rating_so_far, coalesce(cast(f.days_since_prev_purchase as double), m.m_days_since_prev_purchase) as days_since_prev_purchase, coalesce(cast(f.avg_gap_between_purchases as double), m.m_avg_gap_between_purchases) as avg_gap_between_purchases, coalesce(cast(f.days_since_signup as double), m.m_days_since_signup) as days_since_signup, coalesce(cast(f.purchase_month as double), m.m_purchase_month) as purchase_month, coalesce(cast(f.purchase_quarter as double), m.m_purchase_quarter) as purchase_quarter, coalesce(cast(f.purchase_dayofweek as double), m.m_purchase_dayofweek) as purchase_dayofweek, coalesce(cast(f.n_unique_categories_so_far as double), m.m_n_unique_categories_so_far) as n_unique_categories_so_far, coalesce(cast(f.pages_viewed as double), m.m_pages_viewed) as pages_viewed, coalesce(cast(f.wishlist_items as double), m.m_wishlist_items) as wishlist_items, coalesce(cast(f.cart_items as double), m.m_cart_items) as cart_items, coalesce(cast(f.interaction_score as double), m.m_interaction_score) as interaction_score, coalesce(f.gender, 'Unknown') as gender, coalesce(f.city, 'Unknown') as city, coalesce(f.state, 'Unknown') as state, coalesce(f.most_frequent_category_so_far, 'Unknown') as most_frequent_category_so_far, coalesce(f.most_frequent_brand_so_far, 'Unknown') as most_frequent_brand_so_far, coalesce(f.prev_category, 'Unknown') as prev_category, coalesce(f.prev_subcategory, 'Unknown') as prev_subcategory, coalesce(f.prev_brand, 'Unknown') as prev_brand, coalesce(f.device, 'Unknown') as device, coalesce(f.traffic_source, 'Unknown') as traffic_source, coalesce(f.search_keyword, 'Unknown') as search_keyword, f.is_cold_start, f.next_category
from f, m
