with f as (select * from {{_all_features}} x)
select customer_id,
  arg_max(age, pos) filter (where age is not null) as age, arg_max(gender, pos) filter (where gender is not null) as gender,
  arg_max(city, pos) filter (where city is not null) as city, arg_max(state, pos) filter (where state is not null) as state,
  arg_max(cum_orders_so_far, pos) filter (where cum_orders_so_far is not null) as cum_orders_so_far,
  arg_max(cum_spent_so_far, pos) filter (where cum_spent_so_far is not null) as cum_spent_so_far,
  arg_max(cum_avg_price_so_far, pos) filter (where cum_avg_price_so_far is not null) as cum_avg_price_so_far,
  arg_max(cum_avg_discount_so_far, pos) filter (where cum_avg_discount_so_far is not null) as cum_avg_discount_so_far,
  arg_max(cum_avg_rating_so_far, pos) filter (where cum_avg_rating_so_far is not null) as cum_avg_rating_so_far,
  arg_max(days_since_prev_purchase, pos) filter (where days_since_prev_purchase is not null) as days_since_prev_purchase,
  arg_max(avg_gap_between_purchases, pos) filter (where avg_gap_between_purchases is not null) as avg_gap_between_purchases,
  arg_max(days_since_signup, pos) filter (where days_since_signup is not null) as days_since_signup,
  arg_max(purchase_month, pos) filter (where purchase_month is not null) as purchase_month,
  arg_max(purchase_quarter, pos) filter (where purchase_quarter is not null) as purchase_quarter,
  arg_max(purchase_dayofweek, pos) filter (where purchase_dayofweek is not null) as purchase_dayofweek,
  arg_max(most_frequent_category_so_far, pos) filter (where most_frequent_category_so_far is not null) as most_frequent_category_so_far,
  arg_max(most_frequent_brand_so_far, pos) filter (where most_frequent_brand_so_far is not null) as most_frequent_brand_so_far,
  arg_max(prev_category, pos) filter (where prev_category is not null) as prev_category,
  arg_max(prev_subcategory, pos) filter (where prev_subcategory is not null) as prev_subcategory,
  arg_max(prev_brand, pos) filter (where prev_brand is not null) as prev_brand,
  arg_max(n_unique_categories_so_far, pos) filter (where n_unique_categories_so_far is not null) as n_unique_categories_so_far,
  arg_max(is_cold_start, pos) as is_cold_start,
  arg_max(pages_viewed, pos) filter (where pages_viewed is not null) as pages_viewed,
  arg_max(wishlist_items, pos) filter (where wishlist_items is not null) as wishlist_items,
  arg_max(cart_items, pos) filter (where cart_items is not null) as cart_items,
  arg_max(interaction_score, pos) filter (where interaction_score is not null) as interaction_score,
  arg_max(device, pos) filter (where device is not null) as device,
  arg_max(traffic_source, pos) filter (where traffic_source is not null) as traffic_source,
  arg_max(search_keyword, pos) filter (where search_keyword is not null) as search_keyword,
  count(*) as n_rows
from f group by customer_id
