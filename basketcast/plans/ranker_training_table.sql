-- Candidate pairs with the customer features of the query's positive history row; medians by side, codes over both sides.
with e as (select * from {{_evaluated_predictions}} x), f as (select * from {{_all_features}} y),
sides as (select * from (select distinct customer_id,
            case when (('0x' || substr(md5('42:' || customer_id), 1, 8))::ubigint % 100) < 20 then 'test' else 'train' end as side from e) z),
r as (select p.query_id, p.product_id, p.draw, p.label, s.side, f.* exclude (customer_id, order_item_id, session_id, pos, is_cold_start),
             p.price as prod_price, p.avg_rating as prod_avg_rating, p.popularity as prod_popularity, p.total_orders as prod_total_orders,
             p.avg_discount as prod_avg_discount, p.avg_qty as prod_avg_qty, p.brand_match, p.category_match, p.price_diff_from_avg,
             p.category as prod_category, p.subcategory as prod_subcategory, p.brand as prod_brand
      from {{pair_features}} p join e on e.prediction_id = p.query_id join sides s on s.customer_id = e.customer_id
      join f on f.customer_id = e.customer_id and f.order_item_id = e.outcome_item and f.session_id is not distinct from e.outcome_session),
m as (select query_id, product_id, draw, label, side,
  coalesce(cast(columns(['age', 'cum_orders_so_far', 'cum_spent_so_far', 'cum_avg_price_so_far', 'cum_avg_discount_so_far',
    'cum_avg_rating_so_far', 'days_since_prev_purchase', 'avg_gap_between_purchases', 'days_since_signup', 'purchase_month',
    'purchase_quarter', 'purchase_dayofweek', 'n_unique_categories_so_far', 'pages_viewed', 'wishlist_items', 'cart_items',
    'interaction_score', 'prod_price', 'prod_avg_rating', 'prod_popularity', 'prod_total_orders', 'prod_avg_discount', 'prod_avg_qty',
    'brand_match', 'category_match', 'price_diff_from_avg']) as double), median(cast(columns(['age', 'cum_orders_so_far',
    'cum_spent_so_far', 'cum_avg_price_so_far', 'cum_avg_discount_so_far', 'cum_avg_rating_so_far', 'days_since_prev_purchase',
    'avg_gap_between_purchases', 'days_since_signup', 'purchase_month', 'purchase_quarter', 'purchase_dayofweek',
    'n_unique_categories_so_far', 'pages_viewed', 'wishlist_items', 'cart_items', 'interaction_score', 'prod_price', 'prod_avg_rating',
    'prod_popularity', 'prod_total_orders', 'prod_avg_discount', 'prod_avg_qty', 'brand_match', 'category_match',
    'price_diff_from_avg']) as double)) over (partition by side)),
  gender, city, state, most_frequent_category_so_far, most_frequent_brand_so_far, prev_category, prev_subcategory, prev_brand, device,
  traffic_source, search_keyword, prod_category, prod_subcategory, prod_brand from r)
select columns(* exclude (gender, city, state, most_frequent_category_so_far, most_frequent_brand_so_far, prev_category, prev_subcategory,
         prev_brand, device, traffic_source, search_keyword, prod_category, prod_subcategory, prod_brand)),
  cast(dense_rank() over (order by coalesce(columns(['gender', 'city', 'state', 'most_frequent_category_so_far',
    'most_frequent_brand_so_far', 'prev_category', 'prev_subcategory', 'prev_brand', 'device', 'traffic_source', 'search_keyword',
    'prod_category', 'prod_subcategory', 'prod_brand']), 'Unknown')) - 1 as integer)
from m
