with f as (select cast(date_trunc('month', p.purchase_date) as date) as month, x.*
           from {{pit_features}} x join {{_history_positions}} p on p.customer_id = x.customer_id
             and p.order_item_id = x.order_item_id and p.session_id is not distinct from x.session_id),
m as (select f.month, v.feature, count(v.value) as n_values, avg(v.value) as mean_value
      from f, lateral (values
         ('age', cast(age as double)),
         ('cum_orders_so_far', cast(cum_orders_so_far as double)),
         ('cum_spent_so_far', cast(cum_spent_so_far as double)),
         ('cum_avg_price_so_far', cast(cum_avg_price_so_far as double)),
         ('cum_avg_discount_so_far', cast(cum_avg_discount_so_far as double)),
         ('cum_avg_rating_so_far', cast(cum_avg_rating_so_far as double)),
         ('days_since_prev_purchase', cast(days_since_prev_purchase as double)),
         ('avg_gap_between_purchases', cast(avg_gap_between_purchases as double)),
         ('days_since_signup', cast(days_since_signup as double)),
         ('purchase_month', cast(purchase_month as double)),
         ('purchase_quarter', cast(purchase_quarter as double)),
         ('purchase_dayofweek', cast(purchase_dayofweek as double)),
         ('n_unique_categories_so_far', cast(n_unique_categories_so_far as double)),
         ('pages_viewed', cast(pages_viewed as double)),
         ('wishlist_items', cast(wishlist_items as double)),
         ('cart_items', cast(cart_items as double)),
         ('interaction_score', cast(interaction_score as double))) v(feature, value)
      group by f.month, v.feature)
select month, feature, n_values, mean_value, mean_value - lag(mean_value) over (partition by feature order by month) as change
from m
