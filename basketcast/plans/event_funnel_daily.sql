select cast(created_at as date) as day,
       count(*) filter (where event_type in ('product_view', 'page_view')) as views,
       count(*) filter (where event_type = 'wishlist') as wishlists,
       count(*) filter (where event_type = 'add_to_cart') as carts,
       count(*) filter (where event_type = 'purchase') as purchases,
       count(*) filter (where event_type = 'search') as searches,
       count(*) filter (where event_type not in ('product_view', 'page_view', 'wishlist', 'add_to_cart', 'purchase', 'search')) as other,
       count(distinct customer_id) as customers,
       case when count(*) filter (where event_type in ('product_view', 'page_view')) > 0 then
         count(*) filter (where event_type = 'purchase') * 1.0 / count(*) filter (where event_type in ('product_view', 'page_view')) end as view_to_purchase
from shopper_events group by 1
