-- Distinct export rows with a real ISO purchase date and all keys, plus their place in export order.
select *, row_number() over (order by purchase_date nulls first, purchase_number nulls first, order_id nulls first,
       product_id nulls first, customer_id nulls first, age nulls first, gender nulls first, city nulls first,
       state nulls first, signup_date nulls first, session_id nulls first, device nulls first,
       traffic_source nulls first, pages_viewed nulls first, wishlist_items nulls first, cart_items nulls first,
       coupon_used nulls first, campaign_name nulls first, campaign_sent nulls first, campaign_opened nulls first,
       campaign_clicked nulls first, product_name nulls first, brand nulls first, category nulls first,
       subcategory nulls first, price nulls first, discount nulls first, quantity nulls first,
       product_rating nulls first, product_popularity nulls first, search_keyword nulls first,
       interaction_score nulls first, days_since_last_purchase nulls first) as ord
from (select distinct * from purchase_export
      where customer_id is not null and order_id is not null and product_id is not null
        and purchase_date is not null and regexp_full_match(purchase_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        and try_strptime(purchase_date, '%Y-%m-%d') is not null) x
