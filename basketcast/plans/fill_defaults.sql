select 'order_line_facts' as table_name, 'quantity' as column_name, count(*) filter (where quantity is null) as n_filled from order_line_facts
union all select 'order_line_facts', 'discount_pct', count(*) filter (where discount_pct is null) from order_line_facts
union all select 'session_facts', 'pages_viewed', count(*) filter (where pages_viewed is null) from session_facts
union all select 'session_facts', 'wishlist_items', count(*) filter (where wishlist_items is null) from session_facts
union all select 'session_facts', 'cart_items', count(*) filter (where cart_items is null) from session_facts
union all select 'order_facts', 'coupon_used', count(*) filter (where coupon_used is null) from order_facts
union all select 'product_dim', 'product_popularity', count(*) filter (where product_popularity is null) from product_dim
union all select 'product_dim', 'is_active', count(*) filter (where is_active is null) from product_dim
union all select 'campaign_touches', 'coupon_used', count(*) filter (where coupon_used is null) from campaign_touches
union all select 'prediction_log', 'is_cold_start', count(*) filter (where is_cold_start is null) from prediction_log
union all select 'shopper_events', 'quantity', count(*) filter (where quantity is null) from shopper_events
union all select 'shopper_events', 'metadata', count(*) filter (where metadata is null) from shopper_events
