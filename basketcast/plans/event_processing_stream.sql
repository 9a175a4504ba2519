select 'event_log' as table_name, count(*) as n_rows from shopper_events
union all select 'new_customers', count(*) from {{auto_created_customers}} a
union all select 'sessions', count(*) from {{event_sessions}} s
union all select 'orders', count(*) from shopper_events where event_type = 'purchase'
union all select 'order_items', count(*) from shopper_events where event_type = 'purchase'
