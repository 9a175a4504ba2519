select event_id, customer_id, event_type, product_id, cast(coalesce(quantity, 1) as integer) as quantity, session_id, device,
       traffic_source, search_keyword, coalesce(metadata, '{}') as metadata, discount_pct, created_at
from shopper_events
