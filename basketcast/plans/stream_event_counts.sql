select customer_id, event_type, count(*) as n, min(created_at) as first_event_at, max(created_at) as last_event_at
from shopper_events group by customer_id, event_type
