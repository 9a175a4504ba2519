select device, traffic_source, count(*) as sessions, count(order_id) as converted,
       count(order_id) * 1.0 / count(*) as conversion_rate, avg(cast(pages_viewed as double)) as avg_pages,
       avg(cast(interaction_score as double)) as avg_score
from session_facts group by device, traffic_source
