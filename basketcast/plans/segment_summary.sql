select count(*) as total_segments, sum(customer_count)::bigint as total_customers, max(customer_count)::bigint as largest_segment,
       count(*) filter (where is_cold_start = false) as warm_segments
from {{customer_segments}} s
