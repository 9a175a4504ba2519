select segment_id, segment_label, predicted_category, cast(coalesce(customer_count, len(customer_ids)) as integer) as size,
       created_at, cast(row_number() over (order by coalesce(customer_count, len(customer_ids)) desc, segment_id) as integer) as rank
from segment_log where campaign_dispatched is not true
