with r as (select segment_id, arg_max(campaign_id, (requested_at, request_id)) as cid, max(requested_at) as at
           from dispatch_requests group by segment_id)
select s.segment_id, s.segment_label, s.customer_count,
       case when r.segment_id is not null then r.cid else s.campaign_id end as campaign_id,
       case when r.segment_id is not null then true else s.campaign_dispatched end as campaign_dispatched,
       case when r.segment_id is not null then r.at else s.dispatched_at end as dispatched_at
from segment_log s left join r on r.segment_id = s.segment_id
