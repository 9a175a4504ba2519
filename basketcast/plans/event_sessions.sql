-- Session number = 1 + purchases strictly before the event, in arrival order per customer.
with n as (select *, 1 + coalesce(sum(case when event_type = 'purchase' then 1 else 0 end) over (
             partition by customer_id order by event_id rows between unbounded preceding and 1 preceding), 0) as session_no
           from shopper_events),
s as (select customer_id, session_no, min(event_id) as first_event_id, arg_min_null(created_at, event_id) as started_at,
             count(*) filter (where event_type in ('product_view', 'page_view')) as v,
             count(*) filter (where event_type = 'wishlist') as w, count(*) filter (where event_type = 'add_to_cart') as c,
             max(event_id) filter (where event_type = 'purchase') as closing_event_id,
             arg_max_null(created_at, event_id) filter (where event_type = 'purchase') as session_date
      from n group by customer_id, session_no)
select customer_id, cast(session_no as integer) as session_no, first_event_id, started_at, cast(v as integer) as pages_viewed,
       cast(w as integer) as wishlist_items, cast(c as integer) as cart_items,
       cast(least(0.05 * v + 0.10 * w + 0.20 * c, 1.0) as decimal(5,3)) as interaction_score, closing_event_id, session_date
from s
