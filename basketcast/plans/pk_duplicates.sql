with k as (
  select 'product_dim' as t, 'product_id' as c, cast(product_id as varchar) as v from product_dim
  union all select 'campaign_dim', 'campaign_id', campaign_id from campaign_dim
  union all select 'campaign_dim', 'campaign_name', campaign_name from campaign_dim
  union all select 'shopper_dim', 'customer_id', customer_id from shopper_dim
  union all select 'order_facts', 'order_id', order_id from order_facts
  union all select 'order_line_facts', 'order_item_id', cast(order_item_id as varchar) from order_line_facts
  union all select 'session_facts', 'session_id', session_id from session_facts
  union all select 'campaign_touches', 'interaction_id', cast(interaction_id as varchar) from campaign_touches
  union all select 'shopper_events', 'event_id', cast(event_id as varchar) from shopper_events
  union all select 'prediction_log', 'prediction_id', cast(prediction_id as varchar) from prediction_log
  union all select 'segment_log', 'segment_id', cast(segment_id as varchar) from segment_log)
select t as table_name, c as column_name, v as key_value, count(*) as n from k where v is not null
group by 1, 2, 3 having count(*) > 1
