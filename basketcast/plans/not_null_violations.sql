-- One row per required column.
select 'product_dim' as table_name, 'product_id' as column_name, count(*) filter (where product_id is null) as n_null, count(*) as n_rows from product_dim
union all select 'product_dim' as table_name, 'product_name' as column_name, count(*) filter (where product_name is null) as n_null, count(*) as n_rows from product_dim
union all select 'product_dim' as table_name, 'category' as column_name, count(*) filter (where category is null) as n_null, count(*) as n_rows from product_dim
union all select 'campaign_dim' as table_name, 'campaign_id' as column_name, count(*) filter (where campaign_id is null) as n_null, count(*) as n_rows from campaign_dim
union all select 'campaign_dim' as table_name, 'campaign_name' as column_name, count(*) filter (where campaign_name is null) as n_null, count(*) as n_rows from campaign_dim
union all select 'shopper_dim' as table_name, 'customer_id' as column_name, count(*) filter (where customer_id is null) as n_null, count(*) as n_rows from shopper_dim
union all select 'shopper_dim' as table_name, 'signup_date' as column_name, count(*) filter (where signup_date is null) as n_null, count(*) as n_rows from shopper_dim
union all select 'order_facts' as table_name, 'order_id' as column_name, count(*) filter (where order_id is null) as n_null, count(*) as n_rows from order_facts
union all select 'order_facts' as table_name, 'customer_id' as column_name, count(*) filter (where customer_id is null) as n_null, count(*) as n_rows from order_facts
union all select 'order_facts' as table_name, 'purchase_date' as column_name, count(*) filter (where purchase_date is null) as n_null, count(*) as n_rows from order_facts
union all select 'order_facts' as table_name, 'purchase_number' as column_name, count(*) filter (where purchase_number is null) as n_null, count(*) as n_rows from order_facts
union all select 'order_line_facts' as table_name, 'order_item_id' as column_name, count(*) filter (where order_item_id is null) as n_null, count(*) as n_rows from order_line_facts
union all select 'order_line_facts' as table_name, 'order_id' as column_name, count(*) filter (where order_id is null) as n_null, count(*) as n_rows from order_line_facts
union all select 'order_line_facts' as table_name, 'product_id' as column_name, count(*) filter (where product_id is null) as n_null, count(*) as n_rows from order_line_facts
union all select 'order_line_facts' as table_name, 'quantity' as column_name, count(*) filter (where quantity is null) as n_null, count(*) as n_rows from order_line_facts
union all select 'order_line_facts' as table_name, 'unit_price' as column_name, count(*) filter (where unit_price is null) as n_null, count(*) as n_rows from order_line_facts
union all select 'session_facts' as table_name, 'session_id' as column_name, count(*) filter (where session_id is null) as n_null, count(*) as n_rows from session_facts
union all select 'session_facts' as table_name, 'customer_id' as column_name, count(*) filter (where customer_id is null) as n_null, count(*) as n_rows from session_facts
union all select 'campaign_touches' as table_name, 'interaction_id' as column_name, count(*) filter (where interaction_id is null) as n_null, count(*) as n_rows from campaign_touches
union all select 'campaign_touches' as table_name, 'customer_id' as column_name, count(*) filter (where customer_id is null) as n_null, count(*) as n_rows from campaign_touches
union all select 'campaign_touches' as table_name, 'campaign_id' as column_name, count(*) filter (where campaign_id is null) as n_null, count(*) as n_rows from campaign_touches
union all select 'shopper_events' as table_name, 'event_id' as column_name, count(*) filter (where event_id is null) as n_null, count(*) as n_rows from shopper_events
union all select 'shopper_events' as table_name, 'customer_id' as column_name, count(*) filter (where customer_id is null) as n_null, count(*) as n_rows from shopper_events
union all select 'shopper_events' as table_name, 'event_type' as column_name, count(*) filter (where event_type is null) as n_null, count(*) as n_rows from shopper_events
union all select 'prediction_log' as table_name, 'prediction_id' as column_name, count(*) filter (where prediction_id is null) as n_null, count(*) as n_rows from prediction_log
union all select 'prediction_log' as table_name, 'customer_id' as column_name, count(*) filter (where customer_id is null) as n_null, count(*) as n_rows from prediction_log
union all select 'segment_log' as table_name, 'segment_id' as column_name, count(*) filter (where segment_id is null) as n_null, count(*) as n_rows from segment_log
union all select 'segment_log' as table_name, 'segment_label' as column_name, count(*) filter (where segment_label is null) as n_null, count(*) as n_rows from segment_log
union all select 'segment_log' as table_name, 'customer_ids' as column_name, count(*) filter (where customer_ids is null) as n_null, count(*) as n_rows from segment_log
