-- One row per (table, column) with a value wider than declared.
select * from (
select 'shopper_dim' as table_name, 'customer_id' as column_name, count(*) filter (where length(customer_id) > 20) as n, cast(max(length(customer_id)) filter (where length(customer_id) > 20) as integer) as max_length from shopper_dim
union all select 'shopper_dim' as table_name, 'gender' as column_name, count(*) filter (where length(gender) > 10) as n, cast(max(length(gender)) filter (where length(gender) > 10) as integer) as max_length from shopper_dim
union all select 'shopper_dim' as table_name, 'city' as column_name, count(*) filter (where length(city) > 100) as n, cast(max(length(city)) filter (where length(city) > 100) as integer) as max_length from shopper_dim
union all select 'shopper_dim' as table_name, 'state' as column_name, count(*) filter (where length(state) > 100) as n, cast(max(length(state)) filter (where length(state) > 100) as integer) as max_length from shopper_dim
union all select 'shopper_dim' as table_name, 'email' as column_name, count(*) filter (where length(email) > 255) as n, cast(max(length(email)) filter (where length(email) > 255) as integer) as max_length from shopper_dim
union all select 'shopper_dim' as table_name, 'phone' as column_name, count(*) filter (where length(phone) > 20) as n, cast(max(length(phone)) filter (where length(phone) > 20) as integer) as max_length from shopper_dim
union all select 'product_dim' as table_name, 'product_id' as column_name, count(*) filter (where length(product_id) > 20) as n, cast(max(length(product_id)) filter (where length(product_id) > 20) as integer) as max_length from product_dim
union all select 'product_dim' as table_name, 'product_name' as column_name, count(*) filter (where length(product_name) > 500) as n, cast(max(length(product_name)) filter (where length(product_name) > 500) as integer) as max_length from product_dim
union all select 'product_dim' as table_name, 'brand' as column_name, count(*) filter (where length(brand) > 100) as n, cast(max(length(brand)) filter (where length(brand) > 100) as integer) as max_length from product_dim
union all select 'product_dim' as table_name, 'category' as column_name, count(*) filter (where length(category) > 100) as n, cast(max(length(category)) filter (where length(category) > 100) as integer) as max_length from product_dim
union all select 'product_dim' as table_name, 'subcategory' as column_name, count(*) filter (where length(subcategory) > 100) as n, cast(max(length(subcategory)) filter (where length(subcategory) > 100) as integer) as max_length from product_dim
union all select 'campaign_dim' as table_name, 'campaign_name' as column_name, count(*) filter (where length(campaign_name) > 200) as n, cast(max(length(campaign_name)) filter (where length(campaign_name) > 200) as integer) as max_length from campaign_dim
union all select 'campaign_dim' as table_name, 'campaign_type' as column_name, count(*) filter (where length(campaign_type) > 50) as n, cast(max(length(campaign_type)) filter (where length(campaign_type) > 50) as integer) as max_length from campaign_dim
union all select 'session_facts' as table_name, 'session_id' as column_name, count(*) filter (where length(session_id) > 30) as n, cast(max(length(session_id)) filter (where length(session_id) > 30) as integer) as max_length from session_facts
union all select 'session_facts' as table_name, 'customer_id' as column_name, count(*) filter (where length(customer_id) > 20) as n, cast(max(length(customer_id)) filter (where length(customer_id) > 20) as integer) as max_length from session_facts
union all select 'session_facts' as table_name, 'order_id' as column_name, count(*) filter (where length(order_id) > 30) as n, cast(max(length(order_id)) filter (where length(order_id) > 30) as integer) as max_length from session_facts
union all select 'session_facts' as table_name, 'device' as column_name, count(*) filter (where length(device) > 20) as n, cast(max(length(device)) filter (where length(device) > 20) as integer) as max_length from session_facts
union all select 'session_facts' as table_name, 'traffic_source' as column_name, count(*) filter (where length(traffic_source) > 100) as n, cast(max(length(traffic_source)) filter (where length(traffic_source) > 100) as integer) as max_length from session_facts
union all select 'session_facts' as table_name, 'search_keyword' as column_name, count(*) filter (where length(search_keyword) > 500) as n, cast(max(length(search_keyword)) filter (where length(search_keyword) > 500) as integer) as max_length from session_facts
union all select 'shopper_events' as table_name, 'customer_id' as column_name, count(*) filter (where length(customer_id) > 20) as n, cast(max(length(customer_id)) filter (where length(customer_id) > 20) as integer) as max_length from shopper_events
union all select 'shopper_events' as table_name, 'event_type' as column_name, count(*) filter (where length(event_type) > 30) as n, cast(max(length(event_type)) filter (where length(event_type) > 30) as integer) as max_length from shopper_events
union all select 'shopper_events' as table_name, 'product_id' as column_name, count(*) filter (where length(product_id) > 20) as n, cast(max(length(product_id)) filter (where length(product_id) > 20) as integer) as max_length from shopper_events
union all select 'shopper_events' as table_name, 'session_id' as column_name, count(*) filter (where length(session_id) > 30) as n, cast(max(length(session_id)) filter (where length(session_id) > 30) as integer) as max_length from shopper_events
union all select 'shopper_events' as table_name, 'device' as column_name, count(*) filter (where length(device) > 20) as n, cast(max(length(device)) filter (where length(device) > 20) as integer) as max_length from shopper_events
union all select 'shopper_events' as table_name, 'traffic_source' as column_name, count(*) filter (where length(traffic_source) > 100) as n, cast(max(length(traffic_source)) filter (where length(traffic_source) > 100) as integer) as max_length from shopper_events
union all select 'shopper_events' as table_name, 'search_keyword' as column_name, count(*) filter (where length(search_keyword) > 500) as n, cast(max(length(search_keyword)) filter (where length(search_keyword) > 500) as integer) as max_length from shopper_events
union all select 'segment_log' as table_name, 'segment_label' as column_name, count(*) filter (where length(segment_label) > 600) as n, cast(max(length(segment_label)) filter (where length(segment_label) > 600) as integer) as max_length from segment_log
union all select 'purchase_export' as table_name, 'customer_id' as column_name, count(*) filter (where length(customer_id) > 20) as n, cast(max(length(customer_id)) filter (where length(customer_id) > 20) as integer) as max_length from purchase_export
union all select 'purchase_export' as table_name, 'gender' as column_name, count(*) filter (where length(gender) > 10) as n, cast(max(length(gender)) filter (where length(gender) > 10) as integer) as max_length from purchase_export
union all select 'purchase_export' as table_name, 'city' as column_name, count(*) filter (where length(city) > 100) as n, cast(max(length(city)) filter (where length(city) > 100) as integer) as max_length from purchase_export
union all select 'purchase_export' as table_name, 'state' as column_name, count(*) filter (where length(state) > 100) as n, cast(max(length(state)) filter (where length(state) > 100) as integer) as max_length from purchase_export
union all select 'purchase_export' as table_name, 'order_id' as column_name, count(*) filter (where length(order_id) > 30) as n, cast(max(length(order_id)) filter (where length(order_id) > 30) as integer) as max_length from purchase_export
union all select 'purchase_export' as table_name, 'session_id' as column_name, count(*) filter (where length(session_id) > 30) as n, cast(max(length(session_id)) filter (where length(session_id) > 30) as integer) as max_length from purchase_export
union all select 'purchase_export' as table_name, 'device' as column_name, count(*) filter (where length(device) > 20) as n, cast(max(length(device)) filter (where length(device) > 20) as integer) as max_length from purchase_export
union all select 'purchase_export' as table_name, 'traffic_source' as column_name, count(*) filter (where length(traffic_source) > 100) as n, cast(max(length(traffic_source)) filter (where length(traffic_source) > 100) as integer) as max_length from purchase_export
union all select 'purchase_export' as table_name, 'campaign_name' as column_name, count(*) filter (where length(campaign_name) > 200) as n, cast(max(length(campaign_name)) filter (where length(campaign_name) > 200) as integer) as max_length from purchase_export
union all select 'purchase_export' as table_name, 'product_id' as column_name, count(*) filter (where length(product_id) > 20) as n, cast(max(length(product_id)) filter (where length(product_id) > 20) as integer) as max_length from purchase_export
union all select 'purchase_export' as table_name, 'product_name' as column_name, count(*) filter (where length(product_name) > 500) as n, cast(max(length(product_name)) filter (where length(product_name) > 500) as integer) as max_length from purchase_export
union all select 'purchase_export' as table_name, 'brand' as column_name, count(*) filter (where length(brand) > 100) as n, cast(max(length(brand)) filter (where length(brand) > 100) as integer) as max_length from purchase_export
union all select 'purchase_export' as table_name, 'category' as column_name, count(*) filter (where length(category) > 100) as n, cast(max(length(category)) filter (where length(category) > 100) as integer) as max_length from purchase_export
union all select 'purchase_export' as table_name, 'subcategory' as column_name, count(*) filter (where length(subcategory) > 100) as n, cast(max(length(subcategory)) filter (where length(subcategory) > 100) as integer) as max_length from purchase_export
union all select 'purchase_export' as table_name, 'search_keyword' as column_name, count(*) filter (where length(search_keyword) > 500) as n, cast(max(length(search_keyword)) filter (where length(search_keyword) > 500) as integer) as max_length from purchase_export
union all select 'purchase_export', 'price', count(*) filter (where price is not null and abs(round(price, 2)) >= power(10, 10)), cast(null as integer) from purchase_export
union all select 'purchase_export', 'discount', count(*) filter (where discount is not null and abs(round(discount, 2)) >= power(10, 3)), cast(null as integer) from purchase_export
union all select 'purchase_export', 'interaction_score', count(*) filter (where interaction_score is not null and abs(round(interaction_score, 3)) >= power(10, 2)), cast(null as integer) from purchase_export
union all select 'purchase_export', 'product_rating', count(*) filter (where product_rating is not null and abs(round(product_rating, 1)) >= power(10, 2)), cast(null as integer) from purchase_export
) v where n > 0
