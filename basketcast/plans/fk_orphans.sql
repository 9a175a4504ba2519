-- One row per child value without a parent row.
select 'order_facts.customer_id' as child, cast(customer_id as varchar) as value, count(*) as n from order_facts x where customer_id is not null and not exists (select 1 from shopper_dim y where y.customer_id = x.customer_id) group by customer_id
union all select 'order_line_facts.order_id' as child, cast(order_id as varchar) as value, count(*) as n from order_line_facts x where order_id is not null and not exists (select 1 from order_facts y where y.order_id = x.order_id) group by order_id
union all select 'order_line_facts.product_id' as child, cast(product_id as varchar) as value, count(*) as n from order_line_facts x where product_id is not null and not exists (select 1 from product_dim y where y.product_id = x.product_id) group by product_id
union all select 'session_facts.customer_id' as child, cast(customer_id as varchar) as value, count(*) as n from session_facts x where customer_id is not null and not exists (select 1 from shopper_dim y where y.customer_id = x.customer_id) group by customer_id
union all select 'session_facts.order_id' as child, cast(order_id as varchar) as value, count(*) as n from session_facts x where order_id is not null and not exists (select 1 from order_facts y where y.order_id = x.order_id) group by order_id
union all select 'campaign_touches.customer_id' as child, cast(customer_id as varchar) as value, count(*) as n from campaign_touches x where customer_id is not null and not exists (select 1 from shopper_dim y where y.customer_id = x.customer_id) group by customer_id
union all select 'campaign_touches.campaign_id' as child, cast(campaign_id as varchar) as value, count(*) as n from campaign_touches x where campaign_id is not null and not exists (select 1 from campaign_dim y where y.campaign_id = x.campaign_id) group by campaign_id
union all select 'prediction_log.customer_id' as child, cast(customer_id as varchar) as value, count(*) as n from prediction_log x where customer_id is not null and not exists (select 1 from shopper_dim y where y.customer_id = x.customer_id) group by customer_id
union all select 'prediction_log.recommended_product_id' as child, cast(recommended_product_id as varchar) as value, count(*) as n from prediction_log x where recommended_product_id is not null and not exists (select 1 from product_dim y where y.product_id = x.recommended_product_id) group by recommended_product_id
union all select 'segment_log.recommended_product_id' as child, cast(recommended_product_id as varchar) as value, count(*) as n from segment_log x where recommended_product_id is not null and not exists (select 1 from product_dim y where y.product_id = x.recommended_product_id) group by recommended_product_id
union all select 'segment_log.campaign_id' as child, cast(campaign_id as varchar) as value, count(*) as n from segment_log x where campaign_id is not null and not exists (select 1 from campaign_dim y where y.campaign_id = x.campaign_id) group by campaign_id
