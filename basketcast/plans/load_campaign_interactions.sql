select customer_id, campaign_name, cast(cast(purchase_date as date) as timestamp) as sent_at,
       case when campaign_opened = 1 then cast(cast(purchase_date as date) as timestamp) end as opened_at,
       case when campaign_clicked = 1 then cast(cast(purchase_date as date) as timestamp) end as clicked_at,
       coupon_used = 1 as coupon_used,
       case when coupon_used = 1 then 'COUP' || lpad(cast(('0x' || substr(md5(customer_id), 1, 8))::ubigint % 10000 as varchar), 4, '0') end as coupon_code
from {{_valid_export}} v
where campaign_sent = 1 and campaign_name is not null and campaign_name <> 'No Campaign'
