with t as (select campaign_id, count(*) as sent, count(opened_at) as opened, count(clicked_at) as clicked,
                  count(*) filter (where coupon_used) as coupons_used from campaign_touches group by campaign_id)
select c.campaign_id, c.campaign_name, coalesce(t.sent, 0) as sent, coalesce(t.opened, 0) as opened,
       coalesce(t.clicked, 0) as clicked, coalesce(t.coupons_used, 0) as coupons_used,
       case when t.sent > 0 then t.opened * 1.0 / t.sent end as open_rate,
       case when t.sent > 0 then t.clicked * 1.0 / t.sent end as click_rate
from campaign_dim c left join t on t.campaign_id = c.campaign_id
