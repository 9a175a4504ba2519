-- Each send is compared with every comparable customer, one by one.
with who as (select a.customer_id, a.age_group, s.gender,
                    (select min(purchase_date) from order_facts o where o.customer_id = a.customer_id) as first_order
             from {{age_buckets}} a join shopper_dim s on s.customer_id = a.customer_id),
sends as (select t.campaign_id, t.customer_id, min(cast(t.sent_at as date)) as day
          from campaign_touches t where t.sent_at is not null group by all),
days as (select distinct day from sends),
bought as (select distinct o.customer_id, d.day from order_facts o join days d
           on o.purchase_date > d.day and o.purchase_date <= d.day + 30),
rated as (select s.campaign_id, s.customer_id, avg(case when b.customer_id is null then 0.0 else 1.0 end) as expected
          from sends s join who w on w.customer_id = s.customer_id
          join who c on c.age_group is not distinct from w.age_group and c.gender is not distinct from w.gender
            and coalesce(c.first_order <= s.day, false) = coalesce(w.first_order <= s.day, false)
          left join (select distinct campaign_id, customer_id from campaign_touches) t
            on t.campaign_id = s.campaign_id and t.customer_id = c.customer_id
          left join bought b on b.customer_id = c.customer_id and b.day = s.day
          where t.customer_id is null group by all),
r as (select x.campaign_id, count(*) as sends, avg(case when b.customer_id is null then 0.0 else 1.0 end) as purchase_rate,
             avg(x.expected) as comparable_rate
      from rated x join sends s on s.campaign_id = x.campaign_id and s.customer_id = x.customer_id
      left join bought b on b.customer_id = s.customer_id and b.day = s.day group by x.campaign_id)
select c.campaign_id, c.campaign_name, coalesce(r.sends, 0) as sends, r.purchase_rate, r.comparable_rate,
       r.purchase_rate - r.comparable_rate as uplift
from campaign_dim c left join r on r.campaign_id = c.campaign_id
