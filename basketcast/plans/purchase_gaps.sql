with p as (select * from {{_history_positions}} x),
g as (select a.*, b.purchase_date as prev_purchase_date,
             cast(a.purchase_date - b.purchase_date as integer) as days_since_prev_purchase
      from p a left join p b on b.customer_id = a.customer_id and b.pos = a.pos - 1)
select a.customer_id, a.order_item_id, a.session_id, a.prev_purchase_date, a.days_since_prev_purchase,
       (select avg(b.days_since_prev_purchase) from g b where b.customer_id = a.customer_id and b.pos < a.pos)
         as avg_gap_between_purchases
from g a
