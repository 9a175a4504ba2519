-- Warm predictions with the customer's first history row dated after the prediction day.
with p as (select * from {{_history_positions}} x),
q as (select * from prediction_log where is_cold_start = false and predicted_next_category is not null),
m as (select q.prediction_id, min(p.pos) as pos from q join p on p.customer_id = q.customer_id
      and p.purchase_date > cast(q.predicted_at as date) group by q.prediction_id)
select q.*, p.product_id as outcome_product_id, p.category as actual, p.order_item_id as outcome_item,
       p.session_id as outcome_session
from q join m on m.prediction_id = q.prediction_id join p on p.customer_id = q.customer_id and p.pos = m.pos
