-- Purchase history with each row's 1-based place in its customer's order.
select h.*, row_number() over (partition by customer_id order by purchase_date nulls first,
       purchase_number nulls first, order_id nulls first, order_item_id nulls first, session_id nulls first) as pos
from {{purchase_history}} h
