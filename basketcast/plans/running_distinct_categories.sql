with p as (select * from {{_history_positions}} x)
select a.customer_id, a.order_item_id, a.session_id,
       cast((select count(distinct coalesce(b.category, chr(0) || 'null')) from p b
             where b.customer_id = a.customer_id and b.pos < a.pos) as integer) as n_unique_categories_so_far
from p a
