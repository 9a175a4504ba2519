-- Brute force: count every earlier value per row, pick the largest count, ties to the earliest first sighting.
with p as (select * from {{_history_positions}} x),
prior as (
  select a.customer_id, a.order_item_id, a.session_id, a.pos, b.brand as v, count(*) as n, min(b.pos) as first_pos
  from p a join p b on b.customer_id = a.customer_id and b.pos < a.pos
  group by a.customer_id, a.order_item_id, a.session_id, a.pos, b.brand),
best as (
  select *, row_number() over (partition by customer_id, pos order by n desc, first_pos) as r from prior)
select p.customer_id, p.order_item_id, p.session_id, b.v as most_frequent_brand_so_far
from p left join best b on b.customer_id = p.customer_id and b.pos = p.pos and b.r = 1
