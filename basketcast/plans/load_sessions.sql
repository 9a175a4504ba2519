with v as (select * from {{_valid_export}} x where session_id is not null),
f as (select *, row_number() over (partition by session_id order by ord) as k from v)
select session_id, customer_id, order_id, cast(cast(purchase_date as date) as timestamp) as session_date, device,
       traffic_source, search_keyword, pages_viewed, wishlist_items, cart_items,
       try_cast(interaction_score as decimal(5,3)) as interaction_score,
       session_id not in (select session_id from session_facts where session_id is not null) as inserted
from f where k = 1
