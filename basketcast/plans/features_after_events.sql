-- The stored tables with the purchases of the click log added, then the scoring snapshot of those who bought in it.
with eo as (select * from {{event_orders}} x), ei as (select * from {{event_order_items}} x),
es as (select * from {{event_sessions}} x where closing_event_id is not null),
nc as (select * from {{auto_created_customers}} x),
all_orders as (select order_id, customer_id, purchase_date, purchase_number from order_facts
  union all select 'EO' || lpad(cast(event_id as varchar), 12, '0'), customer_id, purchase_date, purchase_number from eo),
all_lines as (select order_item_id, order_id, product_id, quantity, unit_price, discount_pct from order_line_facts
  union all select -event_id, 'EO' || lpad(cast(event_id as varchar), 12, '0'), product_id, quantity, unit_price, discount_pct from ei),
all_customers as (select customer_id, age, gender, city, state, signup_date from shopper_dim
  union all select customer_id, age, gender, city, state, signup_date from nc),
all_sessions as (select session_id, order_id, device, traffic_source, search_keyword, pages_viewed, wishlist_items, cart_items,
    interaction_score from session_facts
  union all select 'ES' || lpad(cast(closing_event_id as varchar), 12, '0'), 'EO' || lpad(cast(closing_event_id as varchar), 12, '0'),
    null, null, null, pages_viewed, wishlist_items, cart_items, interaction_score from es)
select * from (
  with order_facts as (select * from all_orders), order_line_facts as (select * from all_lines),
  shopper_dim as (select * from all_customers), session_facts as (select * from all_sessions)
  select * from {{snapshot_features}} s) s
where customer_id in (select customer_id from shopper_events where event_type = 'purchase')
