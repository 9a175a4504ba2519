-- Dates as dates and empty texts as null; everything else as stored.
select * replace (
  case when regexp_full_match(signup_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') then cast(try_strptime(signup_date, '%Y-%m-%d') as date) end as signup_date,
  case when regexp_full_match(purchase_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') then cast(try_strptime(purchase_date, '%Y-%m-%d') as date) end as purchase_date,
  nullif(customer_id, '') as customer_id, nullif(gender, '') as gender, nullif(city, '') as city, nullif(state, '') as state,
  nullif(order_id, '') as order_id, nullif(session_id, '') as session_id, nullif(device, '') as device,
  nullif(traffic_source, '') as traffic_source, nullif(campaign_name, '') as campaign_name, nullif(product_id, '') as product_id,
  nullif(product_name, '') as product_name, nullif(brand, '') as brand, nullif(category, '') as category,
  nullif(subcategory, '') as subcategory, nullif(search_keyword, '') as search_keyword)
from purchase_export
