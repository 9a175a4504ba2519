with c as (select *, count(*) as copies from purchase_export group by all),
r as (
  select customer_id, order_id, product_id, purchase_date, 'bad_purchase_date' as reason, copies as n from c
  where purchase_date is null or not regexp_full_match(purchase_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        or try_strptime(purchase_date, '%Y-%m-%d') is null
  union all select customer_id, order_id, product_id, purchase_date, 'missing_key', copies from c
  where customer_id is null or order_id is null or product_id is null
  union all select customer_id, order_id, product_id, purchase_date, 'repeat', copies - 1 from c where copies > 1)
select customer_id, order_id, product_id, purchase_date, reason, sum(n)::bigint as n_rows from r group by all
