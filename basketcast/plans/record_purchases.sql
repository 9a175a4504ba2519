with v as (select *, coalesce(quantity, 1) as q, cast(price as decimal(12,2)) as p,
                  coalesce(cast(discount as decimal(5,2)), 0::decimal(5,2)) as d from {{_valid_export}} x),
owner as (select order_id, coalesce((select any_value(o.customer_id) from order_facts o where o.order_id = v.order_id),
                                    arg_min(customer_id, ord)) as owner from v group by order_id),
s as (select v.*, case when v.customer_id <> owner then 'conflict'
        when exists (select 1 from order_line_facts l where l.order_id = v.order_id and l.product_id = v.product_id and l.quantity = v.q
                     and l.unit_price is not distinct from v.p and l.discount_pct is not distinct from v.d) then 'repeat'
        else 'stored' end as status
      from v join owner on owner.order_id = v.order_id),
f as (select *, row_number() over (partition by status = 'conflict', customer_id order by ord) as nth_c,
             row_number() over (partition by status = 'conflict', order_id order by ord) as nth_o,
             row_number() over (partition by status = 'conflict', session_id order by ord) as nth_s from s)
select customer_id, order_id, product_id, session_id, cast(q as integer) as quantity, p as unit_price, d as discount_pct,
       cast(round(p * q * (1 - d * 0.01), 2) as decimal(12,2)) as net_amount, status,
       status <> 'conflict' and nth_c = 1 and customer_id not in (select customer_id from shopper_dim) as new_customer,
       status <> 'conflict' and nth_o = 1 and order_id not in (select order_id from order_facts) as new_order,
       status <> 'conflict' and nth_s = 1 and session_id is not null
         and session_id not in (select session_id from session_facts) as new_session
from f
