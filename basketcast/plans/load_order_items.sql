with v as (select * from {{_valid_export}} x),
i as (select v.order_id, v.product_id, cast(coalesce(v.quantity, 1) as integer) as quantity,
             cast(v.price as decimal(12,2)) as unit_price, coalesce(cast(v.discount as decimal(5,2)), 0::decimal(5,2)) as discount_pct
      from v where v.order_id not in (select order_id from order_facts where order_id is not null))
select order_id, product_id, quantity, unit_price, discount_pct,
       cast(round(unit_price * quantity * (1 - discount_pct * 0.01), 2) as decimal(12,2)) as net_amount
from i
