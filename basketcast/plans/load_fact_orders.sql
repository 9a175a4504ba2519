with v as (select * from {{_valid_export}} x),
f as (select order_id, arg_min_null(customer_id, ord) as customer_id, arg_min_null(purchase_date, ord) as pd,
             arg_min_null(purchase_number, ord) as purchase_number, arg_min_null(traffic_source, ord) as traffic_source,
             arg_min_null(coupon_used, ord) as cu,
             sum(coalesce(cast(price as decimal(12,2)) * quantity * (1 - coalesce(cast(discount as decimal(5,2)), 0) * 0.01), 0)) as total
      from v group by order_id)
select order_id, customer_id, cast(pd as date) as purchase_date, purchase_number,
       cast(round(total, 2) as decimal(12,2)) as total_amount, cu = 1 as coupon_used, traffic_source,
       order_id not in (select order_id from order_facts where order_id is not null) as inserted
from f
