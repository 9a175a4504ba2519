with p as (select e.*, d.base_price from shopper_events e left join product_dim d on d.product_id = e.product_id
           where e.event_type = 'purchase'),
q as (select event_id, product_id, cast(coalesce(quantity, 1) as integer) as quantity,
             cast(coalesce(base_price, 0) as decimal(12,2)) as unit_price,
             coalesce(try_cast(discount_pct as decimal(5,2)), 0::decimal(5,2)) as discount_pct, base_price is null as unknown_product
      from p)
select event_id, product_id, quantity, unit_price, discount_pct,
       cast(round(unit_price * quantity * (1 - discount_pct * 0.01), 2) as decimal(12,2)) as net_amount, unknown_product
from q
