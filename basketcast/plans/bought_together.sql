with b as (select distinct order_id, product_id from order_line_facts),
n as (select product_id, count(*) as n from b group by product_id),
t as (select x.product_id, y.product_id as other_product_id, count(*) as orders_together
      from b x join b y on x.order_id = y.order_id and x.product_id <> y.product_id group by all)
select t.product_id, t.other_product_id, t.orders_together, t.orders_together / p.n as share,
       (t.orders_together / p.n) / (o.n / (select count(distinct order_id) from b)) as lift
from t join n p on p.product_id = t.product_id join n o on o.product_id = t.other_product_id
