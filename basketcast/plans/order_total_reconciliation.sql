with s as (select order_id, cast(round(sum(unit_price * quantity * (1 - coalesce(discount_pct, 0) * 0.01)), 2) as decimal(12,2)) as line_total
           from order_line_facts group by order_id),
j as (select coalesce(o.order_id, s.order_id) as order_id, o.customer_id, o.total_amount, s.line_total,
             o.order_id is not null as has_order
      from order_facts o full outer join s on s.order_id = o.order_id)
select order_id, customer_id, total_amount, line_total, cast(total_amount - line_total as decimal(13,2)) as diff,
       case when not has_order then 'orphan_lines' when total_amount is null then 'no_total'
            when line_total is null then 'no_lines' else 'mismatch' end as status
from j where not has_order or total_amount is null or line_total is null or total_amount <> line_total
