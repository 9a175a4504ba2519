with e as (select * from {{_evaluated_predictions}} x),
f as (select * from {{_all_features}} y),
ctx as (select e.prediction_id as query_id, e.predicted_next_category, f.most_frequent_brand_so_far as pref, f.cum_avg_price_so_far as avgp
        from e join f on f.customer_id = e.customer_id and f.order_item_id = e.outcome_item and f.session_id is not distinct from e.outcome_session),
pairs as (select prediction_id as query_id, outcome_product_id as product_id, cast(null as integer) as draw, 1 as label from e
          union all select query_id, product_id, null, label from {{hard_negatives}} h
          union all select query_id, product_id, draw, label from {{easy_negatives}} z),
c as (select * from {{product_catalog}} w)
select pairs.query_id, pairs.product_id, pairs.draw, pairs.label, c.category, c.subcategory, c.brand, c.price, c.avg_rating,
       c.popularity, c.total_orders, c.avg_discount, c.avg_qty,
       case when c.brand = ctx.pref then 1 else 0 end as brand_match,
       case when c.category = ctx.predicted_next_category then 1 else 0 end as category_match,
       c.price - ctx.avgp as price_diff_from_avg
from pairs join ctx on ctx.query_id = pairs.query_id left join c on c.product_id = pairs.product_id
