with e as (select * from {{_evaluated_predictions}} x),
c as (select product_id, category from {{product_catalog}} y),
cats as (select list_sort(list(distinct category)) as all_cats from c),
lists as (select category, list_sort(list(product_id)) as ids from c group by category),
d as (select e.prediction_id as query_id, e.outcome_product_id as pos, k as draw,
             list_filter(cats.all_cats, lambda x: x is distinct from e.predicted_next_category) as others
      from e, cats, range(1, 3) t(k)),
pc as (select *, others[1 + (('0x' || substr(md5(cast(query_id as varchar) || ':c' || cast(draw as varchar)), 1, 8))::ubigint % len(others))::bigint] as cat
       from d where len(others) > 0),
pp as (select pc.query_id, pc.pos, pc.draw, lists.ids[1 + (('0x' || substr(md5(cast(pc.query_id as varchar) || ':p' || cast(pc.draw as varchar)), 1, 8))::ubigint % len(lists.ids))::bigint] as product_id
       from pc join lists on lists.category = pc.cat)
select query_id, cast(draw as integer) as draw, product_id, 0 as label from pp where product_id <> pos
