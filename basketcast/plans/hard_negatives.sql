with e as (select * from {{_evaluated_predictions}} x),
c as (select distinct product_id, category from {{product_catalog}} y),
cand as (select e.prediction_id as query_id, c.product_id,
                ('0x' || substr(md5(cast(e.prediction_id as varchar) || ':' || c.product_id), 1, 8))::ubigint as h
         from e join c on c.category = e.predicted_next_category and c.product_id <> e.outcome_product_id)
select query_id, product_id, 0 as label from (
  select *, row_number() over (partition by query_id order by h, product_id) as k from cand) z where k <= 3
