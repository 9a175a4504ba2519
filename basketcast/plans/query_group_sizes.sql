with e as (select * from {{_evaluated_predictions}} x),
h as (select query_id, count(*) as n from {{hard_negatives}} y group by 1),
z as (select query_id, count(*) as n from {{easy_negatives}} w group by 1)
select e.prediction_id as query_id, 1 + coalesce(h.n, 0) + coalesce(z.n, 0) as n_candidates, 1::bigint as n_positive
from e left join h on h.query_id = e.prediction_id left join z on z.query_id = e.prediction_id
