-- Brute force over list positions: relevance, then metrics per cutoff, averaged per model version.
with q as (select prediction_id, customer_id, model_version, cast(predicted_at as date) as d, top5_products as l
           from prediction_log where len(top5_products) > 0),
h as (select * from {{purchase_history}} x),
items as (select q.prediction_id, q.model_version, i as pos, q.l[i].product_id as pid, q.customer_id, q.d, q.l
          from q, range(1, len(q.l) + 1) t(i)),
lab as (select prediction_id, model_version, pos,
               case when exists (select 1 from h where h.customer_id = items.customer_id and h.product_id = items.pid and h.purchase_date > items.d)
                     and not exists (select 1 from range(1, items.pos) s(j) where items.l[j].product_id = items.pid)
                    then 1 else 0 end as rel from items),
nrel as (select prediction_id, model_version, sum(rel) as n_rel from lab group by 1, 2 having sum(rel) > 0),
ks(k) as (values (1), (3), (5), (10)),
per as (select n.prediction_id, n.model_version, ks.k, n.n_rel,
               sum(l.rel) filter (where l.pos <= ks.k) as hits,
               sum(l.rel / log2(l.pos + 1)) filter (where l.pos <= ks.k) as dcg,
               sum(case when l.rel = 1 then (select sum(m.rel) from lab m where m.prediction_id = l.prediction_id and m.pos <= l.pos) * 1.0 / l.pos else 0 end)
                 filter (where l.pos <= ks.k) as ap
        from nrel n join lab l on l.prediction_id = n.prediction_id, ks group by 1, 2, 3, 4),
met as (select *, (select sum(1 / log2(j + 1)) from range(1, cast(hits as bigint) + 1) r(j)) as idcg from per)
select model_version, cast(k as integer) as k, count(*) as n_queries, avg(case when hits > 0 then 1.0 else 0.0 end) as hit,
       avg(hits * 1.0 / n_rel) as recall, avg(case when hits > 0 then dcg / idcg else 0.0 end) as ndcg,
       avg(ap / least(n_rel, k)) as map
from met group by model_version, k
