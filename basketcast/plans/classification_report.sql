with e as (select actual, predicted_next_category as predicted from {{_evaluated_predictions}} x),
cls as (select actual as label from e union select predicted from e),
per as (select cls.label, (select count(*) from e where e.actual = cls.label) as support,
               (select count(*) from e where e.predicted = cls.label) as npred,
               (select count(*) from e where e.actual = cls.label and e.predicted = cls.label) as ok from cls),
m as (select label, support, ok, case when npred = 0 then 0.0 else ok * 1.0 / npred end as precision,
             case when support = 0 then 0.0 else ok * 1.0 / support end as recall from per),
f as (select *, case when precision + recall = 0 then 0.0 else 2 * precision * recall / (precision + recall) end as f1 from m),
t as (select sum(support) as total, sum(ok) as ok from f)
select label, precision, recall, f1, support from f
union all select 'accuracy', null, null, case when total = 0 or total is null then 0.0 else ok * 1.0 / total end, coalesce(total, 0) from t
union all select 'macro avg', coalesce(avg(precision), 0.0), coalesce(avg(recall), 0.0), coalesce(avg(f1), 0.0), coalesce(sum(support), 0) from f
union all select 'weighted avg',
  case when sum(support) > 0 then sum(precision * support) / sum(support) else 0.0 end,
  case when sum(support) > 0 then sum(recall * support) / sum(support) else 0.0 end,
  case when sum(support) > 0 then sum(f1 * support) / sum(support) else 0.0 end, coalesce(sum(support), 0) from f
