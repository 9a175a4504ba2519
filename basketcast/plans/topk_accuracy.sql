select model_version, count(*) as n,
       avg(case when predicted_next_category = actual then 1.0 else 0.0 end) as top1_accuracy,
       avg(case when list_contains([x.category for x in coalesce(top3_categories, [])], actual) then 1.0 else 0.0 end) as top3_accuracy
from {{_evaluated_predictions}} e group by model_version
