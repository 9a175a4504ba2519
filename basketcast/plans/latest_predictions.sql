select prediction_id, customer_id, predicted_at, model_version, predicted_next_category, category_confidence,
       recommended_product_id, recommended_product_name, rank_score, top5_products, is_cold_start
from (select *, row_number() over (partition by customer_id order by predicted_at desc nulls last, prediction_id desc) as k
      from prediction_log) x where k = 1
