select prediction_id as query_id, customer_id, predicted_next_category, outcome_product_id as product_id, 1 as label
from {{_evaluated_predictions}} e
