"""Declared schemas of every input table; nothing is inferred at read time."""

from pyspark.sql.types import (ArrayType, BooleanType, DateType, DecimalType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampNTZType)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, I, L, D, B, DT, TS = StringType(), IntegerType(), LongType(), DoubleType(), BooleanType(), DateType(), TimestampNTZType()
MONEY = DecimalType(12, 2)
PERCENT = DecimalType(5, 2)
SCORE = DecimalType(5, 3)
RATING = DecimalType(3, 1)
CONFIDENCE = DecimalType(6, 4)
RANK_SCORE = DecimalType(8, 6)

TOP3 = ArrayType(StructType([StructField("category", S), StructField("prob", D)]))
TOP5 = ArrayType(StructType([StructField("product_id", S), StructField("product_name", S),
                             StructField("rank_score", D)]))

SCHEMAS = {
    "product_dim": _schema(("product_id", S), ("product_name", S), ("brand", S), ("category", S),
                           ("subcategory", S), ("base_price", MONEY), ("product_rating", RATING),
                           ("product_popularity", I), ("is_active", B), ("created_at", TS), ("updated_at", TS)),
    "campaign_dim": _schema(("campaign_id", S), ("campaign_name", S), ("campaign_type", S), ("start_date", DT),
                            ("end_date", DT), ("description", S), ("created_at", TS)),
    "shopper_dim": _schema(("customer_id", S), ("age", I), ("gender", S), ("city", S), ("state", S),
                           ("signup_date", DT), ("email", S), ("phone", S), ("created_at", TS), ("updated_at", TS)),
    "order_facts": _schema(("order_id", S), ("customer_id", S), ("purchase_date", DT), ("purchase_number", I),
                           ("total_amount", MONEY), ("coupon_used", B), ("traffic_source", S), ("created_at", TS)),
    "order_line_facts": _schema(("order_item_id", L), ("order_id", S), ("product_id", S), ("quantity", I),
                                ("unit_price", MONEY), ("discount_pct", PERCENT)),
    "session_facts": _schema(("session_id", S), ("customer_id", S), ("order_id", S), ("session_date", TS),
                             ("device", S), ("traffic_source", S), ("search_keyword", S), ("pages_viewed", I),
                             ("wishlist_items", I), ("cart_items", I), ("interaction_score", SCORE)),
    "campaign_touches": _schema(("interaction_id", L), ("customer_id", S), ("campaign_id", S), ("sent_at", TS),
                                ("opened_at", TS), ("clicked_at", TS), ("coupon_code", S), ("coupon_used", B),
                                ("created_at", TS)),
    "shopper_events": _schema(("event_id", L), ("customer_id", S), ("event_type", S), ("product_id", S),
                              ("quantity", I), ("session_id", S), ("device", S), ("traffic_source", S),
                              ("search_keyword", S), ("metadata", S), ("discount_pct", D), ("created_at", TS)),
    "purchase_export": _schema(("customer_id", S), ("age", I), ("gender", S), ("city", S), ("state", S),
                               ("signup_date", S), ("order_id", S), ("purchase_date", S), ("purchase_number", I),
                               ("session_id", S), ("device", S), ("traffic_source", S), ("pages_viewed", I),
                               ("wishlist_items", I), ("cart_items", I), ("coupon_used", I), ("campaign_name", S),
                               ("campaign_sent", I), ("campaign_opened", I), ("campaign_clicked", I),
                               ("product_id", S), ("product_name", S), ("brand", S), ("category", S),
                               ("subcategory", S), ("price", D), ("discount", D), ("quantity", I),
                               ("product_rating", D), ("product_popularity", I), ("search_keyword", S),
                               ("interaction_score", D), ("days_since_last_purchase", D)),
    "prediction_log": _schema(("prediction_id", L), ("customer_id", S), ("predicted_at", TS), ("model_version", S),
                              ("predicted_next_category", S), ("category_confidence", CONFIDENCE),
                              ("top3_categories", TOP3), ("recommended_product_id", S),
                              ("recommended_product_name", S), ("rank_score", RANK_SCORE), ("top5_products", TOP5),
                              ("is_cold_start", B), ("cold_start_strategy", S)),
    "segment_log": _schema(("segment_id", L), ("created_at", TS), ("model_version", S), ("segment_label", S),
                           ("predicted_category", S), ("recommended_product_name", S),
                           ("recommended_product_id", S), ("customer_count", I), ("avg_confidence", CONFIDENCE),
                           ("avg_rank_score", RANK_SCORE), ("avg_product_price", MONEY),
                           ("customer_ids", ArrayType(S)), ("campaign_id", S), ("campaign_dispatched", B),
                           ("dispatched_at", TS)),
    "dispatch_requests": _schema(("request_id", L), ("segment_id", L), ("campaign_id", S), ("requested_at", TS)),
}

# Primary keys the operational schema declares (first column of each keyed table).
PRIMARY_KEYS = {
    "product_dim": "product_id", "campaign_dim": "campaign_id", "shopper_dim": "customer_id",
    "order_facts": "order_id", "order_line_facts": "order_item_id", "session_facts": "session_id",
    "campaign_touches": "interaction_id", "shopper_events": "event_id", "prediction_log": "prediction_id",
    "segment_log": "segment_id", "dispatch_requests": "request_id",
}
