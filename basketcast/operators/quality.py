"""Data-quality checks that stand in for the operational schema's constraints (keys, not-null,
foreign keys, defaults, widths) plus reconciliation of stored order totals.

Each check is one aggregation pass per table; child values are pre-aggregated before they are
anti-joined with their parent keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from basketcast.functions.columns import iso_date

# Keys checked for repeats (table, column); the campaign name is what the load keys campaigns on.
KEY_COLUMNS = [("product_dim", "product_id"), ("campaign_dim", "campaign_id"), ("campaign_dim", "campaign_name"),
               ("shopper_dim", "customer_id"), ("order_facts", "order_id"), ("order_line_facts", "order_item_id"),
               ("session_facts", "session_id"), ("campaign_touches", "interaction_id"),
               ("shopper_events", "event_id"), ("prediction_log", "prediction_id"), ("segment_log", "segment_id")]

# Columns the schema declares NOT NULL.
REQUIRED_COLUMNS = {
    "product_dim": ["product_id", "product_name", "category"],
    "campaign_dim": ["campaign_id", "campaign_name"],
    "shopper_dim": ["customer_id", "signup_date"],
    "order_facts": ["order_id", "customer_id", "purchase_date", "purchase_number"],
    "order_line_facts": ["order_item_id", "order_id", "product_id", "quantity", "unit_price"],
    "session_facts": ["session_id", "customer_id"],
    "campaign_touches": ["interaction_id", "customer_id", "campaign_id"],
    "shopper_events": ["event_id", "customer_id", "event_type"],
    "prediction_log": ["prediction_id", "customer_id"],
    "segment_log": ["segment_id", "segment_label", "customer_ids"],
}

# Foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS = [
    ("order_facts", "customer_id", "shopper_dim", "customer_id"),
    ("order_line_facts", "order_id", "order_facts", "order_id"),
    ("order_line_facts", "product_id", "product_dim", "product_id"),
    ("session_facts", "customer_id", "shopper_dim", "customer_id"),
    ("session_facts", "order_id", "order_facts", "order_id"),
    ("campaign_touches", "customer_id", "shopper_dim", "customer_id"),
    ("campaign_touches", "campaign_id", "campaign_dim", "campaign_id"),
    ("prediction_log", "customer_id", "shopper_dim", "customer_id"),
    ("prediction_log", "recommended_product_id", "product_dim", "product_id"),
    ("segment_log", "recommended_product_id", "product_dim", "product_id"),
    ("segment_log", "campaign_id", "campaign_dim", "campaign_id"),
]

# Column defaults of the schema: table -> {column: default}.
COLUMN_DEFAULTS = {
    "order_line_facts": {"quantity": 1, "discount_pct": 0},
    "session_facts": {"pages_viewed": 0, "wishlist_items": 0, "cart_items": 0},
    "order_facts": {"coupon_used": False},
    "product_dim": {"product_popularity": 0, "is_active": True},
    "campaign_touches": {"coupon_used": False},
    "prediction_log": {"is_cold_start": False},
    "shopper_events": {"quantity": 1, "metadata": "{}"},
}

# Declared text widths in characters, wherever a column of that name occurs.
TEXT_WIDTHS = {"customer_id": 20, "product_id": 20, "order_id": 30, "session_id": 30, "gender": 10, "city": 100,
               "state": 100, "email": 255, "phone": 20, "product_name": 500, "brand": 100, "category": 100,
               "subcategory": 100, "campaign_name": 200, "campaign_type": 50, "device": 20, "traffic_source": 100,
               "search_keyword": 500, "event_type": 30, "segment_label": 600}
WIDTH_TABLES = ["shopper_dim", "product_dim", "campaign_dim", "session_facts", "shopper_events", "segment_log",
                "purchase_export"]
# Decimal types the export's numbers are loaded into: column -> (precision, scale).
EXPORT_DECIMALS = {"price": (12, 2), "discount": (5, 2), "interaction_score": (5, 3), "product_rating": (3, 1)}


def _union(frames):
    return reduce(lambda a, b: a.unionByName(b), frames)


def pk_duplicates(tables) -> DataFrame:
    frames = []
    for table, column in KEY_COLUMNS:
        df = tables[table]
        frames.append(df.where(F.col(column).isNotNull()).groupBy(F.col(column).cast("string").alias("key_value"))
                      .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
                      .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "key_value", "n"))
    return _union(frames)


def not_null_violations(tables) -> DataFrame:
    frames = []
    for table, columns in REQUIRED_COLUMNS.items():
        df = tables[table]
        counts = df.agg(F.count(F.lit(1)).alias("n_rows"),
                        *[F.count(F.when(F.col(c).isNull(), 1)).alias(f"null_{c}") for c in columns])
        stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"null_{c}").alias("n_null"))
                                      for c in columns]))
        frames.append(counts.select(F.lit(table).alias("table_name"), stacked.alias("_s"), "n_rows")
                      .select("table_name", "_s.column_name", "_s.n_null", "n_rows"))
    return _union(frames)


def fk_orphans(tables) -> DataFrame:
    frames = []
    for child, ccol, parent, pcol in FOREIGN_KEYS:
        values = tables[child].where(F.col(ccol).isNotNull()).groupBy(F.col(ccol).alias("value")) \
            .agg(F.count(F.lit(1)).alias("n"))
        keys = tables[parent].select(F.col(pcol).alias("value"))
        frames.append(values.join(keys, "value", "left_anti")
                      .select(F.lit(f"{child}.{ccol}").alias("child"), F.col("value").cast("string"), "n"))
    return _union(frames)


def with_defaults(df: DataFrame, defaults: dict) -> DataFrame:
    """The table with its column defaults filled in (only nulls change)."""
    return df.select(*[F.coalesce(F.col(c), F.lit(defaults[c]).cast(df.schema[c].dataType)).alias(c)
                       if c in defaults else F.col(c) for c in df.columns])


def fill_default_counts(tables) -> DataFrame:
    frames = []
    for table, defaults in COLUMN_DEFAULTS.items():
        cols = list(defaults)
        counts = tables[table].agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in cols])
        stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n_filled"))
                                      for c in cols]))
        frames.append(counts.select(F.lit(table).alias("table_name"), stacked.alias("_s"))
                      .select("table_name", "_s.column_name", "_s.n_filled"))
    return _union(frames)


def width_violations(tables) -> DataFrame:
    frames = []
    for table in WIDTH_TABLES:
        df = tables[table]
        checks = []
        for field in df.schema.fields:
            if field.name in TEXT_WIDTHS and isinstance(field.dataType, StringType):
                length = F.char_length(field.name)
                checks.append((field.name, length > TEXT_WIDTHS[field.name], length))
            if table == "purchase_export" and field.name in EXPORT_DECIMALS:
                p, s = EXPORT_DECIMALS[field.name]
                c = F.col(field.name)
                checks.append((field.name, c.isNotNull() & F.round(c, s).try_cast(f"decimal({p},{s})").isNull(),
                               F.lit(None).cast("int")))
        if not checks:
            continue
        aggs = []
        for name, bad, length in checks:
            aggs += [F.count(F.when(bad, 1)).alias(f"n_{name}"), F.max(F.when(bad, length)).alias(f"l_{name}")]
        stacked = F.explode(F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(f"n_{n}").alias("n"),
                                               F.col(f"l_{n}").cast("int").alias("max_length")) for n, _, _ in checks]))
        frames.append(df.agg(*aggs).select(F.lit(table).alias("table_name"), stacked.alias("_s"))
                      .select("table_name", "_s.*").where(F.col("n") > 0))
    return _union(frames)


def order_total_reconciliation(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders whose stored total is missing, has no lines, or differs from the exact line sum; plus lines
    whose order is missing.  Lines are summed per order first, then one full outer join compares."""
    exact = (F.col("unit_price").cast("decimal(12,2)") * F.col("quantity").cast("decimal(10,0)")
             * (F.lit(1) - F.coalesce(F.col("discount_pct"), F.lit(0)).cast("decimal(5,2)") / F.lit(100)))
    sums = lines.groupBy("order_id").agg(F.round(F.sum(exact), 2).cast("decimal(12,2)").alias("line_total"),
                                         F.lit(True).alias("_has_lines"))
    o = orders.select("order_id", "customer_id", "total_amount", F.lit(True).alias("_has_order"))
    both = o.join(sums, "order_id", "full_outer")
    status = (F.when(F.col("_has_order").isNull(), "orphan_lines")
              .when(F.col("total_amount").isNull(), "no_total")
              .when(F.col("line_total").isNull(), "no_lines")
              .when(F.col("total_amount") != F.col("line_total"), "mismatch"))
    return both.select("order_id", "customer_id", "total_amount", "line_total",
                       (F.col("total_amount") - F.col("line_total")).cast("decimal(13,2)").alias("diff"),
                       status.alias("status")).where(F.col("status").isNotNull())


def export_rejections(export: DataFrame) -> DataFrame:
    """Every reason per distinct export row, with the number of rows it applies to."""
    copies = export.groupBy(*export.columns).agg(F.count(F.lit(1)).alias("_copies"))
    missing = (F.col("customer_id").isNull() | F.col("order_id").isNull() | F.col("product_id").isNull())
    reasons = F.array(
        F.when(iso_date("purchase_date").isNull(), F.struct(F.lit("bad_purchase_date").alias("reason"),
                                                            F.col("_copies").alias("n"))),
        F.when(missing, F.struct(F.lit("missing_key").alias("reason"), F.col("_copies").alias("n"))),
        F.when(F.col("_copies") > 1, F.struct(F.lit("repeat").alias("reason"), (F.col("_copies") - 1).alias("n"))))
    return copies.select("*", F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("_r")) \
        .select(*export.columns, "_r.reason", F.col("_r.n").cast("bigint").alias("n_rows"))


def export_validation(export: DataFrame) -> DataFrame:
    keys = ["customer_id", "order_id", "product_id", "purchase_date", "reason"]
    return export_rejections(export).groupBy(*keys).agg(F.sum("n_rows").cast("bigint").alias("n_rows"))
