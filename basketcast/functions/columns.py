"""Column expressions used across jobs.  All are built-in Spark expressions (whole-stage codegen, no UDF)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def net_amount(unit_price="unit_price", quantity="quantity", discount_pct="discount_pct", scale: int = 2) -> Column:
    """unit_price x quantity x (1 - discount_pct/100) in exact decimals, rounded half-up to ``scale`` places."""
    price = col_of(unit_price).cast("decimal(12,2)")
    qty = col_of(quantity).cast("decimal(10,0)")
    disc = col_of(discount_pct).cast("decimal(5,2)")
    return F.round(price * qty * (F.lit(1) - disc / F.lit(100)), scale).cast("decimal(12,2)")


def md5_bucket(text) -> Column:
    """First 8 hex digits of md5 of the UTF-8 text, read as an unsigned number (identical in any SQL engine)."""
    return F.conv(F.substring(F.md5(col_of(text)), 1, 8), 16, 10).cast("bigint")


def iso_date(text) -> Column:
    """Parse strict ISO ``yyyy-MM-dd`` text that names a real calendar date; anything else is null."""
    c = col_of(text)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def age_group(age="age") -> Column:
    """Right-closed age groups; ages outside (0, 100] and null ages give null."""
    a = col_of(age)
    return (F.when((a > 0) & (a <= 25), "<25").when((a > 25) & (a <= 35), "25-35")
            .when((a > 35) & (a <= 45), "35-45").when((a > 45) & (a <= 60), "45-60")
            .when((a > 60) & (a <= 100), "60+"))


def safe_ratio(numerator, denominator) -> Column:
    """numerator / denominator as double, null when the denominator is 0 or null."""
    d = col_of(denominator)
    return F.when(d != 0, col_of(numerator).cast("double") / d.cast("double"))


def zero_ratio(numerator, denominator) -> Column:
    """numerator / denominator as double, 0 when the denominator is 0 (the 0/0 = 0 reporting rule)."""
    return F.coalesce(safe_ratio(numerator, denominator), F.lit(0.0))


# Total order of a customer's purchase-history rows: date, number, order, line, session (nulls first).
CUSTOMER_ORDER = ["purchase_date", "purchase_number", "order_id", "order_item_id", "session_id"]


def exact_mean_rounded(total, count, scale: int = 2) -> Column:
    """Half-up rounded mean of exact decimals, computed with integer remainders so that no intermediate
    rounding can move a result across a half (Spark's decimal average keeps only 6 places)."""
    units = (col_of(total) * F.lit(10 ** scale)).cast("decimal(38,0)")
    n = col_of(count).cast("decimal(38,0)")
    remainder = units % n
    quotient = ((units - remainder) / n).cast("decimal(38,0)")
    bump = F.when(F.lit(2) * F.abs(remainder) >= n, F.signum(units)).otherwise(F.lit(0)).cast("decimal(38,0)")
    return F.when(n > 0, (quotient + bump) / F.lit(10 ** scale))


def first_non_null(value, order) -> Column:
    """Aggregate: the first non-null ``value`` by ``order`` (a struct or column; nulls inside sort first)."""
    v = col_of(value)
    return F.min_by(v, F.when(v.isNotNull(), col_of(order)))


def mode_smallest(value) -> Column:
    """Aggregate over (value, n) rows: the value with the largest n, ties to the smallest value."""
    v = col_of(value)
    return F.min_by(v, F.when(v.isNotNull(), F.struct((-F.col("n")).alias("n"), v.alias("v"))))
