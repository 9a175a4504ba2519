"""Did a campaign make people buy?  Buyers after a send against comparable customers without one.

Comparable customers are never listed send by send.  Every customer adds a few dated changes to two counts of their group: how many
people it has, and how many of them are about to buy.  Running sums of these changes give both counts for any day, and the
customers whom a campaign did reach are subtracted by the same sums taken over them alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketcast.functions.columns import age_group

GROUP = ["stratum", "had_ordered"]


def _changes(people: DataFrame, orders: DataFrame, days: int) -> DataFrame:
    """Dated changes (customer_id, stratum, had_ordered, day, people, buyers) of the counts that each customer is part of.

    A customer is about to buy from ``days`` before an order, or from the order before it if that is later, to the day before.
    """
    previous = F.lag("purchase_date").over(Window.partitionBy("customer_id").orderBy("purchase_date"))
    dated = orders.select("customer_id", "purchase_date").distinct().withColumn("previous", previous)

    def change(had_ordered, day, n_people: int, n_buyers: int):
        return F.struct(had_ordered.alias("had_ordered"), day.alias("day"), F.lit(n_people).alias("people"), F.lit(n_buyers).alias("buyers"))

    ordered, had = F.col("purchase_date"), F.col("previous").isNotNull()
    buying = [change(had, F.greatest("previous", F.date_sub(ordered, days)), 0, 1), change(had, ordered, 0, -1)]
    first = [change(F.lit(False), ordered, -1, 0), change(F.lit(True), ordered, 1, 0)]
    steps = dated.select("customer_id", F.explode(F.when(had, F.array(*buying)).otherwise(F.array(*buying, *first))).alias("step"))
    start = people.select("customer_id", "stratum", change(F.lit(False), F.lit("0001-01-01").cast("date"), 1, 0).alias("step"))
    return start.unionByName(people.join(steps, "customer_id")).select("customer_id", "stratum", "step.*")


def _standing(changes: DataFrame, asked: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    """Both counts on the days ``asked`` for (``keys``, day)."""
    rows = changes.select(*keys, "day", "people", "buyers", F.lit(False).alias("asked")).unionByName(
        asked.select(*keys, "day", F.lit(0).alias("people"), F.lit(0).alias("buyers"), F.lit(True).alias("asked")))
    daily = rows.groupBy(*keys, "day").agg(F.sum("people").alias("people"), F.sum("buyers").alias("buyers"), F.max("asked").alias("asked"))
    so_far = Window.partitionBy(*keys).orderBy("day")
    return daily.select(*keys, "day", "asked", *[F.sum(c).over(so_far).alias(f"{prefix}_{c}") for c in ("people", "buyers")]).where(
        "asked").drop("asked")


def campaign_uplift(campaigns: DataFrame, touches: DataFrame, customers: DataFrame, orders: DataFrame, days: int = 30) -> DataFrame:
    """Per campaign: sends, the share of them followed by an order within ``days``, the same share of comparable customers, and
    the difference.

    Comparable to a send are the customers whom the campaign never touched, of the same age group and gender, who had or had not
    ordered by that day as the one who got it.  Only a customer's first send counts; sends without anybody comparable are left out.
    """
    people = customers.select("customer_id", F.to_json(F.struct(age_group().alias("age_group"), "gender")).alias("stratum"))
    changes = _changes(people, orders, days)
    sends = (touches.where("sent_at is not null").groupBy("campaign_id", "customer_id").agg(F.min(F.to_date("sent_at")).alias("day"))
             .join(people, "customer_id"))
    ordered, day = F.col("purchase_date"), F.col("day")
    outcomes = (sends.join(orders.select("customer_id", "purchase_date").distinct(), "customer_id", "left")
                .groupBy("campaign_id", "customer_id", "stratum", "day").agg(
                    F.coalesce(F.max(ordered <= day), F.lit(False)).alias("had_ordered"),
                    F.coalesce(F.max((ordered > day) & (ordered <= F.date_add(day, days))), F.lit(False)).alias("bought")))
    points = outcomes.groupBy("campaign_id", *GROUP, "day").agg(F.count("*").alias("sends"), F.sum(F.col("bought").cast("int")).alias("bought"))

    reached = touches.select("campaign_id", "customer_id").distinct().join(changes, "customer_id")
    everybody = _standing(changes, points, GROUP, "all")
    touched = _standing(reached, points, ["campaign_id", *GROUP], "touched")
    others = F.col("all_people") - F.col("touched_people")
    rated = (points.join(everybody, [*GROUP, "day"]).join(touched, ["campaign_id", *GROUP, "day"]).where(others > 0)
             .withColumn("expected", F.col("sends") * (F.col("all_buyers") - F.col("touched_buyers")) / others))
    rates = rated.groupBy("campaign_id").agg(
        F.sum("sends").alias("sends"), (F.sum("bought") / F.sum("sends")).alias("purchase_rate"),
        (F.sum("expected") / F.sum("sends")).alias("comparable_rate"))
    return campaigns.select("campaign_id", "campaign_name").join(rates, "campaign_id", "left").select(
        "campaign_id", "campaign_name", F.coalesce("sends", F.lit(0).cast("long")).alias("sends"), "purchase_rate", "comparable_rate",
        (F.col("purchase_rate") - F.col("comparable_rate")).alias("uplift"))
