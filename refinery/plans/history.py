"""What was known of each sale, and when: versions of sales from the messages that stated, corrected or withdrew them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refinery.functions import calendar
from refinery.session import run_dir
from refinery.sources.files import stored

SALE = ["id", "date"]
CONTENT = ["price", "sqft_living", "grade", "zipcode"]


def sale_versions(changes: DataFrame) -> DataFrame:
    """One row per version of a sale: its content, since when it held (``valid_from``) and until when (``valid_to``).

    A message states a sale's whole content or withdraws the sale. Of several
    with one landing time the highest ``change_id`` counts. Messages that
    repeat what stands start no version; NULL equals NULL and NaN equals NaN.
    ``valid_to`` is NULL while a version holds.

    Messages of one landing time are merged inside each task; the rest is one
    shuffle by sale.
    """
    said = F.struct("change_id", "withdrawn", *CONTENT)
    last = changes.groupBy(*SALE, "landed_at").agg(F.max(said).alias("said")).withColumn(
        "content", F.when(~F.col("said.withdrawn"), F.struct(*[F.col(f"said.{c}").alias(c) for c in CONTENT])))
    by_time = Window.partitionBy(*SALE).orderBy("landed_at")
    turns = last.withColumn("before", F.lag("content").over(by_time)).where(~F.col("content").eqNullSafe(F.col("before")))
    versions = turns.withColumn("valid_to", F.lead("landed_at").over(by_time)).where("content IS NOT NULL")
    return versions.select(*SALE, F.col("landed_at").alias("valid_from"), "valid_to", "content.*")


def keep_history(changes: DataFrame, table: str | None = None) -> DataFrame:
    """Store all versions as a table of the session's catalog, a new one unless ``table`` names it, and return it."""
    spark = changes.sparkSession
    table = table or f"sale_history_{uuid.uuid4().hex[:12]}"
    sale_versions(changes).write.mode("overwrite").option("path", run_dir(spark, table)).saveAsTable(table)
    return spark.table(table)


def known_at(history: DataFrame, moment: str) -> DataFrame:
    """The sales as they stood at ``moment``, by the messages landed up to then."""
    at = F.lit(moment).cast("timestamp")
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).drop("valid_from", "valid_to")


def restatements(changes: DataFrame) -> DataFrame:
    """Per sale month and each later month start: how many sales of that month stood by then, and their total price.

    ``known_at`` runs up to the first month start after the last message.
    Prices that are NULL or not finite do not count towards ``total_price``.
    Each version only adds to the month start where it appears and takes from
    the one where it ends, and running sums over these few rows do the rest.
    """
    def next_month(moment: str) -> F.Column:
        # A message that lands exactly as a month starts is not known by then.
        return F.add_months(calendar.utc_month(F.col(moment)), 1)

    priced = F.coalesce(F.abs("price") < float("inf"), F.lit(False))
    versions = sale_versions(changes).select(
        calendar.utc_month(F.col("date")).alias("sale_month"), next_month("valid_from").alias("appears"), next_month("valid_to").alias("ends"),
        priced.cast("long").alias("priced"), F.when(priced, F.col("price").cast("decimal(38,6)")).otherwise(0).cast("decimal(38,6)").alias("price"))
    moves = F.array(F.struct(F.col("appears").alias("known_at"), F.lit(1).alias("sign")), F.struct(F.col("ends").alias("known_at"), F.lit(-1).alias("sign")))
    moved = versions.select("sale_month", "priced", "price", F.inline(moves)).where("known_at IS NOT NULL").groupBy("sale_month", "known_at").agg(
        F.sum("sign").alias("n"), F.sum(F.col("sign") * F.col("priced")).alias("priced"), F.sum(F.col("sign") * F.col("price")).alias("price"))
    moved = stored(moved, "restated-months")
    months = changes.select(calendar.utc_month(F.col("date")).alias("sale_month")).distinct()
    end = changes.agg(F.add_months(calendar.utc_month(F.max("landed_at")), 1)).first()[0]
    first = F.add_months("sale_month", 1)
    grid = months.where(first <= F.lit(end)).withColumn("known_at", F.explode(F.sequence(first, F.lit(end), F.expr("INTERVAL 1 MONTH"))))
    so_far = Window.partitionBy("sale_month").orderBy("known_at").rowsBetween(Window.unboundedPreceding, 0)
    sums = grid.join(moved, ["sale_month", "known_at"], "left").select("sale_month", "known_at", *[
        F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in ("n", "priced", "price")])
    return sums.select("sale_month", "known_at", F.col("n").cast("long").alias("n_sales"),
                       F.when(F.col("priced") > 0, F.col("price").cast("double")).otherwise(0.0).alias("total_price"))
