"""Predict sale prices from earlier sales.

A linear model of the logarithm of the price is fitted to the homes' own
measures in one pass over the learning rows. What it misses in each zip code
on average is added, the less the fewer sales a code has.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sales from this UTC day on are predicted.
CUTOFF = "2024-01-01"
# Areas count by their logarithm, since prices grow by shares and not by amounts.
AREAS = ["sqft_living", "sqft_lot", "sqft_above", "sqft_basement", "sqft_living15", "sqft_lot15"]
SCORES = ["bathrooms", "bedrooms", "floors", "view", "condition", "grade", "lat", "long"]
# A zip code's own level has half its weight at this many sales.
ZIPCODE_SALES = 20


def _features() -> list[Column]:
    def known(x: Column) -> Column:
        x = x.cast("double")
        return F.when(F.abs(x) < float("inf"), x).otherwise(0.0)

    year = F.unix_seconds("date") / (365.25 * 86_400) + 1970
    return ([F.log1p(F.greatest(known(F.col(c)), F.lit(0.0))).alias(f"x_{c}") for c in AREAS] + [known(F.col(c)).alias(f"x_{c}") for c in SCORES]
            + [known(F.col("waterfront")).alias("x_waterfront"), known(year).alias("x_time"), known(year - F.col("yr_built")).alias("x_age"),
               known(F.col("yr_renovated") > 0).alias("x_renovated")])


def predicted_prices(silver: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """Every sale dated at or after ``cutoff`` (``id``, ``date``, ``price``) with ``predicted_price``.

    Learns from all earlier rows with a finite price above 0, and from no
    later price. Predictions stay between the lowest and the highest price
    learned from, so odd measures give no absurd price. Repeated rows are kept.
    """
    start = F.lit(_dt.datetime.fromisoformat(cutoff).replace(tzinfo=_dt.timezone.utc))
    features = _features()
    names = [f"x_{c}" for c in AREAS + SCORES] + ["x_waterfront", "x_time", "x_age", "x_renovated"]
    rows = VectorAssembler(inputCols=names, outputCol="features").transform(silver.select("id", "date", "price", "zipcode", *features))
    earlier = rows.where((F.col("date") < start) & (F.col("price") > 0) & (F.col("price") < float("inf"))).withColumn("label", F.ln("price"))
    least, most = earlier.agg(F.min("label"), F.max("label")).first()
    if least is None:
        raise ValueError(f"no priced sale before {cutoff} to learn from")
    model = LinearRegression(solver="normal", regParam=1e-6).fit(earlier.select("features", "label"))
    missed = model.transform(earlier).groupBy("zipcode").agg((F.sum(F.col("label") - F.col("prediction")) / (F.count("*") + ZIPCODE_SALES)).alias("missed"))
    later = model.transform(rows.where(F.col("date") >= start)).join(missed, "zipcode", "left")
    level = F.col("prediction") + F.coalesce("missed", F.lit(0.0))
    return later.select("id", "date", "price", F.exp(F.least(F.greatest(level, F.lit(least)), F.lit(most))).alias("predicted_price"))
