"""The housing market as stored silver shows it: neighbourhoods, price indices and reports."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refinery.functions import calendar
from refinery.operators import neighbours
from refinery.sources.files import stored

NEIGHBOURS = 15


def latest_homes(silver: DataFrame) -> DataFrame:
    """One row per property: position and areas of its latest sale, of several on that day the smallest."""
    back = F.negative(F.unix_micros("date")).alias("back")
    last = silver.groupBy("id").agg(F.min(F.struct(back, "lat", "long", "sqft_living", "sqft_lot")).alias("last"))
    return last.select("id", "last.lat", "last.long", "last.sqft_living", "last.sqft_lot")


def neighbour_areas(silver: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """Per property: its neighbours and their mean living and lot area, computed from the sales themselves.

    Exports carry such means ready-made, as of some unknown day; this renews them.
    """
    means = neighbours.neighbour_means(latest_homes(silver), ["sqft_living", "sqft_lot"], k)
    return means.withColumnsRenamed({"sqft_living": "sqft_living15", "sqft_lot": "sqft_lot15"})


def priced_sales(silver: DataFrame) -> DataFrame:
    """Sales whose price is a finite number above 0."""
    return silver.where((F.col("price") > 0) & (F.col("price") < float("inf")))


def repeat_sales_index(silver: DataFrame) -> DataFrame:
    """Quarterly price index from homes sold more than once: ``quarter``, ``n_pairs`` and ``price_index``.

    Each pair of successive sales of a home says how prices moved between
    two quarters. The index has the level per quarter that fits all pairs best
    (least squares of logarithms), 100 in the earliest quarter with a paired
    sale. It is NULL for quarters that no chain of pairs links to that one.
    Repeated rows count once, and of several prices on a day the lowest.

    Pairs are summed per two quarters before anything leaves the tasks, so the
    equations are as few as the calendar has quarters, however many the sales.
    """
    sales = priced_sales(silver).groupBy("id", "date").agg(F.min("price").alias("price")).withColumn("quarter", calendar.utc_quarter(F.col("date")))
    by_date = Window.partitionBy("id").orderBy("date")
    pairs = sales.select(F.lag("quarter").over(by_date).alias("earlier"), F.col("quarter").alias("later"),
                         (F.ln("price") - F.lag(F.ln("price")).over(by_date)).alias("rise"))
    moves = pairs.groupBy("earlier", "later").agg(F.count("*").alias("n"), F.sum("rise").alias("rise")).toPandas()
    quarters = sorted(moves["later"].unique())
    moves = moves.dropna(subset="earlier")
    at = {q: i for i, q in enumerate(quarters)}
    levels = fitted_levels(len(quarters), moves["earlier"].map(at).to_numpy(int), moves["later"].map(at).to_numpy(int),
                           moves["n"].to_numpy(float), moves["rise"].to_numpy(float))
    n_pairs = moves.groupby("later")["n"].sum()
    rows = [(q, int(n_pairs.get(q, 0)), None if np.isnan(level) else float(100 * np.exp(level))) for q, level in zip(quarters, levels)]
    return silver.sparkSession.createDataFrame(rows, "quarter date, n_pairs bigint, price_index double")


def fitted_levels(n_levels: int, earlier: np.ndarray, later: np.ndarray, n: np.ndarray, rise: np.ndarray) -> np.ndarray:
    """Levels that fit the summed rises between them best, 0 for the earliest that has any; NaN where no chain of rises leads."""
    levels = np.full(n_levels, np.nan)
    if not len(n):
        return levels
    reached = np.zeros(n_levels, bool)
    reached[earlier.min()] = True
    while (reached[earlier] != reached[later]).any():
        linked = reached[earlier] | reached[later]
        reached[earlier[linked]] = reached[later[linked]] = True
    inside = reached[earlier]
    earlier, later, n, rise = earlier[inside], later[inside], n[inside], rise[inside]
    # Normal equations of the squared misfits, one unknown per level.
    matrix, right = np.zeros((n_levels, n_levels)), np.zeros(n_levels)
    np.add.at(matrix, (earlier, earlier), n)
    np.add.at(matrix, (later, later), n)
    np.add.at(matrix, (earlier, later), -n)
    np.add.at(matrix, (later, earlier), -n)
    np.add.at(right, later, rise)
    np.add.at(right, earlier, -rise)
    free = np.flatnonzero(reached)[1:]
    levels[np.flatnonzero(reached)[0]] = 0
    levels[free] = np.linalg.solve(matrix[np.ix_(free, free)], right[free])
    return levels


def market_report(silver: DataFrame) -> DataFrame:
    """Monthly sales and the trailing year's median price, per zip code and, with ``zipcode`` NULL, for the whole market.

    Every scope has a row for each month from the first priced sale to the
    last. ``median_price`` is exact and covers the month and the 11 before
    it; the first 11 months have none. ``yearly_change`` compares it with the
    same month a year earlier. Rows that are equal in every column count once.

    Sales are counted per zip code, month and price first, so a year's median
    merges a few counts and not all its sales.
    """
    month = calendar.utc_month(F.col("date"))
    sales = priced_sales(silver).distinct().groupBy("zipcode", month.alias("sold"), "price").agg(F.count("*").alias("n"))
    sales = stored(sales, "monthly-prices")
    scopes = sales.select("zipcode", F.lit(False).alias("market"), "sold", "price", "n").union(
        sales.groupBy("sold", "price").agg(F.sum("n").alias("n")).select(F.lit(None).cast("string"), F.lit(True), "sold", "price", "n"))
    first, last = sales.agg(F.min("sold"), F.max("sold")).first()
    step = F.expr("INTERVAL 1 MONTH")
    year = scopes.withColumn("month", F.explode(F.sequence("sold", F.least(F.add_months("sold", 11), F.lit(last)), step)))
    medians = year.groupBy("market", "zipcode", "month").agg(
        F.sum(F.when(F.col("sold") == F.col("month"), F.col("n")).otherwise(0)).alias("n_sales"), F.percentile("price", 0.5, F.col("n")).alias("median"))
    months = scopes.select("market", "zipcode").distinct().withColumn("month", F.explode(F.sequence(F.lit(first), F.lit(last), step)))
    report = months.alias("m").join(medians.alias("y"), (F.col("m.market") == F.col("y.market")) & F.col("m.zipcode").eqNullSafe(F.col("y.zipcode"))
                                    & (F.col("m.month") == F.col("y.month")), "left").select(
        "m.market", "m.zipcode", "m.month", F.coalesce("n_sales", F.lit(0)).alias("n_sales"),
        F.when(F.col("m.month") >= F.add_months(F.lit(first), 11), F.col("median")).alias("median_price"))
    before = F.lag("median_price", 12).over(Window.partitionBy("market", "zipcode").orderBy("month"))
    return report.select("zipcode", "month", "n_sales", "median_price", (F.col("median_price") / before - 1).alias("yearly_change"))
