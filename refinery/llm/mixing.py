"""Mix documents of several sources to target weights by systematic sampling, with built-in Spark functions only.

Every document of a source is expected the same number of times in the mix:
the source's target over its size. Laid end to end, these expectations form a
line, and a document is taken once for every whole number that its stretch of
the line crosses. One random offset decides where the line starts.

Long documents are drawn first, since one of them more or less can move a
source far from its target. The shorter ones then expect whatever is left of
the target, so they make up for it. Within each draw, documents lie in order
of size, which keeps what is taken within one document of what was expected.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refinery.llm.storage import store
from refinery.session import read_table

# Most often that a source may be repeated.
REPEATS = 3
# Weights of the sources in order of their names, repeating.
WEIGHTS = (1, 2, 3)
# Documents above these shares of their source's target are drawn first, the longest ones before the others.
LONG = (0.1, 0.01)
# Whole numbers on the line are this far apart, so that stretches add up exactly, in any order.
UNIT = 1 << 32
# Rows of one source and size are summed in at least this many blocks, and one more for every so many rows.
BLOCKS = 16
BLOCK_ROWS = 1_000_000

_WORD = r"[^\x20\x09-\x0D]++"


def source_targets(sizes: DataFrame, repeats: float = REPEATS) -> DataFrame:
    """``sizes`` (``source``, ``source_size``, ``weight``) with ``target``, how much the mix should take of each source.

    The targets share the sum of all sizes by weight. None exceeds
    ``repeats`` times its source's size; what that leaves over is shared by
    weight among the others until none is above.
    """
    most = F.col("source_size") * float(repeats)
    level = float("inf")
    while True:
        full = most <= F.col("weight") * level if level < float("inf") else F.lit(False)
        total, held, weight, n_full = sizes.agg(
            F.sum("source_size"), F.sum(F.when(full, most)), F.sum(F.when(~full, F.col("weight"))), F.count_if(full)).first()
        if not weight:
            return sizes.withColumn("target", most)
        shared = ((total or 0) - (held or 0.0)) / weight
        more = sizes.where(most <= F.col("weight") * shared).count()
        level = shared
        if more == n_full:
            return sizes.withColumn("target", F.least(most, F.col("weight") * level))


def drawn_copies(rows: DataFrame, blocks: int, seed: int) -> DataFrame:
    """``rows`` with ``copies``: the whole numbers that each row's ``stretch`` of its source's line crosses.

    ``rows`` has ``source``, ``size``, ``stretch`` (in parts of ``UNIT``) and
    ``place``, which orders rows of one source and size. These are summed in
    ``blocks`` blocks, so a source or size that holds most rows is shared
    out. Only the place between two whole numbers matters, so sums are cut
    back to it and stay small.
    """

    def up_to(total: Column, *by: str) -> Column:
        line = Window.partitionBy(*by[:-1]).orderBy(by[-1]).rowsBetween(Window.unboundedPreceding, -1)
        return F.pmod(F.coalesce(F.sum(F.pmod(total, F.lit(UNIT))).over(line), F.lit(0)), F.lit(UNIT))

    rows = rows.withColumn("block", F.pmod("place", F.lit(blocks)))
    summed = store(rows.groupBy("source", "size", "block").agg(F.sum("stretch").alias("stretch")), "source-blocks")
    offset = F.pmod(F.xxhash64("of", F.lit(seed)), F.lit(UNIT))
    sizes = summed.groupBy(F.col("source").alias("of"), F.col("size").alias("of_size")).agg(
        F.sum(F.pmod("stretch", F.lit(UNIT))).alias("stretch")).select(
        "of", "of_size", (up_to(F.col("stretch"), "of", "of_size") + offset).alias("start"))
    starts = summed.select("source", "size", "block", up_to(F.col("stretch"), "source", "size", "block").alias("inside")).join(
        sizes, F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("of_size")))
    # Each block begins with a row that carries the sum of all before it.
    starts = starts.select("source", "size", "block", F.pmod(F.col("start") + F.col("inside"), F.lit(UNIT)).alias("stretch"))
    line = Window.partitionBy("source", "size", "block").orderBy(F.col("row").isNotNull(), "place").rowsBetween(Window.unboundedPreceding, 0)
    ends = rows.unionByName(starts, allowMissingColumns=True).withColumn("end", F.sum("stretch").over(line))
    copies = F.shiftright("end", 32) - F.shiftright(F.col("end") - F.col("stretch"), 32)
    return ends.where("row IS NOT NULL").withColumn("copies", copies).drop("end", "block")


def mix_sources(docs: DataFrame, weights: DataFrame, size_col: str = "size", source_col: str = "source",
                id_cols: Sequence[str] = ("doc_id",), repeats: float = REPEATS, seed: int = 0) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and ``copies``, how often the mix takes each row.

    ``weights`` has a ``source`` and a ``weight`` per source; sources
    without a weight above 0 are not taken. No row is taken more than
    ``repeats`` times. NULL is a source like any other, and a NULL size
    counts as 0. Rows of one source and size that agree in ``id_cols`` are
    interchangeable, so repeated rows may get different numbers of copies.
    The same rows and ``seed`` give the same mix, however they are stored. An
    empty table gives an empty result. Columns of ``docs`` with the added
    names are replaced.
    """
    size = F.coalesce(F.col(size_col), F.lit(0)).cast("long")
    found = docs.groupBy(F.col(source_col).alias("source")).agg(F.sum(size).alias("source_size"), F.count("*").alias("n"))
    weighed = weights.where("weight > 0").groupBy(F.col("source").alias("named")).agg(F.sum("weight").alias("weight"))
    known = store(found.join(weighed, F.col("source").eqNullSafe(F.col("named")), "left").drop("named"), "source-sizes")
    targets = source_targets(known.where("weight IS NOT NULL"), repeats).select("source", "source_size", "target")
    targets = store(targets.union(known.where("weight IS NULL").select("source", "source_size", F.lit(0.0))), "source-targets")
    blocks = BLOCKS + (known.agg(F.sum("n")).first()[0] or 0) // BLOCK_ROWS

    kept = [c for c in docs.columns if c not in ("source_size", "target", "copies")]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.col(source_col).alias("of"), size.alias("size"),
                       F.xxhash64(*id_cols, F.lit(seed)).alias("place"))
    rows = rows.join(targets, F.col("of").eqNullSafe(F.col("source"))).drop("of")
    draw = reduce(lambda later, i: F.when(F.col("size") > F.col("target") * LONG[i], i).otherwise(later), reversed(range(len(LONG))), F.lit(len(LONG)))
    rows, drawn = rows.withColumn("draw", draw), []
    left = targets.select(F.col("source").alias("of"), F.col("source_size").alias("size_left"), F.col("target").alias("target_left"))
    for i in range(len(LONG) + 1):
        expected = F.least(F.greatest(F.coalesce(F.col("target_left") / F.nullif("size_left", F.lit(0)), F.lit(0)), F.lit(0)), F.lit(repeats))
        now = rows.where(F.col("draw") == i).join(left, F.col("source").eqNullSafe(F.col("of"))).withColumn(
            "stretch", F.round(expected * UNIT).cast("long")).drop("of", "size_left", "target_left")
        drawn.append(store(drawn_copies(now, blocks, seed + i + 1), "drawn-documents"))
        taken = drawn[-1].groupBy(F.col("source").alias("from")).agg(F.sum("size").alias("size"), F.sum(F.col("size") * F.col("copies")).alias("taken"))
        left = store(left.join(taken, F.col("of").eqNullSafe(F.col("from")), "left").select(
            "of", (F.col("size_left") - F.coalesce("size", F.lit(0))).alias("size_left"),
            (F.col("target_left") - F.coalesce("taken", F.lit(0))).alias("target_left")), "left-targets")
    return reduce(DataFrame.unionAll, drawn).select(*[F.col(f"row.`{c}`").alias(c) for c in kept], "source_size", "target", "copies")


def repeat_rows(mixed: DataFrame, copies_col: str = "copies") -> DataFrame:
    """The mix itself: every row as often as ``copies_col`` says, without that column."""
    times = F.when(F.col(copies_col) > 0, F.sequence(F.lit(1), F.col(copies_col).cast("int")))
    return mixed.select(*[F.col(f"`{c}`") for c in mixed.columns if c != copies_col], F.explode(times).alias("copy")).drop("copy")


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def repeating_weights(docs: DataFrame, weights: Sequence[float] = WEIGHTS, source_col: str = "source") -> DataFrame:
    """A weight per source: ``weights`` dealt in turn to the sources by code point, NULL last."""
    sources = docs.select(F.col(source_col).alias("source")).distinct()
    at = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.select("source", F.get(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(at, F.lit(len(weights)))).alias("weight"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix of all sources takes from every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    docs = store(docs, "document-sizes")
    mixed = mix_sources(docs, repeating_weights(docs))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
