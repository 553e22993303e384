"""Find and remove benchmark text in training documents, with built-in Spark functions only.

Texts are read as words: runs of ASCII letters, digits and non-ASCII
characters, with A-Z lower-cased. A benchmark item's windows are its runs of
``window_words`` consecutive words; an item of fewer words is one window. The
distinct windows form a hash set that documents' own windows are looked up in,
and a lookup only counts if the window's words are equal too.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm.storage import store
from refinery.session import read_table

WINDOW_WORDS = 10
# The window set is sent to every executor up to this size; beyond it, windows are joined by a shuffle.
BROADCAST_BYTES = 64 * 1024 * 1024

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# A word of the source text with the separators before it.
_PIECE = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def normalised_words(text: Column) -> Column:
    """The text's words joined by single spaces; NULL gives an empty string."""
    lower = F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower())
    return F.btrim(F.regexp_replace(lower, _SEPARATORS, " "), F.lit(" "))


def _windows(words: Column, n: int) -> Column:
    """Every run of ``n`` words, by position: the match consumes one word and looks ahead at the rest."""
    pattern = rf"(?=([^ ]++(?: [^ ]++){{{n - 1}}}))[^ ]++ ?"
    return F.regexp_extract_all(words, F.lit(pattern), F.lit(1))


def _word_count(words: Column) -> Column:
    return F.when(words == "", 0).otherwise(F.size(F.split(words, " "))).cast("long")


def benchmark_windows(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text",
                      window_words: int = WINDOW_WORDS) -> DataFrame:
    """The distinct windows of all items: ``window``, ``window_hash``, ``length`` and ``items``, the sorted item ids."""
    words = benchmark.select(F.col(id_col).cast("string").alias("item"), normalised_words(F.col(text_col)).alias("words"))
    counted = words.where("words != ''").withColumn("n", _word_count(F.col("words")))
    cut = F.when(F.col("n") < window_words, F.array("words")).otherwise(_windows(F.col("words"), window_words))
    each = counted.select("item", F.least("n", F.lit(window_words)).cast("int").alias("length"), F.explode(cut).alias("window"))
    return each.groupBy("window", "length").agg(F.sort_array(F.collect_set("item")).alias("items")).withColumn(
        "window_hash", F.xxhash64("window"))


def _row_key(id_col: str, text_col: str) -> list[Column]:
    """Names a row by id and text, so repeated ids stay apart."""
    return [F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
            F.coalesce(F.length(text_col), F.lit(-1)).alias("text_length")]


def _covered(hits: Column) -> Column:
    """Merge hit windows (start, end) into disjoint word spans, in order, in time proportional to the words they cover."""
    words = F.array_sort(F.array_distinct(F.flatten(F.transform(hits, lambda h: F.sequence(h["start"], h["end"] - 1)))))

    def spans(at: Column) -> Column:
        starts = F.filter(at, lambda x, i: (i == 0) | (F.get(at, i - 1) < x - 1))
        ends = F.filter(at, lambda x, i: (i == F.size(at) - 1) | (F.get(at, i + 1) > x + 1))
        return F.zip_with(starts, ends, lambda s, e: F.struct(s.alias("start"), (e + 1).alias("end")))

    # As the only element of an array, the words are computed once and not for each of them.
    return F.element_at(F.transform(F.array(words), spans), 1)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text", window_words: int = WINDOW_WORDS,
                   broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Per distinct document row: its benchmark hits.

    Columns: the row's key (``id``, ``text_hash``, ``text_length``),
    ``copies`` (how many equal rows there are), ``n_words``, ``spans`` (the
    disjoint word ranges that benchmark windows cover, from 0, end exclusive)
    and ``items`` (sorted ids of items with occurring windows). A NULL or
    empty text has no words; a NULL or empty item has no windows. Repeated
    items with one id count once. Other columns are ignored. An empty table
    of documents gives an empty result, and without items nothing is hit.

    Documents are scanned once, and once more for every window length below
    ``window_words`` that short items bring in. Only hits are shuffled.
    """
    windows = store(benchmark_windows(benchmark, item_col, item_text_col, window_words).withColumn(
        "item_set", F.md5(F.array_join("items", ","))), "benchmark-windows")
    size = windows.agg(F.coalesce(F.sum(F.octet_length("window") + 80), F.lit(0))).first()[0]
    lengths = {r["length"] for r in windows.select("length").distinct().collect()} | {window_words}
    lookup = windows.select("window", "window_hash", "item_set")
    lookup = F.broadcast(lookup) if size <= broadcast_bytes else lookup
    words = docs.select(*_row_key(id_col, text_col), normalised_words(F.col(text_col)).alias("words"))

    def hits(n: int) -> DataFrame:
        # One more, empty window ends every row's windows of the full length: it keeps the row and counts its words.
        full = n == window_words
        runs = words.select("id", "text_hash", "text_length", "words", _windows(F.col("words"), n).alias("runs"))
        n_words = F.when(F.size("runs") > 0, F.size("runs") + (n - 1)).otherwise(_word_count(F.col("words"))).cast("long")
        runs = runs.select("id", "text_hash", "text_length", n_words.alias("n_words"),
                           F.posexplode(F.array_append("runs", F.lit("")) if full else F.col("runs")).alias("at", "window"))
        found = runs.withColumn("window_hash", F.xxhash64("window")).join(
            lookup, ["window_hash", "window"], "left" if full else "inner")
        hit = F.when(F.col("item_set").isNotNull(), F.struct(F.col("at").alias("start"), (F.col("at") + n).alias("end")))
        return found.where("item_set IS NOT NULL OR window = ''").select(
            "id", "text_hash", "text_length", F.when(F.col("window") == "", F.col("n_words")).alias("n_words"),
            hit.alias("hit"), "item_set")

    per_row = reduce(DataFrame.union, [hits(n) for n in sorted(lengths, reverse=True)]).groupBy(
        "id", "text_hash", "text_length").agg(
        F.count("n_words").alias("copies"), F.max("n_words").alias("n_words"),
        _covered(F.collect_set("hit")).alias("spans"), F.collect_set("item_set").alias("item_sets"))
    # Windows that share their items share a set, so an item list travels once a set and not once a hit.
    sets = windows.select("item_set", "items").dropDuplicates(["item_set"])
    key = ["id", "text_hash", "text_length", "copies", "n_words", "spans"]
    return per_row.select(*key, F.explode_outer("item_sets").alias("item_set")).join(sets, "item_set", "left").groupBy(
        *key).agg(F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))


def remove_benchmark_text(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          whole_documents: bool = True, **options) -> DataFrame:
    """``docs`` without benchmark text, all columns kept.

    Drops every document with a hit, or with ``whole_documents=False`` cuts
    only the words that benchmark windows cover, with the separators before
    them. Rows without hits stay as they are. ``options`` as in
    :func:`benchmark_hits`.
    """
    hits = benchmark_hits(docs, benchmark, id_col, text_col, **options).where(F.size("spans") > 0)
    keys = [F.col(f"hit_row.{c}") for c in ("id", "text_hash", "text_length")]
    same = reduce(Column.__and__, [a.eqNullSafe(b) for a, b in zip(
        [F.col(f"document.{id_col}"), F.xxhash64(f"document.{text_col}"),
         F.coalesce(F.length(f"document.{text_col}"), F.lit(-1))], keys)])
    if whole_documents:
        return docs.alias("document").join(hits.alias("hit_row"), same, "left_anti")
    rows = docs.alias("document").join(hits.select("id", "text_hash", "text_length", "spans").alias("hit_row"), same, "left")
    pieces = F.regexp_extract_all(F.col(f"document.{text_col}"), F.lit(_PIECE), F.lit(0))
    spans = F.col("hit_row.spans")
    # What stands before each span, and after the last.
    ends = F.concat(F.array(F.lit(0)), F.transform(spans, lambda s: s["end"]))
    starts = F.array_append(F.transform(spans, lambda s: s["start"]), F.lit(2**31 - 1))
    kept = F.element_at(F.transform(F.array(pieces), lambda all: F.flatten(F.zip_with(
        ends, starts, lambda a, b: F.slice(all, a + 1, F.greatest(F.least(b, F.size(all)) - a, F.lit(0)))))), 1)
    tail = F.regexp_extract(F.col(f"document.{text_col}"), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*\z", 0)
    cut = F.when(spans.isNull(), F.col(f"document.{text_col}")).otherwise(F.concat(F.array_join(kept, ""), tail))
    return rows.select(*[cut.alias(c) if c == text_col else F.col(f"document.`{c}`") for c in docs.columns])


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, the words inside benchmark windows, and the benchmark items they come from."""
    hits = benchmark_hits(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return hits.select(
        F.col("id").alias("doc_id"), "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"),
        F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).drop("copy")
