"""Allow or block web pages by URL rules, with built-in Spark functions only.

A rule names a host and a path, such as ``example.org/en/``, and fits every
URL on that host or a subdomain whose path starts with the rule's. URLs are
expanded into the host suffixes and path prefixes that a rule could name;
these meet the rules by a short prefix of their SHA-256, and the full digest
confirms each meeting. The longest rule that fits decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.session import read_table

# Hex digits of a digest that expressions and rules are joined on.
SHORT_DIGITS = 8
ALLOW, BLOCK = "allow", "block"

RULES = [("org", "/", ALLOW), ("example.org", "/es/", BLOCK), ("example.org", "/en/1", BLOCK),
         ("com", "/fr/", ALLOW), ("com", "/de/", BLOCK)]

_URL = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; empty without ``://`` or for NULL."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), _UPPER, _UPPER.lower())


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://`` or for NULL."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def _labels(host: Column) -> Column:
    return F.size(F.split(host, r"\."))


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = ALLOW) -> DataFrame:
    """``id_col``, ``host``, ``path``, ``rule`` and ``verdict`` of every row.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). Of
    equally long rules a blocking one wins, and ``default`` holds where none
    fits (``rule`` is then NULL). Repeated rows give repeated results; other
    columns are ignored. The distinct pairs of host depth and path length
    among the rules set how many expressions a URL expands into.
    """
    rules = rules.where("host IS NOT NULL AND path IS NOT NULL AND verdict IS NOT NULL")
    shapes = rules.select(_labels(F.col("host")).alias("labels"), F.length("path").alias("length")).distinct().collect()
    listed = rules.select(F.concat("host", "path").alias("rule"), "verdict").withColumn("digest", F.sha2("rule", 256))
    listed = listed.select(F.substring("digest", 1, SHORT_DIGITS).alias("short"), F.col("digest").alias("rule_digest"), "rule", "verdict")

    urls = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), url_host(F.col(url_col)).alias("host"),
                        url_path(F.col(url_col)).alias("path"))
    # NULL stands for the row itself, so rows without an expression stay and copies can be counted.
    own = F.lit(None).cast("string")
    expressions = F.array(own, *[
        F.when((_labels(F.col("host")) >= s["labels"]) & (F.length("path") >= s["length"]),
               F.concat(F.substring_index("host", ".", -s["labels"]), F.left("path", F.lit(s["length"])))) for s in shapes])
    first = urls.select("id", "url", "host", "path", F.posexplode(expressions).alias("at", "expression"))
    digests = first.where("at = 0 OR expression IS NOT NULL").withColumn("digest", F.sha2("expression", 256))
    met = digests.withColumn("short", F.substring("digest", 1, SHORT_DIGITS)).join(listed, "short", "left")
    fits = F.col("digest") == F.col("rule_digest")
    strength = F.struct(F.length("rule").alias("length"), (F.col("verdict") == BLOCK).alias("blocks"), "rule", "verdict")
    judged = met.groupBy("id", "url", "host", "path").agg(
        F.count_if(F.col("at") == 0).alias("copies"), F.max(F.when(fits, strength)).alias("best"))
    return judged.select(F.col("id").alias(id_col), "host", "path", F.col("best.rule").alias("rule"),
                         F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
                         F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).drop("copy")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every web page."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, data_dir, "pages"), rules)
