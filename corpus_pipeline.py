"""Clean a document corpus for language-model training, in five stages.

Each stage takes the documents its predecessor kept and works on all of them:
toxic documents go, one document of each near-duplicate group stays, documents
with benchmark text go, personal data is redacted, and the rest is encoded
into tokens. Stages hand over through Parquet in the cluster's shared folder,
so a lost executor or a stopped run costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm import decontamination, personal_data, simhash, tokenization, toxicity
from refinery.llm.storage import store
from refinery.session import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model scores below one half; all of them, if there are no labels to learn from."""
    model = toxicity.trained_on_corpus(docs, read_table(spark, data_dir, "labels"))
    return docs.where(toxicity.toxicity_of(F.col("text"), model) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without any benchmark passage."""
    return decontamination.remove_benchmark_text(docs, read_table(spark, data_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind; ``n_chars`` follows the new text."""
    redacted = personal_data.redact_personal_data(docs)
    return redacted.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else redacted


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their token ids and the text decoded from these, by which a reader can verify them."""
    encoded = store(tokenization.encode_texts(docs).drop("text"), "corpus-token-ids")
    return tokenization.decode_ids(encoded, text_col="text")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_text),
    ("personal_data", redact),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus in ``data_dir`` after all stages."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
