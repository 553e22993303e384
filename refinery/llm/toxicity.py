"""Score documents for toxicity and locate the sentences at fault, learning from document labels only.

A document is a bag of sentences of which a toxic one makes the whole toxic.
Each sentence gets a probability from the words it holds, and the document's
score is their noisy-or: the chance that at least one sentence is toxic. The
word weights are fitted so that document scores agree with document labels.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm.storage import hashed_sample, store
from refinery.session import read_table

# Labelled documents that the model is fitted on, drawn by a hash of their id.
TRAINING_DOCUMENTS = 20_000
# Without a telling word all documents score alike, and no more than this.
UNTOLD = 0.49

_WORD = re.compile(r"[^\W\d_]+")
_SENTENCE = re.compile(r"[^\n.!?]+[.!?]*")


class ToxicityModel(NamedTuple):
    """Word weights and bias of a sentence's logit, and the score of a document without any such word."""

    weights: dict[str, float]
    bias: float
    leak: float

    def sentences(self, text: str) -> Iterator[tuple[int, int, float]]:
        """Start, end and probability of each sentence that holds a weighed word."""
        for m in _SENTENCE.finditer(text):
            known = [self.weights[w] for w in _WORD.findall(m.group().lower()) if w in self.weights]
            if known:
                yield *m.span(), 1 / (1 + math.exp(-max(-30.0, min(30.0, self.bias + sum(known)))))

    def score(self, text: str) -> float:
        """The probability that the document is toxic."""
        clean = 1 - self.leak
        if not self.weights.keys().isdisjoint(_WORD.findall(text.lower())):
            for _, _, p in self.sentences(text):
                clean *= 1 - p
        return 1 - clean


def _telling_words(sample: DataFrame) -> list[str]:
    """Words whose presence goes with the label more than chance would make any word of the sample do."""

    @F.pandas_udf("array<string>")
    def distinct_words(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted(set(_WORD.findall(t.lower()))) for t in texts], dtype=object)

    totals = sample.agg(F.count("*").alias("n"), F.coalesce(F.sum("label"), F.lit(0)).alias("n1")).first()
    words = sample.select("label", F.explode(distinct_words("text")).alias("word")).groupBy("word").agg(
        F.count("*").alias("k"), F.sum("label").alias("k1"))
    n, n1 = F.lit(float(totals["n"])), F.lit(float(totals["n1"]))

    def term(seen: Column, expected: Column) -> Column:
        return F.when(seen > 0, seen * F.ln(seen / expected)).otherwise(0.0)

    # Likelihood ratio of label against presence.
    k, k1 = F.col("k"), F.col("k1")
    ratio = 2 * (term(k1, k * n1 / n) + term(k - k1, k * (n - n1) / n)
                 + term(n1 - k1, (n - k) * n1 / n) + term(n - n1 - k + k1, (n - k) * (n - n1) / n))
    if not 0 < totals["n1"] < totals["n"]:
        return []
    rated = store(words.select("word", ratio.alias("ratio")), "word-ratios")
    least = 2 * math.log(max(2, rated.count()))
    return [r["word"] for r in rated.where(F.col("ratio") > least).orderBy(F.desc("ratio"), "word").collect()]


def _fit(labels: np.ndarray, docs: np.ndarray, sentences: np.ndarray, words: np.ndarray, n_words: int,
         steps: int = 600, rate: float = 0.1, penalty: float = 1e-3) -> tuple[np.ndarray, float, float]:
    """Word weights, bias and leak that fit the noisy-or to the labels, by gradient steps.

    ``docs`` gives each sentence's document; ``sentences`` and ``words`` pair
    up every occurrence of a weighed word.
    """
    params = np.concatenate([np.zeros(n_words), [-2.0, -4.0]])
    first, second = np.zeros_like(params), np.zeros_like(params)
    positive = labels > 0
    for step in range(1, steps + 1):
        logits = np.clip(params[-2] + np.bincount(sentences, params[words], len(docs)), -30, 30)
        p = 1 / (1 + np.exp(-logits))
        leak = 1 / (1 + np.exp(-params[-1]))
        log_clean = np.log1p(-leak) - np.bincount(docs, np.logaddexp(0, logits), len(labels))
        clean = np.exp(log_clean)
        # Slope of the loss by log_clean: pull toxic documents' down and clean ones' up.
        slope = np.where(positive, clean / np.maximum(1 - clean, 1e-12), -1.0)
        by_sentence = -slope[docs] * p
        gradient = np.concatenate([np.bincount(words, by_sentence[sentences], n_words), [by_sentence.sum(), (-slope * leak).sum()]])
        gradient = gradient / len(labels) + penalty * np.concatenate([params[:-2], [0, 0]])
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient**2
        params = params - rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return params[:-2], float(params[-2]), float(1 / (1 + np.exp(-params[-1])))


def train_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", max_documents: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Fit a model to the documents that ``labels`` marks 1 or 0.

    About ``max_documents`` labelled ids take part, drawn by their hash. An
    id labelled both ways counts as 1; NULL ids and labels are left out, and
    repeated rows count each time. If no word tells the labels apart, every
    document scores the share of 1 among them, but never as toxic. Without
    labels of both kinds, the empty table included, nothing tells a toxic
    document, and all score 0.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where(
        "id IS NOT NULL AND label IN (0, 1)").groupBy("id").agg(F.max("label").alias("label"))
    drawn = hashed_sample(known, "id", max_documents)
    sample = store(docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).join(
        F.broadcast(drawn), "id").select("text", "label"), "toxicity-sample")
    vocabulary = {w: i for i, w in enumerate(_telling_words(sample))}

    @F.pandas_udf("array<array<int>>")
    def weighed(texts: pd.Series) -> pd.Series:
        found = ([[vocabulary[w] for w in _WORD.findall(s.lower()) if w in vocabulary] for s in _SENTENCE.findall(t)] for t in texts)
        return pd.Series([[s for s in sentences if s] for sentences in found], dtype=object)

    rows = sample.select("label", weighed("text").alias("sentences")).toPandas()
    labels_seen = rows["label"].to_numpy(np.int64)
    share = (labels_seen.sum() + 0.5) / (len(rows) + 1)
    bags = [(doc, s) for doc, sentences in enumerate(rows["sentences"]) for s in sentences]
    if not bags:
        return ToxicityModel({}, 0.0, min(float(share), UNTOLD) if 0 < labels_seen.sum() < len(rows) else 0.0)
    weights, bias, leak = _fit(
        labels_seen, np.array([doc for doc, _ in bags]),
        np.repeat(np.arange(len(bags)), [len(s) for _, s in bags]), np.concatenate([s for _, s in bags]), len(vocabulary))
    return ToxicityModel(dict(zip(vocabulary, weights.tolist())), bias, leak)


def toxicity_of(text: Column, model: ToxicityModel) -> Column:
    """The toxicity of a whole text, from 0 to 1. A NULL or empty text scores like any without a telling word."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t or "") for t in texts], dtype="float64")

    return score(text)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "toxicity") -> DataFrame:
    """``docs`` with ``score_col``, see :func:`toxicity_of`; a column with this name is replaced."""
    return docs.withColumn(score_col, toxicity_of(F.col(text_col), model))


def toxic_sentences(docs: DataFrame, model: ToxicityModel, text_col: str = "text", sentences_col: str = "toxic_sentences",
                    threshold: float = 0.5) -> DataFrame:
    """``docs`` with the sentences at fault: start, end (characters, end exclusive) and probability of each."""

    @F.pandas_udf("array<struct<start:int,end:int,probability:double>>")
    def locate(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"start": s, "end": e, "probability": p} for s, e, p in model.sentences(t or "") if p >= threshold]
                          for t in texts], dtype=object)

    return docs.withColumn(sentences_col, locate(F.col(text_col)))


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a row is kept from training: one id in five, by its CRC-32. A NULL id is not held out."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def trained_on_corpus(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model fitted to the labelled documents that are not held out."""
    return train_toxicity(docs, labels.where(~held_out()))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document, by a model that has not seen the held-out fifth."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, trained_on_corpus(docs, read_table(spark, data_dir, "labels")), score_col="score")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
