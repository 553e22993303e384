"""Count the BPE tokens of texts without encoding most of them.

A vocabulary string that merges into one token when it stands alone counts as
one wherever it is a whole pre-token. Which strings do is settled once, before
any text is read; only other pre-tokens go through the merges.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm.byte_bpe import ByteBpe, parsed, read_vocabulary
from refinery.session import read_table

TOKEN_LIMIT = 512
# Distinct pieces of text whose counts a worker process remembers before it starts afresh.
REMEMBERED = 1_000_000


def whole_tokens(bpe: ByteBpe) -> frozenset[str]:
    """The vocabulary strings that encode alone as one token."""
    return frozenset(t.decode() for t, i in bpe.ids.items() if _is_text(t) and bpe.merge(t) == [i])


def _is_text(token: bytes) -> bool:
    try:
        token.decode()
    except UnicodeDecodeError:
        return False
    return True


class TokenCounter:
    """Counts tokens, remembering pieces of text."""

    def __init__(self, bpe: ByteBpe, whole: frozenset[str]):
        self.bpe, self.whole, self.counts = bpe, whole, {}

    def _count(self, piece: str) -> int:
        return sum(1 if word in self.whole else len(self.bpe.merge(word.encode())) for word in self.bpe.pre_tokens(piece))

    def count(self, text: str) -> int:
        """The number of tokens of one text."""
        if len(self.counts) >= REMEMBERED:
            self.counts.clear()
        counts, total = self.counts, 0
        for piece in self.bpe.pieces(text):
            n = counts.get(piece)
            if n is None:
                n = counts[piece] = 1 if piece in self.bpe.special else self._count(piece)
            total += n
        return total


@lru_cache(maxsize=2)
def _counter(source: str, whole: frozenset[str]) -> TokenCounter:
    return TokenCounter(parsed(source), whole)


def count_tokens(docs: DataFrame, text_col: str = "text", count_col: str = "n_tokens", vocabulary: str | None = None) -> DataFrame:
    """``docs`` with ``count_col``, the number of BPE tokens of each row's whole text.

    Special tokens written out in a text count as one; none are added. A NULL
    or empty text has 0. ``vocabulary`` as in
    :func:`refinery.llm.tokenization.encode_texts`.
    """
    source = read_vocabulary(vocabulary)
    whole = whole_tokens(parsed(source))

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(source, whole)
        for texts in batches:
            yield pd.Series([counter.count(t or "") for t in texts], dtype="int64")

    return docs.withColumn(count_col, count(F.col(text_col)))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its bytes and tokens, and whether it exceeds the token limit."""
    counted = count_tokens(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
