"""Encode texts into BPE token ids and decode them again.

The encoding of every prefix of a word ends in exactly one token, and that
token together with the one before it re-encodes to the same two tokens. So
the last token of a prefix follows from the last tokens of shorter prefixes.
Each batch walks the trie of its new distinct words depth first: a prefix that many words share is settled once, and a word's ids are
read back from its last token.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm.byte_bpe import ByteBpe, parsed, read_vocabulary
from refinery.llm.storage import store
from refinery.session import read_table

# Encoded pieces, encoded words and token pairs that a worker process remembers, of each, before it starts afresh.
REMEMBERED = 300_000


class TrieEncoder:
    """Encodes words over a trie, remembering pieces of text."""

    def __init__(self, bpe: ByteBpe):
        self.bpe = bpe
        self.alone: dict[int, bool] = {}
        self.pairs: dict[int, bool] = {}
        self.words: dict[str, bytes] = {}
        self.encoded: dict[str, bytes] = {}
        # Lengths of the tokens that end in the same four bytes, longest first, down to single bytes.
        self.lengths: dict[bytes, tuple[int, ...]] = {}
        for token in sorted(bpe.ids, key=len, reverse=True):
            if len(token) >= 4 and len(token) not in self.lengths.get(token[-4:], ()):
                self.lengths[token[-4:]] = *self.lengths.get(token[-4:], ()), len(token)
        self.lengths = {tail: (*lengths, 3, 2, 1) for tail, lengths in self.lengths.items()}

    def forget(self) -> None:
        """Free what is remembered of texts."""
        self.encoded.clear()
        self.words.clear()

    def _encodes_alone(self, token: int) -> bool:
        if token not in self.alone:
            self.alone[token] = self.bpe.merge(self.bpe.tokens[token]) == [token]
        return self.alone[token]

    def _last_token(self, word: bytes, size: int, last: list[int]) -> int:
        """The last token in the encoding of ``word[:size]``, given those of all shorter prefixes."""
        ids, pairs = self.bpe.ids, self.pairs
        for length in self.lengths.get(word[size - 4: size], (3, 2, 1)) if size >= 4 else range(size, 0, -1):
            token = ids.get(word[size - length: size]) if length <= size else None
            if token is None:
                continue
            if length == size:
                if self._encodes_alone(token):
                    return token
                continue
            before = last[size - length - 1]
            pair = before << 32 | token
            fits = pairs.get(pair)
            if fits is None:
                fits = pairs[pair] = self.bpe.adjacent(before, token)
            if fits:
                return token
        raise ValueError("the vocabulary lacks single bytes")

    def encode_words(self, words: Iterable[bytes]) -> dict[bytes, list[int]]:
        """Token ids of every distinct word.

        Sorted words are their trie in depth-first order: the prefix that a
        word shares with the one before it is the path that stays, and only
        the nodes below it are new.
        """
        encodings, before, last = {}, b"", []
        for word in sorted(words):
            shared = 0
            for a, b in zip(word, before):
                if a != b:
                    break
                shared += 1
            del last[shared:]
            for size in range(shared + 1, len(word) + 1):
                last.append(self._last_token(word, size, last))
            ids, end = [], len(word)
            while end:
                ids.append(last[end - 1])
                end -= len(self.bpe.tokens[ids[-1]])
            encodings[word] = ids[::-1]
            before = word
        return encodings

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of every text."""
        for memory in (self.encoded, self.words, self.pairs):
            if len(memory) >= REMEMBERED:
                memory.clear()
        encoded, known = self.encoded, self.words
        encoded.update((t, np.int32(i).tobytes()) for t, i in self.bpe.special.items())
        found, missing = [], {}
        for i, text in enumerate(texts):
            pieces = list(self.bpe.pieces(text))
            parts = list(map(encoded.get, pieces))
            found.append(parts)
            if None in parts:
                missing[i] = [(at, piece) for at, (piece, part) in enumerate(zip(pieces, parts)) if part is None]
        new = {piece: self.bpe.pre_tokens(piece) for piece in {p for places in missing.values() for _, p in places}}
        ids = self.encode_words({w.encode() for words in new.values() for w in words if w not in known})
        known.update((w.decode(), array("i", i).tobytes()) for w, i in ids.items())
        encoded.update((piece, known[words[0]] if len(words) == 1 else b"".join([known[w] for w in words])) for piece, words in new.items())
        for i, places in missing.items():
            for at, piece in places:
                found[i][at] = encoded[piece]
        return [np.frombuffer(b"".join(parts), np.int32) for parts in found]


@lru_cache(maxsize=2)
def _encoder(source: str) -> TrieEncoder:
    return TrieEncoder(parsed(source))


def _slices(texts: pa.Array, characters: int = 1_000_000) -> Iterator[list[str]]:
    """Consecutive texts of about so many characters together, so that memory does not follow the batch."""
    part, size = [], 0
    for text in texts:
        part.append(text.as_py() or "")
        size += len(part[-1])
        if size >= characters:
            yield part
            part, size = [], 0
    yield part


def encode_texts(docs: DataFrame, text_col: str = "text", ids_col: str = "token_ids", vocabulary: str | None = None) -> DataFrame:
    """``docs`` with ``ids_col``, the token ids of each row's whole text.

    Special tokens written out in a text become their ids; none are added. A
    NULL or empty text has no ids. ``vocabulary`` is the path of a byte-level
    BPE file of the ``tokenizers`` library (by default the one in
    TOKENIZER_DIR), read on the driver and carried by the tasks.
    """
    source = read_vocabulary(vocabulary)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(source)
        for texts in batches:
            ids = [part for some in _slices(texts) for part in encoder.encode(some)]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))
        # Idle worker processes keep no texts between tasks.
        encoder.forget()

    return docs.withColumn(ids_col, encode(F.col(text_col)))


def decode_ids(docs: DataFrame, ids_col: str = "token_ids", text_col: str = "decoded", vocabulary: str | None = None) -> DataFrame:
    """``docs`` with ``text_col``, the text that each row's ids stand for, special tokens written out.

    Bytes that are not UTF-8 become replacement characters, unknown ids are
    skipped, and NULL or no ids give an empty text.
    """
    source = read_vocabulary(vocabulary)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = parsed(source).tokens
        # The last entry stands for every unknown id.
        table = [tokens.get(i, b"") for i in range(max(tokens) + 2)]
        for rows in batches:
            ids = rows.flatten().fill_null(-1).to_numpy(zero_copy_only=False)
            ids = np.where((ids < 0) | (ids >= len(table)), len(table) - 1, ids)
            ends = np.cumsum(rows.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            yield pa.array([b"".join(map(table.__getitem__, ids[start:end].tolist())).decode("utf-8", "replace")
                            for start, end in zip([0, *ends[:-1]], ends)], pa.string())

    return docs.withColumn(text_col, decode(F.col(ids_col)))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its number of tokens and digests of the ids and of the text decoded from them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return digests(decode_ids(store(encode_texts(docs).select("doc_id", "token_ids"), "token-ids")))


def digests(decoded: DataFrame) -> DataFrame:
    """Token counts and digests of rows that hold ``doc_id``, ``token_ids`` and ``decoded``."""
    return decoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
