"""A byte-level BPE vocabulary read from a ``tokenizers`` JSON file, and how texts are cut before merging."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import regex

VOCABULARY_FILE = "byte_bpe_50k.json"

# Unicode white space, without the ASCII separators U+001C to U+001F that Python adds to it.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# No merge crosses the ends of these pieces; a piece that is not white space may hold several pre-tokens.
_PIECE = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
_PRE_TOKEN = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")


def default_vocabulary() -> str:
    """The vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def _byte_letters() -> dict[str, int]:
    """The character that stands for each byte in the file: printable ones for themselves, the rest from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """Token ids, byte strings and merges of one vocabulary."""

    def __init__(self, source: str):
        data = json.loads(source)
        model, pre = data["model"], data.get("pre_tokenizer") or {}
        if model["type"] != "BPE" or pre.get("type") != "ByteLevel" or pre.get("add_prefix_space") or data.get("normalizer"):
            raise ValueError("expected a byte-level BPE vocabulary without normaliser and prefix space")
        letters = _byte_letters()
        self.ids = {bytes(map(letters.__getitem__, t)): i for t, i in model["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in data.get("added_tokens", [])}
        self.tokens = {i: t for t, i in self.ids.items()} | {i: t.encode() for t, i in self.special.items()}
        self.byte_ids = [self.ids[bytes([b])] for b in range(256)]
        self.longest = max(map(len, self.ids))
        self.merges = {}
        # The merge that makes each token: its rank and both sides. Single bytes have none.
        self.made = {i: (-1, i, i) for i in self.byte_ids}
        for rank, merge in enumerate(model["merges"]):
            a, b = merge.split(" ") if isinstance(merge, str) else merge
            a, b = bytes(map(letters.__getitem__, a)), bytes(map(letters.__getitem__, b))
            self.merges[self.ids[a], self.ids[b]] = rank, self.ids[a + b]
            self.made.setdefault(self.ids[a + b], (rank, self.ids[a], self.ids[b]))
        self._special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None

    def pieces(self, text: str) -> Iterator[str]:
        """The text cut into pieces that encode on their own; special tokens are pieces of their own."""
        for i, part in enumerate(self._special.split(text) if self._special else [text]):
            if i % 2:
                yield part
            else:
                yield from _PIECE.findall(part)

    def pre_tokens(self, piece: str) -> list[str]:
        """The pre-tokens of a piece that is not a special token."""
        return _PRE_TOKEN.findall(piece)

    def adjacent(self, left: int, right: int) -> bool:
        """Whether two tokens side by side stay as they are when their bytes are merged afresh.

        Takes their merges back, latest first, and looks whether the parts
        that then meet at the border would have merged before that.
        """
        before = len(self.merges)
        while True:
            across = self.merges.get((left, right))
            if across and across[0] < before:
                return False
            (left_rank, _, left_end), (right_rank, right_start, _) = self.made[left], self.made[right]
            if left_rank > right_rank:
                left, before = left_end, left_rank
            elif right_rank >= 0:
                # Of equal merges the leftmost goes first, so one across the border still precedes this one.
                right, before = right_start, right_rank + 1
            else:
                return True

    def merge(self, word: bytes) -> list[int]:
        """Token ids of one pre-token: the best-ranked pair is merged, leftmost first, until none is left."""
        ids, merges = [self.byte_ids[b] for b in word], self.merges.get
        none = len(self.merges), -1
        while len(ids) > 200:
            # In a very long word, all places of the best pair are merged in one pass.
            best = min(merges(pair, none) for pair in zip(ids, ids[1:]))
            if best is none:
                return ids
            merged, at = [], 0
            while at < len(ids):
                together = at + 1 < len(ids) and merges((ids[at], ids[at + 1])) == best
                merged.append(best[1] if together else ids[at])
                at += 1 + together
            ids = merged
        # The merge of each token with the next, the lowest rank being the best.
        pairs = [merges(pair, none) for pair in zip(ids, ids[1:])]
        while pairs:
            best = min(pairs)
            if best is none:
                break
            at = pairs.index(best)
            ids[at: at + 2] = [best[1]]
            del pairs[at]
            if at:
                pairs[at - 1] = merges((ids[at - 1], ids[at]), none)
            if at < len(pairs):
                pairs[at] = merges((ids[at], ids[at + 1]), none)
        return ids


@lru_cache(maxsize=2)
def parsed(source: str) -> ByteBpe:
    """The vocabulary of a file's text, parsed once in each worker process."""
    return ByteBpe(source)


def read_vocabulary(path: str | None = None) -> str:
    """The text of the vocabulary file, a few megabytes that tasks carry with them."""
    return Path(path or default_vocabulary()).read_text(encoding="utf-8")
