"""Byte-level BPE: encode whole texts to token ids and decode ids back to text.

Texts longer than `LEAF_BYTES` are encoded as a tree. The leaves are encoded on
their own, in parallel where threads allow it; neighbours are then joined by
encoding a window around the cut again, and the window grows until its first and
last tokens agree with what each side had. A window starts and ends where the
split pattern breaks the text whatever stands around it, so the joined ids are
those of encoding the text in one piece. Text without any such place (one endless
word) ends up encoded whole.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

LEAF_BYTES = 1 << 16
FIRST_WINDOW = 64

# How byte-level vocabularies of this family cut text into words before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_of_character() -> dict[str, int]:
    """Vocabulary files spell printable bytes as themselves and the others as characters from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class Codec:
    """Encoder and decoder for one vocabulary file in the `tokenizers` JSON format."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        bytes_of = _byte_of_character()
        ranks = {bytes(bytes_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in {t["content"] for t in spec["added_tokens"]}}
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        made = [spec["model"]["vocab"]["".join(m)] for m in merges]
        if made != sorted(made) or spec.get("normalizer") or spec["pre_tokenizer"].get("add_prefix_space"):
            raise ValueError(f"{path} isn't a plain byte-level BPE whose ids follow its merges")
        self.library = Tokenizer.from_file(path)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bpe = tiktoken.Encoding(path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=self.special)
        lengths = {i: len(t) for t, i in ranks.items()} | {i: len(t.encode()) for t, i in self.special.items()}
        self.lengths = np.zeros(max(lengths) + 1, np.int64)
        self.lengths[list(lengths)] = list(lengths.values())

    def encode(self, text: str, leaf_bytes: int = LEAF_BYTES, threads: int = 1) -> np.ndarray:
        """Ids of the whole text, as unsigned 32-bit integers."""
        if len(text) * 4 <= leaf_bytes or len(data := text.encode()) <= leaf_bytes:
            return self._ids(text)
        cuts = [0]
        for at in range(leaf_bytes, len(data), leaf_bytes):
            while at < len(data) and data[at] & 0xC0 == 0x80:
                at += 1
            if cuts[-1] < at < len(data):
                cuts.append(at)
        cuts.append(len(data))
        leaves = [data[a:b].decode() for a, b in zip(cuts, cuts[1:])]
        with ThreadPoolExecutor(threads) as pool:
            coded = list(pool.map(self._ids, leaves))
        parts = list(zip(cuts, coded))
        while len(parts) > 1:
            pairs = [parts[k : k + 2] for k in range(0, len(parts), 2)]
            parts = [(p[0][0], self._join(data, *p[0], *p[1])) if len(p) == 2 else p[0] for p in pairs]
        return parts[0][1]

    def decode(self, ids: np.ndarray) -> str:
        """Text of the ids, special tokens spelled out; bytes that aren't UTF-8 become U+FFFD."""
        return self.bpe.decode_bytes(ids.tolist()).decode("utf-8", "replace")

    def _ids(self, text: str) -> np.ndarray:
        try:
            return self.bpe.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # a run of blanks too long for the split pattern's backtracking
            return np.array(self.library.encode(text, add_special_tokens=False).ids, np.uint32)

    def _join(self, data: bytes, start: int, left: np.ndarray, cut: int, right: np.ndarray) -> np.ndarray:
        left_at = start + np.concatenate(([0], np.cumsum(self.lengths[left])))
        right_at = cut + np.concatenate(([0], np.cumsum(self.lengths[right])))
        reach = FIRST_WINDOW
        while True:
            a = int(np.searchsorted(left_at, cut - reach, side="right")) - 1
            while a > 0 and not _always_breaks(data, int(left_at[a])):
                a -= 1
            a = max(a, 0)
            b = int(np.searchsorted(right_at, cut + reach))
            while b < len(right) and not _always_breaks(data, int(right_at[b])):
                b += 1
            b = min(b, len(right))
            window = self._ids(data[left_at[a] : right_at[b]].decode())
            agree_left = a == 0 or window[0] == left[a]
            agree_right = b == len(right) or window[-1] == right[b - 1]
            if agree_left and agree_right:
                return np.concatenate((left[:a], window, right[b:]))
            reach *= 2


def _always_breaks(data: bytes, at: int) -> bool:
    """Whether the split pattern cuts here in any surroundings: an ASCII letter, digit or stop, then a blank, then one again."""
    plain = lambda c: 0x21 <= c < 0x7F and c not in b"<|>"
    return 0 < at < len(data) - 1 and data[at] == 0x20 and plain(data[at - 1]) and plain(data[at + 1])


@lru_cache(maxsize=4)
def codec(path: str) -> Codec:
    """The vocabulary's codec, built once in each Python process."""
    return Codec(path)


def encoded(text: Column, vocabulary: str) -> Column:
    """Token ids of each whole text, packed as little-endian unsigned 32-bit integers (the form of token shards).

    Null and empty texts have no tokens. `vocabulary` is a file that every executor can open.
    """

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        to = codec(vocabulary)
        return pa.array([to.encode(t.as_py() or "").astype("<u4").tobytes() for t in texts], pa.binary())

    return encode(text)


def decoded(ids: Column, vocabulary: str) -> Column:
    """Text of packed token ids; null for null."""

    @F.arrow_udf("string")
    def decode(packed: pa.Array) -> pa.Array:
        to = codec(vocabulary)
        return pa.array([None if (p := x.as_py()) is None else to.decode(np.frombuffer(p, "<u4")) for x in packed], pa.string())

    return decode(ids)
