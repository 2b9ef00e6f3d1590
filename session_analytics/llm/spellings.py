"""Spelling variants: words one letter apart, the rare one taken for a variant of the far more frequent one.

Two words that differ by one inserted, deleted or replaced letter agree in their first half or
in their second, so only words that share a half are compared. Those of a block are indexed by
position: for each position and letter, one bit a word tells which words have it there. A word
is looked up letter by letter against all of them at once. One bitset holds the words that agree
so far; others hold those with one replaced letter, and those where the rest is shifted by one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from session_analytics.llm.keys import written

LEAST_LETTERS = 7
LEAST_COUNT = 2
# How many times as frequent a word must be to be the form of another.
FACTOR = 10
# Words indexed together. Blocks with more of them are cut into squares of so many by so many.
INDEXED = 4096
LETTERS = r"[A-Za-zÀ-ÿ]"
_NEAR = "word string, n_near long, near_n long, near string"


def letter_runs(text: Column, least: int = LEAST_LETTERS) -> Column:
    """The runs of at least so many Latin letters in a text, A-Z in lower case; none if it is null."""
    runs = F.regexp_extract_all(text, F.lit(f"{LETTERS}{{{least},}}"), F.lit(0))
    return F.transform(runs, lambda w: F.translate(w, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


class _Index:
    """Which of some words have which letter at each position, one bit a word."""

    def __init__(self, letters: np.ndarray, blocks: np.ndarray):
        self.n = len(letters)
        self.columns = [self._bits(column) for column in (blocks, *letters.T)]

    def _bits(self, column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        values, which = np.unique(column, return_inverse=True)
        has = np.zeros((len(values) + 1, -(-self.n // 64) * 64), bool)
        has[which, np.arange(self.n)] = True
        return values, np.packbits(has, axis=1, bitorder="little").view(np.uint64)

    def _have(self, column: int, value: np.ndarray) -> np.ndarray:
        values, bits = self.columns[column]
        at = np.minimum(np.searchsorted(values, value), len(values) - 1)
        return bits[np.where(values[at] == value, at, len(values))]

    def in_block(self, block: np.ndarray) -> np.ndarray:
        return self._have(0, block)

    def at(self, position: int, letter: np.ndarray) -> np.ndarray:
        return self._have(position + 1, letter)


def _near(index: _Index, short: np.ndarray, blocks: np.ndarray, by_end: np.ndarray, letters: np.ndarray, longer: bool) -> tuple[np.ndarray, np.ndarray]:
    """(asked, indexed) numbers of words one letter apart.

    Indexed words have `size` letters (`short`, a bitset) or one more; asked ones all have `size`, or one more if `longer`.
    Where blocks go by the words' ends, pairs that share the first half as well are left to the other blocks.
    """
    size = letters.shape[1] - 1
    same = index.in_block(blocks)
    replaced, shifted = np.zeros_like(same), same
    both = np.where(by_end[:, None] & (size // 2 == 0), same, np.uint64(0))
    for k in range(size + longer):
        letter = letters[:, k]
        here = index.at(k, letter)
        if longer:
            shifted = (shifted & index.at(k - 1, letter)) | same if k else same
            same = same & here
        else:
            replaced = (replaced & here) | (same & ~here)
            same = same & here
            shifted = (shifted & index.at(k + 1, letter)) | same
        if k + 1 == size // 2:
            both = np.where(by_end[:, None], same, np.uint64(0))
    near = (shifted & short if longer else (replaced & short) | (shifted & ~short)) & ~both
    asked, word = np.nonzero(near)
    bit = np.nonzero(np.unpackbits(near[asked, word].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    return asked[bit[0]], word[bit[0]] * 64 + bit[1]


def _nearest_in_group(table: pa.Table) -> pa.Table:
    """For each asked word of a group: how many indexed words of its blocks are near, and the most frequent one."""
    found = []
    for size in np.unique(table["size"].to_numpy()):
        rows = table.filter(pa.compute.equal(table["size"], size))
        # A block with one word has no pair; most very long words end here.
        _, which, counts = np.unique(rows["block"].to_numpy(), return_inverse=True, return_counts=True)
        rows = rows.filter(pa.array(counts[which] > 1))
        if not len(rows):
            continue
        names = rows["word"].to_numpy()
        letters = np.array(names, f"U{size + 1}").view(np.uint32).reshape(len(names), size + 1)
        length = pa.compute.utf8_length(rows["word"]).to_numpy()
        block, n, by_end, indexed, asked = (rows[c].to_numpy() for c in ("block", "n", "by_end", "indexed", "asked"))
        stored = np.flatnonzero(indexed)
        for first in range(0, len(stored), INDEXED):
            held = stored[first : first + INDEXED]
            index = _Index(letters[held], block[held])
            bits = np.zeros(-(-len(held) // 64) * 64, bool)
            bits[: len(held)] = length[held] == size
            short = np.packbits(bits, bitorder="little").view(np.uint64)
            for longer in (False, True):
                which = np.flatnonzero(asked & (length == size + longer))
                for at in range(0, len(which), 1024):
                    some = which[at : at + 1024]
                    one, other = _near(index, short, block[some], by_end[some], letters[some], longer)
                    if len(one):
                        found.append((names[some[one]], n[held[other]], names[held[other]]))
    if not found:
        return pa.table({"word": pa.array([], pa.string()), "n_near": pa.array([], pa.int64()), "near_n": pa.array([], pa.int64()), "near": pa.array([], pa.string())})
    word, near_n, near = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((near.astype("U"), -near_n, word.astype("U")))
    word, near_n, near = word[order], near_n[order], near[order]
    first = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
    return pa.table({"word": pa.array(word[first], pa.string()), "n_near": np.diff(np.append(first, len(word))), "near_n": near_n[first], "near": pa.array(near[first], pa.string())})


def nearest_words(vocabulary: DataFrame) -> DataFrame:
    """For each word of a stored vocabulary (word, n) that has any near: `n_near`, and the most frequent near word with its count.

    Of equally frequent ones it is the first in code-point order.
    """
    # The shorter word of a pair has `size` letters, so each word is in the blocks of two sizes.
    sized = vocabulary.select("word", "n", F.explode(F.array(F.length("word") - 1, F.length("word"))).alias("size")).where("size > 0")
    ends = F.array(F.struct(F.lit(False).alias("by_end"), F.expr("left(word, size div 2)").alias("half")), F.struct(F.lit(True).alias("by_end"), F.expr("right(word, size - size div 2)").alias("half")))
    rows = sized.select("word", "n", "size", F.explode(ends).alias("e")).select("word", "n", "size", "e.by_end", F.xxhash64("size", "e.by_end", "e.half").alias("block"))
    crowded = rows.groupBy("block").count().where(F.col("count") > INDEXED).select("block", F.ceil(F.col("count") / INDEXED).alias("slices"))
    groups = max(1, vocabulary.count() * 4 // INDEXED)
    rows = rows.join(crowded, "block", "left").withColumn("slice", F.pmod(F.xxhash64("word"), F.coalesce("slices", F.lit(1))))
    small = rows.where("slices is null").select("*", F.pmod("block", F.lit(groups)).alias("cell"), F.lit(True).alias("indexed"), F.lit(True).alias("asked"))
    every = rows.where("slices is not null").withColumn("turn", F.explode(F.expr("sequence(0, slices - 1)")))
    cell = lambda a, b: F.xxhash64("block", a, b).alias("cell")
    parts = small.unionByName(every.select(*rows.columns, cell("slice", "turn"), F.lit(True).alias("indexed"), F.lit(False).alias("asked")))
    parts = parts.unionByName(every.select(*rows.columns, cell("turn", "slice"), F.lit(False).alias("indexed"), F.lit(True).alias("asked")))
    near = parts.select("cell", "block", F.col("size").cast("int"), "by_end", "word", "n", "indexed", "asked").groupBy("cell").applyInArrow(_nearest_in_group, _NEAR)
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")
    return near.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", (-F.col("best.rank")).alias("near_n"), "best.near")


def _last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): each word's last form, reached in steps that double. Forms grow more frequent, so they never go round."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if roots.join(onward, "root", "left_semi").isEmpty():
            return roots
        roots = written(roots.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "word-roots")


def spelling_variants(words: DataFrame, word: str, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT, factor: int = FACTOR) -> DataFrame:
    """The words of a table with one row for each occurrence: `word`, `n`, `n_near`, `form`, `form_n` and `root`.

    A word's form is its most frequent near word (of equal ones the first in code-point order), if
    that is `factor` times as frequent; otherwise null. The root is where forms of forms end: the
    word itself if it has no form. Null, shorter and rarer words take no part. An empty table gives no rows.
    """
    if factor < 2:
        raise ValueError("a form must be at least twice as frequent as its variants")
    counts = words.groupBy(F.col(word).alias("word")).agg(F.count("*").alias("n"))
    vocabulary = written(counts.where((F.length("word") >= least_letters) & (F.col("n") >= least_count)), "vocabulary")
    is_form = F.col("near_n") >= factor * F.col("n")
    found = vocabulary.join(nearest_words(vocabulary), "word", "left")
    found = found.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(is_form, F.col("near")).alias("form"), F.when(is_form, F.col("near_n")).alias("form_n"))
    found = written(found, "near-words")
    roots = _last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
