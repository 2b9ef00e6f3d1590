"""Language identification by mixture inference over character n-grams.

A model holds, for each language, the probability of each hashed character trigram.
A text is read as a mixture: expectation-maximisation estimates what share of its
n-grams each language wrote. Which languages it holds at all is settled by penalised
likelihood: one more language must raise the log-likelihood by more than it costs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 14
SMOOTHING = 0.5
EM_STEPS = 12
# A short run over all languages ranks them.
ORDER_STEPS = 5
# In units of the Bayesian information criterion: half a log of the n-gram count for each language.
PENALTY = 4.0
TRAIN_ROWS_PER_LANGUAGE = 1500
UNKNOWN = "und"
_CHARACTERS_AT_ONCE = 1 << 19


@dataclass(frozen=True)
class Model:
    """Languages and the log-probability of each n-gram bucket in each, shape (BUCKETS, languages)."""

    languages: tuple[str, ...]
    log_prob: np.ndarray


def _ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(text, bucket) of every character trigram; texts are lowered and runs of non-letters become one blank."""
    joined = "\0".join(texts).lower()
    # lower() may lengthen a text (one character to two), so texts are found again by their separators.
    code = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)
    text_of = np.cumsum(code == 0)
    letter = (code >= 97) & (code <= 122) | (code >= 0xAA) & (code != 0xD7) & (code != 0xF7) & ((code < 0x2000) | (code > 0x2BFF))
    keep = letter | np.concatenate(([True], letter[:-1]))
    code, text_of = np.where(letter, code, 32)[keep].astype(np.uint64), text_of[keep]
    if len(code) < 3:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    mixed = ((code[:-2] * np.uint64(0x9E3779B1) + code[1:-1]) * np.uint64(0x85EBCA77) + code[2:]) * np.uint64(0x9E3779B97F4A7C15)
    same = text_of[:-2] == text_of[2:]
    return text_of[:-2][same], (mixed[same] >> np.uint64(50)).astype(np.int64)


def _runs(texts: pa.Array):
    """Texts as (first row, strings), about half a million characters at once; nulls are empty and NULs blanks."""
    at, run, size = 0, [], 0
    for k, text in enumerate(texts):
        run.append((text.as_py() or "").replace("\0", " "))
        size += len(run[-1])
        if size >= _CHARACTERS_AT_ONCE or k == len(texts) - 1:
            yield at, run
            at, run, size = k + 1, [], 0


def train(labelled: DataFrame, text: str, lang: str, rows_per_language: int = TRAIN_ROWS_PER_LANGUAGE) -> Model:
    """Fit n-gram probabilities on about `rows_per_language` labelled texts of each language, chosen by hash of the text.

    Rows with a null label or text are ignored. Without any labelled text the model knows no language.
    """
    rows = labelled.select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text")).where("lang is not null and text is not null")
    sizes = {r.lang: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return Model((), np.zeros((BUCKETS, 0)))
    share = F.create_map(*[F.lit(x) for lang_, n in sizes.items() for x in (lang_, min(1.0, rows_per_language / n))])
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))

    def count(batches):
        for batch in batches:
            langs = np.array(batch["lang"].to_pylist(), dtype=object)
            for at, run in _runs(batch["text"]):
                which, bucket = _ngrams(run)
                of = langs[at : at + len(run)]
                for one in set(of):
                    counts = np.bincount(bucket[(of == one)[which]], minlength=BUCKETS).astype("<i8")
                    yield pa.RecordBatch.from_pydict({"lang": [one], "counts": [counts.tobytes()]})

    counts = {one: np.zeros(BUCKETS) for one in sizes}
    for row in sample.mapInArrow(count, "lang string, counts binary").toLocalIterator():
        counts[row.lang] += np.frombuffer(row.counts, "<i8")
    languages = tuple(sorted(sizes))
    table = np.stack([counts[one] for one in languages], axis=1) + SMOOTHING
    return Model(languages, np.log(table / table.sum(axis=0)))


def _shares(prob: np.ndarray, times: np.ndarray, sizes: np.ndarray, allowed: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """EM over each text's `sizes` n-grams for the languages allowed in it: (shares, log-likelihood)."""
    shares = (allowed / allowed.sum(axis=1, keepdims=True)).astype(np.float32)
    starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    total = np.add.reduceat(times, starts)
    for _ in range(steps):
        joint = prob * np.repeat(shares, sizes, axis=0)
        joint *= (times / joint.sum(axis=1))[:, None]
        shares = np.add.reduceat(joint, starts, axis=0) / total[:, None]
    return shares, np.add.reduceat(times * np.log((prob * np.repeat(shares, sizes, axis=0)).sum(axis=1)), starts)


def mixtures(model: Model, texts: list[str], penalty: float = PENALTY) -> np.ndarray:
    """Share of each language in each text, zero for languages not in its set; a text without n-grams has none at all."""
    out = np.zeros((len(texts), len(model.languages)))
    which, bucket = _ngrams(texts)
    if not len(which) or not model.languages:
        return out
    keys = np.sort((which * BUCKETS + bucket).astype(np.uint32 if len(texts) < 1 << 18 else np.uint64))
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    times = np.diff(np.append(first, len(keys))).astype(np.float32)
    which, bucket = keys[first] // BUCKETS, keys[first] % BUCKETS
    present, sizes = np.unique(which, return_counts=True)
    starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    log_prob = model.log_prob[bucket]
    log_prob -= log_prob.max(axis=1, keepdims=True)  # leaves shares and comparisons as they are
    prob = np.maximum(np.exp(log_prob), 1e-30).astype(np.float32)
    alone = np.add.reduceat(times[:, None] * log_prob, starts, axis=0)
    shares, fit = np.eye(len(model.languages), dtype=np.float32)[alone.argmax(axis=1)], alone.max(axis=1)
    if len(model.languages) > 1:
        cost = penalty * 0.5 * np.log(np.add.reduceat(times, starts) + 1)
        full, _ = _shares(prob, times, sizes, np.ones_like(shares), ORDER_STEPS)
        order = np.argsort(-full, axis=1, kind="stable")
        score, left = fit - cost, np.arange(len(present))
        for size in range(2, len(model.languages) + 1):
            # Only texts that gained from the last language may gain from one more.
            if not len(left):
                break
            rows = np.isin(np.repeat(np.arange(len(present)), sizes), left)
            allowed = np.zeros((len(left), len(model.languages)))
            np.put_along_axis(allowed, order[left, :size], 1.0, axis=1)
            more, fits = _shares(prob[rows], times[rows], sizes[left], allowed, EM_STEPS)
            gained = fits - size * cost[left] > score[left]
            left, more, fits = left[gained], more[gained], fits[gained]
            shares[left], score[left] = more, fits - size * cost[left]
    out[present] = shares
    return out


def identified(text: Column, model: Model, penalty: float = PENALTY) -> Column:
    """Struct of `lang`, its `share` of the text and `languages`, all that the text mixes, largest share first.

    Null texts, texts without a letter and all texts under a model without languages are `und` with share 0.
    Ties go to the language first in alphabetical order.
    """
    kind = pa.struct([("lang", pa.string()), ("share", pa.float64()), ("languages", pa.list_(pa.string()))])

    @F.arrow_udf("lang string, share double, languages array<string>")
    def identify(texts: pa.Array) -> pa.Array:
        out = []
        for _, run in _runs(texts):
            for text_, shares in zip(run, mixtures(model, run, penalty)):
                order = [k for k in np.argsort(-shares, kind="stable") if shares[k] > 0]
                if not order and model.languages and any(c.isalpha() for c in text_):
                    order = [0]  # letters, but fewer than an n-gram takes
                names = [model.languages[k] for k in order]
                out.append({"lang": names[0] if names else UNKNOWN, "share": float(min(1.0, shares[order[0]])) if names else 0.0, "languages": names})
        return pa.array(out, kind)

    return identify(F.when(text.rlike(r"\p{L}"), text))
