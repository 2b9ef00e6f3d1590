"""Spelling variants against a comparison of all pairs of words."""

import random

import pytest

from session_analytics.llm import spellings


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def plain_variants(counts):
    counts = {w: n for w, n in counts.items() if w and len(w) >= 7 and n >= 2}
    near = {w: [v for v in counts if one_apart(v, w)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 10 * counts[w] else None
    rows = []
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        rows.append((w, n, len(near[w]), form[w], counts.get(form[w]), root))
    return sorted(rows, key=str)


def made_up_counts():
    rng = random.Random(3)
    counts = {"": 5, "short": 9, "a" * 300: 2, "a" * 299 + "b": 30, "a" * 301: 2, "größere": 50, "grössere": 4, "grösere": 2}
    counts |= {"chained": 2000, "chainet": 150, "chainxt": 12, "chaizxt": 2}
    for _ in range(60):
        stem = "".join(rng.choices("abé", k=rng.randint(7, 10)))
        for _ in range(12):
            at = rng.randrange(len(stem))
            counts[stem[:at] + rng.choice(["", "a", "b", "ab", "é"]) + stem[at + 1 :]] = rng.choice([1, 2, 2, 3, 20, 40])
    return counts


@pytest.mark.parametrize("indexed", [spellings.INDEXED, 16])
def test_variants_match_all_pairs(spark, monkeypatch, indexed):
    monkeypatch.setattr(spellings, "INDEXED", indexed)  # with few words at once, common halves are cut into squares
    counts = made_up_counts()
    words = spark.createDataFrame([(w, 1) for w, n in counts.items() for _ in range(n)] + [(None, 1)] * 3, "said string, near int")
    found = spellings.spelling_variants(words, "said").select("word", "n", "n_near", "form", "form_n", "root").collect()
    assert sorted(map(tuple, found), key=str) == plain_variants(counts)


def test_no_words(spark):
    assert spellings.spelling_variants(spark.createDataFrame([], "said string"), "said").count() == 0


def test_letter_runs(spark):
    rows = spark.createDataFrame([("Wörter-LISTEN ÄRGERLICH kurz 12abcdefg3",), (None,), ("",)], "text string")
    assert [r[0] for r in rows.select(spellings.letter_runs(rows.text)).collect()] == [["Ärgerlich", "abcdefg"], None, []]
