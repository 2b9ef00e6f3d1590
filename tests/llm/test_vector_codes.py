"""Vector codes against plain integer arithmetic over all entries."""

import math
import random

import pytest

from session_analytics.llm import vector_codes


def plain_codes(rows, parts, entries, rounds):
    """rows: (id, vector) of usable vectors of one length."""
    width = -(-len(rows[0][1]) // parts)
    cut = {}
    for i, v in rows:
        steps = [math.floor(256 * x) for x in v] + [0] * (width * parts - len(v))
        cut[i] = [steps[p * width : (p + 1) * width] for p in range(parts)]
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda p, v: min(range(len(books[p])), key=lambda e: (distance(v, books[p][e]), e))
    for _ in range(rounds):
        new = []
        for p in range(parts):
            own = [[] for _ in books[p]]
            for v in cut.values():
                own[nearest(p, v[p])].append(v[p])
            new.append([[sum(x) // len(x) for x in zip(*of)] if of else old for of, old in zip(own, books[p])])
        books = new
    code = {i: [nearest(p, v[p]) for p in range(parts)] for i, v in cut.items()}
    return books, {i: ("".join(f"{e:02x}" for e in c), sum(distance(cut[i][p], books[p][e]) for p, e in enumerate(c))) for i, c in code.items()}


@pytest.mark.parametrize("huge", [None, 1e7, -3e9])
def test_codes_match_plain_arithmetic(spark, huge):
    rng = random.Random(8)
    good = [(i, [rng.gauss(i % 3, 0.4) for _ in range(10)]) for i in range(300)]
    good += [(i, good[i % 5][1]) for i in range(300, 340)] + [(400, [0.0] * 10), (401, [-0.001] * 10)]
    if huge:
        good.append((402, [huge] + [0.5] * 9))
    odd = [(500, None), (501, [1.0, None] * 5), (502, [float("nan")] * 10), (503, [float("inf")] * 10), (504, [1.0]), (505, [])]
    rng.shuffle(rows := good + odd)
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], "id long, vector array<double>, error string").repartition(3)
    books = vector_codes.fit(table, "id", "vector", parts=4, entries=12, rounds=2)
    want_books, want = plain_codes(good, 4, 12, 2)
    assert [book.tolist() for book in books.books] == want_books
    got = {r.id: (r.code, r.error) for r in vector_codes.encoded(table, "vector", books).collect()}
    assert got == want | {504: (None, None), 505: (None, None)}
    back = vector_codes.decoded(got[0][0], books)
    assert abs(sum((256 * (back - good[0][1])) ** 2) ** 0.5 - got[0][1] ** 0.5) < 4


def test_no_vectors(spark):
    table = spark.createDataFrame([(1, None)], "id long, vector array<float>")
    books = vector_codes.fit(table, "id", "vector")
    assert vector_codes.encoded(table, "vector", books).count() == 0
