"""SuperMinHash signatures and the groups of near copies, against all pairs."""

import random
import re

import numpy as np

from session_analytics.llm import minhash

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return frozenset(tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()


def plain_groups(rows, percent):
    sets = [shingles(t) for _, t in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    ids = lambda g: [i for (i, _), h in zip(rows, group) if g == h and i is not None]
    return sorted((str(i), len(s), str(min(ids(g), default=None))) for (i, _), s, g in zip(rows, sets, group))


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(1)
    near = []
    for _ in range(200):
        values = rng.integers(0, 1 << 63, 400, dtype=np.uint64)
        both = np.concatenate((values[:300], values[100:]))  # 200 of 400 are common
        one, other = minhash.signatures(np.array([0, 300, 600]), both, 64)
        near.append((one == other).mean())
    assert abs(np.mean(near) - 0.5) < 0.02
    assert np.std(near) < 0.0625  # that of independent ranks


def test_signatures_of_long_and_tiny_sets():
    values = np.random.default_rng(2).integers(0, 1 << 63, 200_001, dtype=np.uint64)
    whole, last = minhash.signatures(np.array([0, 200_000, 200_001]), values, 80)
    ranks = [minhash.signatures(np.array([0, 50_000]), values[k : k + 50_000], 80)[0] for k in range(0, 200_000, 50_000)]
    assert (whole == np.min(ranks, axis=0)).all()
    assert sorted(last >> np.uint64(56)) == list(range(80))
