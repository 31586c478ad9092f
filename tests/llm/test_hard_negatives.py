"""Hard negatives compared with a plain search, on made-up vectors."""
import math
import random

from backcast.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, score string"  # the last column clashes with one of the result


def plain(rows, anchors, k, lower, upper):
    known = {}
    for i, vector, label in rows:
        if i is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            known[i] = min(known.get(i, (label, vector)), (label, vector))
    whole = {i: [math.floor(256 * x) for x in vector] for i, (_, vector) in known.items()}
    found = set()
    for a in set(anchors) & set(known):
        score = {i: sum(x * y for x, y in zip(whole[a], v)) for i, v in whole.items() if i != a and len(v) == len(whole[a])}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if known[i][0] == known[a][0]][:k]:
            hard = [n for n in order if known[n][0] != known[a][0] and lower * score[p] <= 100 * score[n] <= upper * score[p]][:k]
            found |= {(a, p, rank + 1, n, score[p], score[n]) for rank, n in enumerate(hard)}
    return found


def mine(spark, rows, anchors, **options):
    vectors = spark.createDataFrame([(*r, "extra") for r in rows], SCHEMA)
    return hard_negatives.mined(vectors, vectors.where(vectors.vec_id.isin(anchors)), **options)


def test_negatives_match_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ROWS_PER_BLOCK", 60)
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_BLOCK", 7)
    rng = random.Random(5)
    rows = [(i, [round(rng.uniform(-0.2, 1), 1) for _ in range(3)], rng.randrange(3)) for i in range(300)]  # many equal scores
    rows += [(1000 + i, [0.5, 0.5, 0.5], i % 2) for i in range(100)]  # a quarter of all rows is one vector
    rows += [(5, [0.9, 0.9, 0.9], 0), (6, [0.1, 0.2], 1), (2000, None, 1), (2001, [1.0, None, 1.0], 1), (2002, [float("nan")] * 3, 1),
             (2003, [1.0] * 3, None), (None, [1.0] * 3, 1), (2004, [], 1), (2005, [0.0] * 3, 1), (2006, [1.0, 1.0], 2), (2007, [1.0, 2.0], 2)]
    anchors = [*range(0, 300, 9), 5, 6, 1000, 1001, 2000, 2004, 2005, 2006]
    for lower, upper in ((80, 100), (50, 90)):
        found = mine(spark, rows, anchors, positives=4, negatives=3, lower=lower, upper=upper).collect()
        want = plain(rows, anchors, 4, lower, upper)
        if upper < 100:
            want = {(a, p, r, n, ps, ns) for a, p, r, n, ps, ns in want if r <= 3}
        assert {tuple(r) for r in found} == {r for r in want if r[2] <= 3} and len(found) == len({tuple(r) for r in found})


def test_scores_are_exact_beyond_doubles(spark):
    rows = [(1, [1e5, 1.0], 0), (2, [1e9, 1.0], 0), (3, [1e9, 0.5], 1), (4, [1e9, 2.0], 1)]
    assert {tuple(r) for r in mine(spark, rows, [1]).collect()} == plain(rows, [1], 5, 80, 100) == {
        (1, 2, 1, 3, 65536 * (10**14 + 1), 65536 * 10**14 + 32768)}


def test_empty_tables_and_lonely_anchors_have_no_negatives(spark):
    assert mine(spark, [], []).collect() == []
    assert mine(spark, [(1, [1.0], 0), (2, [1.0], 1)], [1]).collect() == []
    assert mine(spark, [(1, [1e308], 0), (2, [1e308], 0), (3, [1e308], 1)], [1]).count() == 1
