"""Fingerprints and the prefix forest on made-up texts and vectors."""
import random

import numpy as np
import pandas as pd

from backcast.llm import order_minhash, prefix_forest


def test_fingerprints_tell_edits_moves_and_other_texts_apart():
    rng = random.Random(1)
    words = [f"w{rng.randrange(900)}" for _ in range(400)]
    near = lambda a, b: float((order_minhash.signature(a) == order_minhash.signature(b)).mean())
    text, edited, moved = " ".join(words), " ".join(words[:380] + ["new"] * 20), " ".join(words[200:] + words[:200])
    assert near(text, text) == 1 and near(text, edited) > 0.7
    assert near(text, moved) < near(text, edited) - 0.2  # the same k-mers in another order
    assert near(text, " ".join(reversed(words))) < 0.1
    assert near(None, "") == 1 and near("a", "b") == 0 and near("aa" * 50_000, "aa" * 50_000) == 1


def test_most_nearest_vectors_are_found_and_ties_go_to_smaller_ids(spark):
    rng = np.random.default_rng(4)
    points = rng.standard_normal((3000, 16)) * rng.uniform(0.5, 2, (3000, 1))
    points[::3] = points[0]  # a third of all rows are one vector
    odd = [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16), (9003, [None] * 16), (9004, [1.0] * 3), (9005, [2.0] * 3)]
    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)] + odd, "vec_id long, embedding array<double>")
    rows = prefix_forest.nearest(vectors, vectors.where("vec_id % 100 = 0"), k=10).collect()
    found = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert found.pop(9000, None) is None and len(found) == 30
    hits = 0
    for q, ids in found.items():
        scores = np.einsum("ij,j->i", points, points[q])
        scores[q] = -np.inf
        hits += len(set(ids) & set(np.lexsort((np.arange(3000), -scores))[:10].tolist()))
    assert hits >= 0.9 * 300


def test_small_tables_give_as_many_neighbours_as_they_hold():
    rng = np.random.default_rng(7)
    for n, equal, repeated in [(2, 0, 1), (4, 4, 1), (15, 0, 1), (21, 0, 1), (60, 0, 1), (200, 12, 1), (40, 0, 30)]:
        points = rng.standard_normal((n, 16))
        points /= np.sqrt((points**2).sum(1, keepdims=True))
        points[:equal] = points[0]
        ids = [0] * repeated + list(range(1, n - repeated + 1))
        points[:repeated] = points[0]
        rows = pd.DataFrame({"vec_id": ids, "embedding": list(points)})
        found = prefix_forest.nearest_in_block(rows.drop_duplicates("vec_id"), rows, 20).groupby("query_id").size()
        assert found.to_dict() == {i: min(20, n - ids.count(i)) for i in ids}


def test_no_vectors_give_no_neighbours(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert prefix_forest.nearest(none, none).count() == 0
