"""Mixing sources, on made-up texts."""
import re

import pytest
from pyspark.sql import functions as F

from backcast.llm import mixing

SCHEMA = "doc_id long, text string, source string, size string"  # the last column clashes with one of the result


def mix(spark, rows, weights, **options):
    docs = spark.createDataFrame([(*row, "extra") for row in rows], SCHEMA)
    pieces = mixing.mixed(docs, spark.createDataFrame(weights, "source string, weight double"), **options)
    text = mixing.piece_text(F.col("row.text"), F.col("start"), F.col("length"))
    return sorted(pieces.withColumn("text", text).collect(), key=lambda p: (p.slot is None, p.slot, p.number))


def words(n, name="w"):
    return " ".join(f"{name}{i}" for i in range(n))


def test_sources_give_what_their_weights_ask_for_and_no_more_than_they_have(spark):
    rows = [(i, words(10), "large") for i in range(60)] + [(100 + i, words(10), "small") for i in range(3)] + [(200, words(900), None)]
    pieces = mix(spark, rows, [("large", 1.0), ("small", 5.0), (None, 2.0)], share=0.5, repeats=2, block=16)
    taken = {}
    for p in pieces:
        taken[p.row.source] = taken.get(p.row.source, 0) + p.length
    # 765 words: the small source stops at 60, and the others share the rest as 1 to 2.
    assert taken == {"small": 60, "large": 235, None: 470}
    assert {p.row.source: p.target for p in pieces} == {"small": 60, "large": 235, None: 470}
    assert {p.row.size for p in pieces} == {"extra"}


def test_every_stretch_of_the_mix_keeps_the_weights(spark):
    rows = [(i, words(8), "ab"[i % 2]) for i in range(800)]
    pieces = mix(spark, rows, [("a", 3.0), ("b", 1.0)], share=0.5, block=8)
    order = [p.row.source for p in pieces if p.length]
    for at in range(0, len(order) - 40, 40):
        assert 26 <= order[at:at + 40].count("a") <= 34


def test_pieces_join_up_to_the_texts(spark):
    texts = ["  one\ttwo \n", " \n ", "", None, words(100), "three\x0bfour\x85five", "x", "x"]
    pieces = mix(spark, [(min(i, 6), t, "s") for i, t in enumerate(texts)], [("s", 1.0)], block=7)
    found = {}
    for p in sorted(pieces, key=lambda p: (p.number, p.start or 0)):
        found.setdefault((p.row.doc_id, p.number), []).append(p.text or "")
    size = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    assert sorted("".join(f) for f in found.values()) == sorted(t if size(t) else "" for t in texts)
    assert sum(p.length for p in pieces) == sum(map(size, texts))


def test_reruns_agree_and_the_seed_changes_the_order(spark):
    rows = [(i, words(5 + i % 7), "ab"[i % 2]) for i in range(200)]
    weights = [("a", 1.0), ("b", 1.0)]
    key = lambda pieces: [(p.row.doc_id, p.slot, p.start, p.length) for p in pieces]
    one = key(mix(spark, rows, weights, block=16))
    assert one == key(mix(spark, rows[::-1], weights, block=16)) != key(mix(spark, rows, weights, block=16, seed=1))


@pytest.mark.parametrize("weights", [[], [("s", 0.0)], [("other", 1.0)]])
def test_sources_without_weight_and_empty_tables_give_nothing(spark, weights):
    assert [p.length for p in mix(spark, [(1, "a b", "s"), (None, None, None)], weights)] == [0, 0]
    assert mix(spark, [], weights) == []
