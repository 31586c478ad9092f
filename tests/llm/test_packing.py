"""Packed sequences: every piece placed once, no gaps, and as few sequences as a bound allows. All rows are made up."""
import os
import zlib

import numpy as np

from backcast.llm import packing
from backcast.llm.encoding import TextEncoder


def check_layout(rows, capacity):
    """Pieces lie side by side from the start of each sequence and end within it."""
    ends = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    assert max(ends.values(), default=0) <= capacity
    return len(ends)


def test_two_documents_replace_the_shortest_where_they_fit_more_tightly():
    sizes, left = np.array([3, 4, 6]), np.array([1, 2, 1])
    # 6 + 4 leaves no gap in 10; in 11 it leaves one, and 4 makes way for no better pair than itself
    assert packing.fill_sequence(sizes, left, 10) == {2: 1, 1: 1}
    # 7 + 4 leaves 2 of 13; the 4 goes, and 3 + 3 take its place
    assert packing.fill_sequence(np.array([3, 4, 7]), np.array([2, 1, 1]), 13) == {2: 1, 0: 2}


def test_places_are_gapless_and_close_to_the_bound(spark):
    rng = np.random.default_rng(3)
    lengths = np.minimum(rng.lognormal(4, 1, 4000).astype(int) + 1, 512).tolist() + [512] * 1500
    pieces = spark.createDataFrame([(i % 2000, n) for i, n in enumerate(lengths)], "doc_id long, length long")
    rows = packing.pack(pieces, 512).collect()
    assert sorted(r.length for r in rows) == sorted(lengths)
    assert check_layout(rows, 512) <= -(-sum(lengths) // 512) + 2


def test_a_large_class_of_one_length_is_ranked_in_groups(spark, monkeypatch):
    monkeypatch.setattr(packing, "RANKED_TOGETHER", 100)
    rows = packing.pack(spark.range(3000).selectExpr("id AS doc_id", "5L AS length"), 12).collect()
    assert len(rows) == 3000 and check_layout(rows, 12) == 1500


def test_documents_are_cut_only_when_longer_than_a_sequence(spark, docs_of, tokenizers):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    texts = [None, "", "one two", "one two", "many words " * 5000, "x " * 15]
    rows = packing.pack_documents(docs_of(texts), path, end_id=1, capacity=16).collect()
    check_layout(rows, 16)
    encoder = TextEncoder(path)
    for doc_id, text in enumerate(texts):
        ids = encoder.encode(text) + b"\1\0\0\0"
        own = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.piece)
        assert [(r.piece, r.start, r.length, r.ids_crc32) for r in own] == [
            (k, 16 * k, len(ids[64 * k:64 * k + 64]) // 4, zlib.crc32(ids[64 * k:64 * k + 64])) for k in range(-(-len(ids) // 64))]


def test_an_empty_table_gives_no_sequences(docs_of, tokenizers):
    assert packing.pack_documents(docs_of([]), os.path.join(tokenizers, "word_bpe_49k.json")).count() == 0
