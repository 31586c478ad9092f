"""The similarity join against comparing every two texts. All texts are made up."""
import random

import pytest
from pyspark.sql import functions as F

from backcast.llm import ngram_join
from backcast.llm.components import connected_components


def near_copies(count, length, changes, seed):
    """Copies of one text with a few words changed each."""
    rng = random.Random(seed)
    base = [f"w{rng.randrange(5000)}" for _ in range(length)]
    out = []
    for _ in range(count):
        words = list(base)
        for _ in range(rng.randrange(changes)):
            words[rng.randrange(length)] = f"x{rng.randrange(5000)}"
        out.append(" ".join(words))
    return out


def brute_force(texts):
    """Groups and link counts from the n-gram sets of every two texts."""
    def grams(text):
        words = (text or "").lower().split()
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    sets, group, links = [grams(t) for t in texts], list(range(len(texts))), [0] * len(texts)
    for i, a in enumerate(sets):
        for j in range(i):
            if a and len(a & sets[j]) >= 0.8 * len(a | sets[j]):
                links[i] += 1
                links[j] += 1
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group, links


TEXTS = (near_copies(60, 150, 9, 1) + near_copies(3, 400, 3, 2) + near_copies(40, 60, 4, 3)
         + [None, "", " \n", "one", "One ", "one two three", "a b c d e", "a b c d e f", None] + ["the same text in many rows"] * 30)


@pytest.mark.parametrize("block", [256, 7])
def test_groups_and_links_match_comparing_every_two_texts(docs_of, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    group, links = brute_force(TEXTS)
    rows = ngram_join.linked(docs_of(TEXTS), recall=0.999999).select("row.doc_id", "first", "links").collect()
    assert sorted((r.doc_id, r.first, r.links) for r in rows) == list(zip(range(len(TEXTS)), group, links))


def test_one_document_of_each_group_stays_with_its_columns(docs_of):
    docs = docs_of(TEXTS)
    kept = ngram_join.one_of_each_group(docs.union(docs.where("doc_id = 0")), recall=0.999999)
    assert kept.columns == docs.columns
    group, _ = brute_force(TEXTS)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group))


def test_bands_reach_the_wanted_recall():
    bands, rows = ngram_join.choose_bands(0.8, 0.999)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.999 and bands * rows <= 128


def test_a_long_chain_is_one_component(spark):
    chain = spark.range(500).select((F.col("id") * 7919 % 501).alias("a"), ((F.col("id") + 1) * 7919 % 501).alias("b"))
    found = connected_components(chain.union(spark.createDataFrame([(900, 901), (901, 900), (902, 902)], "a long, b long"))).collect()
    assert {r.node: r.root for r in found} == {n: 0 for n in range(1, 501)} | {901: 900}


def test_an_empty_table_has_no_groups(docs_of):
    assert ngram_join.linked(docs_of([])).count() == 0
