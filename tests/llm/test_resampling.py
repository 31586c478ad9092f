"""Importance resampling compared with a plain computation, on made-up texts."""
import hashlib
import math
import random
import re
from zlib import crc32

from pyspark.sql import functions as F

from backcast.llm import resampling

SCHEMA = "doc_id long, text string, score string"  # the last column clashes with one of the result


def runs(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def plain(docs, target, percent, least, longest, buckets, seed):
    count = lambda texts: [sum(crc32(r.encode()) % buckets == b for t in texts for r in runs(t, longest)[1]) for b in range(buckets)]
    s, t = count([d[1] for d in docs]), count(target)
    gain = [math.floor(1000 * math.log((y + 1) * (sum(s) + buckets) / ((x + 1) * (sum(t) + buckets)))) for x, y in zip(s, t)]
    rows = []
    for doc_id, text in docs:
        words, found = runs(text, longest)
        weight = sum(gain[crc32(r.encode()) % buckets] for r in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((doc_id, len(words), len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((r for r in rows if r[1] >= least), key=lambda r: (-r[4], r[0] is None, r[0]))
    drawn = able[:len(able) * percent // 100]
    return sorted(([r[0], *r[2:], i + 1] for i, r in enumerate(drawn)), key=str), sorted((r[0], *r[2:]) for r in rows if r[0] is not None)


def test_draws_match_a_plain_computation(spark):
    rng = random.Random(3)
    vocabulary = ["Apple", "péar", "fig", "ΣΊΓΜΑ", "x1", "42", "İ"]
    docs = [(i, " ".join(rng.choices(vocabulary, k=rng.randrange(9)))) for i in range(300)]
    docs += [(7, docs[7][1])] * 60 + [(None, "fig, fig! (apple)"), (400, None), (401, ""), (402, "fig-" * 50_000), (2**62, "péar " * 5)]
    target = ["fig apple", None, "", "péar péar x1"]
    frame = spark.createDataFrame([(*d, "extra") for d in docs], SCHEMA)
    texts = spark.createDataFrame([(t,) for t in target], "text string")
    for longest in (1, 2):
        found = resampling.resampled(frame, texts, percent=40, least_words=2, longest=longest, buckets=11, seed=5).collect()
        drawn, every = plain(docs, target, 40, 2, longest, 11, 5)
        assert sorted(([r.row.doc_id, r.n_features, r.weight, r.score, r["rank"]] for r in found if r["rank"]), key=str) == drawn
        assert sorted((r.row.doc_id, r.n_features, r.weight, r.score) for r in found if r.row.doc_id is not None) == every


def test_documents_like_the_target_are_drawn_more_often(spark):
    docs = spark.createDataFrame([(i, ("sea ship sail " if i % 2 else "tax law court ") * 9, "") for i in range(400)], SCHEMA)
    found = resampling.resampled(docs, spark.createDataFrame([("sail ship sea " * 500,)], "text string"), percent=25)
    drawn = found.where("rank IS NOT NULL").select(F.col("row.doc_id") % 2).collect()
    assert len(drawn) == 100 and sum(r[0] for r in drawn) > 75


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert resampling.resampled(none, none.select("text")).collect() == []
    one = spark.createDataFrame([(1, "a b", "")], SCHEMA)
    assert [r["rank"] for r in resampling.resampled(one, none.select("text"), percent=100, least_words=1).collect()] == [1]
