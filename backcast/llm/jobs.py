"""Jobs over a folder of Parquet tables: each takes ``(spark, folder)`` and returns one DataFrame.

Tokenizer files are read from the folder named by the environment variable
``TOKENIZER_DIR``, which every Python worker must reach.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backcast.llm import byte_bpe, disclosure, language, mixing, ngram_join, packing, prefix_forest, resampling, token_files, warc
from backcast.llm.ordering import with_total_before
from backcast.llm.storage import shared_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into 4096-token training sequences; one row per piece of a document."""
    return packing.pack_documents(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def token_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to seekable files in order of doc_id, and list what the files hold."""
    path = shared_folder(spark, "tokens")
    token_files.write_tokens(table(spark, folder, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return token_files.read_tokens(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with byte-level BPE, decode the ids again, and give digests of both."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    coded = table(spark, folder, "documents").select("doc_id", byte_bpe.encode_text(F.col("text"), ranks).alias("ids"))
    # Spark would chain a decoder that directly follows the encoder, and then encode every text twice.
    ids = F.coalesce("ids", F.array().cast("array<int>"))
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode_ids(ids, ranks), 256).alias("decoded_sha256"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC records, equal contents once, and list what the archives hold."""
    path = shared_folder(spark, "warc")
    pages = warc.with_revisits(table(spark, folder, "pages"))
    name = F.lit("urn:page:")
    warc.write_archive(pages.select(F.concat(name, "page_id").alias("record_id"), F.col("url").alias("target_uri"), "payload",
                                    F.concat(name, "refers_to").alias("refers_to")), path)
    page = lambda column: F.substring_index(column, ":", -1).cast("long")
    return warc.read_archive(spark, path).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = table(spark, folder, "embeddings")
    return prefix_forest.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language; a quarter of the documents, chosen by id, is held out of the training."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language.train(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.predict(F.col("text"), model).alias("_found"))
    return found.select("doc_id", "held_out", F.col("_found.lang").alias("lang_pred"), "_found.score")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near duplicates, named by its smallest doc_id, and the number of documents it is similar to."""
    found = ngram_join.linked(table(spark, folder, "documents"))
    return found.select("row.doc_id", F.col("first").alias("group_id"), F.col("links").alias("n_links"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's identifiers and the terms that give them away, as counts, positions and a digest."""
    found = disclosure.span_lists(table(spark, folder, "documents"))
    kinds = F.array(*map(F.lit, disclosure.KINDS))
    base = F.filter("found", lambda s: s["order"] < len(disclosure.PATTERNS))
    named = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["order"]), s["start"], s["end"])), ",")
    count = lambda i: F.size(F.filter("found", lambda s: s["order"] == i)).cast("long")
    return found.select("doc_id", *[count(i).alias(f"n_{kind}") for i, kind in enumerate(disclosure.PATTERNS)],
                        F.sha2(named(base), 256).alias("base_sha256"), named(F.col("found")).alias("spans"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes.

    The mix is half as long again as all documents. Sources weigh 3, 1 and 2 in
    turn, in the order of their names with null last, and repeat at most once.
    """
    docs = table(spark, folder, "documents")
    source = F.col("source")
    ranked = with_total_before(docs.select("source").distinct(), [source.isNull(), source], F.lit(1), "rank")
    weights = ranked.select("source", F.get(F.array(F.lit(3), F.lit(1), F.lit(2)), (F.col("rank") % 3).cast("int")).alias("weight"))
    mix = mixing.mixed(docs, weights, share=1.5, repeats=2, carried=["source", "doc_id"])
    return (mix.groupBy("row", "number", "size", "source_size", "target").agg(F.sum("length").alias("taken"), F.min("slot").alias("first_slot"))
            .select("row.doc_id", "size", "source_size", "target", "taken", "first_slot"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a tenth of the documents, those whose words are most like the benchmark's, and rank them."""
    found = resampling.resampled(table(spark, folder, "documents"), table(spark, folder, "benchmark"), percent=10, least_words=20,
                                 longest=1, buckets=10_000, seed=2024, carried=["doc_id"])
    return found.select("row.doc_id", "n_features", "weight", "score", "rank")
