"""Turn raw documents into packed training sequences, in four stages.

Each stage takes ``(spark, docs, folder)`` and returns the documents it keeps;
the last one returns where each piece of a document lies in the packed
sequences. The stages' tables are written as Parquet and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backcast.llm import disclosure, language, ngram_join, packing
from backcast.llm.jobs import table, tokenizer_file
from backcast.llm.storage import stored


#: Score from which the language found replaces a different one that a document declares.
SURE = 0.9


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that have a language; those that are null or hold no letter go.

    ``lang`` becomes the language found where none is declared, or where the
    model is sure of another. A low score drops nothing, since short and mixed
    texts are often clean. Without any labelled document there is nothing to
    learn from: all documents with letters stay as they are.
    """
    model = language.train(docs)
    rows = docs.where(F.col("text").rlike(r"\p{L}")).select(F.struct("*").alias("doc"))
    found = rows.select("doc", language.predict(F.col("doc.text"), model).alias("found"))
    better = (F.col("found.lang") != language.UNKNOWN) & (F.col("doc.lang").isNull() | (F.col("found.score") >= SURE))
    lang = F.when(better, F.col("found.lang")).otherwise(F.col("doc.lang"))
    return found.select(F.col("doc").withField("lang", lang).alias("doc")).select("doc.*")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return ngram_join.one_of_each_group(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace identifiers, and terms that give them away, by placeholders."""
    return disclosure.sanitised(docs).withColumn("n_chars", F.length("text").cast("long"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into sequences of 4096 tokens; every piece keeps its document's language, so that a training run can weigh languages."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), carried=("lang",))


STAGES = [("language", known_language), ("near_duplicates", without_near_duplicates),
          ("personal_data", without_personal_data), ("packing", packed)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in a folder."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
