"""The whole pipeline on a few made-up documents."""
from pyspark.sql import functions as F

import corpus_pipeline
from backcast.llm import language


def test_language_model_tells_held_out_texts_apart_and_is_calibrated(spark):
    vowels = {"aa": "a e i", "bb": "o u y"}
    rows = [(i, " ".join(f"{'kmt'[i * j % 3]}{v.split()[(i + j) % 3]}n" for j in range(3 + i % 9)), lang) for lang, v in vowels.items() for i in range(60)]
    docs = spark.createDataFrame(rows + [(900, None, "aa"), (901, "12 %", "bb"), (902, "", None)], "doc_id long, text string, lang string")
    model = language.train(docs.where("doc_id % 4 <> 2"))
    found = docs.select("doc_id", "lang", "text", language.predict(F.col("text"), model).alias("f")).collect()
    assert all(r.f.lang == r.lang and 0.5 < r.f.score <= 1 for r in found if r.doc_id < 900)
    assert {(r.f.lang, r.f.score) for r in found if r.doc_id >= 900} == {("und", 0.0)}
    assert language.train(docs.where("lang IS NULL")) is None


def test_stages_take_effect(spark, tmp_path):
    texts = ["the first document has its own words and ends here"] * 3 + [f"mail ann{i}@mail.example about matter number {i} " * 9 for i in range(4)] + [None, "123", ""]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns, name
    rows = {r.doc_id: r for r in kept.collect()}
    assert sorted(rows) == [0, 3, 4, 5, 6] and rows[0].text == texts[0]
    assert all("@" not in r.text and r.n_chars == len(r.text) for r in rows.values())
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == set(rows)


def test_the_language_stage_fills_and_mends_labels(spark):
    vowels = {"aa": "a e i", "bb": "o u y"}
    rows = [(i, " ".join(f"{'kmt'[i * j % 3]}{v.split()[(i + j) % 3]}n" for j in range(40)), lang) for lang, v in vowels.items() for i in range(60)]
    wrong, unknown = (500, rows[0][1], "bb"), (501, rows[70][1], None)
    docs = spark.createDataFrame([*rows, wrong, unknown, (502, "12 %", "aa"), (503, None, "aa")], "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang for r in corpus_pipeline.known_language(spark, docs, "").collect() if r.doc_id >= 500}
    assert found == {500: "aa", 501: "bb"}
    packed = corpus_pipeline.packed(spark, corpus_pipeline.known_language(spark, docs, ""), "")
    assert {r.doc_id: r.lang for r in packed.collect() if r.doc_id >= 500} == found
    blank = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {r.lang for r in corpus_pipeline.known_language(spark, blank, "").collect()} == {None}


def test_every_stage_takes_empty_tables_nulls_and_repeated_rows(spark):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    odd = [(1, "one two three four five six", "en", "s", 27)] * 3 + [(None, None, None, None, None), (2, "", "en", None, 0), (None, "write to a@b.example", None, "s", 20)]
    for rows, kept in ((odd, [None, 1]), ([], [])):
        docs = spark.createDataFrame(rows, schema)
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, "")
        assert sorted((r.doc_id for r in docs.collect()), key=str) == sorted(kept, key=str)
        assert corpus_pipeline.packed(spark, docs, "").count() == len(kept)
