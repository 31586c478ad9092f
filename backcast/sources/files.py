"""Readers for panel data delivered as files: CSV/TSV, JSON, Arrow, archives, variable rows, bare sequences.

Text formats are read by Spark's own readers. Binary containers (Arrow IPC,
Feather, zip and tar archives) are listed with the ``binaryFile`` source and
parsed inside tasks with PyArrow / pandas, one file per row, so many files
are read in parallel and no file passes through the driver.
"""

from __future__ import annotations

import io
import json
import os
import re
import tarfile
import zipfile

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from backcast.functions.columns import nan_to_null
from backcast.operators.compare import dense_index

# Preference of member kinds inside an archive.
ARCHIVE_KINDS = ["parquet", "csv", "json", "tsv"]


def _infer(df: DataFrame, keep_text: tuple[str, ...]) -> DataFrame:
    """Infer double, timestamp or boolean for string columns whose every non-null value parses."""
    checks = []
    for c in df.columns:
        if c in keep_text:
            continue
        for kind in ["double", "timestamp_ntz", "boolean"]:
            checks.append(F.count_if(F.col(c).isNotNull() & F.col(c).try_cast(kind).isNull()).alias(f"{c}|{kind}"))
    if not checks:
        return df
    bad = df.agg(*checks).first().asDict()
    out = []
    for c in df.columns:
        kind = None
        if c not in keep_text:
            for k in ["double", "timestamp_ntz", "boolean"]:
                if bad.get(f"{c}|{k}", 1) == 0:
                    kind = k
                    break
        out.append(F.col(c).try_cast(kind).alias(c) if kind else F.col(c))
    return df.select(*out)


def read_delimited(spark: SparkSession, paths: list[str], keep_text: tuple[str, ...] = ("series_key",)) -> DataFrame:
    """CSV (comma) and TSV (tab) files with a header, separator by suffix, types inferred.

    Columns named in ``keep_text`` (ids) stay text even when all values are
    digits; empty fields are nulls; text keeps its spaces and case.
    """
    frames = []
    for suffix, sep in [(".csv", ","), (".tsv", "\t")]:
        chosen = [p for p in paths if p.endswith(suffix)]
        if chosen:
            frames.append(spark.read.options(header=True, sep=sep, escape='"', inferSchema=False,
                                             ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
                          .csv(chosen))
    if not frames:
        raise ValueError("no .csv or .tsv files given")
    df = frames[0]
    for f in frames[1:]:
        df = df.unionByName(f, allowMissingColumns=True)
    return _infer(df, keep_text)


def read_json(spark: SparkSession, paths: list[str], schema: T.StructType) -> DataFrame:
    """JSON lines (.jsonl, .ndjson) and whole-file JSON (.json) with the given row schema.

    A whole ``.json`` file holds one array of records, one record, or one
    column-oriented object whose fields are equal-length arrays (one row per
    index). Line files are split by Spark's JSON reader; whole files are read
    one per row with ``wholetext`` and parsed by ``from_json`` on the
    executors, so no file passes through the driver.
    """
    lines = [p for p in paths if p.endswith(".jsonl") or p.endswith(".ndjson")]
    whole = [p for p in paths if p.endswith(".json")]
    frames = []
    if lines:
        frames.append(spark.read.schema(schema).json(lines))
    if whole:
        frames.append(_whole_json(spark.read.text(whole, wholetext=True), schema))
    if not frames:
        raise ValueError("no .json, .jsonl or .ndjson files given")
    df = frames[0]
    for f in frames[1:]:
        df = df.unionByName(f)
    return df


def _whole_json(text: DataFrame, schema: T.StructType) -> DataFrame:
    body = F.trim(F.col("value"))
    names = schema.fieldNames()
    doc = F.try_parse_json(body)
    is_array = F.schema_of_variant(doc).startswith("ARRAY")
    # A column-oriented object holds a JSON array where the row schema expects a scalar.
    scalar_fields = [f.name for f in schema.fields if not isinstance(f.dataType, T.ArrayType)]
    listed = [F.schema_of_variant(F.try_variant_get(doc, f"$['{n}']", "variant")).startswith("ARRAY")
              for n in scalar_fields]
    is_columnar = ~is_array & F.coalesce(F.greatest(*listed) if len(listed) > 1 else listed[0], F.lit(False))
    columnar = T.StructType([T.StructField(f.name, T.ArrayType(f.dataType)) for f in schema.fields])
    cols = F.from_json(body, columnar)
    records = (F.when(is_array, F.from_json(body, T.ArrayType(schema)))
               .when(is_columnar, F.arrays_zip(*[cols[n].alias(n) for n in names]))
               .otherwise(F.array(F.from_json(body, schema))))
    rows = text.select(F.explode(records).alias("_r"))
    return rows.select(*[F.col("_r")[n].cast(schema[n].dataType).alias(n) for n in names])


def _binary_files(spark: SparkSession, folder: str, patterns: list[str]) -> DataFrame:
    frames = [spark.read.format("binaryFile").option("pathGlobFilter", p).option("recursiveFileLookup", True)
              .load(folder).select("path", "content") for p in patterns]
    df = frames[0]
    for f in frames[1:]:
        df = df.unionByName(f)
    return df


def read_arrow(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """All rows of every Arrow IPC (.arrow) and Feather (.feather) file under ``folder``."""
    names = [f.name for f in schema.fields]

    def parse(batches):
        import pyarrow.feather as feather
        for pdf in batches:
            for content in pdf["content"]:
                table = feather.read_table(pa.BufferReader(content))
                for b in table.select(names).to_batches():
                    yield b
    files = _binary_files(spark, folder, ["*.arrow", "*.feather"])
    return files.mapInArrow(parse, schema)


def _member_rows(name: str, data: bytes) -> pd.DataFrame:
    kind = name.rsplit(".", 1)[-1].lower()
    if kind == "parquet":
        import pyarrow.parquet as pq
        return pq.read_table(pa.BufferReader(data)).to_pandas()
    if kind in ("csv", "tsv"):
        return pd.read_csv(io.BytesIO(data), sep="," if kind == "csv" else "\t", dtype={"series_key": str},
                           keep_default_na=False, na_values=[""], float_precision="round_trip")
    text = data.decode("utf-8").strip()
    obj = json.loads(text) if text.startswith("[") or text.startswith("{") else [json.loads(x) for x in text.splitlines()]
    return pd.DataFrame(obj if isinstance(obj, list) else [obj])


def choose_member(names: list[str]) -> str | None:
    """First member, in name order, of the first kind present among parquet, csv, json, tsv."""
    for kind in ARCHIVE_KINDS:
        hits = sorted(n for n in names if n.lower().endswith("." + kind))
        if hits:
            return hits[0]
    return None


ARCHIVE_SCHEMA = T.StructType([
    T.StructField("dataset_id", T.LongType()), T.StructField("series_key", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()), T.StructField("value", T.DoubleType())])


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One chosen member per zip or tar archive; dataset_id is the number in the archive name."""
    def parse(batches):
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                base = os.path.basename(path)
                m = re.search(r"(\d+)", base)
                ds = int(m.group(1)) if m else None
                buf = io.BytesIO(content)
                if base.endswith(".zip"):
                    with zipfile.ZipFile(buf) as z:
                        name = choose_member(z.namelist())
                        data = z.read(name) if name else None
                else:
                    with tarfile.open(fileobj=buf) as t:
                        members = {mm.name: mm for mm in t.getmembers() if mm.isfile()}
                        name = choose_member(list(members))
                        data = t.extractfile(members[name]).read() if name else None
                if data is None:
                    continue
                rows = _member_rows(name, data)
                out = pd.DataFrame({
                    "dataset_id": ds, "series_key": rows["series_key"].astype(str),
                    "ts": pd.to_datetime(rows["ts"]).astype("datetime64[us]"),
                    "value": pd.to_numeric(rows["value"], errors="coerce").astype(float)})
                yield out
    files = _binary_files(spark, folder, ["*.zip", "*.tar"])
    return files.mapInPandas(parse, ARCHIVE_SCHEMA)


def read_variable_rows(spark: SparkSession, path: str, keep: str = "target") -> DataFrame:
    """Rows holding a variable's timestamps and values as JSON arrays, one output row per element.

    ``keep`` is 'target', 'covariate' or 'all'. Timestamps are UTC texts
    stored without zone; an unparsable values cell yields no rows.
    """
    df = spark.read.options(header=True, escape='"', multiLine=False).csv(path)
    if keep != "all":
        df = df.where(F.col("variable_type") == keep)
    ts = F.from_json(F.col("timestamps"), "array<string>")
    vals = F.from_json(F.col("values"), "array<double>")
    df = df.select("variable_name", ts.alias("_t"), vals.alias("_v"))
    df = df.where(F.col("_t").isNotNull() & F.col("_v").isNotNull())
    z = df.select("variable_name", F.inline(F.arrays_zip("_t", "_v")))
    stamp = F.regexp_replace(F.col("_t"), "Z$", "").try_cast("timestamp_ntz")
    return z.select("variable_name", stamp.alias("ts"), F.col("_v").cast("double").alias("value"))


def read_bare_sequences(spark: SparkSession, path: str) -> DataFrame:
    """JSON lines holding only a number sequence, as series with generated ids and daily instants."""
    raw = spark.read.schema("sequence array<double>").json(path)
    raw = raw.withColumn("_order", F.struct(F.input_file_name().alias("f"),
                                            F.monotonically_increasing_id().alias("i")))
    idx = dense_index(raw, "_order", "n")
    j = raw.join(idx, on="_order", how="inner")
    z = j.select(F.col("n").cast("string").alias("id"), F.posexplode("sequence").alias("pos", "value"))
    start = F.lit("2000-01-01 00:00:00").cast("timestamp_ntz")
    return z.select("id", F.col("pos").cast("long"), F.timestamp_add("DAY", F.col("pos"), start).alias("ts"),
                    nan_to_null("value").alias("value"))
