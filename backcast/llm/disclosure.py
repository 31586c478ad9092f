"""Find and remove personal data, and terms that give it away, with Spark SQL functions only.

Four patterns find identifiers: e-mail and IP addresses, card and phone
numbers. Each distinct identifier is a protected entity. Other terms of the
documents that name it can give it away, such as the name of an address's owner.
How much a term discloses is measured over all documents: the pointwise mutual
information of the term and the entity, as a share of the entity's information
content. At 1 the term occurs only with this entity; at 0 it says nothing about it.

* From ``GENERALISED`` on, the term is replaced by a placeholder in documents
  that name the entity; from ``REMOVED`` on, it is removed.
* A term needs ``SUPPORT`` different documents as evidence. Exact copies are one
  document here, or all rare words of a copied text would count as disclosing.

Positions count code points; ends are exclusive. A null text has no spans and
stays null. Repeated rows are treated alike. An empty table gives no rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from backcast.llm.storage import stored

# Greedy runs are possessive, and a match may not start within a run of its own characters unless the last match
# ended there. Neither changes what is found; both keep the time in proportion to the text.
LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Any identifier holds a match of this, which is faster to find: an e-mail address, phone, IP address or card.
HINT = r"@|\+[0-9]|[0-9](?:\.[0-9]|(?:[\x20-]?[0-9]){15})"
TERM, WORD = "term", r"\p{L}++"
KINDS = [*PATTERNS, TERM]
IP_PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
SUPPORT = 3
GENERALISED, REMOVED = 0.9, 0.97
PLACEHOLDERS = {"email": "<EMAIL>", "ip": "<IP>", "card": "<CARD>", "phone": "<PHONE>", TERM: "<RELATED>"}


def is_valid(kind: Column, value: Column) -> Column:
    """Whether a match of a pattern is an identifier."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    return (F.when(kind == "ip", value.rlike(rf"^{IP_PART}(?:\.{IP_PART}){{3}}$"))
            .when(kind == "card", F.length(digits).between(16, 19) & F.call_function("luhn_check", digits))
            .when(kind == "phone", F.length(digits).between(8, 15)).otherwise(True))


def matches(rows: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """``row``, ``kind``, ``start``, ``end``, ``value`` and the text's hash ``copy`` of all matches in ``row`` and ``text``.

    Splitting by the same pattern gives the text between the matches, and a
    running sum of both lengths the positions.
    """
    kinds = F.array(*[F.struct(F.lit(k).alias("kind"), F.regexp_extract_all("text", F.lit(p), F.lit(0)).alias("values")) for k, p in patterns.items()])
    found = rows.select("row", "text", F.explode(F.filter(kinds, lambda k: F.size(k["values"]) > 0)).alias("f"))
    between = reduce(lambda c, k: c.when(F.col("f.kind") == k, F.split("text", patterns[k], -1)), patterns, F)
    each = (found.select("row", F.xxhash64("text").alias("copy"), "f.kind", "f.values", between.alias("before"))
            .select("row", "copy", "kind", F.posexplode(F.arrays_zip("values", "before")).alias("i", "m"))
            .select("row", "copy", "kind", "i", F.col("m.values").alias("value"), "m.before").where("value IS NOT NULL"))
    width = F.length("value")
    each = each.select("row", "copy", "kind", "i", "value", (F.length("before") + width).cast("long").alias("step"))
    end = F.sum("step").over(Window.partitionBy("row", "kind").orderBy("i"))
    return each.withColumn("end", end).select("row", "kind", (F.col("end") - width).alias("start"), "end", "value", "copy")


def words(text: Column) -> Column:
    """The different terms of a text, in lower case, without those within e-mail addresses; other identifiers hold no letters."""
    outside = F.when(F.contains(text, F.lit("@")), F.regexp_replace(text, PATTERNS["email"], " ")).otherwise(text)
    return F.array_distinct(F.filter(F.split(F.lower(outside), r"[^\p{L}]+"), lambda w: w != ""))


def identified(rows: DataFrame) -> DataFrame:
    """The rows whose text may hold an identifier, so that joins move no other texts."""
    return rows.where("hinted")


def disclosing_terms(rows: DataFrame, entities: DataFrame) -> DataFrame:
    """``value``, ``term`` and ``disclosure`` of terms that give an identifier away, from the whole corpus."""
    named = entities.groupBy("value", "copy").agg(F.count_distinct("row").alias("copies"), F.min("row").alias("row"))
    # An identifier in fewer documents has no term with enough of them.
    shared = named.groupBy("value").agg(F.count("*").alias("texts"), F.sum("copies").alias("named")).where(F.col("texts") >= SUPPORT)
    # The first of equal texts stands for all.
    naming = named.join(shared, "value").groupBy("row").agg(F.first("copies").alias("copies"), F.collect_list(F.struct("value", "named")).alias("values"))
    pairs = (identified(rows).join(naming, "row").select("copies", "values", F.explode(words(F.col("text"))).alias("term"))
             .select("copies", "term", F.explode("values").alias("v")).groupBy("v.value", "v.named", "term")
             .agg(F.count("*").alias("texts"), F.sum("copies").alias("together")).where(F.col("texts") >= SUPPORT))
    with_term = rows.select(F.explode(words(F.col("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("with_term"))
    total = rows.agg(F.count("*").alias("total"))
    content = -F.log(F.col("named") / F.col("total"))
    given = F.log(F.col("together") / F.col("with_term"))
    return (pairs.join(with_term, "term").crossJoin(total).where("named < total")  # one row
            .select("value", "term", ((given + content) / content).alias("disclosure")).where(F.col("disclosure") >= GENERALISED))


def find_spans(rows: DataFrame) -> DataFrame:
    """``row``, ``kind``, ``start``, ``end`` and ``removed`` of all identifiers and disclosing terms."""
    entities = stored(matches(identified(rows), PATTERNS).where(is_valid(F.col("kind"), F.col("value"))), "identifiers")
    flagged = stored(entities.select("row", "value").distinct().join(disclosing_terms(rows, entities), "value")
                     .groupBy("row", "term").agg(F.max("disclosure").alias("disclosure")), "terms")
    terms = matches(identified(rows).join(flagged.select("row").distinct(), "row", "left_semi"), {TERM: WORD})
    terms = terms.withColumn("term", F.lower("value")).join(flagged, ["row", "term"])
    return (entities.select("row", "kind", "start", "end", F.lit(False).alias("removed"))
            .unionByName(terms.select("row", "kind", "start", "end", (F.col("disclosure") >= REMOVED).alias("removed"))))


def numbered(docs: DataFrame, *more: Column) -> DataFrame:
    """A stored copy of ``docs`` as a struct ``doc``, with a number per row, since doc_id may repeat or be null, and ``more`` columns."""
    return stored(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row"), *more), "documents")


def hinted() -> Column:
    """Whether a text may hold an identifier."""
    return F.coalesce(F.col("text").rlike(HINT), F.lit(False)).alias("hinted")


def span_lists(docs: DataFrame) -> DataFrame:
    """Per document ``doc_id`` and ``found``: its spans as ``(order, start, end)``, sorted; order is the place in ``KINDS``."""
    rows = numbered(docs.select("doc_id", "text"), hinted())
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int") - 1
    lists = (find_spans(rows.select("row", "doc.text", "hinted")).groupBy("row")
             .agg(F.sort_array(F.collect_list(F.struct(order.alias("order"), "start", "end"))).alias("found")))
    return rows.select("row", "doc.doc_id").join(lists, "row", "left").select("doc_id", F.coalesce("found", F.array()).alias("found"))


def sanitised(docs: DataFrame) -> DataFrame:
    """``docs`` with placeholders for identifiers and disclosing terms; documents without any stay as they are."""
    rows = numbered(docs, hinted())
    spans = stored(find_spans(rows.select("row", "doc.text", "hinted")), "spans")
    order = Window.partitionBy("row").orderBy("start", F.desc("end"), "kind")
    done = F.coalesce(F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # Where spans overlap, the first one's placeholder stands for all.
    label = F.when(F.col("removed") | (F.col("start") < F.col("done")), "").otherwise(
        reduce(lambda c, k: c.when(F.col("kind") == k, PLACEHOLDERS[k]), PLACEHOLDERS, F))
    cuts = (spans.withColumn("done", done).withColumn("label", label).groupBy("row")
            .agg(F.sort_array(F.collect_list(F.struct("start", "end", "done", "label"))).alias("cuts")))
    text = F.col("doc.text")
    piece = lambda c: F.concat(F.substring(text, (c["done"] + 1).cast("int"), F.greatest(F.lit(0), c["start"] - c["done"]).cast("int")), c["label"])
    last = F.array_max(F.transform("cuts", lambda c: c["end"]))
    clean = F.concat(F.array_join(F.transform("cuts", piece), ""), F.substring(text, (last + 1).cast("int"), F.length(text)))
    changed = identified(rows).join(cuts, "row", "left").select(F.col("doc").withField("text", F.coalesce(clean, text)).alias("doc"))
    return changed.unionByName(rows.where("NOT hinted").select("doc")).select("doc.*")
