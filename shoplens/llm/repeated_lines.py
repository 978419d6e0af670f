"""Removal of lines that an earlier document has, in DataFrame functions only.

Texts don't move while lines are compared: a line is its hash, its document and
its place. These are range-partitioned by hash and sorted by document and place,
so that one pass over each group tells its first document from later ones. The
result is a compressed bitmap for each document that loses lines, which is then
laid over the text.

A very common line would be one group. Such lines are dealt out by document
first, and only the first document of each part goes on to a second comparison.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.session import new_work_dir

BLANKS = " \t\n\x0b\x0c\r"
#: Classes that hashes are counted by. Lines of a class with over ``COMMON`` times its share are dealt out to ``PARTS``.
CLASSES, COMMON, PARTS = 1 << 16, 4, 1 << 10


def split_lines(text: str) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_places(docs: DataFrame, least_chars: int) -> DataFrame:
    """(doc_id, text_key, place, h1, h2): a row for each line whose key has ``least_chars`` characters."""
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.posexplode(split_lines("text")).alias("place", "line"))
    keys = lines.withColumn("key", F.translate(F.btrim("line", F.lit(BLANKS)), ascii_uppercase, ascii_lowercase))
    return keys.filter(F.length("key") >= least_chars).select(
        "doc_id", "text_key", "place", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))


def later_lines(places: DataFrame) -> DataFrame:
    """The rows of stored ``places`` whose line also stands in a document with a smaller doc_id."""
    spark = places.sparkSession
    number = F.pmod("h1", F.lit(CLASSES)).alias("class")
    common = places.groupBy(number).count().filter(F.col("count") * CLASSES > COMMON * places.count())
    # At most CLASSES / COMMON rows, whatever the input.
    dealt = places.withColumn("class", number).join(F.broadcast(common), "class", "left").withColumn(
        "part", F.when(F.col("count").isNotNull(), F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)) + 1).otherwise(0)
    ).drop("class", "count")

    def first_document(*groups: str) -> Column:
        return F.first("doc_id").over(Window.partitionBy(*groups).orderBy("doc_id", "place").rowsBetween(Window.unboundedPreceding, 0))

    later = ~F.col("doc_id").eqNullSafe(F.col("first"))
    ordered = dealt.repartitionByRange("h1", "h2", "part").withColumn("first", first_document("h1", "h2", "part"))
    path = new_work_dir(spark, "later-lines")
    ordered.withColumn("later", later).filter("later or part > 0").drop("first").write.parquet(path)
    found = spark.read.parquet(path)
    between_parts = found.filter("not later").withColumn("first", first_document("h1", "h2")).filter(later)
    return found.filter("later").select(places.columns).union(between_parts.select(places.columns))


def keep_bitmaps(docs: DataFrame, least_chars: int = 10) -> DataFrame:
    """(doc_id, text_key, keep) for each document that loses lines.

    ``keep`` is a run-length coded bitmap over the lines of the text: how many
    are kept, how many dropped, how many kept and so on; all lines after the
    last run are kept. ``text_key`` is xxhash64 of the text.
    """
    path = new_work_dir(docs.sparkSession, "lines")
    line_places(docs, least_chars).write.parquet(path)
    dropped = later_lines(docs.sparkSession.read.parquet(path))
    at = dropped.groupBy("doc_id", "text_key").agg(F.array_sort(F.collect_set("place")).alias("at"))
    ends = at.select(
        "doc_id", "text_key",
        F.filter("at", lambda p, i: (i == 0) | (F.get("at", i - 1) != p - 1)).alias("starts"),
        F.filter("at", lambda p, i: (i == F.size("at") - 1) | (F.get("at", i + 1) != p + 1)).alias("ends"),
    )
    runs = F.transform("starts", lambda start, i: F.array(
        start - F.when(i == 0, 0).otherwise(F.get("ends", i - 1) + 1), F.get("ends", i) - start + 1))
    return ends.select("doc_id", "text_key", F.flatten(runs).alias("keep"))


def without_repeated_lines(docs: DataFrame, least_chars: int = 10) -> DataFrame:
    """Texts without the lines that a document with a smaller doc_id has.

    ``docs`` has doc_id and text; other columns are ignored. Lines end at \\n
    and are compared without white space at both ends and with A-Z in lower
    case; keys under ``least_chars`` characters never count as repeated. The
    first document keeps a line as often as it has it. Rows that share a doc_id
    are one document, and a null doc_id comes before all others. Null and empty
    texts have one empty line. A very long text is only held by the tasks that
    read it and that rebuild it.

    Returns per row doc_id, n_lines, n_dropped and kept: the other lines, joined by \\n.
    """
    bitmaps = keep_bitmaps(docs, least_chars).withColumnRenamed("doc_id", "_doc")
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("_key"))
    found = texts.join(bitmaps, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("_key") == F.col("text_key")), "left")
    # Columns of their own, so that Spark doesn't work them out again for each line.
    found = found.select(
        "doc_id", split_lines("text").alias("lines"),
        F.flatten(F.transform("keep", lambda n, i: F.array_repeat(i % 2 == 0, n))).alias("flags"),
    )
    kept = F.filter("lines", lambda _, i: F.coalesce(F.get("flags", i), F.lit(True)))
    dropped = F.coalesce(F.size(F.filter("flags", lambda keep: ~keep)), F.lit(0))
    return found.select(
        "doc_id", F.size("lines").cast("long").alias("n_lines"),
        F.when(F.col("flags").isNull(), 0).otherwise(dropped).cast("long").alias("n_dropped"),
        F.array_join(F.when(F.col("flags").isNull(), F.col("lines")).otherwise(kept), "\n").alias("kept"),
    )


def repeated_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the lines of earlier ones, such as menus and licence lines."""
    found = without_repeated_lines(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
