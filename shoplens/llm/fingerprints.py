"""Document fingerprints after the I-Match scheme, in DataFrame functions only.

Words that occur in very many documents say little, and words that hardly occur
elsewhere change with every edit. The words in between form the lexicon. A
fingerprint has a signature for each of many random subsets of it: the hash of
the document's sorted distinct words in that subset. An edit changes the
signatures of the subsets that it touches and leaves the others.

Long documents have words in every subset that isn't small, short ones only in
large subsets, so the subsets come in several sizes. Likeness is the share of
equal signatures at the size where it is highest.

Texts with few lexicon words are told apart by all their words. An edit can take
a text across that limit, so every fingerprint also has signatures of all words,
and these are compared if either text has too few of the lexicon.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.session import new_work_dir

#: Classes that words are hashed to; a word's document frequency is that of its class.
CLASSES = 1 << 18
#: Shares of all documents between which a word belongs to the lexicon.
RARE, COMMON = 0.003, 0.1
#: Sizes of subsets, each a quarter of the one before, and subsets of each size.
SIZES, SUBSETS = 4, 16
#: Documents with fewer lexicon words have no signatures of these.
FEWEST = 8
#: Neighbouring ids that share a group when each document is paired with the next.
GROUP_BITS = 11


def terms(text: Column) -> Column:
    """Hashes of the distinct words of a text."""
    words = F.split(F.translate(F.coalesce(text, F.lit("")), "\n\r\t", "   "), " ")
    return F.array_distinct(F.transform(words, lambda w: F.xxhash64(w)))


def lexicon(docs: DataFrame) -> bytes:
    """A byte for each class of words: 1 if its document frequency lies within the band.

    At most ``CLASSES`` counts leave a task, whatever the vocabulary.
    """
    classes = F.array_distinct(F.transform(terms(F.col("text")), lambda h: F.pmod(h, F.lit(CLASSES)).cast("int")))
    counts = docs.select(F.explode(classes).alias("class")).groupBy("class").count()
    total = docs.count()
    chosen = counts.filter(F.col("count").between(max(2, RARE * total), max(2, COMMON * total))).select("class")
    flags = bytearray(CLASSES)
    for row in chosen.collect():
        flags[row["class"]] = 1
    return bytes(flags)


def with_signatures(frame: DataFrame, text: str, name: str, flags: bytes) -> DataFrame:
    """``frame`` with a column of arrays of signatures; 0 stands for a subset without words of the text.

    The first ``SIZES`` arrays are of lexicon words, as many more of all words.
    Each step is a column of its own, so that Spark works it out once per row.
    """
    known = F.lit(flags)
    lexical = F.filter(
        "_terms", lambda h: known.substr(F.pmod(h, F.lit(CLASSES)).cast("int") + 1, F.lit(1)) == F.lit(b"\x01"))
    # Bits of a word's hash say which subset of the largest size it is in, and whether it is in smaller ones.
    def of_size(words: str, size: int) -> Column:
        return F.filter(words, lambda h: F.shiftright(h, 24).bitwiseAND(F.lit((1 << 2 * size) - 1)) == 0)

    numbers = F.sequence(F.lit(0), F.lit(SUBSETS - 1))
    empty = 42  # what the hash of an empty array is
    hashes = F.transform("_sizes", lambda kept: F.transform(
        numbers, lambda n: F.xxhash64(F.filter(kept, lambda h: F.shiftright(h, 20).bitwiseAND(F.lit(SUBSETS - 1)) == n))))
    short = F.transform(hashes, lambda own: F.transform(
        own, lambda h: F.when(h == empty, 0).otherwise(h.bitwiseAND(F.lit(0xFFFF)) + 1).cast("int")))
    steps = {
        "_terms": F.array_sort(terms(F.col(text))), "_lexical": lexical,
        "_kept": F.when(F.size("_lexical") >= FEWEST, F.col("_lexical")).otherwise(F.array().cast("array<long>")),
        "_sizes": F.array(*(of_size(words, size) for words in ("_kept", "_terms") for size in range(SIZES))), name: short,
    }
    for step, value in steps.items():
        frame = frame.withColumn(step, value)
    return frame.drop("_terms", "_lexical", "_kept", "_sizes")


def spelled(found: Column) -> Column:
    """Signatures as a string."""
    return F.array_join(F.transform(F.flatten(found), lambda s: F.hex(s)), ".")


def likeness(left: Column, right: Column) -> Column:
    """From 0 to 1: the share of equal signatures at the size of subsets where it is highest."""

    def share(a: Column, b: Column) -> Column:
        state = F.zip_with(a, b, lambda x, y: F.when((x == 0) & (y == 0), 0).when(x == y, 101).otherwise(1))
        total = F.aggregate(state, F.lit(0), lambda n, s: n + s)  # equal ones count in hundreds
        return F.floor(total / 100) / F.greatest(total % 100, F.lit(4))

    best = F.array_max(F.zip_with(left, right, share))
    return F.when(left == right, F.lit(1.0)).otherwise(F.least(best, F.lit(1.0))).cast("double")


def text_likeness(left: Column, right: Column) -> Column:
    """Likeness by lexicon words if both texts have enough of them, else by all words."""
    both = (F.array_max(left[0]) > 0) & (F.array_max(right[0]) > 0)
    first = F.when(both, 1).otherwise(SIZES + 1)
    return likeness(F.slice(left, first, SIZES), F.slice(right, first, SIZES))


def previous_keys(keys: DataFrame, low: int, high: int) -> DataFrame:
    """(key, previous): for each of the distinct integers ``key`` the next smaller one, null for the smallest.

    Keys meet in groups of neighbours. Only each group's ends go on to the
    next round, so no task sees more keys than a group can hold, however the
    keys are spread. ``low`` and ``high`` bound the keys.
    """
    group = F.shiftright("key", GROUP_BITS)
    if high - low < 1 << GROUP_BITS:
        return keys.select("key", F.lag("key").over(Window.partitionBy(F.lit(0)).orderBy("key")).alias("previous"))
    inner = keys.select("key", group.alias("group"), F.lag("key").over(Window.partitionBy(group).orderBy("key")).alias("within"))
    ends = keys.groupBy(group.alias("group")).agg(F.max("key").alias("last"))
    before = previous_keys(ends.select(F.col("group").alias("key")), low >> GROUP_BITS, high >> GROUP_BITS)
    lasts = before.join(ends.select(F.col("group").alias("previous"), "last"), "previous").select(F.col("key").alias("group"), "last")
    return inner.join(lasts, "group", "left").select("key", F.coalesce("within", "last").alias("previous"))


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` with a struct ``next``: ``columns`` of the row with the next larger doc_id.

    The last row gets the first. ``doc_id`` must be a unique integer, not null.
    Each row moves once, and the first of each group of neighbours twice.
    """
    spark = docs.sparkSession
    low, high = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    if low is None:
        return docs.withColumn("next", F.struct(*columns))
    group = F.shiftright("doc_id", GROUP_BITS)
    ends = docs.groupBy(group.alias("group")).agg(F.min("doc_id").alias("doc_id"))
    path = new_work_dir(spark, "group-starts")
    before = previous_keys(ends.select(F.col("group").alias("key")), low >> GROUP_BITS, high >> GROUP_BITS)
    ends.join(before, ends["group"] == before["key"]).select(
        "doc_id", F.coalesce("previous", F.lit(high >> GROUP_BITS)).cast("long").alias("_also")
    ).write.parquet(path)
    starts = spark.read.parquet(path)
    places = F.array(F.struct(group.cast("long").alias("group"), F.lit(False).alias("guest")))
    both = F.when(F.col("_also").isNull(), places).otherwise(
        F.concat(places, F.array(F.struct(F.col("_also").alias("group"), F.lit(True).alias("guest")))))
    placed = docs.join(starts, "doc_id", "left").withColumn("_place", F.explode(both)).drop("_also")
    neighbours = Window.partitionBy("_place.group").orderBy("_place.guest", "doc_id")
    return placed.withColumn("next", F.lead(F.struct(*columns)).over(neighbours)).filter("not _place.guest").drop("_place")


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, and how well they stand an edit.

    The edited text has its last quarter replaced by the beginning of the next
    document. Compares each fingerprint with the edited text's and with the
    next document's.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    flags = lexicon(docs)
    found = with_next(with_signatures(docs, "text", "own", flags), ["text", "own"])
    size = F.length("text")
    cut = F.floor(size / 4).cast("int")
    edited = F.concat(F.expr("substring(text, 1, length(text) - cast(floor(length(text) / 4) as int))"), F.substr("next.text", F.lit(1), cut))
    found = found.select("doc_id", size.cast("long").alias("n_chars"), edited.alias("edited"), "own", F.col("next.own").alias("after"))
    found = with_signatures(found, "edited", "changed", flags)
    return found.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), spelled(F.col("own")).alias("fingerprint"),
        spelled(F.col("changed")).alias("edited_fingerprint"), text_likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        text_likeness(F.col("own"), F.col("after")).alias("near_next"),
    )
