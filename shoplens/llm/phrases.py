"""Phrases whose words occur together more often than chance has it, by stripes.

A stripe belongs to a prefix of words and counts the words that follow it. Tasks
count stripes within their texts, and stripes of the same prefix are added up
word by word. One structure then gives a phrase's extensions, the count of every
part of a phrase, and how often its most frequent extension occurs.

Every part of a frequent phrase is frequent. So phrases are counted by length,
and only those whose parts of a word less are frequent. After pairs, texts are
cut down to the runs where longer phrases can be. What is frequent reaches the
tasks as a bit map of fixed size; a place that two phrases share costs some
counting, but changes no result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.batches import text_slices
from shoplens.session import new_work_dir

#: Words of the longest phrase.
LONGEST = 5
#: Places of a bit map, 4 MB.
PLACES = 1 << 25
#: Different phrases that a task holds before it hands on their stripes.
HELD = 1_000_000
#: Rows of runs, of some thousand words each, that a task counts: about 130 MB.
RUNS = 4096
#: Stripes are split by next word if the prefix begins with a word that is over 1 / COMMON of all words.
COMMON = 1000

UNKNOWN_LANGUAGE = "und"
_TO = bytearray(range(256))
_TO[ord("A") : ord("Z") + 1] = b"abcdefghijklmnopqrstuvwxyz"
for _end in b".,;:!?\n\x0b\x0c\r":
    _TO[_end] = ord("\n")
_TO[ord("\t")] = ord(" ")

STRIPES = "prefix array<long>, part int, next array<long>, counts array<long>"
STRIPE_SCHEMA = pa.schema([
    ("prefix", pa.list_(pa.int64())), ("part", pa.int32()), ("next", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64()))])


def words_of(texts: list[bytes]) -> list[bytes]:
    """All words in order; \\n stands where a phrase can't go on."""
    data = b"\n".join(texts).translate(bytes(_TO)).replace(b"\n", b" \n ")
    return list(filter(None, data.split(b" ")))


def word_codes(words: list[bytes], lang: str, seed: int) -> np.ndarray:
    """An odd 64-bit hash of each word and its language; 0 for \\n."""
    code = partial(xxhash.xxh64_intdigest, seed=xxhash.xxh64_intdigest(lang.encode("utf-8", "surrogatepass"), seed=seed))
    codes = np.fromiter(map(code, words), np.uint64, len(words)).view(np.int64) | 1
    codes[codes == np.uint64(code(b"\n")).astype(np.int64) | 1] = 0
    return codes


def texts_by_language(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """Texts in groups of some megabytes and one language."""
    for batch in text_slices(batches, max_bytes=8 << 20):
        langs = pc.fill_null(batch.column("lang").cast(pa.string()), UNKNOWN_LANGUAGE)
        texts = pc.fill_null(batch.column("text").cast(pa.binary()), b"")
        for lang in pc.unique(langs).to_pylist():
            yield lang, texts.filter(pc.equal(langs, lang)).to_pylist()


def count_words(docs: DataFrame, seed: int) -> DataFrame:
    """The stripe of the empty prefix: (code, lang, word, n, clash) for every word, clash if another word has its code."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, texts in texts_by_language(batches):
            counts = Counter(words_of(texts))
            counts.pop(b"\n", None)
            words = list(counts)
            yield pa.record_batch([
                pa.array(word_codes(words, lang, seed)), pa.array([lang] * len(words), pa.string()),
                pa.array(words, pa.binary()), pa.array(counts.values(), pa.int64()),
            ], ["code", "lang", "word", "n"])

    found = docs.mapInArrow(count, "code long, lang string, word binary, n long")
    one = F.struct("lang", "word")
    return found.groupBy("code").agg(F.min(one).alias("one"), F.max(one).alias("other"), F.sum("n").alias("n")).select(
        "code", "one.*", "n", (F.col("one") != F.col("other")).alias("clash"))


def bit_map(places: DataFrame) -> np.ndarray:
    """Bits that are set at the given ``place``s, all under PLACES. Its size doesn't depend on the rows."""
    at = F.col("place") + 1
    parts = places.groupBy(F.expr("bitmap_bucket_number(place + 1)").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits"))
    out = np.zeros(PLACES // 8, np.uint8)
    for row in parts.toLocalIterator():
        start = (row["part"] - 1) * 4096
        out[start : start + 4096] = np.frombuffer(row["bits"], np.uint8)
    return out


def place(words: list) -> Column | np.ndarray:
    """Where a phrase of up to four words stands in a bit map. Codes are hashes, so their own bits will do."""
    if isinstance(words[0], Column):
        mixed = reduce(lambda found, word: F.shiftright(found, 12).bitwiseXOR(word), words)
        return F.shiftright(mixed, 1).bitwiseAND(F.lit(PLACES - 1))
    return (reduce(lambda found, word: found >> 12 ^ word, words) >> 1) & (PLACES - 1)


def frequent_phrases(codes: np.ndarray, size: int, bits: np.ndarray) -> np.ndarray:
    """For each place in ``codes`` whether a phrase of ``size`` words that may be frequent begins there."""
    if len(codes) < size:
        return np.zeros(0, bool)
    words = [codes[n : len(codes) - size + 1 + n] for n in range(size)]
    at = place(words)
    whole = np.logical_and.reduce([w != 0 for w in words])
    return (bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool) & whole


def gathered(rows: Iterable[np.ndarray], enough: int = 1_000_000) -> Iterator[np.ndarray]:
    """Rows of codes put together, with a 0 between them."""
    held, size = [], 0
    for codes in rows:
        held += [codes, np.zeros(1, np.int64)]
        size += len(codes) + 1
        if size >= enough:
            yield np.concatenate(held)
            held, size = [], 0
    if held:
        yield np.concatenate(held)


def text_codes(seed: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[np.ndarray]]:
    return lambda batches: gathered(word_codes(words_of(texts), lang, seed) for lang, texts in texts_by_language(batches))


def stored_codes(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return gathered(codes.values.to_numpy() for batch in batches for codes in batch.column("codes"))


def frequent_runs(docs: DataFrame, seed: int, bits: np.ndarray) -> DataFrame:
    """(codes): what is left of the texts when only runs of frequent pairs stay, with a 0 between runs."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for codes in text_codes(seed)(batches):
            good = np.append(frequent_phrases(codes, 2, bits), False)
            inside = good.copy()
            inside[1:] |= good[:-1]
            # The last word of a run isn't followed by a frequent pair; a 0 goes behind it.
            ends = np.flatnonzero(inside & ~good)
            kept = np.insert(codes, ends + 1, 0)[np.insert(inside, ends + 1, True)]
            # Rows of some thousand words, cut between runs.
            zeros = np.flatnonzero(kept == 0) + 1
            rows = np.unique(zeros[np.searchsorted(zeros, np.arange(4096, len(kept), 4096))]) if len(kept) else zeros
            rows = np.unique(np.append(rows, len(kept)))
            if len(kept):
                yield pa.record_batch([lists(kept, rows)], ["codes"])

    return docs.mapInArrow(cut, "codes array<long>")


def lists(values: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(values))


def added_up(found: np.ndarray, counts: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Different phrases in order, and their counts, of phrases in rows that occur ``counts`` times (None: once)."""
    order = np.lexsort(found.T[::-1])
    found = found[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]).any(1)
    entries = np.flatnonzero(new)
    counts = np.diff(np.append(entries, len(found))) if counts is None else np.add.reduceat(counts[order], entries)
    return found[entries], counts


def combined(groups: Iterable[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Phrases of several groups of texts added up, as long as no more than about HELD different ones are held."""
    held, size = [], 0
    for found in groups:
        held.append(added_up(found, None))
        size += len(held[-1][0])
        if size > HELD:
            held = [added_up(*map(np.concatenate, zip(*held)))]
            size = len(held[0][0])
            # With less than half of the room free, adding up again and again would cost more than it saves.
            if 2 * size > HELD:
                yield held.pop()
                size = 0
    if held:
        yield held[0] if len(held) == 1 else added_up(*map(np.concatenate, zip(*held)))


def stripes(found: np.ndarray, counts: np.ndarray | None, common: np.ndarray) -> pa.RecordBatch:
    """The stripes of phrases, one in each row of ``found``, that occur ``counts`` times (None: once)."""
    return ordered_stripes(*added_up(found, counts), common)


def ordered_stripes(found: np.ndarray, counts: np.ndarray, common: np.ndarray) -> pa.RecordBatch:
    """The stripes of different phrases that are in order."""
    # Parts follow the order of the next words, so that stripes come out in the order that they are sorted in.
    part = np.where(np.isin(found[:, 0], common), (found[:, -1] >> 58) + 32, 0)
    head = np.ones(len(found), bool)
    head[1:] = (found[1:, :-1] != found[:-1, :-1]).any(1) | (part[1:] != part[:-1])
    groups, width = np.flatnonzero(head), found.shape[1] - 1
    ends = np.append(groups[1:], len(found))
    return pa.record_batch([
        lists(found[groups, :-1].ravel(), np.arange(1, len(groups) + 1) * width), pa.array(part[groups], pa.int32()),
        lists(np.ascontiguousarray(found[:, -1]), ends), lists(counts, ends),
    ], schema=STRIPE_SCHEMA)


def count_phrases(
    source: DataFrame, read: Callable[[Iterable[pa.RecordBatch]], Iterator[np.ndarray]], size: int,
    bits: np.ndarray, common: np.ndarray, least: int,
) -> DataFrame:
    """(phrase, n) for phrases of ``size`` words that occur ``least`` times.

    ``bits`` has the frequent phrases of a word less; both such parts of a
    phrase must be among them. Tasks make stripes, which then meet by prefix.
    They arrive one after the other, so only the last one of a batch is held
    back. Its size is that of the words that follow the prefix.
    """

    def candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for codes in read(batches):
            good = frequent_phrases(codes, size - 1, bits)
            at = np.flatnonzero(good[:-1] & good[1:])
            if len(at):
                yield codes[at[:, None] + np.arange(size)]

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found, counts in combined(candidates(batches)):
            yield ordered_stripes(found, counts, common)

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = pa.RecordBatch.from_pylist([], STRIPE_SCHEMA)
        for batch in batches:
            both = pa.Table.from_batches([held, batch.cast(STRIPE_SCHEMA)]).combine_chunks()
            if len(both):
                prefix, _, following, counts = (c.combine_chunks() for c in both.columns)
                heads = prefix.flatten().to_numpy().reshape(-1, size - 1).repeat(pc.list_value_length(following).to_numpy(), 0)
                whole = stripes(np.column_stack([heads, following.flatten().to_numpy()]), counts.flatten().to_numpy(), common)
                held = whole.slice(len(whole) - 1)
                yield whole.slice(0, len(whole) - 1)
        yield held

    found = source.mapInArrow(count, STRIPES).repartition("prefix", "part").sortWithinPartitions("prefix", "part")
    entries = found.mapInArrow(add, STRIPES).select("prefix", F.explode(F.arrays_zip("next", "counts")).alias("entry"))
    return entries.filter(F.col("entry.counts") >= least).select(
        F.concat("prefix", F.array("entry.next")).alias("phrase"), F.col("entry.counts").alias("n"))


def phrase_counts(docs: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """Stored tables: (code, lang, word, n) of every word, and (phrase, n) of all phrases of 1 to LONGEST words that occur ``least`` times.

    A phrase is an array of codes. If two words share a code that is frequent,
    all words get new codes.
    """
    spark, seed = docs.sparkSession, 0

    def stored(frame: DataFrame, name: str) -> DataFrame:
        path = new_work_dir(spark, name)
        frame.write.parquet(path)
        return spark.read.parquet(path)

    while True:
        words = stored(count_words(docs, seed), "words")
        frequent = words.filter(F.col("n") >= least)
        if frequent.filter("clash").isEmpty():
            break
        seed += 1
    total = words.agg(F.sum("n")).first()[0] or 0
    # Fewer than COMMON words can be that common.
    common = np.array([r["code"] for r in words.filter(F.col("n") * COMMON > total).select("code").collect()], np.int64)
    source, read = docs, text_codes(seed)
    counts = last = frequent.select(F.array("code").alias("phrase"), "n")
    for size in range(2, LONGEST + 1):
        bits = bit_map(last.select(place([F.get("phrase", F.lit(n)) for n in range(size - 1)]).alias("place")))
        if size == 3:
            runs, read = stored(frequent_runs(docs, seed, bits), "runs"), stored_codes
            # Each task makes its own stripe of a prefix, so few large tasks hand on fewer than many small ones.
            source = runs.coalesce(max(spark.sparkContext.defaultParallelism, runs.count() // RUNS))
        last = stored(count_phrases(source, read, size, bits, common, least), "phrases")
        counts = counts.union(last)
    return words, counts


def collocations(docs: DataFrame, least: int = 100, percent: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than their parts would meet by chance.

    ``docs`` has text and lang; other columns are ignored. Null texts are empty,
    and a null lang is ``und``. A-Z are lower-cased, phrases end at
    ``.,;:!?`` and line breaks, and words at blanks and tabs. Candidates have 2
    to LONGEST words and occur ``least`` times, repeated rows and overlaps included. A
    candidate's score is floor(1000 a n / (l r)) at the cut where that is lowest
    (ties: the first one), with a, l and r occurrences of the phrase and of both
    parts, and n words in the language. Phrases inside a longer candidate with at
    least ``percent`` of their occurrences are left out. Whole texts count, in
    groups of some megabytes; a longer text is held as a whole.

    Returns lang, rank, phrase, a, l, r, n and score.
    """
    words, counts = phrase_counts(docs.select("text", "lang"), least)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    phrases = counts.filter(F.size("phrase") > 1).withColumnRenamed("n", "a")

    size = F.size("phrase")
    cuts = phrases.select("phrase", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "*", F.slice("phrase", F.lit(1), F.col("k")).alias("left"), F.slice("phrase", F.col("k") + 1, size - F.col("k")).alias("right"))
    cuts = cuts.join(counts.select(F.col("phrase").alias("left"), F.col("n").alias("l")), "left")
    cuts = cuts.join(counts.select(F.col("phrase").alias("right"), F.col("n").alias("r")), "right")
    # A phrase within a longer one lies within one that has a word more and occurs at least as often.
    inner = phrases.filter(size > 2).select("a", F.explode(F.array(
        F.slice("phrase", F.lit(1), size - 1), F.slice("phrase", F.lit(2), size - 1))).alias("phrase"))
    longest = inner.groupBy("phrase").agg(F.max("a").alias("within"))
    first = words.select(F.col("code").alias("first"), "lang").join(totals, "lang")
    scored = cuts.withColumn("first", F.get("phrase", F.lit(0))).join(first, "first").join(longest, "phrase", "left").filter(
        F.col("within").isNull() | (100 * F.col("within") < percent * F.col("a")))
    exact = {c: F.col(c).cast("decimal(18,0)") for c in "alrn"}
    scored = scored.withColumns(exact).withColumn("score", F.expr("(1000BD * a * n) div (l * r)"))
    best = scored.groupBy("phrase", "lang", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("best"))

    spelled = phrases.select("phrase", F.posexplode("phrase").alias("at", "code")).join(words.select("code", "word"), "code")
    spelled = spelled.groupBy("phrase").agg(F.array_sort(F.collect_list(F.struct("at", F.col("word").cast("string").alias("word")))).alias("words"))
    named = best.join(spelled, "phrase").select(
        "lang", F.array_join("words.word", " ").alias("phrase"),
        *(F.col(c).cast("long").alias(c.split(".")[-1]) for c in ("a", "best.l", "best.r", "n", "best.score")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = named.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def corpus_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of each language of the documents."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
