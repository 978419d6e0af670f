from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm import fingerprints as f


def check(rows, texts):
    ids = sorted(texts)
    following = dict(zip(ids, [*ids[1:], ids[0]], strict=True)) if ids else {}
    prints, seen = {r["doc_id"]: r for r in rows}, {}
    assert sorted(r["doc_id"] for r in rows) == ids
    for i in ids:
        text, after, row = texts[i] or "", texts[following[i]] or "", prints[i]
        n = len(text) // 4
        assert row["n_chars"] == len(text)
        assert row["edited_sha256"] == hashlib.sha256((text[: len(text) - n] + after[:n]).encode()).hexdigest()
        assert seen.setdefault(text, row["fingerprint"]) == row["fingerprint"]
        assert 0 <= row["near_edited"] <= 1 and 0 <= row["near_next"] <= 1


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_tables(spark, request, folder):
    path = request.getfixturevalue(folder)
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{path}/documents.parquet").collect()}
    rows = f.edited_fingerprints(spark, path).collect()
    check(rows, texts)
    near, other = (np.array([r[c] for r in rows]) for c in ("near_edited", "near_next"))
    print(np.quantile(near, [0.01, 0.1, 0.5]), np.quantile(other, [0.5, 0.9, 0.99]), (near > other).mean())
    assert (near > other).mean() > 0.95


def test_next_rows_of_scattered_ids(spark):
    ids = [-5_000_000_000, -3, 0, 1, 2047, 2048, 9_000_000, 7_000_000_000_000, 7_000_000_000_001]
    docs = spark.createDataFrame([(i, str(i)) for i in ids], "doc_id long, text string")
    got = {r["doc_id"]: r["next"]["text"] for r in f.with_next(docs, ["text"]).collect()}
    assert got == {i: str(n) for i, n in zip(ids, [*ids[1:], ids[0]], strict=True)}
    assert f.with_next(docs.limit(0), ["text"]).count() == 0
    one = f.with_next(docs.filter("doc_id = 0"), ["text"]).collect()
    assert [r["next"]["text"] for r in one] == ["0"]


def test_likeness_counts_equal_subsets(spark):
    row = spark.range(1).select(
        *(F.lit([[1, 2, 3, 4, 5], [0, 0, 0, 0, 0]]).alias("a"), F.lit([[1, 2, 3, 9, 8], [0, 0, 0, 0, 0]]).alias("b"))
    ).select(f.likeness(F.col("a"), F.col("b")), f.likeness(F.col("a"), F.col("a"))).first()
    assert tuple(row) == (0.6, 1.0)


def test_an_edit_across_the_limit_of_lexicon_words_keeps_likeness(spark):
    words = [f"w{n}" for n in range(100)]
    flags = bytearray(f.CLASSES)
    lexical = spark.createDataFrame([(" ".join(words[: f.FEWEST]),)], "text string").select(f.terms(F.col("text"))).first()[0]
    for h in lexical:
        flags[h % f.CLASSES] = 1
    texts = spark.createDataFrame([(" ".join(words), " ".join(words[1:]))], "a string, b string")
    both = f.with_signatures(f.with_signatures(texts, "a", "left", bytes(flags)), "b", "right", bytes(flags))
    found = both.select("left", "right", f.text_likeness(F.col("left"), F.col("right")).alias("near")).first()
    assert any(found["left"][0]) and not any(found["right"][0])
    assert found["near"] > 0.9
