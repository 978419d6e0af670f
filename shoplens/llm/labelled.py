"""Bounded samples of labelled documents for fitting small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str | Column, folds: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo the number of folds."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary") if isinstance(doc_id, str) else doc_id) % folds


def sample_texts(docs: DataFrame, labels: DataFrame, label: str, each: int) -> list[tuple[str, int]]:
    """Up to ``each`` distinct texts of either label (0 and 1), the same on every run.

    ``labels`` has doc_id and ``label``; rows without a label are left out.
    Ids are chosen by their hash before any text is read, so at most twice
    ``each`` ids and texts reach the driver.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("y")).filter("y in (0, 1) and doc_id is not null")
    ids = {}
    for value in (0, 1):
        chosen = known.filter(F.col("y") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(each)
        ids |= {r["doc_id"]: value for r in chosen.collect()}
    if not ids:
        return []
    wanted = docs.sparkSession.createDataFrame([(k,) for k in ids], docs.select("doc_id").schema)
    rows = docs.select("doc_id", "text").join(F.broadcast(wanted), "doc_id").filter("text is not null").collect()
    by_text = {r["text"]: ids[r["doc_id"]] for r in sorted(rows, key=lambda r: r["doc_id"])}
    return list(by_text.items())
