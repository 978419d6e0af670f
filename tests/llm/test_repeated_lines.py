from __future__ import annotations

import hashlib

import pytest

from shoplens.llm import repeated_lines as r

BLANKS = " \t\n\x0b\x0c\r"
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plainly(texts, least=10):
    """(n_lines, n_dropped, kept) of each document by a search through all lines."""
    split = {d: (t or "").split("\n") for d, t in texts.items()}
    first = {}
    for d in sorted(split):
        for line in split[d]:
            first.setdefault(line.strip(BLANKS).translate(LOWER), d)
    out = {}
    for d, lines in split.items():
        keys = [line.strip(BLANKS).translate(LOWER) for line in lines]
        kept = [line for line, k in zip(lines, keys, strict=True) if len(k) < least or first[k] == d]
        out[d] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_tables(spark, request, folder):
    path = request.getfixturevalue(folder)
    texts = {row["doc_id"]: row["text"] for row in spark.read.parquet(f"{path}/documents.parquet").collect()}
    rows = r.repeated_line_report(spark, path).collect()
    want = {(d, n, k, hashlib.sha256(t.encode()).hexdigest()) for d, (n, k, t) in plainly(texts).items()}
    assert len(rows) == len(texts) and {tuple(row) for row in rows} == want
    assert sum(row["n_dropped"] for row in rows) > 0


# Lines made up for the test.
MENU, NOTE = "Home | Shop | Contact", "All rights reserved"


def test_odd_rows(spark):
    texts = {
        5: f"{MENU}\n\x0b{MENU.upper()} \r\nshort\nown line of five\n", 3: f"  {MENU}\t\n{NOTE}", 9: None, 10: "", 11: "\n\n",
        12: f"short\n{NOTE}\n{NOTE}\nİstanbul ÄÖ one\n{MENU}", 13: "İSTANBUL ÄÖ ONE\ni̇stanbul äö one\n\x00" + NOTE, 14: NOTE * 5000 + "\n" + NOTE,
    }
    docs = spark.createDataFrame([(d, t, "x", 1) for d, t in texts.items()], "doc_id long, text string, keep string, place int")
    got = {row["doc_id"]: tuple(row)[1:] for row in r.without_repeated_lines(docs).collect()}
    assert got == plainly(texts)
    assert r.without_repeated_lines(docs.limit(0)).count() == 0


def test_rows_that_share_an_id_are_one_document(spark):
    rows = [(1, MENU), (1, MENU), (1, f"a\n{MENU}"), (None, NOTE), (2, f"b\n{NOTE}\n{MENU}"), (2, f"b\n{NOTE}\n{MENU}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(tuple(row) for row in r.without_repeated_lines(docs).collect() if row["doc_id"])
    assert got == [(1, 1, 0, MENU), (1, 1, 0, MENU), (1, 2, 0, f"a\n{MENU}"), (2, 3, 2, "b"), (2, 3, 2, "b")]


@pytest.mark.parametrize("common", [0, 1 << 20])
def test_common_lines_give_the_same_result_dealt_out_or_not(spark, monkeypatch, common):
    monkeypatch.setattr(r, "COMMON", common)
    texts = {d: f"{NOTE}\nline number {d % 7} of many\n{MENU if d % 3 else NOTE}\n{d}" for d in range(200)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {row["doc_id"]: tuple(row)[1:] for row in r.without_repeated_lines(docs).collect()} == plainly(texts)


def test_bitmaps_are_runs_of_kept_and_dropped_lines(spark):
    docs = spark.createDataFrame([(1, f"{MENU}\n{NOTE}"), (2, f"a\n{MENU}\n{NOTE}\nb\nc\n{MENU}\nd"), (3, MENU)], "doc_id long, text string")
    assert {row["doc_id"]: row["keep"] for row in r.keep_bitmaps(docs).collect()} == {2: [1, 2, 2, 1], 3: [0, 1]}
