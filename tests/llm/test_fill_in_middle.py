from __future__ import annotations

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoplens.llm import fill_in_middle as f

TOKEN = re.compile("[\x20\x09-\x0d]*[^\x20\x09-\x0d]+|[\x20\x09-\x0d]+")


def plainly(doc_id, text, share=50, spm=80):
    """The same by string slices: n, form, prefix_chars, middle_chars and output."""
    text = text or ""
    tokens = TOKEN.findall(text)
    drawn = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(drawn[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= share:
        return len(tokens), "plain", None, None, text
    low, high = sorted((h[0] % (len(tokens) + 1), h[1] % (len(tokens) + 1)))
    prefix, middle, suffix = ("".join(tokens[a:b]) for a, b in ((0, low), (low, high), (high, None)))
    form = "spm" if h[3] % 100 < spm else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(tokens), form, len(prefix), len(middle), output


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_tables(spark, request, folder):
    path = request.getfixturevalue(folder)
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{path}/documents.parquet").collect()}
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    want = {(d, *(row := plainly(d, t))[:4], digest(row[4]), digest(t)) for d, t in texts.items()}
    rows = [tuple(r) for r in f.fill_in_middle_report(spark, path).collect()]
    assert len(rows) == len(texts) and set(rows) == want
    assert {r[2] for r in rows} == {"plain", "psm", "spm"}


@settings(max_examples=300, deadline=None)
@given(st.integers(0, 40), st.text(st.sampled_from("ab \t\n\x0b\r<PSM>é🙂\xa0"), max_size=30))
def test_any_text_is_restored(doc_id, text):
    table, *facts = f.Draw(share=100).arranged(doc_id, text.encode())
    assert (*facts, table.joined().decode()) == plainly(doc_id, text, 100)
    assert f.restored(table.joined(), facts[1]).joined().decode() == text
    assert table.sha256() == hashlib.sha256(table.joined()).hexdigest()


def test_odd_rows(spark):
    texts = [(1, None), (2, ""), (3, "a <M> b c d"), (4, "one two three " * 100_000), (4, "one two three " * 100_000), (5, "  "), (6, "x")]
    docs = spark.createDataFrame([(d, t, "x", None) for d, t in texts], "doc_id long, text string, form string, output int")
    rows = f.restore_texts(f.fill_in_middle(docs, f.Draw(share=100))).collect()
    assert sorted((r["doc_id"], r["text"]) for r in rows) == sorted((d, t or "") for d, t in texts)
    assert all((r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) == plainly(r["doc_id"], r["text"], 100) for r in rows)
    assert f.fill_in_middle(docs.limit(0)).count() == 0
    without_id = spark.createDataFrame([(None, "a b c")], "doc_id long, text string")
    assert f.restore_texts(f.fill_in_middle(without_id)).first()["text"] == "a b c"


def test_a_cut_must_lie_inside():
    with pytest.raises(ValueError):
        f.PieceTable.of(b"abc").cut(4)
