from __future__ import annotations

import os
import zlib
from functools import lru_cache

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shoplens.llm.packing import WordEncoder, choose_cuts, pack_documents, packed_documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 5), st.integers(0, 9)), min_size=1, max_size=12), st.integers(5, 9))
def test_cuts_cost_least(steps, size):
    places, penalties = np.cumsum([s for s, _ in steps]).tolist(), [p for _, p in steps]
    at = dict(zip(places, penalties, strict=True))

    @lru_cache
    def least(end):
        return 0 if end == 0 else min(least(p) + size - (end - p) + at[end] for p in [0, *places] if end - size <= p < end)

    cuts = choose_cuts(places, penalties, size)
    assert cuts[-1] == places[-1] and max(np.diff([0, *cuts])) <= size
    assert sum(size - d for d in np.diff([0, *cuts])) + sum(at[c] for c in cuts) == least(places[-1])


ENCODER, LIBRARY = WordEncoder(PATH), Tokenizer.from_file(PATH)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from([*"aBé1'.s!,-<|>Σ\u0301\u0338²中 \n", "<|endoftext|>", "'ll", "..."]), max_size=12).map("".join))
def test_words_encode_as_the_whole_text(text):
    assert ENCODER.encode(text).tolist() == LIBRARY.encode(text, add_special_tokens=False).ids


def check(pieces, texts, size):
    """Every id lies in one piece, and pieces fill their sequences without gaps."""
    library = Tokenizer.from_file(PATH)
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p["doc_id"], []).append(p)
        by_sequence.setdefault(p["sequence_id"], []).append(p)
    for doc, text in texts.items():
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for p in sorted(by_doc.pop(doc), key=lambda p: p["start"]):
            assert (p["start"], p["doc_tokens"]) == (at, len(ids))
            assert p["ids_crc32"] == zlib.crc32(ids[at : at + p["length"]].tobytes())
            at += p["length"]
        assert at == len(ids)
    assert not by_doc
    for own in by_sequence.values():
        own.sort(key=lambda p: p["offset"])
        assert [p["offset"] for p in own] == [0, *np.cumsum([p["length"] for p in own])[:-1]]
        assert sum(p["length"] for p in own) <= size
    return sum(p["length"] for p in pieces) / (size * len(by_sequence))


def test_odd_documents(spark):
    texts = {1: None, 2: "", 3: "word " * 700, 4: "A. B! C? <|endoftext|>x", 5: "ΑΣ é\x1c\x1ca"}
    docs = spark.createDataFrame([(k, v, "x") for k, v in texts.items()], "doc_id long, text string, length string")
    check(pack_documents(docs.coalesce(1), PATH, size=256).collect(), texts, 256)
    assert pack_documents(docs.limit(0), PATH).count() == 0


def test_tables(spark, medium_dir):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{medium_dir}/documents.parquet").collect()}
    assert check(packed_documents(spark, medium_dir).collect(), texts, 2048) > 0.98
