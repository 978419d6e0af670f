from __future__ import annotations

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shoplens.llm.token_counts import PrefixCounter, count_tokens

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
LIBRARY = Tokenizer.from_file(PATH)
COUNTER = PrefixCounter(PATH)

# Odd texts made up for the test.
TEXTS = [
    "they'll don't we're  'veto\n\n  next.", "a<|endoftext|>b <|endoftext|><|endof", "naïve café 東京 🙂🙂　x",
    " \t\n ", "x" * 300, "\x1c\x1d!\x85 y\xa0\xa0z", "#### ---- ====", "1234567 89'd", "  <|endoftext|>  a",
]


@pytest.mark.parametrize("text", TEXTS)
def test_every_prefix_is_counted_as_the_library_encodes_it(text):
    assert COUNTER.counts(text) == [len(LIBRARY.encode(text[: i + 1])) for i in range(len(text))]


@settings(max_examples=150, deadline=None)
@given(st.text(st.sampled_from("the'relvsd tion\n  ,.!é東🙂<|endoftext>12"), min_size=1, max_size=40))
def test_random_texts(text):
    assert COUNTER.counts(text) == [len(LIBRARY.encode(text[: i + 1])) for i in range(len(text))]


@settings(max_examples=100, deadline=None)
@given(st.text(st.sampled_from("the'rel tion\n ,é🙂"), max_size=40), st.integers(1, 9))
def test_longest_prefix_within_a_limit(text, limit):
    counts = [0, *COUNTER.counts(text)]
    assert COUNTER.fit(text, limit) == (counts[-1], len(text) if counts[-1] <= limit else max(i for i, n in enumerate(counts) if n <= limit))


def test_rows(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "the thing the thing", "x"), (3, "the thing the thing", None), (None, "é", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    got = {tuple(r) for r in count_tokens(docs, PATH, 3).collect()}
    assert got == {(1, 0, 0, False, 0), (2, 0, 0, False, 0), (3, 19, 4, True, 13), (None, 2, 1, False, 1)}
    assert count_tokens(docs, PATH, 3).count() == 5
    assert count_tokens(docs.limit(0), PATH, 3).count() == 0
