"""Exact token counts at every prefix of a text.

For a byte-pair vocabulary the encoding of a prefix ends in exactly one token,
and what stands before that token is encoded as if it stood alone. So the count
at each position follows from an earlier one (dynamic programming over
prefixes), and one pass answers every question about budgets: how many tokens
a text has, and how much of it fits into a limit.

No token crosses from a word into the white space after it. The counts up to
there are kept for all words of a text; those inside a word are worked out when
a question falls on it, from the count before it.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.batches import SPACED_WORDS, WHITE_SPACE, load_tokenizer, text_slices

#: Entries that a worker keeps of each cache before it starts anew.
CACHE_SIZE = 800_000


class PrefixCounter:
    """Counts tokens of prefixes for a byte-level BPE file of ``tokenizers``."""

    def __init__(self, path: str) -> None:
        self._tokenizer = load_tokenizer(path)
        if self._tokenizer.normalizer is not None or "ByteLevel" not in repr(self._tokenizer.pre_tokenizer):
            raise ValueError(f"{path} isn't a byte-level vocabulary without normalizer")
        self._vocabulary = self._tokenizer.get_vocab(with_added_tokens=False)
        self._longest = max(map(len, self._vocabulary))
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._sizes: dict[str, int] = {}
        self._fits = lru_cache(CACHE_SIZE)(self._encodes_as)
        self._counted = lru_cache(CACHE_SIZE)(self._count_prefixes)

    def at_words(self, text: str) -> tuple[list[str], np.ndarray]:
        """The pieces of ``text``, each a word with the white space before it, and the token count up to each end."""
        sizes, pieces = self._sizes, SPACED_WORDS.findall(text)
        try:
            counts = [sizes[p] for p in pieces]
        except KeyError:
            if len(sizes) > CACHE_SIZE:
                sizes.clear()
            new = list({p for p in pieces if p not in sizes})
            sizes.update(zip(new, map(len, self._tokenizer.encode_batch_fast(new, add_special_tokens=False)), strict=True))
            counts = [sizes[p] for p in pieces]
        return pieces, np.cumsum(counts, dtype=np.int64)

    def counts(self, text: str) -> list[int]:
        """Element i is the number of tokens of ``text[: i + 1]``."""
        pieces, totals = self.at_words(text)
        return [before + n for p, before in zip(pieces, [0, *totals.tolist()], strict=False) for n in self._piece(p)]

    def fit(self, text: str, limit: int) -> tuple[int, int]:
        """The number of tokens, and the most leading characters that take at most ``limit`` tokens."""
        if not text:
            return 0, 0
        pieces, totals = self.at_words(text)
        if totals[-1] <= limit:
            return int(totals[-1]), len(text)
        # A count may fall again inside a word, so the last place within the limit lies in the first word beyond it.
        full = int(np.searchsorted(totals, limit, "right"))
        before = int(totals[full - 1]) if full else 0
        inside = [i for i, n in enumerate(self._piece(pieces[full]), 1) if before + n <= limit]
        return int(totals[-1]), sum(map(len, pieces[:full])) + (inside[-1] if inside else 0)

    def _encodes_as(self, left: str, right: str) -> bool:
        """Whether the two tokens' joint text is encoded as just these two."""
        return [t.value for t in self._tokenizer.model.tokenize(left + right)] == ([left, right] if left else [right])

    def _count_prefixes(self, word: str) -> list[int]:
        """Token counts of the prefixes of one pre-token, a character per byte."""
        last, counts = [""], [0]
        for end in range(1, len(word) + 1):
            for start in range(max(0, end - self._longest), end):
                token = word[start:end]
                if token in self._vocabulary and self._fits(last[start], token):
                    last.append(token)
                    counts.append(counts[start] + 1)
                    break
        return counts

    def _at_characters(self, word: str, text: str) -> list[int]:
        """Counts at the ends of the characters of ``text``, which ``word`` spells in bytes."""
        counts = self._counted(word)
        if len(word) == len(text):
            return counts[1:]
        ends = np.cumsum([len(c.encode()) for c in text])
        return [counts[i] for i in ends]

    def _piece(self, piece: str) -> list[int]:
        # A special token's text counts as ordinary text until its last character.
        found = min(((i, s) for s in self._special if (i := piece.find(s)) >= 0), default=None)
        if found:
            before, after = found[0], found[0] + len(found[1])
            counts = self._ordinary(piece[: after - 1])
            base = (counts[before - 1] if before else 0) + 1
            rest = piece[after:]
            return [*counts, base, *(base + n for n in (self._piece(rest) if rest else []))]
        return self._ordinary(piece)

    def _ordinary(self, piece: str) -> list[int]:
        split = self._tokenizer.pre_tokenizer.pre_tokenize_str
        counts: list[int] = []
        # White space at the end of a text is one pre-token; before a word, its last character isn't part of it.
        blank = len(piece) - len(piece.lstrip(WHITE_SPACE))
        if blank:
            counts = self._at_characters(split(piece[:blank])[0][0], piece[:blank])
        base = 0
        for word, (start, end) in split(piece):
            inner = self._at_characters(word, piece[start:end])
            if word in ("'re", "'ve", "'ll"):  # one pre-token only when whole
                inner = [1, 2, inner[2]]
            counts += [base + n for n in inner[len(counts) - start :]] if len(counts) < end else []
            base += inner[-1]
        return counts


@lru_cache(1)
def _counter(path: str) -> PrefixCounter:
    return PrefixCounter(path)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int) -> DataFrame:
    """Token counts of whole texts, and how much of each fits into ``limit`` tokens.

    ``docs`` has doc_id and text; other columns are ignored. Returns per row
    doc_id, n_bytes (UTF-8), n_tokens, over_limit, and fit_chars: the largest
    number of leading characters that take at most ``limit`` tokens. Null and
    empty texts have no tokens. No row meets another, so nothing is shuffled.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer)
        for batch in text_slices(batches):
            sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0)
            found = [counter.fit(t or "", limit) for t in batch.column("text").to_pylist()]
            totals, fits = zip(*found, strict=True)
            yield pa.record_batch(
                [batch.column("doc_id"), sizes.cast(pa.int64()), pa.array(totals, pa.int64()), pa.array(fits, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens", "fit_chars"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    counted = docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long, fit_chars long")
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"), "fit_chars")


def document_token_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 1,024."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), path, 1024)
