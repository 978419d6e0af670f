"""Helpers for operators that work on Arrow batches inside tasks."""

from __future__ import annotations

import itertools
import os
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# The characters with Unicode's White_Space property, at which tokenizers split.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"
)

# A run of white space with the run of other characters that follows it.
SPACED_WORDS = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")

# Characters that str.split() takes for white space but tokenizers don't.
ODD_SEPARATORS = re.compile("[\x1c-\x1f]")
WORDS = re.compile(f"[^{WHITE_SPACE}]+")


def load_tokenizer(path: str) -> Tokenizer:
    """A tokenizer for use inside a task, which has one core: the library's own threads are off."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_file(path)


def tokenizer_words(text: str) -> list[str]:
    """The runs between White_Space characters."""
    return WORDS.findall(text) if ODD_SEPARATORS.search(text) else text.split()


def text_slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", max_bytes: int = 4 << 20,
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a slice holds about ``max_bytes`` of ``column``.

    Memory inside a task then follows the longest document, not the number
    of rows that Spark puts in a batch. Empty batches are dropped.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        start = size = 0
        for row, length in enumerate(itertools.chain(sizes, [None])):
            if row > start and (length is None or size + length > max_bytes):
                yield batch.slice(start, row - start)
                start, size = row, 0
            size += length or 0
