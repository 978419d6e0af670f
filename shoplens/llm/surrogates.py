"""Replacement of personal data by surrogates.

Every detected entity gets a stand-in of its own kind and format that depends
only on a secret key and the entity: the same person, number or address has the
same stand-in in all documents, and different ones have different stand-ins.
The second part needs a check over the whole corpus. Entities whose stand-in is
taken, or is itself an entity of the corpus, draw again until none collides.
"""

from __future__ import annotations

import hashlib
import hmac
import re
import secrets
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.batches import text_slices
from shoplens.session import new_work_dir

# Given names by gender and script. A name is replaced by another of its list.
GIVEN_NAMES = {
    ("female", "Latin"): "Mary Anna Emma Laura Sofia Maria Julia Clara Elena Alice Marie Sarah Linda Susan Karen".split(),
    ("male", "Latin"): "John James Peter Thomas Michael David Carlos Hans Pierre Robert William Daniel Paul Mark Luis".split(),
    ("female", "Cyrillic"): "Анна Мария Елена Ольга Наталья Ирина Татьяна Светлана".split(),
    ("male", "Cyrillic"): "Иван Сергей Дмитрий Алексей Андрей Михаил Николай Павел".split(),
}
# Letters that stand in for each other, by script: vowels and consonants. Others are exchanged within their block.
LETTERS = ["aeiou", "bcdfghjklmnpqrstvwxyz", "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ"]
TITLES = "Mr Mrs Ms Dr Prof Herr Frau Señor Señora Monsieur Madame".split()

_GIVEN = {name for names in GIVEN_NAMES.values() for name in names}
_LETTER = r"[^\W\d_]"
_UPPER = "[" + "".join(filter(str.isupper, map(chr, range(1 << 16)))) + "]"
_BLANK = "[ \xa0]"
# A capitalised word with inner apostrophes, but without endings such as 's.
_WORD = rf"{_UPPER}{_LETTER}*(?:['’](?!(?i:s|d|m|t|ll|re|ve)(?!{_LETTER})){_LETTER}+)*"
_CAPITALISED = re.compile(rf"(?<!{_LETTER}){_WORD}")
# What a name begins with. Any character but a letter may stand around it.
_LEAD = re.compile(rf"(?:{'|'.join(sorted({*TITLES, *_GIVEN}))})(?!{_LETTER})")
# The next word of a name, behind initials and particles, which stay.
_NEXT = re.compile(
    rf"(?:(?<=\.){_BLANK}*|{_BLANK}+|[-‐‑])"
    rf"(?:{_UPPER}(?:\.{_BLANK}*|{_BLANK}+)|(?:van|von|de|del|della|di|da|dos|du)(?:{_BLANK}+(?:der|den|la|los|las))?{_BLANK}+|[dl]['’])*"
    rf"(?P<word>{_WORD})"
)
_OTHERS = re.compile(
    r"""\b(?:token|password|passwd|secret|api[_-]?key)["']?\s*[=:]\s*["']?(?P<secret>[\w+/-]{6,})"""
    r"|\b(?P<access>AKIA[0-9A-Z]{16})\b"
    r"|(?<![\w.+-])(?P<email>[\w.+-]+@[\w-]+(?:\.[\w-]+)+)"
    r"|(?<![\w.])(?P<ip>(?:[0-9]{1,3}\.){3}[0-9]{1,3})(?![\w]|\.[0-9])"
    r"|(?<!\w)(?P<card>[0-9](?:[ -]?[0-9]){12,18})(?!\w)"
    r"|(?<!\w)(?P<phone>(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])[0-9]{3,4}[ .-][0-9]{3,4})(?!\w)",
    re.IGNORECASE,
)
_MARKS = re.compile(r"[0-9@]|(?:token|passw|secret|key)", re.IGNORECASE)


def canonical(kind: str, value: str) -> str:
    """What two spellings of one entity have in common."""
    if kind == "phone":  # the national number
        return re.sub("[^0-9]", "", value)[-10:]
    if kind == "card":
        return re.sub("[^0-9]", "", value)
    return value if kind in ("secret", "access") else value.lower().replace("’", "'")


def _names(text: str) -> list[tuple[int, int, str]]:
    """The words of names: all capitalised ones after a title or known given name, and where else the text has them.

    Elsewhere, a word that the text has more often in lower case is no name.
    """
    found, at = set(), 0
    for lead in _LEAD.finditer(text):
        start, end = lead.span()
        if start < at or text[start - 1 : start].isalpha():
            continue
        titled = lead[0] in TITLES
        words = [] if titled else [(start, end)]
        end += titled and text[end : end + 1] == "."
        while (m := _NEXT.match(text, end)) and m["word"] not in TITLES and (len(m["word"]) > 1 or titled and not words):
            words.append(m.span("word"))
            end = m.end()
        if titled or len(words) > 1:
            found.update(words)
            at = end
    if found:
        mentions = {canonical("surname", text[a:b]): [] for a, b in found if b - a > 1}
        for m in _CAPITALISED.finditer(text):
            if (value := canonical("surname", m[0])) in mentions:
                mentions[value].append(m.span())
        plain = Counter(text.split())
        found.update(span for value, spans in mentions.items() if len(spans) >= plain[value] for span in spans)
    return [(a, b, "given" if text[a:b].title() in _GIVEN else "surname") for a, b in found]


def entities(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of the personal data in a text, in order and without overlaps."""
    found = _names(text)
    if _MARKS.search(text):
        for m in _OTHERS.finditer(text):
            kind, value = m.lastgroup, m[m.lastgroup]
            # A row of dashes after "password:" is a form to fill in.
            if any(map(str.isalnum, value)) and (kind != "ip" or all(int(n) < 256 for n in value.split("."))):
                found.append((*m.span(kind), kind))
    apart, at = [], 0
    for e in sorted(found, key=lambda e: (e[0], -e[1])):
        if e[0] >= at:
            apart.append(e)
            at = e[1]
    return apart


@lru_cache(10_000)
def _alike(c: str) -> str:
    """Lower-case letters that may stand in for a letter of any script."""
    known = next((a for a in LETTERS if c in a), "")
    block = ord(c) & ~63
    return known or "".join(x for x in map(chr, range(block, block + 64)) if x.isalpha() and x.lower() == x and len(x.title()) == 1)


def _luhn(digits: str) -> int:
    doubled = (int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits)))
    return sum(n // 10 + n % 10 for n in doubled) % 10


@lru_cache(100_000)
def surrogate(key: bytes, kind: str, value: str, attempt: int) -> str:
    """The stand-in for a canonical value. Further attempts give further stand-ins."""
    seed = hmac.new(key, f"{kind}\0{attempt}\0{value}".encode("utf-8", "surrogatepass"), hashlib.sha256).digest()
    number = int.from_bytes(hashlib.shake_256(seed).digest(2 * len(value) + 16))

    def draw(options: str) -> str:
        nonlocal number
        number, at = divmod(number, len(options))
        return options[at]

    def like(c: str, hexadecimal: bool = False) -> str:
        if c in "0123456789":
            return draw("0123456789")
        small = c.lower()
        if not c.isalpha() or len(small) > 1:
            return c
        new = draw("abcdef" if hexadecimal else _alike(small) or small)
        return new.upper() if c.isupper() else new

    # Short values may run out of others of their length.
    more = "".join(draw(LETTERS[0]) + draw(LETTERS[1]) for _ in range(attempt // 4))
    if kind == "given":
        names = next(n for n in GIVEN_NAMES.values() if value.title() in n)
        order = sorted(names, key=lambda n: hmac.digest(key, n.encode(), "sha256"))
        return order[(order.index(value.title()) + 1) % len(order)].lower()  # one to one, and never itself
    if kind == "ip":
        number, first = divmod(number, 223)
        return ".".join(map(str, [first + 1, *number.to_bytes(2 * len(value) + 16)[-3:]]))
    if kind == "phone":
        return "".join(draw("23456789") if len(value) == 10 and i in (0, 3) else draw("0123456789") for i in range(len(value)))
    if kind == "card":  # the same network and the same check sum
        start = value[0] + "".join(draw("0123456789") for _ in value[1:-1])
        return next(start + d for d in "0123456789" if _luhn(start + d) == _luhn(value))
    if kind == "email":  # below a domain that is reserved for examples
        local, _, domain = value.partition("@")
        return "".join(map(like, local)) + more + "@" + "".join(map(like, domain.split(".")[0])) + ".example.com"
    if kind == "access":
        return value[:4] + "".join(draw("234567ABCDEFGHIJKLMNOPQRSTUVWXYZ") for _ in value[4:])
    hexadecimal = kind == "secret" and re.fullmatch("[0-9a-fA-F]+", value) is not None
    return "".join(like(c, hexadecimal) for c in value) + more


def dressed(kind: str, value: str, stand_in: str) -> str:
    """A stand-in in the format of the value that it replaces."""
    if kind in ("phone", "card"):
        left = iter(stand_in)
        skip = sum(c.isdigit() for c in value) - len(stand_in)  # a country code stays
        out = []
        for c in value:
            if c.isdigit() and skip <= 0:
                c = next(left)
            elif c.isdigit():
                skip -= 1
            out.append(c)
        return "".join(out)
    if kind in ("secret", "access", "ip"):
        return stand_in
    if "’" in value:
        stand_in = stand_in.replace("'", "’")
    return stand_in.upper() if value.isupper() and len(value) > 1 else stand_in.title() if kind != "email" and value[:1].isupper() else stand_in


def _draw(batches: Iterable[pa.RecordBatch], key: bytes) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        drawn = [surrogate(key, *x) for x in zip(*(batch.column(c).to_pylist() for c in ("kind", "value", "attempt")), strict=True)]
        yield batch.append_column("stand_in", pa.array(drawn, pa.string()))


def redraws(found: DataFrame, key: bytes) -> DataFrame:
    """Entities (kind, value) whose first stand-in collides, with the attempt that doesn't.

    ``found`` holds distinct entities. A stand-in collides if it is an entity
    itself or the stand-in of another one.
    """
    spark, schema = found.sparkSession, "kind string, value string, attempt int, stand_in string"
    open_, taken, settled = found.withColumn("attempt", F.lit(0)), None, []
    while True:
        drawn = open_.mapInArrow(lambda batches: _draw(batches, key), schema)
        path = new_work_dir(spark, "stand-ins")
        clash = found.select("kind", F.col("value").alias("stand_in"))
        if taken is not None:
            clash = clash.union(taken.select("kind", "stand_in"))
        clash = clash.distinct().withColumn("clash", F.lit(True))
        first = drawn.groupBy("kind", "stand_in").agg(F.min("value").alias("first"))
        drawn.join(first, ["kind", "stand_in"]).join(clash, ["kind", "stand_in"], "left").select(
            "kind", "value", "attempt", "stand_in", (F.col("clash").isNull() & (F.col("first") == F.col("value"))).alias("free")
        ).write.parquet(path)
        drawn = spark.read.parquet(path)
        won = drawn.filter("free")
        taken = won if taken is None else taken.union(won)
        settled.append(won.filter("attempt > 0"))
        open_ = drawn.filter("not free").select("kind", "value", (F.col("attempt") + 1).alias("attempt"))
        if open_.isEmpty():
            out = settled[0]
            for more in settled[1:]:
                out = out.union(more)
            return out.select("kind", "value", "attempt")


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` with surrogates in its text.

    ``docs`` has doc_id and text; all columns are kept, and n_replaced is
    added. Handles e-mail and IP addresses, phone and card numbers, passwords
    and keys, and names after a title or with a known given name, also where
    the same text has parts of them alone. Null and empty texts stay as they are. Entities are read in a first pass and written to
    the shared checkpoint folder; the documents aren't shuffled unless many
    stand-ins had to be drawn again.
    """
    spark = docs.sparkSession
    redrawn_column = max(docs.columns, key=len) + "_redrawn"  # no column has this name
    kind = docs.schema["doc_id"].dataType.simpleString()

    def detect(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows = {
                (doc, k, canonical(k, text[a:b]))
                for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True)
                for a, b, k in entities(text or "") if k != "given"
            }
            columns = zip(*rows, strict=True) if rows else ([], [], [])
            yield pa.record_batch([pa.array(list(c), t) for c, t in zip(columns, (batch.schema.field("doc_id").type, pa.string(), pa.string()), strict=True)], ["doc_id", "kind", "value"])

    path = new_work_dir(spark, "entities")
    docs.select("doc_id", "text").mapInArrow(detect, f"doc_id {kind}, kind string, value string").write.parquet(path)
    found = spark.read.parquet(path)
    again = redraws(found.select("kind", "value").distinct(), key)
    by_doc = new_work_dir(spark, "redrawn")
    found.join(again, ["kind", "value"]).groupBy("doc_id").agg(
        F.collect_list(F.struct("kind", "value", "attempt")).alias(redrawn_column)
    ).write.parquet(by_doc)
    redrawn = spark.read.parquet(by_doc)

    def replace(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts, counts = [], []
            for text, other in zip(batch.column("text").to_pylist(), batch.column(redrawn_column).to_pylist(), strict=True):
                attempts = {(x["kind"], x["value"]): x["attempt"] for x in other or ()}
                parts, at = [], 0
                spans = entities(text or "")
                for a, b, k in spans:
                    value = canonical(k, text[a:b])
                    parts += [text[at:a], dressed(k, text[a:b], surrogate(key, k, value, attempts.get((k, value), 0)))]
                    at = b
                texts.append("".join([*parts, text[at:]]) if spans else text)
                counts.append(len(spans))
            columns = {n: batch.column(n) for n in names} | {"text": pa.array(texts, pa.string()), "n_replaced": pa.array(counts, pa.int64())}
            yield pa.record_batch(columns)

    names = [c for c in docs.columns if c != "n_replaced"]
    schema = docs.select(names).withColumn("n_replaced", F.lit(0).cast("long")).schema
    for f in schema:
        f.nullable = True
    return docs.select(names).join(redrawn, "doc_id", "left").mapInArrow(replace, schema)


def surrogate_documents(spark: SparkSession, folder: str, key: bytes | None = None) -> DataFrame:
    """All documents with personal data replaced by surrogates.

    Without a key, stand-ins are drawn by a new secret one and differ from run to run.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return replace_personal_data(docs, key or secrets.token_bytes(32)).select("doc_id", "text", "n_replaced")
