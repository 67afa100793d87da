"""Personal data in texts: patterns propose spans, checksums confirm them, context adjusts the score.

Emails, IPv4 addresses, payment cards (Luhn) and phone numbers with a country
code are found by their form alone. International bank account numbers
(mod 97), and phone numbers without a country code next to a word that
announces one, are added where they overlap none of these. Every scan is linear
in the length of the text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.llm.arrays import text_chunks
from orderstar.sources.tables import read_table

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "local_phone")
LOCAL_PART = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++)*+")
DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}")
GROUP_END = re.compile(r"[A-Z0-9](?![A-Za-z0-9])")
#: Characters of an account number by country; elsewhere it may end with any of its groups.
IBAN_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}
LOCAL_PHONE = re.compile(r"(?<![0-9A-Za-z.+-])\(?0[0-9](?:[ ()/-]{0,2}[0-9]){5,12}(?!\.?[0-9A-Za-z])")
#: Words before a span that make its kind likelier, and how far back they count.
CONTEXT = {
    "email": ("mail", "contact", "kontakt", "correo"), "ip": ("ip", "host", "server", "address", "adresse"),
    "card": ("card", "visa", "mastercard", "karte", "carte", "tarjeta"),
    "phone": ("phone", "tel", "call", "mobile", "telefon", "téléphone", "teléfono"),
    "iban": ("iban", "account", "konto", "compte", "cuenta"),
    "local_phone": ("phone", "tel", "call", "mobile", "telefon", "téléphone", "teléfono"),
}
CONTEXT_CHARS = 40
#: Score by form and checksum alone; a context word adds to it, and added kinds need ``MIN_SCORE``.
FORM_SCORE = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.8, "local_phone": 0.3}
CONTEXT_SCORE, MIN_SCORE = 0.3, 0.5


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def luhn(digits: str) -> bool:
    """Whether a number's last digit is its Luhn check digit."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def mod97(account: str) -> bool:
    """Whether an account number's check digits hold (ISO 7064, mod 97-10)."""
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield start, free
        at = text.find("@", max(free, at + 1))


def _addresses(text: str) -> Iterator[tuple[int, int]]:
    for run in DOTTED.finditer(text):
        parts, start = run[0].split("."), run.start()
        for i in range(0, len(parts) - 3, 4):
            address = parts[i:i + 4]
            end = start + sum(map(len, address)) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in address):
                yield start, end
            start = end + 1


def _cards(text: str) -> Iterator[tuple[int, int]]:
    for run in DIGITS.finditer(text):
        digits = run[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            yield run.span()


def _phones(text: str) -> Iterator[tuple[int, int]]:
    for run in PHONE.finditer(text):
        if 8 <= sum(map(str.isdigit, run[0])) <= 15:
            yield run.span()


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    run = IBAN.search(text)
    while run:
        start, free = run.start(), run.start() + 4
        length = IBAN_LENGTHS.get(run[0][:2])
        for end in reversed([m.end() for m in GROUP_END.finditer(text, free, run.end())]):
            account = text[start:end].replace(" ", "")
            if (len(account) == length if length else len(account) >= 15) and GROUP_END.match(text, end - 1) and mod97(account):
                yield start, end
                free = end
                break
        run = IBAN.search(text, free)


FINDERS = {"email": _emails, "ip": _addresses, "card": _cards, "phone": _phones, "iban": _accounts,
           "local_phone": lambda text: (m.span() for m in LOCAL_PHONE.finditer(text))}


def find_spans(text: str) -> list[Span]:
    """All spans of a text by kind, then start; ends are exclusive, in code points."""
    found: list[Span] = []
    taken: list[tuple[int, int]] = []
    for kind in KINDS:
        own = []
        for start, end in FINDERS[kind](text):
            before = text[max(0, start - CONTEXT_CHARS):start].lower()
            score = min(1.0, FORM_SCORE[kind] + CONTEXT_SCORE * any(w in before for w in CONTEXT[kind]))
            own.append(Span(kind, start, end, score))
        if kind not in BASE_KINDS and own:
            taken = sorted((s.start, s.end) for s in found)
            starts = np.array([s for s, _ in taken])
            ends = np.maximum.accumulate(np.array([e for _, e in taken])) if taken else starts
            clear = lambda s: (i := int(np.searchsorted(starts, s.end))) == 0 or ends[i - 1] <= s.start
            own = [s for s in own if s.score >= MIN_SCORE and clear(s)]
        found += own
    return found


def candidates(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Which texts of a chunk (UTF-8 bytes with offsets) hold an ``@`` or a digit; no others can hold a span."""
    marks = np.concatenate([[0], np.cumsum((data == 0x40) | ((data >= 0x30) & (data <= 0x39)))])
    return np.diff(marks[offsets]) > 0


def _texts(column: pa.Array) -> Iterator[tuple[int, str | None]]:
    """Row number and text of each row that can hold a span; the text is None elsewhere."""
    for first, last, data, offsets in text_chunks(column):
        possible = candidates(data, offsets)
        for i in range(last - first):
            yield first + i, data[offsets[i]:offsets[i + 1]].tobytes().decode() if possible[i] else None


def detect(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end, score) of every row; null and empty texts have none."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))
        for batch in batches:
            spans = [[s._asdict() for s in find_spans(text)] if text else [] for _, text in _texts(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "doc_id long, spans array<struct<kind: string, start: long, end: long, score: double>>")


def mask(docs: DataFrame) -> DataFrame:
    """The documents with each span replaced by its kind in angle brackets; other columns stay.

    Where spans overlap, the first one's kind stands for all. ``n_chars``, if
    there, follows the new text. Null texts stay null.
    """
    at = docs.columns.index("text")

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for row, text in _texts(batch.column(at)):
                spans = sorted((s.start, s.end, s.kind) for s in find_spans(text)) if text else []
                if not spans:
                    texts.append(batch.column(at)[row].as_py())
                    continue
                parts, free = [], 0
                for start, end, kind in spans:
                    if start >= free:
                        parts += [text[free:start], f"<{kind.upper()}>"]
                    free = max(free, end)
                texts.append("".join([*parts, text[free:]]))
            columns = list(batch.columns)
            columns[at] = pa.array(texts, batch.schema.field(at).type)
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    masked = docs.mapInArrow(rewrite, docs.schema)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of the personal data in every document of a corpus folder.

    ``base_sha256`` covers the kinds found by form alone, ``spans`` all kinds,
    each written ``kind:start:end``.
    """
    found = detect(read_table(spark, folder, "documents"))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(written(base), 256).alias("base_sha256"),
                        written(F.col("spans")).alias("spans"))
