"""Personal data in texts, also where it is disguised.

Email addresses, IP addresses, card numbers and phone numbers are found by their form.
A transducer then undoes disguises: look-alike letters and digits of other scripts,
invisible characters, spelled digits, and "at" and "dot" written out. It remembers where
every character came from, so what is found in the plain form is reported as a span of
the original text.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerloom.llm.support import map_batches, read_table

KINDS = ("email", "ip", "card", "phone")

Span = tuple[int, int, int]  # start, kind as a place in KINDS, end

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Letters of other scripts that look like a Latin letter, each above its twin.
_LOOKALIKES = dict(zip("авекмнорстухіјѕԁһԛԝАВЕКМНОРСТУХІЈЅΑΒΕΖΗΙΚΜΝΟΡΤΥΧονι",
                       "abekmhopctyxijsdhqwABEKMHOPCTYXIJSABEZHIKMNOPTYXovi"))
_DIGITS = {word: str(i) for i, word in enumerate("zero one two three four five six seven eight nine".split())}

_SPELLED = rf"(?:{'|'.join(_DIGITS)})\b"

#: Blanks between spelled digits belong to the digit before them and vanish with it. White space
#: is only read from its start on, so that long runs of it take linear time.
_DISGUISE = re.compile(
    r"(?P<at>(?:(?<!\s)\s++)?[\[({<]\s*+at\s*+[\])}>]\s*+"
    r"|(?<=[a-z0-9_-])\s++at\s++(?=[a-z0-9-]++(?:\s++dot\s++[a-z0-9-]++)))"
    r"|(?P<dot>(?:(?<!\s)\s++)?[\[({<]\s*+dot\s*+[\])}>]\s*+|(?<=[a-z0-9_-])\s++dot\s++(?=[a-z0-9-]))"
    rf"|(?P<digit>\b{_SPELLED})(?:(?<!\s)\s++(?={_SPELLED}))?"
    r"|(?P<letter>[^\x00-ɏ])", re.IGNORECASE)
_HINT = re.compile(rf"\bdot\b|[\[({{<]\s*+(?:at|dot)\b|\b{_SPELLED}|[^\x00-ɏ]", re.IGNORECASE)


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and _LOCAL.match(text, start - 1):
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at)):
            yield start, (end := domain.end())
        at = text.find("@", max(at + 1, end))


def find_plain(text: str) -> list[Span]:
    """Spans in plain form, leftmost first and without overlaps within a kind. A match with
    an IP part over 255, a wrong checksum or a wrong number of digits is dropped."""
    spans = [(a, 0, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part) < 256 for part in m[0].split(".")):
            spans.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and _luhn(digits):
            spans.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 10 <= sum(map(str.isdigit, m[0])) <= 15:
            spans.append((m.start(), 3, m.end()))
    return sorted(spans)


@lru_cache(4096)
def _latin(letter: str) -> str:
    """The ASCII character that a letter stands for, the letter itself when there is none;
    nothing for an invisible character."""
    if unicodedata.category(letter) == "Cf":
        return ""
    plain = unicodedata.normalize("NFKC", letter)
    return plain if len(plain) == 1 and plain.isascii() else _LOOKALIKES.get(letter, letter)


def undo_disguises(text: str) -> tuple[str, list[int], list[int], list[int]]:
    """The plain form; for each of its characters where the source begins and ends; and how
    many characters up to each place were rewritten."""
    plain: list[str] = []
    starts: list[int] = []
    ends: list[int] = []
    rewritten = [0]

    def copy(a: int, b: int) -> None:
        plain.append(text[a:b])
        starts.extend(range(a, b))
        ends.extend(range(a + 1, b + 1))
        rewritten.extend([rewritten[-1]] * (b - a))

    at = 0
    for m in _DISGUISE.finditer(text):
        kind = m.lastgroup
        found = m[kind]
        new = {"at": "@", "dot": "."}.get(kind) or (_DIGITS[found.lower()] if kind == "digit" else _latin(found))
        copy(at, m.start())
        at = m.end()
        if new == found:
            copy(m.start(), at)
        elif new:
            plain.append(new)
            starts.append(m.start())
            ends.append(m.end(kind))
            rewritten.append(rewritten[-1] + 1)
        else:
            rewritten[-1] += 1
    copy(at, len(text))
    return "".join(plain), starts, ends, rewritten


def find_disguised(text: str, plain_spans: list[Span]) -> list[Span]:
    """Spans that only appear once disguises are undone. One that meets plain spans counts if
    it covers them and is longer, as where only part of an address is disguised."""
    if not _HINT.search(text):
        return []
    plain, starts, ends, rewritten = undo_disguises(text)
    found = [(starts[a], kind, ends[b - 1]) for a, kind, b in find_plain(plain) if rewritten[b] > rewritten[a]]
    covered = _union(plain_spans)
    begins = [a for a, _ in covered]
    kept = []
    for span in found:
        first, last = bisect_right(begins, span[0]) - 1, bisect_left(begins, span[2]) - 1
        before = first >= 0 and covered[first][1] > span[0] and covered[first][0] < span[0]
        inside = last >= 0 and (covered[last][1] > span[2] or covered[last] == (span[0], span[2]))
        if not before and not inside:
            kept.append(span)
    return kept


def _union(spans: list[Span]) -> list[tuple[int, int]]:
    """Sorted stretches that the spans cover together."""
    joined: list[tuple[int, int]] = []
    for start, _, end in sorted(spans):
        if joined and start < joined[-1][1]:
            joined[-1] = joined[-1][0], max(end, joined[-1][1])
        else:
            joined.append((start, end))
    return joined


def _written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, the number of spans of every kind (``n_email`` and so
    on), ``base_sha256`` (a hash of the plain spans) and ``spans``: all spans as
    ``kind:start:end``, by start, in code points with the end exclusive. A null text counts
    as empty. The time for a text grows in proportion to its length."""
    names = [id_col, *[f"n_{kind}" for kind in KINDS], "base_sha256", "spans"]

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, hashes, written = [[] for _ in KINDS], [], []
            for text in batch.column(1):
                base = find_plain(text := text.as_py() or "")
                spans = base + find_disguised(text, base)
                for kind, column in enumerate(counts):
                    column.append(sum(k == kind for _, k, _ in spans))
                hashes.append(hashlib.sha256(_written(base).encode()).hexdigest())
                written.append(_written(spans))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, pa.int64()) for c in counts],
                 pa.array(hashes, pa.string()), pa.array(written, pa.string())], names)

    kinds = [docs.schema[id_col].dataType.simpleString(), *["long"] * len(KINDS), "string", "string"]
    return map_batches(docs.select(id_col, text_col), ", ".join(f"`{n}` {k}" for n, k in zip(names, kinds)), work)


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document, see :func:`find_personal_data`."""
    return find_personal_data(read_table(spark, root, "documents"))
