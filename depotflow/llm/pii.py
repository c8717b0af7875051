"""Find personal data in texts, also where it is disguised, at its exact place in the source."""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

Span = tuple[str, int, int]

# Cyrillic, Greek and Turkish letters that look like Latin ones.
LOOKALIKES = dict(zip("аеорсухіјѕԁһкмтвнАВЕКМНОРСТХІЈЅαονρικτΑΒΕΖΗΙΚΜΝΟΡΤΥΧıİ",
                      "aeopcyxijsdhkmtbhABEKMHOPCTXIJSaovpiktABEZHIKMNOPTYXiI"))
INVISIBLE = "­​‌‍⁠﻿"
DIGIT_WORDS = {w: str(i) for i, w in enumerate("zero one two three four five six seven eight nine".split())}

_DIGIT = "(?:" + "|".join(DIGIT_WORDS) + ")"
_OPEN, _CLOSE = r"(?<!\s)\s*[\[({<]\s*", r"\s*[\])}>]\s*"  # blanks are tried from their first on, so long runs take no longer
_DOT = rf"(?:{_OPEN}dot{_CLOSE}|\s+dot\s+)"
REWRITES = re.compile(
    rf"(?P<at>{_OPEN}at{_CLOSE}|(?<=\w)\s+at\s+(?=[\w-]+{_DOT}\w))"
    rf"|(?P<dot>{_OPEN}dot{_CLOSE}|(?<=\w)\s+dot\s+(?=\w))"
    rf"|(?P<digits>\b{_DIGIT}(?:[\s-]+{_DIGIT})+\b)"
    rf"|(?P<plus>\bplus\s+(?=[0-9]|{_DIGIT}\b))"
    rf"|(?P<gone>[{INVISIBLE}]+)", re.IGNORECASE)


def _plain(char: str) -> str:
    """The ASCII character that ``char`` stands for, or itself."""
    if char.isdecimal():
        return str(unicodedata.decimal(char))
    wide = unicodedata.normalize("NFKC", char)
    return wide if len(wide) == 1 and wide.isascii() and not wide.isspace() else LOOKALIKES.get(char, char)


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        found = DOMAIN.match(text, at + 1) if start < at else None
        if found:
            end = found.end()
            yield "email", start, end
        at = text.find("@", max(at + 1, end))


def plain_spans(text: str) -> list[Span]:
    """Identifiers written plainly, leftmost and without overlap for each kind: (kind, start, end)."""
    found = list(_emails(text))
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p := part.lstrip("0")) < 4 and int(p or 0) < 256 for part in m[0].split("."))]
    for m in CARD.finditer(text):
        if 12 <= len(m[0]) <= 37:
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and _luhn(digits):
                found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return in_order(found)


def in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def normalise(text: str) -> tuple[str, list[int], list[int]]:
    """The text without disguises, and the places (in it, in the source) where a copied stretch begins.

    Look-alike characters are replaced one by one; written-out digits, "at",
    "dot" and "plus" become the characters they stand for; invisible characters go.
    """
    if not text.isascii():
        text = text.translate({ord(c): _plain(c) for c in set(text) if not c.isascii()})
    parts, here, there, size, last = [], [0], [0], 0, 0
    for m in REWRITES.finditer(text):
        kind = m.lastgroup
        new = {"at": "@", "dot": ".", "plus": "+", "gone": ""}.get(kind)
        if new is None:
            new = "".join(DIGIT_WORDS[w] for w in re.split(r"[\s-]+", m[0].lower()))
        parts += [text[last:m.start()], new]
        size += m.start() - last
        here += [size, size + len(new)]
        there += [m.start(), m.end()]
        size, last = size + len(new), m.end()
    return "".join([*parts, text[last:]]), here, there


def disguised_spans(text: str, known: list[Span]) -> list[Span]:
    """Identifiers that show only in the normalised text, as spans of the source; none equals or lies within a known one of its kind."""
    clean, here, there = normalise(text)
    if clean == text:
        return []
    found = []
    for kind, start, end in plain_spans(clean):
        i, j = bisect_right(here, start) - 1, bisect_right(here, end - 1) - 1
        first = there[i] + (start - here[i] if i % 2 == 0 else 0)  # odd stretches are rewritten ones
        last = there[j] + end - here[j] if j % 2 == 0 else there[j + 1]
        if not any(k == kind and s <= first and last <= e for k, s, e in known):
            found.append((kind, first, last))
    return in_order(found)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of e-mail addresses, IP addresses, payment cards and phone numbers in each whole text.

    One row per input row: ``doc_id``, ``plain`` and ``disguised``, two lists of
    (kind, start, end) in code points, ends exclusive, in order of place.
    Null and empty texts have empty lists; repeated rows and null ids are kept;
    other columns are ignored.
    """
    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ("kind", "start", "end")
        for frame in frames:
            plain = [plain_spans(t or "") for t in frame["text"]]
            hidden = [disguised_spans(t or "", p) for t, p in zip(frame["text"], plain)]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "plain": [[dict(zip(names, s)) for s in x] for x in plain],
                                "disguised": [[dict(zip(names, s)) for s in x] for x in hidden]})

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    spans = "array<struct<kind:string,start:long,end:long>>"
    doc_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInPandas(find, f"doc_id {doc_type}, plain {spans}, disguised {spans}")
