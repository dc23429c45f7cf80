"""Find personal data, also where it is disguised.

Texts are searched as they are, and then once more after small transducers
have undone disguises: look-alike and full-width characters, invisible ones,
HTML character references, "at" and "dot" written as words, and digits spelled
out. Each transducer
remembers what it replaced, so that a span found in the rewritten text leads
back to the characters of the source that it stands for.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator
from html import unescape

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.llm.common import documents

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # start, index of the kind, end

# The searches read a text in linear time, also one very long run of digits or letters.
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NOT_DIGIT = re.compile("[^0-9]+")


def luhn(digits: str) -> bool:
    values = list(map(int, reversed(digits)))
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """Spans of undisguised personal data: leftmost and without overlap within
    a kind. An IP address has four parts of at most 255, a card number 12 to 19
    digits with a right check digit, a phone number 9 to 15 digits."""
    spans, end = [], 0
    for m in DOMAIN.finditer(text):
        start = m.start()
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < m.start():
            end = m.end()
            spans.append((start, 0, end))
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m.groups()):
            spans.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(digits := NOT_DIGIT.sub("", m[0])) <= 19 and luhn(digits):
            spans.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text):
        if 9 <= len(NOT_DIGIT.sub("", m[0])) <= 15:
            spans.append((m.start(), 3, m.end()))
    return sorted(spans)


class Rewritten:
    """A text after replacements, with the way back to the text before."""

    def __init__(self, before: str, pattern: re.Pattern, replace: Callable[[re.Match], str | None]):
        parts, at, length = [], 0, 0
        self.starts: list[int] = []  # of the replacements, in the new text
        self.edits: list[tuple[int, int, int]] = []  # end in the new text, start and end before
        for m in pattern.finditer(before):
            if (new := replace(m)) is None or new == m[0]:
                continue
            kept = before[at : m.start()]
            length += len(kept)
            self.starts.append(length)
            length += len(new)
            self.edits.append((length, m.start(), m.end()))
            parts += [kept, new]
            at = m.end()
        self.text = "".join([*parts, before[at:]]) if parts else before

    def back(self, start: int, end: int) -> tuple[int, int]:
        """The span before the replacements; one that begins or ends within a
        replacement takes in all that was replaced."""
        return self._before(start)[0], self._before(end - 1)[1]

    def _before(self, at: int) -> tuple[int, int]:
        """What the character at this place stands for."""
        i = bisect_right(self.starts, at) - 1
        if i < 0:
            return at, at + 1
        new_end, start, end = self.edits[i]
        return (start, end) if at < new_end else (end + at - new_end, end + at - new_end + 1)


#: Cyrillic and Greek letters that look like Latin ones.
LOOKALIKES = dict(zip(
    "аеорсхуіјѕԁһԛԝкѵүгӏҽ" "АВЕЅІЈКМНОРСТУХҮԚԜԌѴӀЬ" "νοαιρυγκσϲϳ" "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧϹͿϜ",
    "aeopcxyijsdhqwkvyrle" "ABESIJKMHOPCTYXYQWGVlb" "voaipuykocj" "ABEZHIKMNOPTYXCJF", strict=True))
#: Soft hyphen, zero-width characters and direction marks, word joiner, byte order mark.
INVISIBLE = r"\u00ad\u200b-\u200f\u2060\ufeff"
DASHES = r"\u2010-\u2014\u2212"
#: No-break and typographic spaces, full-width forms, Arabic digits, mathematical letters and digits.
WIDE = r"\u00a0\u2000-\u200a\u202f\u3000\uff01-\uff5e\u0660-\u0669\u06f0-\u06f9\U0001d400-\U0001d7ff"
ODD = re.compile(f"[{INVISIBLE}]+|(?P<dash>[{DASHES}])|(?P<like>[{''.join(LOOKALIKES)}])|[{WIDE}]")
AT, DOT = r"(?:at|arroba|arobase|ät)", r"(?:dot|punkt|punto|point)"
NAME = r"[A-Za-z0-9-]{1,63}"
#: The end of a domain. A capital only at its start begins a sentence instead.
LAST = r"(?-i:[a-z]{2,24}|[A-Z]{2,24})"
#: Words before "at" that lead to a place or a time and are nobody's address.
NO_ADDRESSEE = frozenset(
    "look looks looked looking see seen saw me us him her them you is are was were be been meet met arrive arrived "
    "stay stayed stop stopped stand stood sit sat found located held hosted available here there early late only".split())
#: A character as HTML writes it.
REFERENCE = re.compile(r"&(?:#[0-9]{1,7}|#x[0-9a-f]{1,6}|commat|period);", re.IGNORECASE)
#: A tab or line break, and the space between two words, which may hold one.
BREAK = r"[ ]{0,3}(?:\r?\n|\t)[ ]{0,3}"
GAP = rf"(?:[ ]{{1,3}}|{BREAK})"
BRACKETED = re.compile(
    rf"\s{{0,3}}[\[({{<]\s{{0,3}}(?:(?P<at>{AT}|@)|{DOT}|\.)\s{{0,3}}[\])}}>]\s{{0,3}}", re.IGNORECASE)
SPOKEN = re.compile(
    rf"(?<=[A-Za-z0-9]){GAP}(?:(?P<at>{AT}){GAP}(?={NAME}(?:{GAP}{DOT}{GAP}{NAME})*{GAP}{DOT}{GAP}{LAST}(?![A-Za-z0-9-]))"
    rf"|(?P<maybe>at){GAP}(?={NAME}(?:\.{NAME})+)|{DOT}{GAP}(?=[A-Za-z0-9]))", re.IGNORECASE)
#: The digits 0 to 9 as words, in English, German, French and Spanish.
DIGITS = {
    word: str(i % 10)
    for i, word in enumerate(
        "zero one two three four five six seven eight nine null eins zwei drei vier fünf sechs sieben acht neun "
        "zéro un deux trois quatre cinq six sept huit neuf cero uno dos tres cuatro cinco seis siete ocho nueve".split())
}
WORD = f"(?:{'|'.join(sorted(DIGITS, key=len, reverse=True))})"
#: A break between two parts of a number, at least one of them spelled out.
WRAPPED = re.compile(rf"(?<=\w)-?{BREAK}(?=(?P<word>{WORD}\b)|[0-9])", re.IGNORECASE)
SPELLED = re.compile(
    rf"(?<!\w)(?:(?P<plus>plus{GAP})(?={WORD}\b|[0-9])|{WORD}(?:[ -]{{1,3}}{WORD})+(?!\w)|(?<=[.+]){WORD}(?!\w)|{WORD}(?=\.\w))",
    re.IGNORECASE)
#: One spelled digit between numerals.
BESIDE = "[ ()-]"
SINGLE = re.compile(
    rf"(?:(?<=[0-9]{BESIDE})|(?<=[0-9]{BESIDE}{{2}})|(?<=[0-9]{BESIDE}{{3}})){WORD}(?={BESIDE}{{1,3}}[0-9])", re.IGNORECASE)


def _plain_character(m: re.Match) -> str:
    if m["dash"]:
        return "-"
    if m["like"]:
        return LOOKALIKES[m[0]]
    if m[0].isdecimal():
        return str(unicodedata.decimal(m[0]))
    return "" if unicodedata.category(m[0][0]) == "Cf" else unicodedata.normalize("NFKC", m[0])


def _at_or_dot(m: re.Match) -> str:
    return "@" if m["at"] else "."


def _spoken(m: re.Match) -> str | None:
    if not m["maybe"] and not m["at"]:
        return "."
    # "ask ann.lee7 at example.com" hides an address, "look at example.com" doesn't
    name = m.string[max(0, m.start() - 64) : m.start()].split()[-1:]
    if m["at"]:
        return None if name and name[0].lower() in NO_ADDRESSEE else "@"
    return "@" if name and re.search(r"[A-Za-z0-9][._+-]?[0-9]|[a-z0-9][._+-][a-z0-9]", name[0]) else None


def _unwrapped(m: re.Match) -> str | None:
    before = re.split(r"[^\w]", m.string[max(0, m.start() - 8) : m.start()])[-1]
    return " " if before.lower() in DIGITS or m["word"] and before[-1:].isdecimal() else None


def _digits(m: re.Match) -> str:
    return "".join(DIGITS[w] for w in re.split("[ -]+", m[0].lower()))


def _plus_or_digits(m: re.Match) -> str:
    return "+" if m["plus"] else _digits(m)


def _referenced(m: re.Match) -> str:
    return unescape(m[0].lower())


STEPS = ((REFERENCE, _referenced), (ODD, _plain_character), (BRACKETED, _at_or_dot), (SPOKEN, _spoken))
JOINING = ((WRAPPED, _unwrapped), (SINGLE, _digits))


def _after(text: str, done: list[Rewritten], steps: tuple) -> list[Rewritten]:
    """`done` and those of the further steps that change something."""
    done = list(done)
    for pattern, replace in steps:
        step = Rewritten(done[-1].text if done else text, pattern, replace)
        if step.edits:
            done.append(step)
    return done


def disguised_spans(text: str, plain: list[Span]) -> list[Span]:
    """Spans that only show once disguises are undone, as places in `text`.
    One may take in a plain span, as when only a part of
    an address is disguised.

    Numbers are searched with and without joining their parts across lines and
    single words, as joining may also add digits that don't belong to them.
    """
    apart = _after(text, [], STEPS)
    joined = _after(text, apart, JOINING)
    found: dict[Span, None] = {}
    for done in [apart, joined] if len(joined) > len(apart) else [apart]:
        if not (steps := _after(text, done, ((SPELLED, _plus_or_digits),))):
            continue
        for start, kind, end in plain_spans(steps[-1].text):
            for step in reversed(steps):
                start, end = step.back(start, end)
            if not any(k == kind and s <= start and end <= e for s, k, e in plain):
                found[start, kind, end] = None
    return list(found)


def spans_of(text: str | None) -> list[dict]:
    """All spans of a text in order of start, then kind; none for null. Places
    are code points, with the end exclusive."""
    plain = plain_spans(text or "")
    rows = [(*s, True) for s in plain] + [(*s, False) for s in disguised_spans(text or "", plain)]
    return [{"kind": KINDS[k], "start": s, "end": e, "plain": p} for s, k, e, p in sorted(rows)]


def personal_data(text: Column) -> Column:
    """`spans_of` each text, as an array of structs."""

    @F.pandas_udf("array<struct<kind:string,start:int,end:int,plain:boolean>>")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([spans_of(t) for t in texts], dtype=object)

    return search(text)


def _number(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts of undisguised finds per kind,
    a digest of them, and all spans, disguised ones included."""
    found = documents(spark, root).select("doc_id", personal_data(F.col("text")).alias("found"))
    plain = F.filter("found", lambda s: s["plain"])
    return found.select(
        "doc_id",
        *[_number(plain, kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(_listed(plain).cast("binary"), 256).alias("base_sha256"),
        _listed(F.col("found")).alias("spans"),
        (F.size("found") - F.size(plain)).cast("long").alias("n_disguised"),
    )
