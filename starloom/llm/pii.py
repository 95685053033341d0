"""Personal data: find anchors, then expand each to a checked span.

One Aho-Corasick pass over a text finds at-signs, address schemes, plus signs,
digits and the words that announce an account.  At each anchor a small parser
reads as far as that kind of value can reach and checks it.  No parser looks
twice at the same characters, so the time grows linearly with the text.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.sources.tables import read_table

#: The kinds, in the order in which spans are listed.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "url", "iban", "account")

#: Words that announce an account or identity number.
ACCOUNT_CUES = ("account", "acct", "konto", "compte", "cuenta", "passport", "ssn", "customer no")

#: Characters in the account numbers of each country.
IBAN_LENGTHS = {entry[:2]: int(entry[2:]) for entry in """
    AL28 AD24 AT20 AZ28 BH22 BY28 BE16 BA20 BR29 BG22 BI27 CR22 HR21 CY28 CZ24 DK18 DJ27 DO28 TL23 EG29 SV28 EE20 FK18
    FO18 FI18 FR27 GE22 DE22 GI23 GR27 GL18 GT28 HU28 IS26 IQ23 IE22 IL23 IT27 JO30 KZ20 XK20 KW30 LV21 LB28 LY25 LI21
    LT20 LU20 MK19 MT31 MR27 MU30 MC27 MD24 MN20 ME22 NL18 NI28 NO15 OM23 PK24 PS29 PL28 PT25 QA29 RO24 RU33 LC32 SM27
    ST25 SA24 RS22 SC31 SK24 SI19 SO23 ES24 SD18 SE24 CH21 TN24 TR26 UA29 AE23 GB22 VA22 VG24 YE30
    """.split()}
#: How far after its announcement, or after another one, an account number may start.
IBAN_REACH = 48

SPANS = "array<struct<kind string, start int, end int>>"

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_GROUPED = re.compile(r"[0-9](?:[ -]?[0-9])*")
_PHONE = re.compile(r"[0-9][ ().0-9-]+")
_URL_REST = re.compile(r"[^\s<>\"'`{}|\\^]+")
_IBAN_START = re.compile(r"[A-Z]{2}[0-9]{2}")
_IBAN_REST = {n: re.compile(rf"(?: ?[A-Z0-9]){{{n}}}(?![A-Za-z0-9])") for n in range(11, 31)}
_ACCOUNT = re.compile(r"(?:s|nummer)?(?: (?:no|number|id))?\.?[ :#=]{0,3}([0-9][0-9 -]{4,}[0-9])", re.IGNORECASE)
_LOCAL_CHARS = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_SCHEME_CHARS = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789.+-")


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for digit in "0123456789":
        automaton.add_word(digit, ("digit", 1))
    for sign, kind in (("@", "email"), ("+", "phone"), ("://", "url")):
        automaton.add_word(sign, (kind, len(sign)))
    for cue in ("iban", *ACCOUNT_CUES):
        for spelled in {cue, cue.upper(), cue.capitalize()}:
            automaton.add_word(spelled, ("iban" if cue == "iban" else "account", len(cue)))
    automaton.make_automaton()
    return automaton


def passes_luhn(digits: str) -> bool:
    """The check-digit rule of payment cards."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def passes_mod97(iban: str) -> bool:
    """The check-digit rule of international account numbers."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """All spans as (kind, start, end) in code points, by kind as listed, then by start.

    Spans of one kind don't overlap.  A reading that fails its check is
    dropped, and its characters aren't read again for that kind.
    """
    found: dict[str, list[tuple[str, int, int]]] = {kind: [] for kind in KINDS}
    read_to = dict.fromkeys((*KINDS, "dotted", "grouped"), 0)

    def add(kind: str, start: int, end: int) -> None:
        found[kind].append((kind, start, end))

    for last, (anchor, size) in _anchors().iter(text):
        at = last - size + 1
        if anchor == "digit":
            if at >= read_to["dotted"]:
                read_to["dotted"] = _read_addresses(text, at, add)
            if at >= read_to["grouped"]:
                grouped = _GROUPED.match(text, at)
                digits = re.sub("[ -]", "", grouped[0])
                if 16 <= len(digits) <= 19 and passes_luhn(digits):
                    add("card", at, grouped.end())
                read_to["grouped"] = grouped.end()
        elif anchor == "email":
            start = _back(text, at, _LOCAL_CHARS, read_to["email"])
            domain = _DOMAIN.match(text, last + 1)
            if start < at and domain:
                add("email", start, domain.end())
                read_to["email"] = domain.end()
            else:
                read_to["email"] = last + 1
        elif anchor == "phone" and at >= read_to["phone"]:
            reach = _PHONE.match(text, last + 1)
            number = reach and reach[0].rstrip(" ().-")
            if number and len(number) > 2:
                if 8 <= sum(map(str.isdigit, number)) <= 15:
                    add("phone", at, last + 1 + len(number))
                read_to["phone"] = last + 1 + len(number)
        elif anchor == "url" and at >= read_to["url"]:
            start = _back(text, at, _SCHEME_CHARS, read_to["url"])
            while start < at and not text[start].isalpha():
                start += 1
            rest = _URL_REST.match(text, last + 1)
            address = rest and rest[0].rstrip(".,;:!?)]")
            read_to["url"] = rest.end() if rest else last + 1
            if start < at and address:
                add("url", start, last + 1 + len(address))
        elif anchor == "iban":
            at = max(last + 1, read_to["iban"])
            reach = at + IBAN_REACH
            while start := _IBAN_START.search(text, at, reach):
                at = start.start() + 1
                if end := _iban_end(text, start):
                    add("iban", start.start(), end)
                    read_to["iban"] = at = end
                    reach = end + IBAN_REACH
        elif anchor == "account":
            number = _ACCOUNT.match(text, last + 1)
            if number and number.start(1) >= read_to["account"]:
                add("account", *number.span(1))
                read_to["account"] = number.end()
    return [span for kind in KINDS for span in found[kind]]


def _iban_end(text: str, start: re.Match) -> int | None:
    """Where the account number that begins with ``start`` ends, if its check digits are right.

    Its country sets its length; for unlisted countries all lengths are tried, longest first.
    """
    length = IBAN_LENGTHS.get(start[0][:2])
    for n in [length - 4] if length else reversed(_IBAN_REST):
        rest = _IBAN_REST[n].match(text, start.end())
        if rest and passes_mod97((start[0] + rest[0]).replace(" ", "")):
            return rest.end()
    return None


def _back(text: str, at: int, allowed: frozenset[str], floor: int) -> int:
    """Where the run of ``allowed`` characters before ``at`` starts, not before ``floor``."""
    while at > floor and text[at - 1] in allowed:
        at -= 1
    return at


def _read_addresses(text: str, at: int, add) -> int:
    """Network addresses in the run of dotted numbers at ``at``: each four numbers in turn."""
    run = _DOTTED.match(text, at)
    parts = run[0].split(".")
    start = at
    for i in range(0, len(parts) - 3, 4):
        four = parts[i:i + 4]
        end = start + sum(map(len, four)) + 3
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in four):
            add("ip", start, end)
        start = end + 1
    return run.end()


def personal_spans(text: Column) -> Column:
    """Spans of personal data in a text column; none for null or empty text."""
    return F.udf(lambda value: find_spans(value) if value else [], SPANS)(text)


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Counts by kind and all span positions of every document: one row per row of ``docs``.

    ``base_sha256`` is the digest of the e-mail, network address, card and
    phone spans; ``spans`` lists these and all others as ``kind:start:end``.
    """
    spans = docs.select("doc_id", personal_spans(F.col("text")).alias("found"))

    def joined(found: Column) -> Column:
        return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("found", lambda s: s["kind"].isin(*kinds))

    return spans.select(
        "doc_id",
        *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(joined(of(*BASE_KINDS)), 256).alias("base_sha256"),
        joined(F.col("found")).alias("spans"),
    )


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with each span replaced by its kind in angle brackets; overlapping ones become one."""

    def mask(value: str | None) -> str | None:
        if not value:
            return value
        out, end = [], 0
        for kind, start, stop in sorted(find_spans(value), key=lambda s: (s[1], -s[2])):
            if start >= end:
                out += [value[end:start], f"<{kind}>"]
                end = stop
            elif stop > end:
                end = stop
        return "".join([*out, value[end:]])

    return docs.withColumn(text, F.udf(mask, "string")(F.col(text)))


def personal_data_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Personal data found in every document."""
    return personal_data_report(read_table(spark, root, "documents"))
