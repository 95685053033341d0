"""Anchor expansion against plain regular expressions, and the validators."""

import random
import re

from starloom.llm import pii

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    """The base kinds by one regular expression each."""
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub(r"\D", "", m[0])
            if (kind == "email"
                    or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 16 <= len(digits) <= 19 and pii.passes_luhn(digits)
                    or kind == "phone" and 8 <= len(digits) <= 15):
                out.append((kind, *m.span()))
    return out


def base_spans(text):
    return [s for s in pii.find_spans(text) if s[0] in pii.BASE_KINDS]


def test_equals_plain_patterns_on_random_text():
    rnd = random.Random(7)
    # invented fragments, none of them anyone's data
    parts = ["a", "b.c", "@", "@@", ".", "..", "-", " ", "+", "+1", "(", ")", "12", "255", "256", "1.2.3.4",
             "4111 1111 1111 1111", "4111111111111111", "é", "\n", "x@y.zz", "0", "00012", "555-0100", "%"]
    for _ in range(30_000):
        text = "".join(rnd.choices(parts, k=rnd.randrange(1, 14)))
        assert base_spans(text) == plain_spans(text), text


def test_long_runs_take_linear_time():
    for text in ("1" * 200_000, "1." * 100_000, "a" * 200_000, "@" * 200_000, "+" * 200_000, "://" * 60_000,
                 "1 " * 100_000, "a@" * 100_000):
        assert [s for s in pii.find_spans(text) if s[0] == "email"] == []


def test_further_kinds():
    # a published sample account number and invented values
    text = "see https://x.example/a?b=1. IBAN: GB82 WEST 1234 5698 7654 32, account no. 1234 5678"
    found = {kind: text[a:b] for kind, a, b in pii.find_spans(text)}
    assert found["url"] == "https://x.example/a?b=1"
    assert found["iban"] == "GB82 WEST 1234 5698 7654 32"
    assert found["account"] == "1234 5678"


def test_account_numbers_end_where_their_country_says():
    # published sample account numbers; the bank code and the number with wrong check digits are invented
    for text in ("IBAN DE89 3704 0044 0532 0130 00 BIC COBADEFFXXX, GB82WEST12345698765432.",
                 "IBAN not DE88 3704 0044 0532 0130 00 but DE89 3704 0044 0532 0130 00 or GB82WEST12345698765432 A"):
        assert [text[a:b] for kind, a, b in pii.find_spans(text) if kind == "iban"] == [
            "DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432"]


def test_report_handles_null_and_empty_text(spark):
    docs = spark.createDataFrame(
        [(1, None, "x"), (2, "", "x"), (3, "write to é jo@x.example", "x"), (3, "write to é jo@x.example", "x")],
        "doc_id long, text string, spans string")
    rows = pii.personal_data_report(docs).orderBy("doc_id").collect()
    assert [(r.doc_id, r.n_email, r.spans) for r in rows] == [
        (1, 0, ""), (2, 0, ""), (3, 1, "email:11:23"), (3, 1, "email:11:23")]
    assert pii.personal_data_report(docs.limit(0)).count() == 0
    masked = pii.mask_personal_data(docs).orderBy("doc_id").collect()
    assert [r.text for r in masked] == [None, "", "write to é <email>", "write to é <email>"]
