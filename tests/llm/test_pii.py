"""PII detection and masking tests. All addresses and numbers are synthetic or published test values."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from labmeter.llm import queries
from labmeter.llm.pii import (
    CARD,
    EMAIL,
    IP,
    PHONE,
    detect_pii,
    mask_spans,
    detect_pii_spans,
)
from tests.compare import sort_rows, explain_plan, collect_sorted
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents


def is_card(match: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", match)][::-1]
    return (
        16 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: all(int(octet) <= 255 for octet in match.split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 8 <= len(re.findall("[0-9]", match)) <= 15,
    ),
}


def reference_spans(text: str | None) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def detect_spans(spark, texts: list[str], **options) -> list[list[tuple]]:
    rows = collect_sorted(
        detect_pii(make_documents(spark, enumerate(texts)), **options)
    )
    return [
        [
            (span.kind, texts[doc_id][span.start : span.end], span.score)
            for span in spans
        ]
        for doc_id, spans in rows
    ]


def test_linear_time_patterns_match_reference_rules(spark):
    rng = random.Random(0)
    fragments = [
        *"019 -.+@_(a)😀\n",
        "255",
        "256",
        "007",
        "1.2.",
        "a@b.c",
        "4111 1111",
        "41111111",
        "+49 30",
        "  ",
    ]
    cards = ["4111 1111 1111 1111", "5500-0000-0000-0004", "0000000000000000000"]
    fuzzed_texts = [
        "".join(rng.choices(fragments + cards, k=rng.randrange(25)))
        for _ in range(4_000)
    ]
    rows = [*enumerate(fuzzed_texts, start=10), *EDGE_CASE_ROWS]
    actual = detect_pii(make_documents(spark, rows), [EMAIL, IP, CARD, PHONE]).collect()
    expected = sort_rows((doc_id, reference_spans(text)) for doc_id, text in rows)
    assert (
        sort_rows((doc_id, [span[:3] for span in spans]) for doc_id, spans in actual)
        == expected
    )
    assert {span[0] for _, spans in expected for span in spans} == set(REFERENCE_RULES)


def test_checksums_validate_matches_and_context_adjusts_scores(spark):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32.": [
            ("iban", "GB82 WEST 1234 5698 7654 32", 0.7)
        ],
        "IBAN DE89370400440532013000": [("iban", "DE89370400440532013000", 1.0)],
        "IBAN DE89370400440532013001": [],
        "BE68 5390 0754 7034 EUR": [("iban", "BE68 5390 0754 7034", 0.7)],
        "Card: 4111111111111111": [("card", "4111111111111111", 1.0)],
        "4111111111111111 is the order": [("card", "4111111111111111", 0.5)],
        "card 4111111111111112": [],
        "version 1.2.3.4": [("ip", "1.2.3.4", 0.4)],
        "Amex 3782 822463 10005": [("short_card", "3782 822463 10005", 0.55)],
        "3782 822463 10005": [],
        "TÉLÉPHONE (202) 555-0143": [("local_phone", "(202) 555-0143", 0.55)],
        "call +1 (202) 555-0143": [("phone", "+1 (202) 555-0143", 0.9)],
        "recall 202-555-0143": [],
        "SSN 123-45-6789": [("ssn", "123-45-6789", 0.55)],
        "SSN 000-45-6789": [],
        "SSN" + " " * 50 + "123-45-6789": [],
    }
    assert dict(zip(cases, detect_spans(spark, list(cases)))) == cases


def test_detection_is_linear_time_on_repetitive_input_and_many_matches(spark):
    repetitive_texts = [
        fragment * 500_000 for fragment in ("a", "1", "1 ", "0.", "+1", "a@")
    ]
    *empty_results, ip_spans, _, _, long_domain_spans, email_spans = detect_spans(
        spark, [*repetitive_texts, "a@b" + ".c" * 200_000, "é a@b.c " * 50_000]
    )
    assert empty_results == [[], [], []] and len(ip_spans) == 125_000
    assert (
        len(long_domain_spans) == 1
        and email_spans == [("email", "a@b.c", 0.7)] * 50_000
    )


def test_masks_spans_including_overlaps(spark):
    cases = {
        None: None,
        "": "",
        "😀 a@b.example\ufeff, +1 202.555.0143 or 10.0.0.1": "😀 <email>\ufeff, <phone> or <ip>",
        "x 10.0.0.1@b.example y": "x <email> y",
        "é a@b.c " * 50_000: "é <email> " * 50_000,
    }
    masked_df = make_documents(spark, enumerate(cases)).select(
        "doc_id", mask_spans("text", detect_pii_spans("text"))
    )
    assert [text for _, text in collect_sorted(masked_df)] == list(cases.values())


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS[:2]])
def test_plan_has_no_python_udf_or_shuffle(spark, tmp_path, rows):
    make_documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    report_df = queries.pii_spans(spark, tmp_path)
    assert not re.search("Python|Arrow|Pandas|Exchange", explain_plan(report_df))
    assert collect_sorted(report_df) == [
        (doc_id, 0, 0, 0, 0, hashlib.sha256().hexdigest(), "") for doc_id, _ in rows
    ]


def test_sample_corpus_matches_reference_rules(spark, samples):
    expected = []
    for doc_id, text in collect_sorted(
        queries.read_table(spark, samples / "sf0.01", "documents"), "doc_id", "text"
    ):
        spans = reference_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest())
        )
    assert (
        collect_sorted(queries.pii_spans(spark, samples / "sf0.01").drop("spans"))
        == expected
    )
