"""All addresses, numbers and keys in these tests are synthetic."""

import random
import re

from pyspark.sql.functions import col

from lanewatch.llm.personal_data import (
    find_personal_data,
    mask_spans,
    personal_data_report,
)
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_id,
    get_executed_plan,
    sha256,
    table,
)
from tests.support.rows import read_parquet_rows


def passes_luhn_check(digits):
    weighted = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0


def extract_digits(match):
    return re.sub("[^0-9]", "", match)


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 12 <= len(extract_digits(match)) <= 19
        and passes_luhn_check(extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def by_brute_force(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def detect_spans(spark, texts):
    return [
        row["spans"]
        for row in collect_sorted_by_id(find_personal_data(documents(spark, texts)))
    ]


def test_base_pii_types_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [
        *"ab_@.-+ ()019😀\n",
        "255",
        "256",
        "1.2",
        "x@y.z",
        "4111 1111 1111 1111",
        "+49 30 123",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(1500)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "0000001.2.3.4",
        "1.2.3.4@5.6",
        *EDGE_CASE_TEXTS[:-1],
    ]
    detected = [
        [
            (span["kind"], span["start"], span["end"])
            for span in spans
            if span["kind"] in REFERENCE_DETECTORS
        ]
        for spans in detect_spans(spark, texts)
    ]
    assert detected == list(map(by_brute_force, texts))
    assert {span[0] for spans in detected for span in spans} == set(REFERENCE_DETECTORS)


def test_other_pii_types_are_validated_by_checksum_and_context(spark):
    cases = {
        "pay DE89 3704 0044 0532 0130 00 now": ["iban"],
        "pay GB82WEST12345698765432.": ["iban"],
        "pay GB83WEST12345698765432.": [],
        "routing number 123456780": ["routing_number"],
        "routing number 123456781": [],
        "page 123456780": [],
        "SSN: 123-45-6789": ["ssn"],
        "order 123-45-6789": [],
        "SSN: 000-45-6789": [],
        "call (202) 555-0143": ["local_phone"],
        "call +1 (202) 555-0143": ["phone"],
        "range 202-555-0143": [],
        'token = "0a1b2c3d4e5f60718293a4b5c6d7e8f9"': ["secret"],
        "commit 0a1b2c3d4e5f60718293a4b5c6d7e8f9": [],
    }
    kinds = [[span["kind"] for span in spans] for spans in detect_spans(spark, cases)]
    assert dict(zip(cases, kinds)) == cases


def test_iban_span_excludes_trailing_tokens(spark):
    ibans = [
        "BE68 5390 0754 7034",
        "AT611904300234573201",
        "ES91 2100 0418 4502 0005 1332",
    ]
    ibans += ["PL61 1090 1014 0000 0712 1981 2874", "DE89 3704 0044 0532 0130 00"]
    cases = [
        (iban, suffix)
        for iban in ibans
        for suffix in ("", " BIC X", " 2025", " 40 EUR")
    ]
    for (iban, _), spans in zip(
        cases, detect_spans(spark, list(map("".join, cases))), strict=True
    ):
        assert [(s["start"], s["end"]) for s in spans if s["kind"] == "iban"] == [
            (0, len(iban))
        ]


def test_context_adjusts_score_without_dropping_base_pii_types(spark):
    detected = detect_spans(
        spark, ["Server 10.0.0.1", "see 10.0.0.1", "10.0.0.1 is the version"]
    )
    assert [span["score"] for (span,) in detected] == [0.9, 0.6, 0.3]


def test_very_long_texts_avoid_stack_overflow_and_quadratic_time(spark):
    texts = [
        "7" * 10**6,
        "a" * 10**6 + " @",
        "a@b" + ".c" * 200_000,
        "😀 a@b.c" * 30_000,
    ]
    digit_spans, letter_spans, long_domain_spans, repeated_email_spans = detect_spans(
        spark, texts
    )
    assert digit_spans == letter_spans == []
    assert [span["end"] for span in long_domain_spans] == [400_003]
    assert [span["start"] for span in repeated_email_spans] == list(
        range(2, 7 * 30_000, 7)
    )


def test_masks_detected_spans(spark):
    texts = ["😀 a@b.c or 1.2.3.4!", "1.2.3.4@5.6 x", "a@b.c", "nothing", "", None]
    detected = find_personal_data(documents(spark, texts))
    rows = collect_sorted_by_id(
        detected.withColumn("text", mask_spans(col("text"), col("spans")))
    )
    expected = ["😀 <EMAIL> or <IP>!", "<EMAIL> x", "<EMAIL>", "nothing", "", None]
    assert [row["text"] for row in rows] == expected


def test_handles_edge_case_and_empty_tables(spark):
    rows = [(1, "a@b.c", "old"), (1, "a@b.c", "old"), (None, None, None)]
    result = find_personal_data(
        table(spark, rows, "doc_id long, text string, spans string")
    )
    assert [len(row["spans"]) for row in collect_sorted_by_id(result)] == [1, 1, 0]
    assert detect_spans(spark, []) == []


def test_report_matches_reference_on_sample_without_python_udfs(spark, samples):
    data_dir = str(samples / "sf0.01")
    report = personal_data_report(spark, data_dir)
    assert "Python" not in get_executed_plan(report)
    for row, doc in zip(
        collect_sorted_by_id(report),
        collect_sorted_by_id(read_parquet_rows(data_dir, "documents")),
        strict=True,
    ):
        spans = by_brute_force(doc["text"])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row["base_sha256"] == sha256(",".join(serialized_spans))
        assert set(serialized_spans) <= set(row["spans"].split(","))
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in REFERENCE_DETECTORS
        )
