"""Detect and mask personal data (PII) using only built-in Spark functions.

For each PII type, a regex finds candidate spans, a validator such as a checksum confirms them, and
context keywords raise or lower the score. Each row is processed independently, with no shuffle.
Patterns use possessive quantifiers, so a megabyte of digits is matched in linear time without
overflowing the stack.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    element_at,
    forall,
    format_string,
    get,
    greatest,
    least,
    left,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
)

from lanewatch.jobs import job
from lanewatch.llm.columns import let, prefix_scan, array_sha256
from lanewatch.llm.corpus import read_documents

CONTEXT_CHARACTERS = 40
CONTEXT_WEIGHT = 0.3


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _digit_sum(digits: Column, term_fn: Callable[[Column, Column], Column]) -> Column:
    terms = transform(
        split(digits, ""), lambda digit, i: term_fn(F.ascii(digit) - ord("0"), i)
    )
    return aggregate(terms, lit(0), lambda total, value: total + value)


def is_card_number(match: Column) -> Column:
    """Check that the match has 12 to 19 digits and passes the Luhn checksum."""

    def luhn_term(digit: Column, index_from_right: Column) -> Column:
        doubled = when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return when(index_from_right % 2 == 1, doubled).otherwise(digit)

    digits = _extract_digits(match)
    return F.length(digits).between(12, 19) & (
        _digit_sum(reverse(digits), luhn_term) % 10 == 0
    )


def is_iban(match: Column) -> Column:
    """Check that the match has a valid IBAN length and passes the mod-97 checksum."""

    def mod97_step(acc: Column, char: Column) -> Column:
        value = conv(char, 36, 10).cast("int")
        return (acc * when(value > 9, 100).otherwise(10) + value) % 97

    compact = replace(match, lit(" "))
    rotated = concat(substring(compact, 5, 30), substring(compact, 1, 4))
    remainder = aggregate(split(rotated, ""), lit(0), mod97_step)
    return F.length(compact).between(15, 34) & (remainder == 1)


def is_routing_number(match: Column) -> Column:
    """Check that a nine-digit match passes the ABA checksum (weights 3, 7, 1, modulo 10)."""
    weights = array(lit(3), lit(7), lit(1))
    return _digit_sum(match, lambda digit, i: digit * weights[i % 3]) % 10 == 0


def _is_ip_address(match: Column) -> Column:
    return forall(split(match, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_phone_number(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(9, 15)


def _is_valid_ssn(match: Column) -> Column:
    return ~match.rlike("^(?:000|666|9)|-00-|0000$")


def _has_letters_and_digits(match: Column) -> Column:
    return match.rlike("[0-9]") & match.rlike("[A-Za-z]")


@dataclass(frozen=True)
class PiiType:
    """Detection rules for one type of PII.

    ``score`` is the base score of a validated match. ``cues`` and ``doubts`` are regex alternations
    of context keywords that raise and lower it, respectively. ``needs`` is a substring of every
    match, used as a prefilter to skip the regex search. A ``certain`` type is reported regardless
    of its score.
    """

    name: str
    pattern: str
    score: float
    cues: str
    confirm: Callable[[Column], Column] | None = None
    doubts: str = "example|sample|dummy"
    needs: str = ""
    certain: bool = False


# Country codes by IBAN length, for lengths that are a multiple of four. The exact length is needed
# to avoid matching a short trailing word, such as BIC or EUR, as the last group.
_FULL_GROUP_IBANS = {
    16: "BE",
    20: "AT|BA|EE|KZ|LT|LU|XK",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    28: "AL|AZ|BY|CY|DO|GT|HU|LB|PL|SV",
    32: "LC",
}
_IBAN_AFTER_COUNTRY = "|".join(
    [
        *(
            rf"(?<={countries})[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{length // 4 - 1}}}"
            for length, countries in _FULL_GROUP_IBANS.items()
        ),
        r"[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?",
    ]
)

_PHONE_CUES = "phone|telephone|tel|call|mobile|cell|fax|telefon|téléphone|teléfono"
_NON_PII_NUMBER_CUES = "order|invoice|isbn|serial|tracking|part"

PII_TYPES = (
    PiiType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        score=0.8,
        cues="e-?mail|contact|write|correo|courriel",
        needs="@",
        certain=True,
    ),
    PiiType(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        score=0.6,
        cues="ip|address|host|client|server|login",
        confirm=_is_ip_address,
        doubts="version|release|section",
        certain=True,
    ),
    PiiType(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        score=0.6,
        cues="card|credit|debit|visa|mastercard|amex|karte|carte|tarjeta",
        confirm=is_card_number,
        doubts=_NON_PII_NUMBER_CUES,
        certain=True,
    ),
    PiiType(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        score=0.6,
        cues=_PHONE_CUES,
        confirm=_is_phone_number,
        needs="+",
        certain=True,
    ),
    PiiType(
        "iban",
        rf"[A-Z](?<!\w.)[A-Z](?:{_IBAN_AFTER_COUNTRY})\b",
        score=0.8,
        cues="iban|account|bank|konto|compte|cuenta",
        confirm=is_iban,
    ),
    PiiType(
        "routing_number",
        r"[0-9](?<![\w.+-].)[0-9]{8}(?![\w-])",
        score=0.3,
        cues="routing|aba|bank",
        confirm=is_routing_number,
        doubts=_NON_PII_NUMBER_CUES,
    ),
    PiiType(
        "ssn",
        r"[0-9](?<![\w+-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        score=0.5,
        cues="ssn|social security",
        confirm=_is_valid_ssn,
        doubts=_NON_PII_NUMBER_CUES,
        needs="-",
    ),
    PiiType(
        "local_phone",
        r"(?=[(0-9])(?<![\w+(]|[0-9][ .-])"
        r"(?:\([0-9]{3}\) ?|[0-9]{3}[ -])[0-9]{3}-[0-9]{4}(?![\w-])",
        score=0.4,
        cues=_PHONE_CUES,
        doubts=_NON_PII_NUMBER_CUES,
        needs="-",
    ),
    PiiType(
        "secret",
        r"(?<![\w-])[\w-]{20,}+(?![@.]\w)",
        score=0.3,
        cues="token|key|apikey|secret|password|bearer",
        confirm=_has_letters_and_digits,
    ),
)


def _score_with_context(pii_type: PiiType, before: Column, after: Column) -> Column:
    context_size = lit(CONTEXT_CHARACTERS)
    context = concat_ws(" ", right(before, context_size), left(after, context_size))
    boost, penalty = (
        context.rlike(rf"(?iu)(?<!\p{{L}})(?:{keywords})(?!\p{{L}})").cast("int")
        for keywords in (pii_type.cues, pii_type.doubts)
    )
    score = F.round(pii_type.score + CONTEXT_WEIGHT * (boost - penalty), 2)
    return greatest(lit(0.0), least(score, lit(1.0)))


def _find_candidate_spans(text: Column, pii_type: PiiType, order: int) -> Column:
    """Return a span for every match of one PII type, with a null score if validation fails."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            is_valid = pii_type.confirm(matches[i]) if pii_type.confirm else lit(True)
            return struct(
                (end - F.length(matches[i])).alias("start"),
                lit(order).alias("order"),
                end.alias("end"),
                lit(pii_type.name).alias("kind"),
                when(
                    is_valid, _score_with_context(pii_type, gaps[i], gaps[i + 1])
                ).alias("score"),
            )

        segment_lengths = transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return transform(prefix_scan(segment_lengths, operator.add), build_span)

    def locate_matches(matches: Column) -> Column:
        spans = let(
            split(text, pii_type.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return when(size(matches) > 0, spans).otherwise(array())

    all_matches = regexp_extract_all(text, lit(pii_type.pattern), 0)
    return let(when(text.contains(pii_type.needs), all_matches), locate_matches)


def find_personal_data(
    docs: DataFrame, min_score: float = 0.5, pii_types: Sequence[PiiType] = PII_TYPES
) -> DataFrame:
    """Add ``spans``, an array of ``start``, ``end``, ``kind`` and ``score``, to every row.

    Offsets are zero-based code point indices with exclusive ends. Spans are sorted by start, then
    by the order of ``pii_types``. Spans of the same type never overlap, and substrings of a match
    that fails validation are not retried. Null and empty texts have no spans. Long texts are not
    truncated.
    """

    def detect_spans(pii_type: PiiType, order: int) -> Column:
        threshold = 0.0 if pii_type.certain else min_score
        return F.filter(
            _find_candidate_spans(col("text"), pii_type, order),
            lambda span: span.score >= threshold,
        )

    spans = sort_array(
        concat(
            *(detect_spans(pii_type, order) for order, pii_type in enumerate(pii_types))
        )
    )
    return docs.withColumn(
        "spans", transform(spans, lambda span: span.dropFields("order"))
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with ``<KIND>``. Overlapping spans share the first mask."""

    def apply_masks(chars: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(chars, start + 1, end - start), "")

        def mask_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            mask = format_string("<%s>", upper(span.kind))
            return when(
                span.start >= prev_end, concat(slice_text(prev_end, span.start), mask)
            )

        trailing_text = slice_text(element_at(max_ends, -1), size(chars))
        return concat(array_join(transform(spans, mask_segment), ""), trailing_text)

    running_max_ends = prefix_scan(spans["end"], greatest)
    masked_text = let(
        split(text, ""),
        lambda chars: let(running_max_ends, lambda ends: apply_masks(chars, ends)),
    )
    return when(size(spans) > 0, masked_text).otherwise(text)


@job
def mask_personal_data(
    spark: SparkSession, data_dir: str, min_score: float = 0.5
) -> DataFrame:
    """Return the documents with PII masked, along with its spans in the original text."""
    docs_with_spans = find_personal_data(read_documents(spark, data_dir), min_score)
    return docs_with_spans.withColumn("text", mask_spans(col("text"), col("spans")))


@job
def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's email, IP, card and phone counts, and the offsets of all PII spans."""
    always_reported_types = [
        pii_type.name for pii_type in PII_TYPES if pii_type.certain
    ]

    def filter_spans(*type_names: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*type_names))

    def format_spans(spans: Column) -> Column:
        return transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )

    return find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(name)).cast("long").alias(f"n_{name}")
            for name in always_reported_types
        ),
        array_sha256(format_spans(filter_spans(*always_reported_types))).alias(
            "base_sha256"
        ),
        array_join(format_spans(col("spans")), ",").alias("spans"),
    )
