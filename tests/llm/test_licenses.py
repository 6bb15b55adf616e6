import random

import pytest

from lanewatch.llm.license_texts import LICENSE_TEMPLATES, LicenseTemplate
from lanewatch.llm.licenses import license_report, find_license_spans
from tests.llm.made_up import (
    DOCUMENTS,
    EDGE_CASE_TEXTS,
    split_alphanumeric,
    documents,
    collect_sorted_by_id,
    get_executed_plan,
    generate_text,
    table,
)
from tests.support.rows import write_parquet_rows

PHRASES = {
    template.label: split_alphanumeric(template.text)
    for template in LICENSE_TEMPLATES
    if template.key_phrase
}


def test_key_phrases_match_brute_force(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "CC",
        "by",
        "nc",
        "CC-BY",
        "under the",
        "MIT License",
        "Apache license",
        "version 2",
    ]
    texts = [" ".join(rng.choices(fragments, k=25)) for _ in range(200)]
    texts += ["cc by nc " * 5000, " ".join(generate_text(1, 200_000)) + " cc by nc"]
    texts += ["under the MİT license", *EDGE_CASE_TEXTS]
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    write_parquet_rows(tmp_path, "documents", rows, DOCUMENTS)
    report = license_report(spark, str(tmp_path))
    assert "Python" not in get_executed_plan(
        report
    ) and "ExistingRDD" not in get_executed_plan(report)
    for row, text in zip(collect_sorted_by_id(report), texts, strict=True):
        words = split_alphanumeric(text)
        matches = [
            (start, label)
            for label, phrase in PHRASES.items()
            for start in range(len(words))
            if words[start : start + len(phrase)] == phrase
        ]
        starts = [start for start, _ in matches]
        labels = sorted({label for _, label in matches})
        assert (row["n_words"], row["n_base"]) == (len(words), len(matches))
        assert row["first_word"] == min(starts, default=None)
        assert row["last_word"] == max(starts, default=None)
        assert row["base_labels"] == row["labels"] == ",".join(labels)
        assert row["score"] == bool(matches)


def test_merges_neighbouring_diagonals_to_match_edited_license(spark):
    license_words = generate_text(2, 30)
    edited = (
        license_words[:8]
        + ["added", "words"]
        + license_words[8:20]
        + license_words[21:]
    )
    fragmented = (
        license_words[:10]
        + generate_text(3, 40)
        + license_words[10:20]
        + generate_text(4, 40)
        + license_words[20:]
    )
    texts = [
        generate_text(5, 7) + edited,
        license_words + license_words,
        license_words[:15],
        fragmented,
        license_words[::-1],
    ]
    docs = documents(spark, map(" ".join, texts))
    spans = find_license_spans(docs, [LicenseTemplate("own", " ".join(license_words))])
    actual = sorted(spans.select("doc_id", "first_word", "end_word", "score").collect())
    assert actual == [(0, 7, 38, 29 / 31), (1, 0, 30, 1.0), (1, 30, 60, 1.0)]


def test_distinguishes_license_versions(spark):
    texts = [
        "the GNU General Public License, version 3.",
        "GNU General Public License version 2",
    ]
    rows = collect_sorted_by_id(find_license_spans(documents(spark, texts)))
    assert [row["label"] for row in rows] == ["gpl-3", "gpl-2"]


def test_handles_edge_case_and_empty_tables(spark):
    rows = [(1, "CC BY-NC", "x"), (1, "CC BY-NC", "x"), (None, "CC BY-NC", None)]
    spans = find_license_spans(
        table(spark, rows, "doc_id long, text string, label string")
    )
    assert spans.select("doc_id", "label").collect() == [(1, "cc-by-nc")]
    assert find_license_spans(documents(spark, [])).isEmpty()


def test_rejects_templates_below_minimum_length(spark):
    with pytest.raises(ValueError, match="at least 3 words"):
        find_license_spans(
            documents(spark, []), [LicenseTemplate("mit", "MIT License")]
        )
