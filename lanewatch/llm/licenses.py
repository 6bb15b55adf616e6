"""Detect license text by diagonal voting, using only built-in Spark functions.

Each word trigram in a document is hashed and joined to an index of template trigrams. For an exact
copy of a template, all matches fall on one diagonal (document position minus template position).
An inserted or deleted word shifts later matches to a nearby diagonal, so nearby diagonals are
merged. Only the matches are shuffled, never the document text.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    flatten,
    get,
    greatest,
    lag,
    lit,
    posexplode,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from lanewatch.jobs import job
from lanewatch.llm.columns import lower_ascii
from lanewatch.llm.corpus import read_documents, select_document_texts
from lanewatch.llm.license_texts import LICENSE_TEMPLATES, LicenseTemplate

# Matches a run of ASCII letters, digits and non-ASCII characters. Excluded characters are listed
# individually because Java uses a lookup table for single characters but tests ranges sequentially.
WORD_PATTERN = (
    "[^"
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)
NGRAM_SIZE = 3

# Shorter templates must match exactly: one word, such as a version number, can change the license.
MIN_WORDS_FOR_EDITS = 10
MAX_DRIFT = 6
MAX_TEMPLATE_CHARACTERS = 4 * 2**20


def _explode_ngrams(texts: DataFrame, *key_cols: str) -> DataFrame:
    """Return one row per n-gram with its position (``place``), words (``gram``) and ``hash``."""
    words = regexp_extract_all(lower_ascii(col("text")), lit(WORD_PATTERN), 0)
    # Use an outer explode: an inner one makes Spark infer a filter that tokenizes twice more.
    word_positions = texts.select(*key_cols, words.alias("words")).select(
        "*", posexplode_outer("words").alias("place", "word")
    )
    ngram = [get("words", col("place") + offset) for offset in range(NGRAM_SIZE)]
    return word_positions.filter(
        coalesce("place", lit(0)) + NGRAM_SIZE <= size("words")
    ).select(
        *key_cols,
        "place",
        size("words").alias("n_words"),
        array(*ngram).alias("gram"),
        xxhash64(*ngram).alias("hash"),
    )


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            "Too many templates to broadcast; scan with a part of them at a time."
        )
    if not templates or any(
        len(re.findall(WORD_PATTERN, template.text)) < NGRAM_SIZE
        for template in templates
    ):
        raise ValueError(f"Give templates of at least {NGRAM_SIZE} words each.")
    template_structs = (
        struct(*(lit(value).alias(name) for name, value in vars(template).items()))
        for template in templates
    )
    templates_df = spark.range(1, numPartitions=1).select(
        posexplode(array(*template_structs))
    )
    templates_df = templates_df.select(col("pos").alias("template"), "col.*")
    column_renames = {
        "place": "template_place",
        "gram": "template_gram",
        "n_words": "template_words",
    }
    return _explode_ngrams(
        templates_df, "template", "label", "key_phrase"
    ).withColumnsRenamed(column_renames)


def find_license_spans(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = LICENSE_TEMPLATES,
    min_score: float = 0.75,
) -> DataFrame:
    """Return one row for each document span that matches a license template.

    The columns are ``doc_id``, ``label``, ``key_phrase``, ``first_word`` (zero-based), ``end_word``
    (exclusive) and ``score``: the number of matched template words divided by the template length
    or the span length, whichever is greater. Matching ignores ASCII case and punctuation. Key
    phrases and short templates must match exactly; others must reach ``min_score``. Spans may
    overlap.

    Null and empty texts produce no rows, and texts are never truncated. Rows are deduplicated by
    ID, rows with a null ID are dropped, and other columns are not read.
    """
    group_cols = ["doc_id", "template", "label", "key_phrase", "template_words"]
    template_ngrams = _build_template_ngrams(docs.sparkSession, templates)
    hash_matches = _explode_ngrams(select_document_texts(docs), "doc_id").join(
        broadcast(template_ngrams), "hash"
    )

    template_positions = sequence(
        "template_place", col("template_place") + NGRAM_SIZE - 1
    )
    matched_positions = when(col("gram") == col("template_gram"), template_positions)
    diagonal = (col("place") - col("template_place")).alias("diagonal")
    diagonals = hash_matches.groupBy(*group_cols, diagonal).agg(
        F.min("place").alias("first_word"),
        (F.max("place") + NGRAM_SIZE).alias("end_word"),
        _collect_array_union(matched_positions).alias("confirmed"),
    )

    requires_exact_match = col("key_phrase") | (
        col("template_words") < MIN_WORDS_FOR_EDITS
    )
    doc_window = Window.partitionBy("doc_id").orderBy("template", "diagonal")
    continues_band = (
        ~requires_exact_match
        & (lag("template").over(doc_window) == col("template"))
        & (col("diagonal") - lag("diagonal").over(doc_window) <= MAX_DRIFT)
    )
    flagged_diagonals = diagonals.withColumn(
        "opens", when(continues_band, 0).otherwise(1)
    )
    spans = (
        flagged_diagonals.withColumn("band", F.sum("opens").over(doc_window))
        .groupBy(*group_cols, "band")
        .agg(
            F.min("first_word").cast("long").alias("first_word"),
            F.max("end_word").cast("long").alias("end_word"),
            size(_collect_array_union("confirmed")).alias("confirmed"),
        )
    )

    score_denominator = greatest("template_words", col("end_word") - col("first_word"))
    return (
        spans.withColumn("score", col("confirmed") / score_denominator)
        .filter(col("score") >= when(requires_exact_match, 1.0).otherwise(min_score))
        .select("doc_id", "label", "key_phrase", "first_word", "end_word", "score")
    )


def _collect_array_union(arrays: Column | str) -> Column:
    return array_distinct(flatten(collect_list(arrays)))


@job
def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the detected licenses and key phrase positions for each document."""
    texts = select_document_texts(read_documents(spark, data_dir))

    def concat_distinct(labels: Column) -> Column:
        return array_join(sort_array(collect_set(labels)), ",")

    phrase_start = when(col("key_phrase"), col("first_word"))
    license_summary = (
        find_license_spans(texts)
        .groupBy("doc_id")
        .agg(
            count(phrase_start).alias("n_base"),
            F.min(phrase_start).alias("first_word"),
            F.max(phrase_start).alias("last_word"),
            concat_distinct(when(col("key_phrase"), col("label"))).alias("base_labels"),
            concat_distinct(col("label")).alias("labels"),
            F.max("score").alias("score"),
        )
    )
    n_words = regexp_count("text", lit(WORD_PATTERN)).cast("long").alias("n_words")
    defaults = {
        "n_words": 0,
        "n_base": 0,
        "base_labels": "",
        "labels": "",
        "score": 0.0,
    }
    return (
        texts.select("doc_id", n_words)
        .join(license_summary, "doc_id", "left")
        .fillna(defaults)
    )
