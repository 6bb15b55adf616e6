"""Five-stage pipeline that cleans raw documents and tokenizes them into a training corpus.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All but
the last preserve the input columns. Each result is checkpointed to shared storage before the next
stage reads it, so losing an executor recomputes at most part of one stage.

The first stage drops null texts and texts with no letters, or all rows if none has a ``lang``.
The second drops rows with a null id and deduplicates by id. Ties are broken by lowest id, texts are
never truncated, extra columns pass through, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, struct, when

from lanewatch.llm.byte_bpe import encode, read_ranks
from lanewatch.llm.corpus import checkpoint_and_release, read_documents
from lanewatch.llm.decontamination import mark_contamination
from lanewatch.llm.jaccard_join import drop_near_duplicates
from lanewatch.llm.language_id import (
    identify_languages,
    is_confident_prediction,
    train_language_models,
)
from lanewatch.llm.line_dedup import remove_repeated_lines
from lanewatch.sources.tables import read_table


def _pack_extra_columns(docs: DataFrame) -> DataFrame:
    """Select id and text, packing non-text columns in a struct so operators cannot overwrite them."""
    return docs.select("doc_id", "text", struct("*").dropFields("text").alias("rest"))


def _unpack_extra_columns(packed_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Reverse :func:`_pack_extra_columns`, restoring the columns of ``docs`` in order."""
    return packed_df.select(
        *(
            "text" if name == "text" else col("rest")[name].alias(name)
            for name in docs.columns
        )
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently classified as one of the corpus's labeled languages."""
    predictions_df = identify_languages(
        _pack_extra_columns(docs), train_language_models(docs)
    )
    return _unpack_extra_columns(predictions_df.filter(is_confident_prediction()), docs)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents that become blank."""
    cleaned_df = remove_repeated_lines(_pack_extra_columns(docs))
    is_modified = col("n_removed") > 0
    if "n_chars" in docs.columns:
        length = F.length("text").try_cast(docs.schema["n_chars"].dataType)
        n_chars = when(is_modified, length).otherwise(col("rest.n_chars"))
        cleaned_df = cleaned_df.withColumn(
            "rest", col("rest").withField("n_chars", n_chars)
        )
    return _unpack_extra_columns(
        cleaned_df.filter(~is_modified | col("text").rlike(r"\S")), docs
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the content overlaps the ``benchmark`` table."""
    flagged_df = mark_contamination(
        _pack_extra_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _unpack_extra_columns(flagged_df.filter(~col("contaminated")), docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and the token count, ``n_tokens``."""
    encoded_df = encode(docs, read_ranks()).drop("text")
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", cut_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = checkpoint_and_release(stage(spark, docs, sf_dir))
    return docs
