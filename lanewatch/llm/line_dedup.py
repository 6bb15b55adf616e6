"""Deduplicate runs of lines across a corpus, using only built-in Spark functions.

Each document is encoded as a sequence of line IDs, and one suffix array is built over all
sequences. Suffixes that start with the same run are adjacent in the array, so each longest common
prefix (LCP) interval represents one maximal repeated run and all its occurrences.

A unique line cannot be part of a repeat, so sequences are split at unique lines. Identical
sequences are then deduplicated, keeping the first, so a million copies of a page take no more space
in the suffix array than one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    flatten,
    inline,
    lit,
    posexplode,
    replace,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from lanewatch.jobs import job
from lanewatch.llm.columns import let
from lanewatch.llm.corpus import (
    checkpoint_and_release,
    deduplicate_by_key,
    read_documents,
    select_document_texts,
    with_struct_fields,
)
from lanewatch.llm.suffix_array import build_suffix_array, with_lcp
from lanewatch.operators.joins import join_lookup
from lanewatch.operators.sequences import with_preceding_max
from lanewatch.runtime import materialize_to_parquet


def _trim_line(line: Column) -> Column:
    return trim(replace(line, lit("\r")))


def _digest(column: str) -> Column:
    """Return a 128-bit hash of ``column``."""
    return struct(
        *(xxhash64(lit(half), column).alias(half) for half in ("high", "low"))
    )


def _line_position() -> Column:
    return struct("doc_id", "place")


def _hash_lines(texts: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with its hash in ``symbol``."""
    non_blank_lines = F.filter(
        transform(split("text", "\n"), _trim_line), lambda line: line != ""
    )
    lines = texts.select("doc_id", posexplode(non_blank_lines).alias("place", "line"))
    return lines.select("doc_id", "place", _digest("line").alias("symbol"))


def _group_consecutive_lines(lines: DataFrame) -> DataFrame:
    """Group consecutive non-unique ``lines`` into sequences, each with a ``content`` hash."""
    repeated_hashes = (
        lines.groupBy("symbol").count().filter("count > 1").select("symbol")
    )
    island_id = col("place") - row_number().over(
        Window.partitionBy("doc_id").orderBy("place")
    )
    line = struct("place", "symbol")
    return (
        join_lookup(lines, repeated_hashes, ["symbol"], "inner")
        .withColumn("skipped", island_id)
        .groupBy("doc_id", "skipped")
        .agg(
            F.min("place").alias("place"), sort_array(collect_list(line)).alias("lines")
        )
        .select("doc_id", "place", "lines", _digest("lines.symbol").alias("content"))
        .withColumn("n_lines", size("lines"))
    )


def _find_lcp_interval_duplicates(suffixes: DataFrame) -> DataFrame:
    """Return all suffixes in each LCP interval except the one that occurs first in the corpus."""
    # Each suffix belongs to one interval for its first two lines and a wider one for its first line.
    entries = suffixes.withColumn("least", explode(lit([1, 2])))
    entries = entries.withColumn("slot", col("least") * 2**61 + col("slot"))
    continues_interval = col("lcp") >= col("least")
    interval_start = when(~continues_interval, col("slot"))
    members = with_preceding_max(
        entries, "slot", interval_start, "interval"
    ).withColumn("interval", coalesce(interval_start, "interval"))

    intervals = members.groupBy("interval").agg(
        F.min(_line_position()).alias("source"),
        F.min(when(continues_interval, col("lcp"))).alias("n_lines"),
    )
    return join_lookup(members, intervals, ["interval"]).filter(
        _line_position() > col("source")
    )


def find_repeated_runs(docs: DataFrame) -> DataFrame:
    """Find duplicate runs of one or more lines, with no minimum line length.

    Each row has the duplicate's ``doc_id``, ``place`` and ``n_lines``, plus the ``source_id`` and
    ``source_place`` of an earlier occurrence. A run extends as far as its occurrences match.
    Positions are zero-based and count only non-blank lines. Runs may overlap but are never nested.
    """
    sequences = checkpoint_and_release(
        _group_consecutive_lines(
            materialize_to_parquet(_hash_lines(select_document_texts(docs)))
        )
    )
    first_occurrences = sequences.groupBy("content").agg(
        F.min(_line_position()).alias("source")
    )
    sequences_with_source = materialize_to_parquet(
        join_lookup(sequences, first_occurrences, ["content"])
    )
    is_first = _line_position() == col("source")
    suffixes = build_suffix_array(
        sequences_with_source.filter(is_first).select("doc_id", inline("lines"))
    )

    run_cols = ("doc_id", "place", "n_lines", "source")
    full_duplicates = sequences_with_source.filter(~is_first)
    partial_duplicates = _find_lcp_interval_duplicates(with_lcp(suffixes))
    duplicates = full_duplicates.select(*run_cols).union(
        partial_duplicates.select(*run_cols)
    )

    run_end = col("place") + col("n_lines")
    doc_window = Window.partitionBy("doc_id").orderBy("place", desc("n_lines"))
    preceding_window = doc_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        duplicates.withColumn(
            "reached", coalesce(F.max(run_end).over(preceding_window), lit(0))
        )
        .filter(run_end > col("reached"))
        .select(
            "doc_id",
            "place",
            "n_lines",
            col("source.doc_id").alias("source_id"),
            col("source.place").alias("source_place"),
        )
    )


def _remove_runs(runs: Column, text: Column) -> Column:
    """Return a struct of ``text`` with ``runs`` removed and the removed line count, ``n_removed``."""

    def remove_lines(lines: Column) -> Column:
        line_indices = sequence(lit(0), size(lines) - 1)

        def get_indices_to_remove(non_blank_indices: Column) -> Column:
            def expand_run(run: Column) -> Column:
                return sequence(
                    non_blank_indices[run.place],
                    non_blank_indices[run.place + run.n_lines - 1],
                )

            return flatten(transform(runs, expand_run))

        def build_result(retained_indices: Column) -> Column:
            cleaned_text = array_join(
                transform(retained_indices, lambda index: lines[index]), "\n"
            )
            return struct(
                cleaned_text.alias("text"),
                (size(lines) - size(retained_indices)).alias("n_removed"),
            )

        non_blank_indices = F.filter(
            line_indices, lambda index: _trim_line(lines[index]) != ""
        )
        return let(
            array_except(line_indices, let(non_blank_indices, get_indices_to_remove)),
            build_result,
        )

    unchanged = struct(text.alias("text"), lit(0).alias("n_removed"))
    return when(runs.isNull(), unchanged).otherwise(
        let(split(text, "\n"), remove_lines)
    )


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """Remove runs found by :func:`find_repeated_runs` and add the line count as ``n_removed``.

    The first occurrence, ordered by ``doc_id`` and then line position, is retained, so every
    distinct line appears exactly once. Comparison ignores carriage returns and leading or trailing
    spaces. Blank lines are skipped during matching and removed only when inside a duplicate run.

    Null and empty texts are unchanged, and a fully duplicated document becomes blank. Texts of any
    length are processed in full. Rows are deduplicated by ID, and rows with a null ID are dropped.
    Other columns pass through, except for an existing ``n_removed`` column.
    """
    docs = deduplicate_by_key(docs)
    runs = collect_list(struct("place", "n_lines")).alias("runs")
    runs_by_doc = checkpoint_and_release(
        find_repeated_runs(docs).groupBy("doc_id").agg(runs)
    )
    # The runs table grows with the corpus, so never broadcast it, however well its files compress.
    doc_structs = docs.select("doc_id", struct("*").alias("doc"))
    joined = doc_structs.join(runs_by_doc.hint("shuffle_hash"), "doc_id", "left")
    return with_struct_fields(
        joined, _remove_runs(col("runs"), col("doc.text")), of="doc"
    )


@job
def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines from each document that already appear earlier in the corpus."""
    cleaned = remove_repeated_lines(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return cleaned.select("doc_id", col("n_removed").cast("long"), "text")
