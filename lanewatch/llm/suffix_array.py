"""Build a suffix array and its longest common prefix (LCP) array with built-in Spark functions.

The input has one row per sequence element: ``doc_id``, ``place`` (position) and ``symbol``. Pass k
of prefix doubling ranks each suffix by its first 2**k symbols, using its own rank and that of the
suffix 2**(k-1) positions ahead (Manber and Myers, 1993). Suffixes whose order is final are not
ranked again (Dementiev et al., 2008), and the number of passes is logarithmic in the length of the
longest repeat. Ranks are assigned to distinct keys after partial aggregation, so frequent symbols
do not cause skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_size,
    coalesce,
    col,
    desc,
    explode,
    first,
    lead,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    when,
    zip_with,
)

from lanewatch.llm.corpus import checkpoint_and_release
from lanewatch.operators.joins import join_lookup
from lanewatch.operators.sequences import with_row_numbers


def _document_window() -> WindowSpec:
    return Window.partitionBy("doc_id").orderBy("place")


def _assign_ranks(distinct_keys: DataFrame, *key_cols: str) -> DataFrame:
    """Add a ``rank`` that increases in key order. Allowing gaps avoids having to count rows."""
    return distinct_keys.orderBy(*key_cols).withColumn(
        "rank", monotonically_increasing_id()
    )


def _with_next_suffix(suffixes: DataFrame, offset: int) -> DataFrame:
    """Set ``next`` to the suffix starting ``offset`` positions ahead, or null if there is none."""
    offset_window = _document_window().rangeBetween(offset, offset)
    return suffixes.withColumn(
        "next", first(struct("ranks", "depth")).over(offset_window)
    )


def _prefix_doubling_step(suffixes: DataFrame, prefix_len: int) -> DataFrame:
    """Rank unresolved suffixes by their first ``2 * prefix_len`` symbols.

    ``depth`` records how many of those symbols each suffix actually has.
    """
    unresolved = suffixes.filter("not settled")
    key_cols = ["ranks", "next"]
    rank_lookup = _assign_ranks(unresolved.groupBy(key_cols).count(), *key_cols)
    depth = prefix_len + coalesce("next.depth", lit(0))
    updated_cols = {
        "ranks": array_append("ranks", col("rank")),
        "depth": depth,
        "settled": (col("count") == 1) | (depth < 2 * prefix_len),
    }
    ranked = (
        join_lookup(unresolved, rank_lookup, key_cols)
        .withColumns(updated_cols)
        .select(suffixes.columns)
    )
    return ranked.union(suffixes.filter("settled"))


def build_suffix_array(elements: DataFrame) -> DataFrame:
    """Sort the suffixes that start with a repeated symbol. Unique symbols act as terminators.

    The result has the columns of ``elements`` except ``symbol``, plus ``slot``, the one-based index
    in the suffix array, and ``ranks``, the suffix's rank in each pass that processed it. Ties are
    broken by ``doc_id`` and ``place``.
    """
    repeated_symbols = _assign_ranks(
        elements.groupBy("symbol").count().filter("count > 1"), "symbol"
    )
    initial_cols = {"ranks": array("rank"), "depth": lit(1), "settled": lit(False)}
    ranked = join_lookup(elements, repeated_symbols, ["symbol"], "inner").withColumns(
        initial_cols
    )
    suffixes = checkpoint_and_release(
        _with_next_suffix(ranked.drop("symbol", "count", "rank"), 1)
    )
    prefix_len = 1
    while suffixes.filter("not settled").count():
        suffixes = checkpoint_and_release(
            _with_next_suffix(
                _prefix_doubling_step(suffixes, prefix_len), 2 * prefix_len
            )
        )
        prefix_len = 2 * prefix_len
    sort_cols = ["ranks", "doc_id", "place"]
    return with_row_numbers(
        suffixes.drop("depth", "settled", "next"), sort_cols, "slot"
    )


def with_lcp(suffixes: DataFrame) -> DataFrame:
    """Add ``lcp``, the common prefix length of each suffix and its suffix array predecessor.

    While consecutive suffixes of a document have consecutive predecessors, the LCP decreases by one
    per position. Symbols are therefore compared only from the end of each such chain, up to the
    bound implied by the ranks. This takes at most n log n comparisons
    (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    predecessors = suffixes.select(
        (col("slot") + 1).alias("slot"),
        struct("doc_id", "place", "ranks").alias("other"),
    )
    rank_matches = zip_with("ranks", "other.ranks", lambda left, right: left == right)
    num_matching_ranks = coalesce(
        array_size(F.filter(rank_matches, lambda is_match: is_match)), lit(0)
    )
    shift = (col("other.place") - col("place")).alias("shift")
    next_row = lead(struct("place", "diagonal")).over(_document_window())
    continues_chain = (next_row.place == col("place") + 1) & (
        next_row.diagonal == col("diagonal")
    )
    reverse_window = Window.partitionBy("doc_id").orderBy(desc("place"))
    chained = checkpoint_and_release(
        suffixes.join(predecessors, "slot", "left")
        .withColumn("agreed", num_matching_ranks)
        .withColumn("diagonal", when(col("agreed") > 0, struct("other.doc_id", shift)))
        .drop("other", "ranks")
        .withColumn("chain_end", when(continues_chain, None).otherwise(col("place")))
        .withColumn("chain_end", F.min("chain_end").over(reverse_window))
    )

    chain_ends = chained.filter(
        col("diagonal").isNotNull() & (col("place") == col("chain_end"))
    )
    probe_positions = sequence(
        "place", col("place") + F.pow(2, "agreed").cast("int") - 1
    )
    probes = chain_ends.select(
        "doc_id", "chain_end", "diagonal", explode(probe_positions).alias("probe")
    )
    join_keys_by_side = {
        "own": {"doc_id": "doc_id", "place": "probe"},
        "other": {
            "doc_id": "diagonal.doc_id",
            "place": col("probe") + col("diagonal.shift"),
        },
    }
    for side, join_keys in join_keys_by_side.items():
        symbols = suffixes.select("doc_id", "place", col("ranks")[0].alias(side))
        probes = join_lookup(probes, symbols, join_keys)
    first_mismatches = (
        probes.filter(coalesce(col("own") != col("other"), lit(True)))
        .groupBy("doc_id", "chain_end")
        .agg(F.min("probe").alias("stop"))
    )
    return checkpoint_and_release(
        join_lookup(chained, first_mismatches, ["doc_id", "chain_end"])
        .withColumn("lcp", coalesce(col("stop") - col("place"), lit(0)))
        .drop("agreed", "diagonal", "chain_end", "stop")
    )
