"""Exact Jaccard self-join on word shingles, using size-banded tiles and bitmap signatures.

Candidates come from prefix and length filtering: with shingles ordered from rare to common, two
similar sets share a prefix shingle and have similar sizes. A *tile* is keyed by one prefix shingle
and one size band, so every similar pair shares at least one tile. Within a tile, signature bit
counts prune most pairs, and the rest are verified by intersecting their sorted arrays.

To keep large groups cheap, identical sets are deduplicated up front, as are tiles with the same
members. For connected components, members are first compared with their tile's pivots; after that
only pairs from different components are compared, in cells of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    max_by,
    min_by,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from lanewatch.jobs import job
from lanewatch.llm.arrays import (
    find_equal_runs,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
)
from lanewatch.llm.corpus import (
    checkpoint_and_release,
    deduplicate_by_key,
    read_documents,
    select_document_texts,
)
from lanewatch.llm.fingerprints import (
    LARGE_GROUP_THRESHOLD,
    FINGERPRINT_BITS,
    FingerprintGroups,
    match_fingerprints,
    build_router,
)
from lanewatch.llm.packed import PACKED_BLOCK_SCHEMA, BucketRouter
from lanewatch.llm.shingles import (
    fold_to_min_width,
    meets_jaccard_threshold,
    intersection_size,
    overlap_upper_bound,
    compute_shingle_sets,
    signature,
)
from lanewatch.llm.tasks import map_slices
from lanewatch.operators.components import find_connected_components
from lanewatch.operators.joins import join_lookup
from lanewatch.runtime import materialize_to_parquet

_BAND_RATIO = 1.5
_CELL_SIDE = 512
_SHINGLES_PER_CELL_SIDE = 2**21

# A token packs a shingle's frequency into the bits above its fingerprint. Tokens at or above this
# value are hot keys, whose frequency is capped at LARGE_GROUP_THRESHOLD.
_FIRST_COMMON_TOKEN = LARGE_GROUP_THRESHOLD << FINGERPRINT_BITS


@dataclass(frozen=True)
class _JaccardKernels:
    """Join steps that run on the executors."""

    width: int
    percent: int

    def fingerprints(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hashes, counts = compute_shingle_sets(texts, self.width)
        return (
            hashes,
            np.repeat(np.arange(len(texts)), counts),
            np.repeat(counts, counts),
        )

    def shared_tokens(
        self, router: BucketRouter, groups: FingerprintGroups
    ) -> pa.RecordBatch:
        """Emit tokens for shingles shared by multiple documents, partitioned by document ID."""
        frequency = np.where(groups.crowded, LARGE_GROUP_THRESHOLD, groups.size)
        tokens = frequency << FINGERPRINT_BITS | groups.fingerprints
        order = np.lexsort((frequency, groups.doc_ids))
        records = np.stack([tokens, groups.doc_ids, groups.values]).take(order, axis=1)
        return router.send(
            records, splitmix64(records[1].view(np.uint64)) % router.buckets
        )

    def prefixes(self, blocks: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        """Yield each document's shared tokens that could be its first match with a similar set.

        Shingles unique to a document sort first and fill the entire prefix of most sets. Common
        tokens are not yet ordered by frequency, so a prefix that includes one includes them all.
        """
        records = np.hstack(list(blocks))
        tokens, doc_ids, set_sizes = records.take(np.lexsort(records[:2]), axis=1)
        starts, n_shared = find_equal_runs(doc_ids)
        n_prefix = np.maximum(
            n_shared - (set_sizes[starts] * self.percent + 99) // 100 + 1, 0
        )
        starts, n_shared, n_prefix = (
            column[n_prefix > 0] for column in (starts, n_shared, n_prefix)
        )
        n_selected = np.where(
            tokens[starts + n_prefix - 1] < _FIRST_COMMON_TOKEN, n_prefix, n_shared
        )
        prefix_tokens = to_list_array(
            lengths_to_offsets(n_selected), tokens[concat_ranges(starts, n_selected)]
        )
        yield pa.record_batch(
            {
                "doc_id": doc_ids[starts],
                "size": set_sizes[starts],
                "tokens": prefix_tokens,
            }
        )

    def _sets(
        self, batch: pa.RecordBatch, **encoders: Callable[..., bytes]
    ) -> pa.RecordBatch:
        hashes, counts = compute_shingle_sets(batch["text"], self.width)
        sets = np.split(hashes, lengths_to_offsets(counts)[1:-1])
        columns = {
            name: pa.array(map(encode, sets), pa.binary())
            for name, encode in encoders.items()
        }
        return pa.record_batch({"doc_id": batch["doc_id"], "size": counts, **columns})

    def digests(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        return self._sets(batch, digest=xxhash.xxh3_128_digest)

    def contents(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        return self._sets(batch, signature=signature, shingles=bytes)

    def screen(
        self, members: list[dict], quota: int | None
    ) -> Iterator[tuple[int, int, bool]]:
        """Yield each cell row's top ``quota`` bitmap-filtered pairs, with a ``has_more`` flag."""
        bitmaps = fold_to_min_width([member["signature"] for member in members])
        ids, components, set_sizes, is_row, is_probe = (
            np.array([member[name] for member in members])
            for name in ("doc_id", "component", "size", "is_row", "leads")
        )
        for row in np.flatnonzero(is_row):
            is_candidate = (
                ~is_row
                & (components != components[row])
                & (~is_probe | (ids > ids[row]))
            )
            candidates = np.flatnonzero(is_candidate)
            max_overlap = overlap_upper_bound(
                set_sizes[row], bitmaps[row], set_sizes[candidates], bitmaps[candidates]
            )
            size_sums = set_sizes[row] + set_sizes[candidates]
            passes_filter = meets_jaccard_threshold(
                max_overlap, size_sums, self.percent
            )
            candidate_ids = ids[candidates[passes_filter]]
            top_ids = candidate_ids[
                np.lexsort((candidate_ids, -(max_overlap / size_sums)[passes_filter]))
            ][:quota]
            for candidate_id in top_ids.tolist():
                yield *sorted((int(ids[row]), candidate_id)), len(top_ids) < len(
                    candidate_ids
                )

    def decide(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left_sizes = batch["left_size"].to_numpy()
            right_sizes = batch["right_size"].to_numpy()
            signatures = zip(batch["left_signature"], batch["right_signature"])
            sets = zip(batch["left_shingles"], batch["right_shingles"])
            overlaps = np.zeros(len(batch), np.int64)
            for row, (signature_pair, set_pair) in enumerate(zip(signatures, sets)):
                bitmaps = fold_to_min_width(
                    [scalar.as_py() for scalar in signature_pair]
                )
                max_overlap = overlap_upper_bound(
                    left_sizes[row], bitmaps[0], right_sizes[row], bitmaps[1]
                )
                if meets_jaccard_threshold(
                    max_overlap, left_sizes[row] + right_sizes[row], self.percent
                ):
                    overlaps[row] = intersection_size(
                        *(scalar.as_py() for scalar in set_pair)
                    )
            similarity = pa.array(overlaps / (left_sizes + right_sizes - overlaps))
            scored = batch.select(["left_id", "right_id"]).append_column(
                "similarity", similarity
            )
            yield scored.filter(
                meets_jaccard_threshold(
                    overlaps, left_sizes + right_sizes, self.percent
                )
            )


def _with_shuffle_hint(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join to avoid a broadcast when both sides grow with the corpus."""
    return df.hint("merge")


def _size_band(size: Column) -> Column:
    return floor(log(_BAND_RATIO, size)).cast("int")


class JaccardJoin:
    """Match documents whose ``width``-word shingle sets reach ``percent`` Jaccard similarity.

    Words are split on ASCII whitespace, with A to Z lowercased, and shingles are compared by 64-bit
    hash. A text with fewer than ``width`` words is one shingle; a null or blank text has none and
    never matches. The threshold is inclusive, and texts are never truncated. Rows are deduplicated
    by ID, rows with a null ID are dropped, and other columns are not read.
    """

    def __init__(self, docs: DataFrame, width: int = 5, percent: int = 75) -> None:
        if width < 1 or not 0 < percent <= 100:
            raise ValueError("width must be positive, and percent from 1 to 100")
        self._tasks = _JaccardKernels(width, percent)
        texts = select_document_texts(docs)
        self._membership = checkpoint_and_release(self._equal_sets(texts))
        canonical_docs = _with_shuffle_hint(
            self._membership.filter("doc_id = original_id")
        )
        prefixes = checkpoint_and_release(self._prefixes(texts)).join(
            canonical_docs, "doc_id", "semi"
        )
        self._tiles = checkpoint_and_release(
            self._distinct_tiles(self._tile_entries(prefixes))
        )
        candidate_ids = _with_shuffle_hint(self._tiles.select("doc_id").distinct())
        candidate_texts = texts.join(candidate_ids, "doc_id", "semi")
        schema = "doc_id long, size long, signature binary, shingles binary"
        self._members = checkpoint_and_release(
            map_slices(candidate_texts, self._tasks.contents, schema)
        )

    def _equal_sets(self, texts: DataFrame) -> DataFrame:
        schema = "doc_id long, size long, digest binary"
        digests = materialize_to_parquet(map_slices(texts, self._tasks.digests, schema))
        canonical_ids = (
            digests.filter("size > 0")
            .groupBy("digest")
            .agg(F.min("doc_id").alias("first"))
        )
        original_id = coalesce("first", "doc_id").alias("original_id")
        n_shingles = col("size").alias("n_shingles")
        return join_lookup(digests, canonical_ids, ["digest"]).select(
            "doc_id", n_shingles, original_id
        )

    def _prefixes(self, texts: DataFrame) -> DataFrame:
        """Return the documents that have prefix ``tokens`` shared with other documents."""
        kernels, router = self._tasks, build_router(texts)
        reduce_fn = partial(kernels.shared_tokens, router)
        shared_tokens = match_fingerprints(
            texts, router, kernels.fingerprints, reduce_fn, PACKED_BLOCK_SCHEMA
        )
        schema = "doc_id long, size long, tokens array<long>"
        return router.deliver(shared_tokens, kernels.prefixes, schema)

    def _tile_entries(self, prefixes: DataFrame) -> DataFrame:
        """Assign each distinct set to tiles by prefix token and size band of possible smaller matches.

        ``at_home`` is true in tiles where the set can itself be the smaller of a pair.
        """
        percent, size = self._tasks.percent, col("size")
        tokens = prefixes.select("doc_id", "size", explode("tokens").alias("token"))
        tokens_with_counts = join_lookup(
            tokens, tokens.groupBy("token").count(), ["token"]
        )
        common_token_freq = when(
            col("token") >= _FIRST_COMMON_TOKEN, col("count")
        ).otherwise(0)
        doc_window = Window.partitionBy("doc_id")
        ranked_tokens = tokens_with_counts.withColumns(
            {
                "place": row_number().over(
                    doc_window.orderBy(common_token_freq, "token")
                ),
                "listed": count("*").over(doc_window),
                "lists_all": F.max("token").over(doc_window) >= _FIRST_COMMON_TOKEN,
            }
        )
        min_size = ceil(size * percent / 100)
        suffix_length = when(col("lists_all"), 0).otherwise(min_size - 1)
        n_remaining = col("listed") - col("place") + 1 + suffix_length
        max_size = least(size, floor(n_remaining * (100 + percent) / percent) - size)
        return (
            ranked_tokens.filter((col("count") > 1) & (max_size >= min_size))
            .withColumn(
                "band", explode(sequence(_size_band(min_size), _size_band(max_size)))
            )
            .select(
                "token",
                "band",
                "doc_id",
                "size",
                (size - n_remaining).alias("rarer"),
                ((max_size == size) & (col("band") == _size_band(size))).alias(
                    "at_home"
                ),
            )
        )

    @staticmethod
    def _distinct_tiles(entries: DataFrame) -> DataFrame:
        """Return the members of tiles that can produce a pair, deduplicating tiles by member set."""
        digests = (
            bit_xor(xxhash64(lit(name), "doc_id", "at_home")).alias(name)
            for name in ("tile", "check")
        )
        has_candidates = ((count("*") > 1) & F.max("at_home")).alias("is_useful")
        distinct_tiles = (
            entries.groupBy("token", "band")
            .agg(*digests, has_candidates)
            .filter("is_useful")
            .groupBy("tile", "check")
            .agg(F.min(struct("token", "band")).alias("key"))
            .select("tile", "key.*")
        )
        members = join_lookup(entries, distinct_tiles, ["token", "band"], "inner")
        return members.select("tile", "doc_id", "size", "rarer", "at_home")

    def _pivot_pairs(self) -> DataFrame:
        """Pair each set with the most typical member of its largest tile and an arbitrary one."""
        most_typical_id = min_by("doc_id", struct("rarer", "doc_id"))
        pivots = array(most_typical_id, min_by("doc_id", xxhash64("doc_id"))).alias(
            "pivots"
        )
        tile_pivots = self._tiles.groupBy("tile").agg(
            struct(count("*"), pivots).alias("choice")
        )
        pair_cols = ("doc_id", "pivot")
        return (
            join_lookup(self._tiles, tile_pivots, ["tile"])
            .groupBy("doc_id")
            .agg(F.max("choice").alias("best"))
            .select("doc_id", explode("best.pivots").alias("pivot"))
            .filter("doc_id != pivot")
            .select(
                least(*pair_cols).alias("left_id"),
                greatest(*pair_cols).alias("right_id"),
            )
            .distinct()
        )

    def _cells(self, roots: DataFrame | None) -> DataFrame:
        """Partition tiles into cells, with all members as columns and the probe side as rows.

        A candidate pair needs an ``at_home`` member and a member outside the tile's largest
        component. The smaller of these two groups is the probe side, flagged by ``leads``.
        """
        members = self._tiles.withColumn("component", col("doc_id"))
        if roots is not None:
            members = join_lookup(self._tiles, roots, {"node": "doc_id"})
            members = members.withColumn("component", coalesce("root", "doc_id"))
        cell_side = least(
            lit(_CELL_SIDE), ceil(_SHINGLES_PER_CELL_SIDE / F.max("longest"))
        )
        n_outside_main = F.sum("n") - F.max("n")
        n_at_home = F.sum("homes")
        grids = (
            members.groupBy("tile", "component")
            .agg(
                count("*").alias("n"),
                count_if("at_home").alias("homes"),
                F.max("size").alias("longest"),
            )
            .groupBy("tile")
            .agg(
                max_by("component", struct("n", "component")).alias("main"),
                (n_at_home < n_outside_main).alias("homes_lead"),
                ceil(least(n_at_home, n_outside_main) / cell_side).alias("rows"),
                ceil(F.sum("n") / cell_side).alias("columns"),
            )
            .filter("rows > 0")
        )

        def assign_cells(is_row: bool, hash_axis: str, replication_axis: str) -> Column:
            bucket_idx = pmod(xxhash64("doc_id"), col(hash_axis))
            return transform(
                sequence(lit(0), col(replication_axis) - 1),
                lambda replica_idx: struct(
                    array(
                        *(
                            (bucket_idx, replica_idx)
                            if is_row
                            else (replica_idx, bucket_idx)
                        )
                    ).alias("cell"),
                    lit(is_row).alias("is_row"),
                ),
            )

        is_outside_main = col("component") != col("main")
        is_probe = when(col("homes_lead"), col("at_home")).otherwise(is_outside_main)
        row_cells = when(is_probe, assign_cells(True, "rows", "columns")).otherwise(
            array()
        )
        cell_assignments = inline(
            concat(assign_cells(False, "columns", "rows"), row_cells)
        )
        signatures = self._members.select("doc_id", "signature")
        with_signatures = join_lookup(
            join_lookup(members, grids, ["tile"], "inner"), signatures, ["doc_id"]
        )
        member = struct("doc_id", "component", "size", "signature", "is_row", "leads")
        cells = with_signatures.select(
            "*", is_probe.alias("leads"), cell_assignments
        ).groupBy("tile", "cell")
        return cells.agg(collect_list(member).alias("members")).select("members")

    def _screened(self, roots: DataFrame | None, quota: int | None) -> DataFrame:
        screen = self._tasks.screen
        pair_type = pa.struct(
            {"left_id": pa.int64(), "right_id": pa.int64(), "has_more": pa.bool_()}
        )

        def generate_candidates(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            candidates = []
            for members in (cell for batch in batches for cell in batch["members"]):
                candidates += screen(members.as_py(), quota)
                if len(candidates) > _CELL_SIDE**2:
                    yield pa.RecordBatch.from_struct_array(
                        pa.array(candidates, pair_type)
                    )
                    candidates = []
            yield pa.RecordBatch.from_struct_array(pa.array(candidates, pair_type))

        pairs = self._cells(roots).mapInArrow(
            generate_candidates, "left_id long, right_id long, has_more boolean"
        )
        return pairs.groupBy("left_id", "right_id").agg(
            F.max("has_more").alias("has_more")
        )

    def _linked(self, pairs: DataFrame) -> DataFrame:
        for side in ("right", "left"):
            side_members = self._members.toDF(
                *(f"{side}_{name}" for name in self._members.columns)
            )
            pairs = join_lookup(
                pairs,
                _with_shuffle_hint(side_members),
                {f"{side}_doc_id": f"{side}_id"},
                "inner",
            )
        schema = "left_id long, right_id long, similarity double"
        return pairs.mapInArrow(self._tasks.decide, schema)

    def membership(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``original_id``, the lowest ID with the same set."""
        return self._membership

    def pairs(self) -> DataFrame:
        """Return matching ``original_id`` pairs (``left_id < right_id``) with their ``similarity``."""
        return self._linked(self._screened(roots=None, quota=None))

    def components(self) -> DataFrame:
        """Return :meth:`membership` with ``component_id``, the connected component's lowest ID.

        Each pass verifies only a member's top candidates, since one edge to a component makes any
        others redundant. Passes repeat with a growing quota until no candidates are skipped.
        """
        roots = find_connected_components(
            checkpoint_and_release(self._linked(self._pivot_pairs()).drop("similarity"))
        )
        quota, has_more = 4, True
        while has_more:
            candidates = checkpoint_and_release(self._screened(roots, quota))
            edges = checkpoint_and_release(self._linked(candidates).drop("similarity"))
            if not edges.isEmpty():
                roots = find_connected_components(roots.union(edges))
            quota = quota * 16
            has_more = not candidates.filter("has_more").isEmpty()
        with_roots = join_lookup(self.membership(), roots, {"node": "original_id"})
        return with_roots.withColumn(
            "component_id", coalesce("root", "original_id")
        ).drop("root")


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 75
) -> DataFrame:
    """Keep the full row with the lowest ID in each :class:`JaccardJoin` component."""
    docs = deduplicate_by_key(docs)
    duplicates = (
        JaccardJoin(docs, width, percent).components().filter("doc_id != component_id")
    )
    return docs.join(
        checkpoint_and_release(duplicates.select("doc_id")), "doc_id", "anti"
    ).select(docs["*"])


@job
def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster, identified by its lowest document ID."""
    components = JaccardJoin(read_documents(spark, data_dir)).components()
    return components.select("doc_id", "n_shingles", "component_id")
