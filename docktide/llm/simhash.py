"""Near-duplicate detection with SimHash fingerprints, joined on their per-segment bit counts.

Each fingerprint is embedded as a point whose coordinates are the popcounts of its segments. Flipping one bit changes
one coordinate by one, so the Manhattan distance between two points is a lower bound on the Hamming distance between
their fingerprints. A grid-based range join finds candidate pairs, which are then verified by exact Hamming distance.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docktide.llm.corpus import (
    filter_by_verdicts,
    row_key,
    use_small_arrow_batches,
    sanitize_text,
)
from docktide.llm.ragged import (
    Ragged,
    lengths_to_bounds,
    split_lowercase_words,
    concat_ranges,
    run_starts,
    slice_texts,
)
from docktide.operators.components import connected_components
from docktide.operators.joins import skew_aware_join, materialize_with_broadcast_check
from docktide.storage.scratch import materialize

_BITS = 64
_CELL_KEYS = ["cell", "grid"]
_CHUNK_BYTES = 1 << 19
_LOWEST_BIT_OF_EACH_BYTE = np.uint64(0x0101010101010101)


@dataclass(frozen=True)
class SimHashSettings:
    """Settings for SimHash fingerprinting and the similarity join.

    Fingerprints are built from shingles of ``shingle_words`` words and match within Hamming distance ``max_distance``.

    The last three fields tune the join without affecting its result. Narrower segments and more axis groups give
    smaller cells; each point is replicated to ``comb(axis_groups, max_distance)`` grids. With the defaults, two
    unrelated fingerprints share a cell with a probability of about 2 in a billion. Cells with more than
    ``max_cell_points`` points are treated as skewed.
    """

    shingle_words: int = 3
    max_distance: int = 2
    seed: int = 42
    segment_bits: int = 2
    axis_groups: int = 8
    max_cell_points: int = 256

    def __post_init__(self) -> None:
        if (
            _BITS % (self.segment_bits * self.axis_groups)
            or not 0 <= self.max_distance < self.axis_groups
        ):
            raise ValueError(
                "segment_bits times axis_groups must divide 64, and axis_groups must exceed max_distance"
            )


def fingerprint(
    text: Column | str = "text", settings: SimHashSettings = SimHashSettings()
) -> Column:
    """Compute the SimHash of a text column as a signed long.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. ASCII letters are lowercased, and
    repeated shingles count once per occurrence. A text shorter than the shingle size forms a single shingle, and a
    text with no words has fingerprint 0.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = np.zeros(len(texts), np.int64)
        for chunk in slice_texts(texts, _CHUNK_BYTES):
            fingerprints[chunk] = _majority_bits(
                _shingle_hashes(texts[chunk], settings)
            )
        return pa.array(fingerprints)

    return simhash(sanitize_text(text))


def find_close_fingerprint_pairs(
    fingerprints: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return each pair ``src < dst`` of distinct ``fingerprint`` values within the Hamming distance, exactly once.

    Points within Manhattan distance d differ on at most d axes. The axes are split into groups, and each combination
    of d groups defines a grid whose cells span the full range on those axes and one unit on all others. Two close
    points therefore share a cell in at least one grid, so neighbouring cells do not need to be probed.

    Millions of near-duplicates can concentrate distinct fingerprints in a few cells. These skewed cells are excluded
    from the self-join to avoid an all-pairs comparison; :func:`_find_pairs_by_bit_flips` finds their pairs instead.
    """
    grids = F.array(*_grid_masks(settings))
    entries = fingerprints.select(
        "fingerprint",
        _embed_fingerprint(F.col("fingerprint"), settings.segment_bits).alias("point"),
    )
    entries = entries.withColumn("grid", F.explode(grids)).withColumn(
        "cell", F.expr("point & grid")
    )
    cell_counts = entries.groupBy(*_CELL_KEYS).count()
    skewed_cells, can_broadcast = materialize_with_broadcast_check(
        cell_counts.where(F.col("count") > settings.max_cell_points)
    )
    if skewed_cells.isEmpty():
        return _find_pairs_in_cells(entries, grids, settings.max_distance)
    flagged = skew_aware_join(
        entries, skewed_cells, _CELL_KEYS, small=can_broadcast, frequency="count"
    )
    unskewed_pairs = _find_pairs_in_cells(
        flagged.where("count IS NULL").select(*entries.columns),
        grids,
        settings.max_distance,
    )
    skewed_fingerprints = materialize(
        flagged.where("count IS NOT NULL").select("fingerprint").distinct()
    )
    return unskewed_pairs.union(
        _find_pairs_by_bit_flips(skewed_fingerprints, settings.max_distance)
    ).distinct()


def find_near_duplicates(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each document.

    ``component_id`` is the smallest non-null id in the document's connected component, or null if there is none.
    Identical fingerprints are deduplicated before the join, so large groups of exact duplicates add no pairs. Texts
    with no words are matched like any other text.
    """
    component_id = F.col("leader.key.doc_id").alias("component_id")
    return _assign_components(documents, settings).select(
        "key.doc_id", "fingerprint", component_id
    )


def drop_near_duplicates(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep exactly one document per component, choosing the smallest id and preserving all columns."""
    verdicts = _assign_components(documents, settings).withColumn(
        "kept", F.col("key") == F.col("leader.key")
    )
    return filter_by_verdicts(documents, verdicts)


def _find_pairs_in_cells(
    entries: DataFrame, grids: Column, max_distance: int
) -> DataFrame:
    """Self-join on grid cells to find close pairs, emitting each pair only for the first grid where it shares a cell."""
    left = entries.toDF("src", "src_point", "grid", "cell")
    right = entries.toDF("dst", "dst_point", "grid", "cell")
    diff_bits = F.expr("src_point ^ dst_point")
    first_shared_grid = F.get(
        F.filter(grids, lambda grid: diff_bits.bitwiseAND(grid) == 0), 0
    )
    return (
        left.hint("merge")
        .join(right, _CELL_KEYS)
        .where(
            (F.col("src") < F.col("dst"))
            & (
                _manhattan_distance(F.col("src_point"), F.col("dst_point"))
                <= max_distance
            )
        )
        .where(F.bit_count(F.expr("src ^ dst")) <= max_distance)
        .where(F.col("grid") == first_shared_grid)
        .select("src", "dst")
    )


def _find_pairs_by_bit_flips(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Find all close pairs with a meet-in-the-middle join. The result may contain duplicates.

    Each side flips up to half of the allowed bits to generate the ``midway`` join key. Every match is a valid pair,
    and at a distance of 2 at most 65 fingerprints can share a key.
    """
    flip_masks = F.lit(
        np.array([0, *(1 << bit for bit in range(_BITS))], np.uint64).view(np.int64)
    )

    def expand_bit_flips(col_name: str, max_flips: int) -> DataFrame:
        variants = fingerprints.select(
            F.col("fingerprint").alias(col_name), F.col("fingerprint").alias("midway")
        )
        for _ in range(max_flips):
            variants = variants.withColumn("flip", F.explode(flip_masks)).select(
                col_name, F.expr("midway ^ flip").alias("midway")
            )
        return variants

    left = expand_bit_flips("src", max_distance // 2)
    right = expand_bit_flips("dst", max_distance - max_distance // 2)
    return (
        left.hint("merge")
        .join(right, "midway")
        .where(F.col("src") < F.col("dst"))
        .select("src", "dst")
    )


def _assign_components(documents: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint`` with the representative (``leader``) of its connected component."""
    use_small_arrow_batches(documents.sparkSession)
    doc_fingerprints = materialize(
        documents.select(row_key(documents), fingerprint("text", settings)).toDF(
            "key", "fingerprint"
        )
    )
    leader_candidate = F.struct(F.col("key.doc_id").isNull().alias("lacks_id"), "key")
    points = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min(leader_candidate).alias("leader"), F.count("*").alias("rows")
        )
    )
    edges = materialize(find_close_fingerprint_pairs(points, settings))
    endpoints = edges.select(F.explode(F.array("src", "dst")).alias("node"))
    nodes = points.withColumnRenamed("fingerprint", "node")
    duplicate_nodes = nodes.where("rows > 1").union(
        nodes.where("rows = 1").join(endpoints, "node", "left_semi")
    )
    duplicate_nodes = materialize(connected_components(duplicate_nodes, edges))
    components = duplicate_nodes.groupBy("component").agg(
        F.min("leader").alias("leader"), F.count("*").alias("points")
    )
    component_leaders, can_broadcast = materialize_with_broadcast_check(components)
    node_leaders = skew_aware_join(
        duplicate_nodes.drop("leader"),
        component_leaders,
        "component",
        small=can_broadcast,
        frequency="points",
    )
    node_leaders, can_broadcast = materialize_with_broadcast_check(
        node_leaders.select(F.col("node").alias("fingerprint"), "leader", "rows")
    )
    assignments = skew_aware_join(
        doc_fingerprints,
        node_leaders,
        "fingerprint",
        small=can_broadcast,
        frequency="rows",
    )
    return assignments.withColumn("leader", F.coalesce("leader", leader_candidate))


def _shingle_hashes(texts: pa.Array, settings: SimHashSettings) -> Ragged:
    words = split_lowercase_words(texts)
    # The word lists include end markers, so after joining, every word is followed by exactly one space.
    joined_bytes = Ragged.of_bytes(pc.binary_join(words, " ")).values
    word_starts = np.append(0, np.flatnonzero(joined_bytes == ord(" ")) + 1)
    n_words = words.value_lengths().to_numpy() - 1
    shingle_sizes = np.minimum(n_words, settings.shingle_words)
    n_shingles = np.where(n_words > 0, n_words - shingle_sizes + 1, 0)
    first_word_idx = concat_ranges(lengths_to_bounds(n_words)[:-1], n_shingles)
    starts = word_starts[first_word_idx]
    ends = word_starts[first_word_idx + np.repeat(shingle_sizes, n_shingles)] - 1
    data = joined_bytes.tobytes()
    digest = xxhash.xxh64_intdigest
    seed = settings.seed
    hashes = (
        digest(data[start:end], seed)
        for start, end in zip(starts.data, ends.data, strict=True)
    )
    return Ragged(
        np.fromiter(hashes, np.uint64, len(first_word_idx)),
        lengths_to_bounds(n_shingles),
    )


def _majority_bits(hashes: Ragged) -> np.ndarray:
    """Return the bits that are set in more than half of each row's hashes.

    Counts eight bit positions at once, one per byte of a 64-bit word, in blocks of at most 255 hashes so that the
    byte counters cannot overflow.
    """
    row_idx = np.repeat(np.arange(len(hashes)), hashes.lengths)
    block_starts = run_starts(row_idx, np.arange(len(row_idx)) // 255)
    majority = np.zeros((len(hashes), 8), np.uint8)
    for bit in range(8):
        block_sums = np.add.reduceat(
            hashes.values >> bit & _LOWEST_BIT_OF_EACH_BYTE, block_starts
        )
        bit_counts = np.zeros(majority.shape, np.int64)
        np.add.at(
            bit_counts, row_idx[block_starts], block_sums.view(np.uint8).reshape(-1, 8)
        )
        majority |= (2 * bit_counts > hashes.lengths[:, None]).view(np.uint8) << bit
    return majority.view(np.int64).ravel()


def _embed_fingerprint(fingerprint_col: Column, segment_bits: int) -> Column:
    """Embed a fingerprint as a point packed into one long, replacing each segment with its unary-encoded popcount."""

    def encode_segment(shift: int) -> Column:
        popcount = F.bit_count(
            F.shiftrightunsigned(fingerprint_col, shift).bitwiseAND(
                (1 << segment_bits) - 1
            )
        )
        return F.shiftleft(
            F.bitwise_not(
                F.call_function("shiftleft", F.lit(-1).cast("long"), popcount)
            ),
            shift,
        )

    return reduce(
        lambda acc, segment: acc.bitwiseOR(segment),
        map(encode_segment, range(0, _BITS, segment_bits)),
    )


def _manhattan_distance(left: Column, right: Column) -> Column:
    """Return the Manhattan distance between two points, which for unary coordinates is the popcount of their XOR."""
    return F.bit_count(left.bitwiseXOR(right))


def _grid_masks(settings: SimHashSettings) -> list[Column]:
    """Return one bitmask per grid that extracts the cell key from a point."""
    group_bits = _BITS // settings.axis_groups
    group_masks = [
        ((1 << group_bits) - 1) << shift for shift in range(0, _BITS, group_bits)
    ]
    ignored_bits = np.array(
        [sum(masks) for masks in combinations(group_masks, settings.max_distance)],
        np.uint64,
    )
    return [
        F.lit(mask).cast("long") for mask in (~ignored_bits).view(np.int64).tolist()
    ]
