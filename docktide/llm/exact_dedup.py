"""Exact deduplication using a tree merge of sorted runs of digests.

Each partition sorts its digests into one run. In each round, groups of ``fan_in`` nodes shuffle their runs: each
node merges one subrange of the group's digests across all runs, keeping the top-ranked row for each text. Runs
are merged along a binomial tree while the range per node shrinks at the same rate, so no level has fewer tasks
than the first. Duplicates of a text collapse to a single entry per run, and the merge never shuffles the text.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docktide.llm.corpus import (
    WHITESPACE_PATTERN,
    filter_by_verdicts,
    row_key,
    sanitize_text,
)
from docktide.llm.ragged import Ragged, run_starts
from docktide.operators.joins import (
    skew_aware_join,
    materialize_with_broadcast_check,
    restrict,
)
from docktide.storage.scratch import materialize

# "identity" is the dedup key: the SHA-256, length and XXH64 of the normalised text. Numeric fields are big-endian,
# so a bytewise comparison orders entries by dedup key and then by rank, with the row to keep first.
_ENTRY = np.dtype(
    [
        ("identity", "S44"),
        ("shortness", ">u4"),
        ("lacks_id", "?"),
        ("id", ">u8"),
        ("row", ">i8"),
        ("copies", ">i8"),
    ]
)
_SIGN_BIT = np.uint64(1 << 63)
_BLOCK_ENTRIES = 1024
_BLOCKS = "team long, lane long, first binary, entries binary"
_WINNERS = "identity binary, keep_id long, keep_row long, group_size long"


@dataclass(frozen=True)
class ExactDedupSettings:
    """Exact deduplication settings. Texts are duplicates if identical after removing all matches of ``ignored``.

    At every merge level, SHA-256 matches are verified against the length and a second, independent hash. With
    ``compare_texts``, duplicates are also compared byte by byte at the end, which requires a second scan.
    """

    ignored: str = WHITESPACE_PATTERN
    fan_in: int = 4
    compare_texts: bool = True

    def __post_init__(self) -> None:
        if self.fan_in < 2:
            raise ValueError("fan_in must be 2 or more")


def find_exact_duplicates(
    documents: DataFrame, settings: ExactDedupSettings = ExactDedupSettings()
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each document.

    Null, empty and blank texts form one group. Exactly one row per group is kept, even among identical rows: the
    one with the longest original text, with ties broken by the smallest id (nulls last).
    """
    return _flag_duplicates(documents, settings).drop("key")


def drop_exact_duplicates(
    documents: DataFrame, settings: ExactDedupSettings = ExactDedupSettings()
) -> DataFrame:
    """Return the documents that :func:`find_exact_duplicates` flags as kept, with all their columns."""
    return filter_by_verdicts(documents, _flag_duplicates(documents, settings))


def _flag_duplicates(documents: DataFrame, settings: ExactDedupSettings) -> DataFrame:
    texts = documents.select(
        row_key(documents).alias("key"),
        F.length(sanitize_text()).alias("n_chars"),
        F.regexp_replace(sanitize_text(), settings.ignored, "").alias("bare"),
    )
    hashed = texts.withColumns(
        {"identity": _identity(F.col("bare")), "row": F.monotonically_increasing_id()}
    )
    rows = materialize(hashed.drop("bare")).withColumn("doc_id", F.col("key.doc_id"))
    dup_groups, can_broadcast = materialize_with_broadcast_check(
        _tree_merge(rows.drop("key"), settings.fan_in).where(F.col("group_size") > 1)
    )
    joined = skew_aware_join(
        rows, dup_groups, "identity", small=can_broadcast, frequency="group_size"
    )
    is_unique = F.col("group_size").isNull()
    if settings.compare_texts:
        dup_texts = restrict(
            texts,
            *materialize_with_broadcast_check(joined.where(~is_unique).select("key")),
        )
        if dup_texts.select("bare").distinct().count() != dup_groups.count():
            raise RuntimeError(
                "different texts share a digest, or the documents changed while they were read"
            )
    return joined.select(
        "key",
        "doc_id",
        F.when(is_unique, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (is_unique | (F.col("row") == F.col("keep_row"))).alias("kept"),
        F.lower(F.hex(F.substring("identity", 1, 32))).alias("text_sha256"),
    )


def _identity(text: Column) -> Column:
    length = F.lpad(F.hex(F.octet_length(text)), 8, "0")
    second_hash = F.lpad(F.hex(F.xxhash64(text)), 16, "0")
    return F.unhex(F.concat(F.sha2(text, 256), length, second_hash))


def _tree_merge(rows: DataFrame, fan_in: int) -> DataFrame:
    """Return one row per dedup key. Each tree node is a partition group (``team``) and a digest subrange (``lane``)."""
    n_partitions = max(rows.rdd.getNumPartitions(), 1)
    lanes = fan_in
    blocks = rows.sortWithinPartitions("identity").mapInArrow(
        partial(_emit_leaf_blocks, fan_in=fan_in), _BLOCKS
    )
    while True:
        shuffled = blocks.repartition(
            n_partitions, "team", "lane"
        ).sortWithinPartitions("team", "lane", "first")
        if lanes >= n_partitions:
            return shuffled.mapInArrow(
                partial(_emit_representatives, fan_in=fan_in), _WINNERS
            )
        lanes *= fan_in
        blocks = shuffled.mapInArrow(
            partial(_emit_merged_blocks, lanes=lanes, fan_in=fan_in), _BLOCKS
        )


def _emit_leaf_blocks(
    batches: Iterator[pa.RecordBatch], fan_in: int
) -> Iterator[pa.RecordBatch]:
    for entries in _merge_sorted_runs(map(_batch_to_entries, batches), fan_in):
        yield _partition_entries(
            entries, TaskContext.get().partitionId() // fan_in, lanes=fan_in
        )


def _emit_merged_blocks(
    batches: Iterator[pa.RecordBatch], lanes: int, fan_in: int
) -> Iterator[pa.RecordBatch]:
    for team, entries in _merge_nodes(batches, fan_in):
        yield _partition_entries(entries, team // fan_in, lanes)


def _emit_representatives(
    batches: Iterator[pa.RecordBatch], fan_in: int
) -> Iterator[pa.RecordBatch]:
    for _, entries in _merge_nodes(batches, fan_in):
        yield pa.record_batch(
            {
                "identity": _extract_dedup_keys(entries),
                "keep_id": pa.array(
                    (entries["id"] ^ _SIGN_BIT).view(np.int64),
                    mask=entries["lacks_id"].copy(),
                ),
                "keep_row": entries["row"].astype(np.int64),
                "group_size": entries["copies"].astype(np.int64),
            }
        )


def _batch_to_entries(batch: pa.RecordBatch) -> np.ndarray:
    entries = np.empty(len(batch), _ENTRY)
    entries["identity"] = Ragged.of_bytes(batch["identity"]).values.view(
        _ENTRY["identity"]
    )
    entries["shortness"] = ~batch["n_chars"].to_numpy().view(np.uint32)
    entries["lacks_id"] = batch["doc_id"].is_null()
    entries["id"] = batch["doc_id"].fill_null(0).to_numpy().view(np.uint64) ^ _SIGN_BIT
    entries["row"] = batch["row"]
    entries["copies"] = 1
    return entries


def _extract_dedup_keys(entries: np.ndarray) -> pa.Array:
    return Ragged(entries["identity"], np.arange(len(entries) + 1)).to_binary()


def _partition_entries(entries: np.ndarray, team: int, lanes: int) -> pa.RecordBatch:
    """Range-partition a chunk of a sorted run by digest into blocks for the next merge round."""
    lane = entries["identity"].astype("S4").view(">u4").astype(np.int64) * lanes >> 32
    starts = run_starts(lane, np.arange(len(entries)) // _BLOCK_ENTRIES)
    return pa.record_batch(
        {
            "team": np.full(len(starts), team),
            "lane": lane[starts],
            "first": _extract_dedup_keys(entries[starts]),
            "entries": Ragged(entries, np.append(starts, len(entries))).to_binary(),
        }
    )


def _merge_nodes(
    batches: Iterator[pa.RecordBatch], fan_in: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Merge the runs of each node in this task and yield the result in ``(team, entries)`` chunks."""
    blocks = (block for batch in batches for block in batch.to_pylist())
    for (team, _), node_blocks in groupby(
        blocks, lambda block: (block["team"], block["lane"])
    ):
        for entries in _merge_sorted_runs(
            (np.frombuffer(block["entries"], _ENTRY) for block in node_blocks), fan_in
        ):
            yield team, entries


def _merge_sorted_runs(
    blocks: Iterable[np.ndarray], fan_in: int
) -> Iterator[np.ndarray]:
    """Perform a k-way merge of sorted runs whose blocks are ordered by their first entry.

    Entries that sort before the incoming block can be flushed, so only about two blocks per run are buffered.
    """
    buffer = []
    for block in blocks:
        if len(buffer) > fan_in:
            merged = _deduplicate_entries(buffer)
            flush_count = np.searchsorted(merged["identity"], block["identity"][0])
            if flush_count:
                yield merged[:flush_count]
            buffer = [merged[flush_count:]]
        buffer.append(block)
    if buffer:
        yield _deduplicate_entries(buffer)


def _deduplicate_entries(blocks: list[np.ndarray]) -> np.ndarray:
    """Return the top-ranked entry for each dedup key, with ``copies`` summed across its duplicates."""
    entries = np.concatenate(blocks, dtype=_ENTRY)
    # The stable sort detects the presorted blocks and merges them.
    entries.view(f"S{_ENTRY.itemsize}").sort(kind="stable")
    starts = run_starts(entries["identity"])
    representatives = entries[starts]
    representatives["copies"] = np.add.reduceat(entries["copies"], starts)
    return representatives
