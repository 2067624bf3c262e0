"""Exact substring deduplication of a corpus, using a suffix array built by prefix-free parsing.

A window of ``min_bytes`` is repeated if and only if its suffix shares a prefix of that length with an adjacent suffix
array entry. The suffix array of a large corpus is too big for one task, so it is partitioned into shards that
co-locate such entries:

1. Each window's anchor (minimizer) is its substring with the smallest rolling hash, so equal windows have equal
   anchors. Consecutive windows with the same anchor form a *segment*.
2. Segments whose anchor occurs only once cannot match and are filtered out. The remainder is highly repetitive.
3. Segments are deduplicated with a copy count and shuffled by anchor. Each shard is parsed into phrases, and its
   suffix order is derived from the suffix arrays of its dictionary and its parse (:mod:`docktide.llm.prefix_free`).
4. Segments of a hot anchor, one too frequent for a single shard, are split again using longer anchors, up to the
   full window length.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docktide.llm.corpus import row_key, use_small_arrow_batches, sanitize_text
from docktide.llm.expressions import let
from docktide.llm.prefix_free import PrefixFreeParse, rolling_hashes
from docktide.llm.ragged import Ragged, concat_ranges, run_starts, slice_by_size
from docktide.operators.joins import skew_aware_join, materialize_with_broadcast_check
from docktide.storage.scratch import materialize, scratch_scope

_SECTION_BITS = 17
_PAGE_BYTES = 1 << 14
_SHARD_BYTES = 1 << 18
_DIGEST_DTYPE = np.dtype("S16")
_COMPARE_BATCH_SIZE = 4096
_SLACK_DIVISOR = 8
_SEGMENT_SCHEMA = "start int, windows int, n_bytes int, laps int, copies long, anchor long, digest binary"


@dataclass(frozen=True)
class RepeatSettings:
    """Substring deduplication settings. Duplicates of at least ``min_bytes`` count as repeats.

    The other two settings only affect performance, never the result. Longer anchors are shared by fewer unrelated
    texts but produce more segments. An anchor with more than ``max_anchor_stretches`` distinct segments is split.
    """

    min_bytes: int = 400
    anchor_bytes: int = 64
    max_anchor_stretches: int = 1000


def remove_repeats(
    documents: DataFrame, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Remove repeated substrings and return each document's ``doc_id``, ``n_bytes``, ``spans`` and ``kept`` bytes.

    Texts are read as UTF-8. A byte is removed if it is covered by a substring of ``min_bytes`` that also starts at
    another position in the same or any other document, including overlapping matches. All occurrences are removed,
    and duplicate rows count as repeats of each other. Matches never cross document boundaries. Spans are maximal
    removed ranges with a ``start`` and an exclusive ``end``, and may split a multi-byte character. Null, empty and
    short texts have no spans.
    """
    use_small_arrow_batches(documents.sparkSession)
    texts = documents.select(
        row_key(documents).alias("source"), sanitize_text().cast("binary").alias("data")
    )
    slack = max(settings.min_bytes - settings.anchor_bytes, 0)
    with scratch_scope(documents.sparkSession) as scope:
        runs = _find_repeated_windows(
            texts.withColumn("copies", F.lit(1).cast("long")), settings, slack
        )
        repeat_spans = scope.keep(_merge_spans(runs, settings.min_bytes))
    texts_with_spans = texts.join(repeat_spans, "source", "left").withColumn(
        "spans", F.coalesce("spans", F.array())
    )
    return texts_with_spans.select(
        "source.doc_id",
        F.length("data").cast("long").alias("n_bytes"),
        "spans",
        let(F.col("data"), lambda data: _remove_spans(data, F.col("spans"))).alias(
            "kept"
        ),
    )


def _find_repeated_windows(
    texts: DataFrame, settings: RepeatSettings, slack: int
) -> DataFrame:
    """Return runs of repeated windows as ``source, start, windows``, given texts as ``source, data, copies``.

    An anchor is ``slack`` bytes shorter than a window.
    """
    schema = StructType([texts.schema["source"], *StructType.fromDDL(_SEGMENT_SCHEMA)])
    with scratch_scope(texts.sparkSession) as scope:
        split_fn = partial(_split_segments, width=settings.min_bytes, slack=slack)
        segments = materialize(texts.mapInArrow(split_fn, schema))
        anchor_counts = segments.groupBy("anchor").agg(
            F.sum("copies").alias("copies"), F.count("*").alias("rows")
        )
        shared_anchors, can_broadcast = materialize_with_broadcast_check(
            anchor_counts.where("copies > 1").drop("copies")
        )
        candidates = scope.keep(
            skew_aware_join(
                segments,
                shared_anchors,
                "anchor",
                "inner",
                can_broadcast,
                frequency="rows",
            ).drop("rows")
        )
    deduped = materialize(
        _fetch_distinct_segments(candidates, texts, settings.min_bytes + slack)
    )
    hot_anchors = materialize(
        deduped.groupBy("anchor")
        .count()
        .where(F.col("count") > settings.max_anchor_stretches)
    )
    if not slack or hot_anchors.isEmpty():
        segment_runs = _search_shards(deduped, settings.min_bytes)
    else:
        hot_segments = deduped.join(hot_anchors, "anchor", "left_semi").select(
            F.col("digest").alias("source"), "data", "copies"
        )
        segment_runs = _search_shards(
            deduped.join(hot_anchors, "anchor", "left_anti"), settings.min_bytes
        ).union(
            _find_repeated_windows(
                materialize(hot_segments.hint("rebalance")),
                settings,
                slack // _SLACK_DIVISOR,
            )
        )
    return candidates.join(
        materialize(segment_runs.toDF("digest", "offset", "repeated")), "digest"
    ).select(
        "source",
        (F.col("start") + F.col("offset")).alias("start"),
        (F.col("repeated") + (F.col("laps") - 1) * F.col("windows")).alias("windows"),
    )


def _fetch_distinct_segments(
    candidates: DataFrame, texts: DataFrame, max_segment_bytes: int
) -> DataFrame:
    """Return one row per distinct segment, with its ``data`` and total number of ``copies``.

    Texts are joined in pages that overlap by ``max_segment_bytes``, to avoid joining a whole document to each segment.
    """
    segments = (
        candidates.groupBy("anchor", "digest", "n_bytes")
        .agg(
            F.sum("copies").alias("copies"),
            F.min(F.struct("source", "start")).alias("first"),
        )
        .withColumns(
            {
                "source": F.col("first.source"),
                "page": F.floor(F.col("first.start") / _PAGE_BYTES),
            }
        )
    )
    pages = texts.withColumn(
        "page", F.explode(F.sequence(F.lit(0), F.floor(F.length("data") / _PAGE_BYTES)))
    )
    content = F.substring(
        "data",
        (F.col("page") * _PAGE_BYTES + 1).cast("int"),
        _PAGE_BYTES + max_segment_bytes,
    )
    data = F.substring(
        "content", F.col("first.start") % _PAGE_BYTES + 1, F.col("n_bytes")
    )
    joined = segments.join(
        pages.select("source", "page", content.alias("content")), ["source", "page"]
    )
    # Duplicate input rows share the same source key, so the join can produce duplicates.
    return joined.select("anchor", "digest", "copies", data.alias("data")).distinct()


def _search_shards(segments: DataFrame, width: int) -> DataFrame:
    by_anchor = segments.repartition("anchor").sortWithinPartitions("anchor")
    return by_anchor.mapInArrow(
        partial(_find_repeats, width=width), "source binary, start int, windows int"
    )


def _merge_spans(runs: DataFrame, width: int) -> DataFrame:
    window_spec = Window.partitionBy("source").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        runs.distinct()
        .withColumn("end", F.col("start") + F.col("windows") + (width - 1))
        .withColumn("opens", F.col("start") > prev_max_end)
        .withColumn("span", F.count_if("opens").over(window_spec))
        .groupBy("source", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("source")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Return the bytes not covered by any span. Casting between binary and string preserves the bytes."""
    gaps = F.zip_with(
        F.array_prepend(spans["end"], 0),
        F.array_append(spans["start"], F.length(data)),
        lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
    )
    return F.array_join(gaps, "").cast("binary")


def _split_segments(
    batches: Iterator[pa.RecordBatch], width: int, slack: int
) -> Iterator[pa.RecordBatch]:
    """Split texts into segments and yield their metadata.

    Consecutive identical segments, as in periodic text, are run-length encoded as one row with the count in ``laps``.
    """
    for batch in batches:
        texts = Ragged.of_bytes(batch["data"])
        for offset in range(0, len(texts.values) - width + 1, 1 << _SECTION_BITS):
            section = texts.values[offset : offset + (1 << _SECTION_BITS) + width - 1]
            hashes = rolling_hashes(section, width - slack)
            anchor_pos = _sliding_argmin(hashes, slack + 1)
            boundaries = np.concatenate([texts.bounds, texts.ends - width + 1]) - offset
            starts = np.union1d(
                run_starts(anchor_pos),
                boundaries[(boundaries > 0) & (boundaries < len(anchor_pos))],
            )
            n_windows = np.diff(starts, append=len(anchor_pos))
            rows = texts.row_at(offset + starts)
            within_text = offset + starts + width <= texts.ends[rows]
            starts = starts[within_text]
            n_windows = n_windows[within_text]
            rows = rows[within_text]
            digests = _compute_digests(section, starts, starts + n_windows + width - 1)
            first_idx = run_starts(rows, digests)
            run_lengths = np.diff(first_idx, append=len(rows))
            yield pa.record_batch(
                {
                    "source": batch["source"].take(rows[first_idx]),
                    "start": pa.array(
                        offset + starts[first_idx] - texts.starts[rows[first_idx]],
                        pa.int32(),
                    ),
                    "windows": pa.array(n_windows[first_idx], pa.int32()),
                    "n_bytes": pa.array(n_windows[first_idx] + width - 1, pa.int32()),
                    "laps": pa.array(run_lengths, pa.int32()),
                    "copies": run_lengths * batch["copies"].to_numpy()[rows[first_idx]],
                    "anchor": hashes[anchor_pos[starts[first_idx]]].view(np.int64),
                    "digest": Ragged(
                        digests[first_idx], np.arange(len(first_idx) + 1)
                    ).to_binary(),
                }
            )


def _sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the minimum hash in each sliding window, comparing high bits only. Ties go to the first."""
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    minima = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & index_mask).view(np.int64)


def _compute_digests(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    view = data.data
    digests = [
        hashlib.sha256(view[start:end]).digest()
        for start, end in zip(starts.data, ends.data, strict=True)
    ]
    return np.array(digests, _DIGEST_DTYPE)


def _find_repeats(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield the runs of repeated windows in each segment, keyed by segment digest."""
    for shard in _rebatch_by_anchor(batches):
        segments = Ragged.of_bytes(shard["data"])
        n_windows = segments.lengths - width + 1
        positions = concat_ranges(segments.starts, n_windows)
        rows = np.repeat(np.arange(len(shard)), n_windows)
        occurrences = np.zeros(len(segments.values), np.int64)
        occurrences[positions] = shard["copies"].to_numpy()[rows]
        suffix_array = PrefixFreeParse.of(segments.values).sort_suffixes(positions)
        match_idx = _find_equal_adjacent_windows(segments.values, suffix_array, width)
        occurrences[suffix_array[match_idx]] += 1
        occurrences[suffix_array[match_idx + 1]] += 1
        is_repeated = occurrences[positions] > 1
        positions = positions[is_repeated]
        rows = rows[is_repeated]
        first_idx = run_starts(rows, positions - np.arange(len(positions)))
        yield pa.record_batch(
            {
                "source": shard["digest"].take(rows[first_idx]),
                "start": pa.array(
                    positions[first_idx] - segments.starts[rows[first_idx]], pa.int32()
                ),
                "windows": pa.array(np.diff(first_idx, append=len(rows)), pa.int32()),
            }
        )


def _rebatch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows already sorted by anchor into small batches, keeping each anchor's rows in the same batch."""
    pending = None
    for batch in batches:
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        starts = run_starts(rows["anchor"].to_numpy())
        sizes, bounds = np.add.reduceat(
            pc.binary_length(rows["data"]).to_numpy(), starts
        ), [*starts, len(rows)]
        *complete, pending = (
            rows[bounds[chunk.start] : bounds[chunk.stop]]
            for chunk in slice_by_size(sizes, _SHARD_BYTES)
        )
        yield from complete
    if pending is not None:
        yield pending


def _find_equal_adjacent_windows(
    data: np.ndarray, suffix_array: np.ndarray, width: int
) -> np.ndarray:
    """Return the indices in ``suffix_array`` whose window equals the next one.

    Candidates are prefiltered by hash, then verified byte by byte.
    """
    hashes = rolling_hashes(data, width)[suffix_array]
    candidates = np.flatnonzero(hashes[:-1] == hashes[1:])
    windows = sliding_window_view(data, width)
    chunks = np.array_split(candidates, len(candidates) // _COMPARE_BATCH_SIZE + 1)
    return np.concatenate(
        [
            idx[
                (windows[suffix_array[idx]] == windows[suffix_array[idx + 1]]).all(
                    axis=1
                )
            ]
            for idx in chunks
        ]
    )
