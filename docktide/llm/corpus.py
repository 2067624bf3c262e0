"""Shared helpers for reading and filtering document tables consistently across operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docktide.operators.joins import fits_broadcast
from docktide.storage.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 8 MB for the rest of the session, unless a limit is already configured.

    A task holds several off-heap copies of each batch. At Spark's default of 64 MB this can exceed the executor
    memory overhead, and the operators process smaller chunks anyway.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, "8m")


def sanitize_text(column: Column | str = "text") -> Column:
    """Convert a text column to valid UTF-8 and replace nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def row_key(documents: DataFrame) -> Column:
    """Build a join key that distinguishes rows with a null or duplicate ``doc_id``, unless their text also matches."""
    return F.struct(
        documents["doc_id"].cast("long").alias("doc_id"),
        F.xxhash64(documents["text"]).alias("text_hash"),
    )


def in_fold(fold_index: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string modulo ``n_folds`` is ``fold_index``. Null ids never match."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold_index)


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` labelled ids and return their distinct texts as ``text, label``.

    Only rows of ``labels`` with a ``doc_id`` and a ``label`` of 0 or 1 are used. The ids with the smallest hashes are
    selected, so the sample is independent of partitioning. Texts are deduplicated and given their majority label
    (1 on a tie), so a large group of duplicates cannot bias a model.
    """
    valid_labels = labels.where(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)
    ).select("doc_id", "label")
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(max(valid_labels.count(), 1)))
    # Pre-filter so the final top-k task receives only a small multiple of max_examples rows.
    sampled = (
        valid_labels.where(bucket < 2 * max_examples + 100)
        .orderBy(bucket, "doc_id", "label")
        .limit(max_examples)
    )
    examples = documents.select("doc_id", "text").join(F.broadcast(sampled), "doc_id")
    return examples.groupBy(sanitize_text().alias("text")).agg(
        (F.avg("label") >= 0.5).cast("int").alias("label")
    )


def filter_by_verdicts(documents: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the ``documents`` flagged as kept, with all columns, deduplicated on ``doc_id`` and ``text``.

    ``verdicts`` has one row per document, with its :func:`row_key` as ``key`` and a boolean ``kept``. The joins avoid
    shuffling text when the keys of the rows to drop are small enough to broadcast.
    """
    key_stats = verdicts.groupBy("key").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("rows")
    )
    affected_keys = materialize(key_stats.where(~F.col("kept") | (F.col("rows") > 1)))
    can_broadcast = fits_broadcast(affected_keys)

    def join_documents(keys: DataFrame, how: str) -> DataFrame:
        return documents.join(
            F.broadcast(keys) if can_broadcast else keys,
            row_key(documents) == keys["key"],
            how,
        )

    unaffected_docs = join_documents(affected_keys, "left_anti")
    duplicate_keys = affected_keys.where("kept")
    if duplicate_keys.isEmpty():
        return unaffected_docs
    return unaffected_docs.union(
        join_documents(duplicate_keys, "left_semi").dropDuplicates(["doc_id", "text"])
    )
