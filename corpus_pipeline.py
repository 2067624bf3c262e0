"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the input columns. Null, empty and duplicate rows are handled as described in :mod:`docktide.llm`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docktide.llm import exact_dedup, queries, secrets, simhash, toxicity
from docktide.storage.scratch import scratch_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on ``sf_dir``. Drops nothing if there is no labelled data."""
    return toxicity.drop_toxic(docs, queries.toxicity_model(spark, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Null and empty texts, and repeated rows, count as duplicates."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each SimHash near-duplicate cluster (3-word shingles, Hamming distance <= 2)."""
    return simhash.drop_near_duplicates(
        docs, simhash.SimHashSettings(shingle_words=3, max_distance=2)
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a redaction marker and update ``n_chars``. No rows are dropped, and null text stays null."""
    redacted = secrets.redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars",
        F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence. Null or empty text yields only the EOS token."""
    return queries.packing_manifest(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("secret_scans", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = queries.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        with scratch_scope(spark) as scope:
            docs = scope.keep(stage(spark, docs, sf_dir))
    return docs
