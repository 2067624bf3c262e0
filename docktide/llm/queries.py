"""Queries that run each text operator with its production settings, as functions of ``(spark, data_dir)``.

``data_dir`` contains the Parquet tables ``documents`` (``doc_id, text``), ``labels`` (``doc_id, quality, toxic``) and
``pages`` (``page_id, url``). Vocabulary files are read from the directory set in ``TOKENIZER_DIR``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docktide.llm import (
    exact_dedup,
    language_model,
    packing,
    quality,
    repeats,
    secrets,
    simhash,
    toxicity,
    urls,
)
from docktide.llm.corpus import in_fold
from docktide.llm.sentence_pieces import load_codec
from docktide.llm.tokenization import tokenize_into_pieces, resolve_tokenizer_path
from docktide.storage import files

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2

SITE_RULES = (
    urls.SiteRule(urls.ALLOW, "com", "/"),
    urls.SiteRule(urls.BLOCK, "example.com", "/en/"),
    urls.SiteRule(urls.ALLOW, "www.example.com", "/en/"),
    urls.SiteRule(urls.BLOCK, "net", "/es/"),
    urls.SiteRule(urls.BLOCK, "net", "/fr/"),
)

# Spark's minimum input split size per task.
_MIN_SPLIT_BYTES = 4 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if it is too small to give every core an input split."""
    path = f"{data_dir}/documents.parquet"
    parallelism = spark.sparkContext.defaultParallelism
    documents = spark.read.parquet(path)
    return (
        documents.repartition(parallelism)
        if files.size(spark, path) < parallelism * _MIN_SPLIT_BYTES
        else documents
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity classifier on the labels outside the 20% holdout set."""
    labels = _read_labels(spark, data_dir, "toxic").where(~_is_toxicity_holdout())
    return toxicity.train_toxicity(
        spark.read.parquet(f"{data_dir}/documents.parquet"), labels
    )


def packing_manifest(documents: DataFrame) -> DataFrame:
    """Return each piece's sequence and offset. Token ids are replaced with a checksum to avoid shuffling them."""
    pieces = tokenize_into_pieces(
        documents,
        resolve_tokenizer_path("byte_bpe_50k.json"),
        END_OF_DOCUMENT_ID,
        SEQUENCE_TOKENS,
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base thresholds and the learned rules."""
    documents = read_documents(spark, data_dir)
    rules = quality.learn_quality_rules(
        documents, _read_labels(spark, data_dir, "quality")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return quality.apply_quality_rules(documents, rules).select(
        "doc_id", *count_cols, "base_failed", "kept", "rejected_by"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it was held out from training."""
    scored_df = toxicity.score_toxicity(
        read_documents(spark, data_dir), toxicity_model(spark, data_dir)
    )
    return scored_df.select(
        "doc_id", _is_toxicity_holdout().alias("held_out"), "score", "predicted"
    )


def sentence_piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    codec = load_codec(resolve_tokenizer_path("piece_bpe_32k.model"))
    return codec.round_trip(read_documents(spark, data_dir)).withColumn(
        "n_ids", F.size("ids").cast("long")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document is covered by duplicate 400-byte passages, and a hash of the remaining text."""
    removed_bytes = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return repeats.remove_repeats(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset of every document piece."""
    return packing_manifest(read_documents(spark, data_dir))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a hash of the pattern-based matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        items = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(items, ",")

    return secrets.scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in secrets.BASE_KINDS
        ],
        F.sha2(format_spans(filter_spans(*secrets.BASE_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow or block verdict and the matching rule."""
    return urls.apply_url_rules(
        spark.read.parquet(f"{data_dir}/pages.parquet"), SITE_RULES
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on six of the corpus's seven folds."""
    documents = read_documents(spark, data_dir)
    is_holdout = in_fold(2, 7)
    model = language_model.train_language_model(documents.where(~is_holdout))
    return language_model.score_texts(documents, model).select(
        "doc_id",
        is_holdout.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups_df = simhash.find_near_duplicates(read_documents(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace, and the document to keep."""
    return exact_dedup.find_exact_duplicates(read_documents(spark, data_dir))


def _read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet").select(
        "doc_id", F.col(label_col).alias("label")
    )


def _is_toxicity_holdout() -> Column:
    return in_fold(0, 5)
