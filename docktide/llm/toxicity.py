"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes log-count ratios.

This is the NB-weighted linear model of Wang and Manning (2012). The ratios are computed from document frequencies.
Features are sublinear term frequencies (``1 + log(count)``) of the lowercased text, so repeated n-grams weigh more
than isolated ones. They are not normalized by length, so an insult weighs the same in a long text as in a short one.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from docktide.llm.corpus import (
    sample_labelled_texts,
    use_small_arrow_batches,
    sanitize_text,
)
from docktide.llm.ragged import Ragged, run_starts, split_batches, slice_texts
from docktide.storage.scratch import materialize, scratch_scope

_BUCKET_BITS = 22
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHUNK_BYTES = 1 << 18


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings for the toxicity classifier.

    Training uses at most ``max_examples`` labelled texts. Feature selection keeps the top ``max_features`` n-grams by
    the G statistic of their per-class counts, among those where it is at least ``min_evidence``.
    """

    ngram_sizes: tuple[int, ...] = (3, 4, 5)
    max_examples: int = 50_000
    max_features: int = 20_000
    min_evidence: float = 10.0
    smoothing: float = 1.0
    regularization: float = 1e-3
    l1_share: float = 0.5
    iterations: int = 50


@dataclass(frozen=True)
class HashedFeatures:
    """Extracts character n-gram features for a selected set of hash ``buckets``."""

    ngram_sizes: tuple[int, ...]
    buckets: np.ndarray

    @cached_property
    def _numbers(self) -> np.ndarray:
        bucket_to_feature = np.full(1 << _BUCKET_BITS, -1, np.int32)
        bucket_to_feature[self.buckets] = np.arange(len(self.buckets))
        return bucket_to_feature

    def present_in(self, texts: pa.Array) -> tuple[Ragged, np.ndarray]:
        """Return each text's sorted feature indices into ``buckets`` and their sublinear term frequencies."""
        padded = pc.binary_join_element_wise(
            "", pc.utf8_lower(texts.cast(pa.string())), "", " "
        )
        code_points = Ragged.of_code_points(padded)
        row_idx = np.repeat(np.arange(len(texts)), code_points.lengths)
        hashes = np.zeros(len(row_idx) + 1, np.uint32)
        matches = []
        for size in range(1, max(self.ngram_sizes) + 1):
            hashes = (hashes[:-1] + code_points.values[size - 1 :]) * _HASH_MULTIPLIER
            if size in self.ngram_sizes:
                feature_idx = self._numbers.take(hashes >> (32 - _BUCKET_BITS))
                positions = np.flatnonzero(
                    (feature_idx >= 0)
                    & (row_idx[: len(feature_idx)] == row_idx[size - 1 :])
                )
                matches.append(row_idx[positions] << 32 | feature_idx[positions])
        pairs = np.sort(np.concatenate(matches))
        unique_idx = run_starts(pairs)
        bounds = np.searchsorted(pairs[unique_idx] >> 32, np.arange(len(texts) + 1))
        return Ragged(pairs[unique_idx].astype(np.int32), bounds), 1 + np.log(
            np.diff(unique_idx, append=len(pairs))
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model whose ``weights`` are the fitted coefficients times the log-count ratios."""

    features: HashedFeatures
    weights: np.ndarray
    intercept: float

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is toxic. Null or empty texts are scored as having no features."""

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            margins = np.full(len(texts), self.intercept)
            for chunk in slice_texts(texts, _CHUNK_BYTES):
                feature_idx, log_tf = self.features.present_in(texts[chunk])
                row_idx = np.repeat(np.arange(len(feature_idx)), feature_idx.lengths)
                margins[chunk] += np.bincount(
                    row_idx, log_tf * self.weights[feature_idx.values], len(feature_idx)
                )
            return pa.array(np.exp(-np.logaddexp(0, -margins)))

        return toxicity(sanitize_text(text))


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Fit the classifier. ``labels`` has ``doc_id`` and ``label``, 1 for toxic and 0 for clean; nulls are ignored.

    If no n-gram is informative or a class has no examples, return an intercept-only model that predicts the smoothed
    fraction of toxic examples. With no examples at all it predicts 1/3, so the default threshold drops nothing.
    """
    use_small_arrow_batches(documents.sparkSession)
    with scratch_scope(documents.sparkSession):
        examples = materialize(
            sample_labelled_texts(documents, labels, settings.max_examples)
        )
        n_toxic, n_clean = examples.agg(
            F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)
        ).first()
        buckets, ratios = _log_count_ratios(examples, n_toxic, n_clean, settings)
        features = HashedFeatures(settings.ngram_sizes, buckets)
        if not len(buckets):
            return ToxicityModel(
                features, ratios, math.log((n_toxic + 1) / (n_clean + 2))
            )
        # Disable standardization, which would undo the scaling by log-count ratios.
        lr_model = LogisticRegression(
            regParam=settings.regularization,
            elasticNetParam=settings.l1_share,
            maxIter=settings.iterations,
            standardization=False,
        ).fit(_build_scaled_vectors(examples, features, ratios))
    return ToxicityModel(
        features, lr_model.coefficients.toArray() * ratios, lr_model.intercept
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= threshold``, else 0) for each document."""
    scored = documents.select("doc_id", model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the documents that score below ``threshold``, preserving all columns."""
    return documents.where(model.score() < threshold)


def _document_frequencies(
    examples: DataFrame, ngram_sizes: tuple[int, ...]
) -> DataFrame:
    """Return the ``clean`` and ``toxic`` document frequencies of each hash ``bucket``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        all_features = HashedFeatures(
            ngram_sizes, np.arange(1 << _BUCKET_BITS, dtype=np.int32)
        )
        counts = np.zeros((1 << _BUCKET_BITS, 2), np.int32)
        for batch in split_batches(batches, _CHUNK_BYTES):
            feature_idx, _ = all_features.present_in(batch["text"])
            flat_idx = 2 * feature_idx.values + np.repeat(
                batch["label"].to_numpy(), feature_idx.lengths
            )
            np.add.at(counts.ravel(), flat_idx, np.int32(1))
        buckets = np.flatnonzero(counts[:, 0] | counts[:, 1]).astype(np.int32)
        yield pa.record_batch(
            {
                "bucket": buckets,
                "clean": counts[buckets, 0],
                "toxic": counts[buckets, 1],
            }
        )

    partial_counts = examples.mapInArrow(
        count_partition, "bucket int, clean int, toxic int"
    )
    return partial_counts.groupBy("bucket").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )


def _log_count_ratios(
    examples: DataFrame, n_toxic: int, n_clean: int, settings: ToxicitySettings
) -> tuple[np.ndarray, np.ndarray]:
    """Select buckets by G statistic and return them with their smoothed toxic-to-clean log-count ratios."""
    if not n_toxic or not n_clean:
        return np.zeros(0, int), np.zeros(0)

    def log_likelihood(successes: Column, trials: int) -> Column:
        return sum(
            F.when(n > 0, n * F.log(n / trials)).otherwise(0.0)
            for n in (successes, trials - successes)
        )

    toxic = F.col("toxic")
    clean = F.col("clean")
    n_examples = n_toxic + n_clean
    per_class_log_likelihood = log_likelihood(toxic, n_toxic) + log_likelihood(
        clean, n_clean
    )
    g_statistic = 2 * (
        per_class_log_likelihood - log_likelihood(toxic + clean, n_examples)
    )
    informative = _document_frequencies(examples, settings.ngram_sizes).where(
        g_statistic >= settings.min_evidence
    )
    # Pseudo-counts proportional to class size shrink a rare n-gram's log ratio towards 0 despite any class imbalance.
    prior = settings.smoothing / n_examples
    ratio = F.log((toxic / n_toxic + prior) / (clean / n_clean + prior))
    selected = (
        informative.orderBy(g_statistic.desc(), "bucket")
        .limit(settings.max_features)
        .select("bucket", ratio)
    )
    buckets, ratios = selected.toArrow().columns
    return buckets.to_numpy(), ratios.to_numpy()


def _build_scaled_vectors(
    examples: DataFrame, features: HashedFeatures, ratios: np.ndarray
) -> DataFrame:
    """Return each example's ``label`` and its sparse feature vector scaled by the log-count ratios."""
    schema = StructType().add("label", "integer").add("features", VectorUDT())
    vector_type = to_arrow_schema(schema).field("features").type

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _CHUNK_BYTES):
            feature_idx, log_tf = features.present_in(batch["text"])
            sparse_tag = np.zeros(len(batch), np.int8)
            size = np.full(len(batch), len(ratios), np.int32)
            values = Ragged(log_tf * ratios[feature_idx.values], feature_idx.bounds)
            field_arrays = [sparse_tag, size, feature_idx.to_lists(), values.to_lists()]
            vectors = pa.StructArray.from_arrays(field_arrays, vector_type.names).cast(
                vector_type
            )
            yield pa.record_batch({"label": batch["label"], "features": vectors})

    return examples.mapInArrow(vectorize, schema)
