"""Train a log-bilinear language model on a corpus and use it to score texts.

Each text is tokenized into words, with A-Z lowercased, plus one end token. Counts for all corpus tokens are kept in a
DataFrame. The most frequent tokens get dedicated symbols in the network defined in :mod:`docktide.llm.log_bilinear`.
All others share one symbol, whose probability is split in proportion to their add-one smoothed counts, so the model is
a proper distribution over the full vocabulary plus one unknown token.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docktide.llm.corpus import use_small_arrow_batches, sanitize_text
from docktide.llm.log_bilinear import Network, NetworkSettings, Trainer
from docktide.llm.ragged import (
    Ragged,
    lengths_to_bounds,
    split_lowercase_words,
    split_batches,
)
from docktide.storage.scratch import materialize

_COUNT_BATCH_BYTES = 8 << 20
_CHUNK_BYTES = 2 << 20
_AVERAGING_BLOCKS = 256
_PARTIAL_SCORES_SCHEMA = "doc_id long, n_tokens long, log_counts double, log_symbols double, n_shared long, rare array<string>"


@dataclass(frozen=True)
class Vocabulary:
    """The top ``tokens`` and their ``counts``, by descending frequency. The first ``n_own`` have dedicated symbols."""

    tokens: pa.Array
    counts: np.ndarray
    n_own: int

    def look_up(self, texts: pa.Array) -> tuple[pa.Array, Ragged]:
        """Return the flattened tokens and their ranks per text. Out-of-vocabulary tokens get rank ``len(self.tokens)``."""
        words = split_lowercase_words(texts)
        ranks = pc.index_in(words.values, value_set=self.tokens).fill_null(
            len(self.tokens)
        )
        return words.values, Ragged(
            ranks.to_numpy(), lengths_to_bounds(words.value_lengths().to_numpy())
        )

    def symbols(self, ranks: Ragged) -> Ragged:
        return Ragged(np.minimum(ranks.values, self.n_own), ranks.bounds)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``counts`` holds every ``token`` and its ``count``; the end token is the empty string."""

    counts: DataFrame
    n_tokens: int
    n_types: int
    shared_mass: int
    lexicon: Vocabulary
    network: Network


def train_language_model(
    documents: DataFrame,
    settings: NetworkSettings = NetworkSettings(),
    epochs: int = 1,
    rounds_per_epoch: int = 2,
    lexicon_tokens: int = 1 << 18,
) -> LanguageModel:
    """Count the tokens in ``documents`` and train the network on the full corpus.

    Each epoch splits the texts into ``rounds_per_epoch`` shards. For each shard, every task trains a network replica
    on its partition and the replicas are averaged, so the weights depend slightly on input partitioning. Counts for
    the ``lexicon_tokens`` most frequent tokens are shipped with each task, which avoids a join for those tokens without
    affecting results. With an empty corpus, every token maps to the unknown token and has probability 1.
    """
    use_small_arrow_batches(documents.sparkSession)
    texts = documents.select(sanitize_text().alias("text"))
    counts = materialize(_count_tokens(texts))
    n_tokens, n_types = counts.agg(F.zeroifnull(F.sum("count")), F.count("*")).first()
    vocab = _build_vocabulary(
        counts, max(lexicon_tokens, settings.symbols), settings.symbols - 1
    )
    smoothed_counts = vocab.counts[: vocab.n_own] + 1
    shared_mass = n_tokens + n_types + 1 - int(smoothed_counts.sum())
    network = Network.untrained(np.append(smoothed_counts, shared_mass), settings)
    for step in range(epochs * rounds_per_epoch):
        shard = texts.where(
            F.pmod(F.xxhash64("text"), F.lit(rounds_per_epoch))
            == step % rounds_per_epoch
        )
        network = _train_and_average(shard, vocab, network, step)
    return LanguageModel(counts, n_tokens, n_types, shared_mass, vocab, network)


def score_texts(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` for each document.

    ``score`` is the text's log10 probability under the model; ``base_score`` uses an add-one unigram baseline.
    ``n_known`` counts the tokens seen in training. A null, empty or blank text contains only the end token.
    """
    use_small_arrow_batches(documents.sparkSession)
    texts = documents.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    scored = _score_with_vocabulary(texts, model.lexicon, model.network)
    scored = materialize(
        scored.withColumns(
            {"n_rare": F.size("rare"), "row": F.monotonically_increasing_id()}
        )
    )
    # Frequent tokens are already scored, so this join has no hot keys when scoring the training texts.
    rare_stats = (
        scored.select("row", F.explode("rare").alias("token"))
        .join(model.counts, "token")
        .groupBy("row")
        .agg(
            F.count("*").alias("n_rare_known"),
            F.sum(F.log10(F.col("count") + 1)).alias("log_rare_counts"),
        )
    )
    n_tokens = F.col("n_tokens")
    log_rare_counts = F.zeroifnull("log_rare_counts")
    base_score = (
        F.col("log_counts")
        + log_rare_counts
        - n_tokens * math.log10(model.n_tokens + model.n_types + 1)
    )
    score = (
        F.col("log_symbols")
        + log_rare_counts
        - F.col("n_shared") * math.log10(model.shared_mass)
    )
    return scored.join(rare_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        (n_tokens - F.col("n_rare") + F.zeroifnull("n_rare_known")).alias("n_known"),
        base_score.alias("base_score"),
        score.alias("score"),
        F.pow(10, -score / n_tokens).alias("perplexity"),
    )


def _count_tokens(texts: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _COUNT_BATCH_BYTES):
            yield pa.record_batch(
                split_lowercase_words(batch["text"]).values.value_counts().flatten(),
                ["token", "count"],
            )

    return (
        texts.mapInArrow(count_partition, "token string, count long")
        .groupBy("token")
        .agg(F.sum("count").alias("count"))
    )


def _build_vocabulary(
    counts: DataFrame, max_tokens: int, max_dedicated: int
) -> Vocabulary:
    # N tokens have fewer than sqrt(2 N) distinct counts. Use their histogram to drop the long tail before the top-k.
    total_types, min_count = 0, 0
    for min_count, n_types in sorted(
        counts.groupBy("count").agg(F.count("*")).collect(), reverse=True
    ):
        total_types += n_types
        if total_types >= max_tokens:
            break
    top = (
        counts.where(F.col("count") >= min_count)
        .orderBy(F.desc("count"), "token")
        .limit(max_tokens)
        .toArrow()
    )
    return Vocabulary(
        top["token"].combine_chunks().cast(pa.string()),
        top["count"].to_numpy(),
        min(len(top), max_dedicated),
    )


def _train_and_average(
    texts: DataFrame, vocab: Vocabulary, network: Network, step: int
) -> Network:
    """Train a network replica per partition, then average the parameters block by block, weighted by token count."""
    block_bounds = np.linspace(
        0, len(network.weights), _AVERAGING_BLOCKS + 1, dtype=int
    )

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(network, (step, TaskContext.get().partitionId()))
        for batch in split_batches(batches, _CHUNK_BYTES):
            trainer.learn(vocab.symbols(vocab.look_up(batch["text"])[1]))
        if trainer.tokens_seen:
            blocks = Ragged(trainer.network.weights, block_bounds)
            n_tokens = np.full(len(blocks), trainer.tokens_seen)
            yield pa.record_batch(
                {
                    "block": np.arange(len(blocks)),
                    "tokens": n_tokens,
                    "weights": blocks.to_binary(),
                }
            )

    def average_block(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        weighted_sum, n_tokens = 0.0, 0
        for batch in batches:
            replica_weights = (
                Ragged.of_bytes(batch["weights"])
                .values.view(np.float32)
                .reshape(len(batch), -1)
            )
            weighted_sum += batch["tokens"].to_numpy() @ replica_weights
            n_tokens += batch["tokens"].to_numpy().sum()
        mean = (weighted_sum / n_tokens).astype(np.float32)
        yield pa.record_batch({"block": [key[0].as_py()], "weights": [mean.tobytes()]})

    replicas = texts.mapInArrow(
        train_partition, "block long, tokens long, weights binary"
    )
    means = sorted(
        replicas.groupBy("block")
        .applyInArrow(average_block, "block long, weights binary")
        .collect()
    )
    if not means:
        return network
    return replace(
        network,
        weights=np.frombuffer(b"".join(weights for _, weights in means), np.float32),
    )


def _score_with_vocabulary(
    texts: DataFrame, vocab: Vocabulary, network: Network
) -> DataFrame:
    """Return partial unigram and network scores from ``vocab``, plus the ``rare`` tokens that need a count lookup."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        log_count_by_rank = np.append(np.log10(vocab.counts + 1), 0)
        for batch in split_batches(batches, _CHUNK_BYTES):
            tokens, ranks = vocab.look_up(batch["text"])
            symbols = vocab.symbols(ranks)
            log_counts = log_count_by_rank[ranks.values]
            is_shared = symbols.values == vocab.n_own
            log_symbols = network.log_probabilities(
                network.contexts(symbols), symbols.values
            ) / math.log(10)
            is_rare = ranks.values == len(vocab.tokens)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": ranks.lengths,
                    "log_counts": np.add.reduceat(log_counts, ranks.starts),
                    "log_symbols": np.add.reduceat(
                        log_symbols + is_shared * log_counts, ranks.starts
                    ),
                    "n_shared": ranks.where(is_shared).lengths,
                    "rare": pa.ListArray.from_arrays(
                        ranks.where(is_rare).bounds, tokens.filter(is_rare)
                    ),
                }
            )

    return texts.mapInArrow(score_partition, _PARTIAL_SCORES_SCHEMA)
