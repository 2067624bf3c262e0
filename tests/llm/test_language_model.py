import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from docktide.llm import queries
from docktide.llm.language_model import score_texts, train_language_model
from docktide.llm.log_bilinear import Network, NetworkSettings
from docktide.llm.ragged import Ragged
from tests.llm.support import (
    documents,
    lower_ascii,
    make_edge_case_documents,
    generate_text,
    split_words,
)
from tests.support import sort_rows, collect_sorted

SMALL_SETTINGS = NetworkSettings(branching=6, dimensions=8, context=2, batch_tokens=256)


def tokenize(text):
    return [*split_words(lower_ascii(text)), None]


def reference_unigram_scores(train_rows, rows):
    counts = Counter(token for _, text in train_rows for token in tokenize(text))
    smoothed_total = counts.total() + len(counts) + 1
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokenize(text)]
        yield doc_id, len(token_counts), sum(map(bool, token_counts)), sum(
            math.log10((count + 1) / smoothed_total) for count in token_counts
        )


def assert_base_scores(result, train_rows, rows):
    expected = [
        (*exact_fields, pytest.approx(score))
        for *exact_fields, score in sort_rows(
            reference_unigram_scores(train_rows, rows)
        )
    ]
    assert (
        collect_sorted(result, "doc_id", "n_tokens", "n_known", "base_score")
        == expected
    )


def test_probabilities_sum_to_one_in_any_context():
    rng = np.random.default_rng(1)
    network = Network.untrained(rng.integers(1, 100, 29), SMALL_SETTINGS)
    network.weights *= 10
    for context in rng.integers(0, 37, (5, 2)):
        probabilities = np.exp(
            network.log_probabilities(np.tile(context, (29, 1)), np.arange(29))
        )
        assert probabilities.sum() == pytest.approx(1, abs=1e-5)


def test_contexts_do_not_cross_document_boundaries():
    contexts = Network.untrained(np.ones(36), SMALL_SETTINGS).contexts(
        Ragged(np.array([1, 2, 3, 4, 5]), np.array([0, 3, 5]))
    )
    assert contexts.tolist() == [[36, 36], [1, 36], [2, 1], [36, 36], [4, 36]]


def test_base_scores_match_reference_on_out_of_vocabulary_tokens_and_edge_cases(spark):
    train_rows = [
        *make_edge_case_documents(),
        *((n, generate_text(n)) for n in range(20)),
    ]
    rows = [*train_rows, (100, "never Seen before"), (101, generate_text(101))]
    untrained_model = train_language_model(
        documents(spark, train_rows), SMALL_SETTINGS, epochs=0, lexicon_tokens=100
    )
    untrained_model.network.weights[:] = 0
    result = score_texts(documents(spark, rows), untrained_model)
    assert_base_scores(result, train_rows, rows)
    assert all(
        row.score == pytest.approx(row.base_score, rel=1e-5) for row in result.collect()
    )


def test_network_learns_word_order(spark):
    def generate_cyclic_words(seed):
        start = random.Random(seed).randrange(20)
        return [f"w{(start + step) % 20}" for step in range(100 + seed)]

    model = train_language_model(
        documents(spark, [(n, " ".join(generate_cyclic_words(n))) for n in range(200)]),
        SMALL_SETTINGS,
        epochs=2,
    )
    ordered_words = generate_cyclic_words(300)
    test_rows = [
        (1, " ".join(ordered_words)),
        (2, " ".join(random.Random(1).sample(ordered_words, len(ordered_words)))),
    ]
    ordered, shuffled = sorted(
        score_texts(documents(spark, test_rows), model).collect()
    )
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert ordered.perplexity < 2 and shuffled.perplexity > 20


def test_training_and_scoring_handle_empty_input(spark):
    model = train_language_model(documents(spark, []), SMALL_SETTINGS)
    assert score_texts(documents(spark, []), model).collect() == []
    scored_row = score_texts(documents(spark, [(1, "some words")]), model).first()
    assert scored_row == (1, 3, 0, 0.0, pytest.approx(0, abs=1e-6), pytest.approx(1))


def test_query_outperforms_unigram_baseline_on_held_out_documents(spark, corpus_dir):
    rows = collect_sorted(
        spark.read.parquet(f"{corpus_dir}/documents.parquet"), "doc_id", "text"
    )
    train_rows = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 7 != 2]
    result = queries.language_model_scores(spark, corpus_dir)
    assert_base_scores(result, train_rows, rows)
    held_out = result.where("held_out").collect()
    assert len(held_out) == len(rows) - len(train_rows)
    assert {row.train_tokens for row in held_out} == {
        sum(len(tokenize(text)) for _, text in train_rows)
    }
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)
