import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from docktide.llm import queries, toxicity
from docktide.llm.corpus import sample_labelled_texts
from tests.llm.support import (
    LABELS_SCHEMA,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import create_df, collect_sorted, write_rows

# Synthetic tokens that stand in for toxic words.
INSULTS = ("zwurp", "Gnaxx", "plöxq")


def generate_toxic_text(n, n_words=60):
    return f"{generate_text(n, n_words)} {INSULTS[n % 3]} {generate_text(-n, 10)}"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n) if n % 4 else generate_toxic_text(n)) for n in range(400)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(400)] + [
        (None, 1),
        (1, None),
        (4, 1),
        (9000, 0),
    ]
    return toxicity.train_toxicity(
        documents(spark, [*rows, *make_edge_case_documents()]),
        create_df(spark, LABELS_SCHEMA, labels),
    )


def test_detects_toxicity_in_unseen_and_very_long_documents(spark, model):
    toxic_rows = [(n, generate_toxic_text(n)) for n in range(1000, 1030)]
    toxic_rows += [
        (1030, generate_toxic_text(1, 60_000)),
        (1031, generate_toxic_text(2).upper()),
    ]
    clean_rows = [
        (n, generate_text(n)) for n in range(2000, 2030)
    ] + make_edge_case_documents()
    corpus_df = documents(spark, toxic_rows + clean_rows)
    scored_rows = toxicity.score_toxicity(corpus_df, model).collect()
    assert len(scored_rows) == len(toxic_rows + clean_rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert sorted(row.doc_id for row in scored_rows if row.predicted) == [
        doc_id for doc_id, _ in toxic_rows
    ]
    assert len({row.score for row in scored_rows if row.doc_id in (9000, 9001)}) == 1
    assert collect_sorted(toxicity.drop_toxic(corpus_df, model)) == collect_sorted(
        documents(spark, clean_rows)
    )


def test_character_ngrams_do_not_cross_document_boundaries():
    features = toxicity.HashedFeatures((3, 5), np.arange(1 << 22))
    texts = ["", "a", "é😀é😀é😀", "AbAbab"]
    indices, term_weights = features.present_in(pa.array(texts))
    assert indices.to_lists().to_pylist() == [
        list(features.present_in(pa.array([text]))[0].values) for text in texts
    ]
    for text, actual in zip(
        texts, np.split(term_weights, indices.starts[1:]), strict=True
    ):
        padded = f" {text.lower()} "
        counts = Counter(
            padded[i : i + size]
            for size in (3, 5)
            for i in range(len(padded) - size + 1)
        )
        assert sorted(actual) == pytest.approx(
            sorted(1 + math.log(count) for count in counts.values())
        )


@pytest.mark.parametrize(
    ("labels", "expected"),
    [([], 1 / 3), ([(1, 0), (2, 0)], 1 / 5), ([(1, 1), (2, 1)], 3 / 5)],
)
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, labels, expected):
    corpus_df = documents(spark, [(1, "one"), (2, "two")])
    constant_model = toxicity.train_toxicity(
        corpus_df, create_df(spark, LABELS_SCHEMA, labels)
    )
    assert all(
        math.isclose(row.score, expected)
        for row in toxicity.score_toxicity(corpus_df, constant_model).collect()
    )
    assert toxicity.score_toxicity(documents(spark, []), constant_model).collect() == []


def test_sample_is_bounded_deterministic_and_deduplicated(spark):
    rows = [(n, f"text {n}") for n in range(500)]
    labels_df = create_df(
        spark, LABELS_SCHEMA, [(n, int(n % 3 > 0)) for n in range(500)]
    )
    samples = [
        collect_sorted(
            sample_labelled_texts(
                documents(spark, rows, n), labels_df.repartition(n), 20
            )
        )
        for n in (1, 5)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 20
    assert collect_sorted(
        sample_labelled_texts(
            documents(spark, [(n, "same") for n in range(500)]), labels_df, 500
        )
    ) == [("same", 1)]


def test_toxicity_scores_are_accurate_on_held_out_documents(spark, corpus_dir):
    labels_df = spark.read.parquet(f"{corpus_dir}/labels.parquet")
    scored_rows = (
        queries.toxicity_scores(spark, corpus_dir).join(labels_df, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored_rows
    )
    assert (
        np.mean([row.predicted == row.toxic for row in scored_rows if row.held_out])
        > 0.95
    )


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    held_out_ids = [n for n in range(300) if zlib.crc32(str(n).encode()) % 5 == 0]
    rows = [
        (n, generate_text(n) if n % 2 else generate_toxic_text(n)) for n in held_out_ids
    ]
    write_rows(tmp_path / "documents.parquet", "doc_id long, text string", rows)
    write_rows(
        tmp_path / "labels.parquet",
        "doc_id long, toxic int",
        [(n, 1 - n % 2) for n in held_out_ids],
    )
    assert (
        queries.toxicity_scores(spark, str(tmp_path)).select("score").distinct().count()
        == 1
    )
