from collections import Counter

import numpy as np

from docktide.llm import quality, queries
from docktide.llm.corpus import in_fold
from docktide.llm.decision_list import (
    Condition,
    DecisionList,
    Rule,
    learn_decision_list,
)
from tests.llm.support import (
    LABELS_SCHEMA,
    documents,
    make_edge_case_documents,
    generate_text,
    split_words,
)
from tests.support import create_df, sort_rows, get_physical_plan, collect_sorted

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_base_statistics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    characters = "".join(words)
    n_symbols = sum(character in "#*$%&|<>" for character in characters)
    failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        doc_id,
        len(words),
        len(characters),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_statistics_match_reference(spark, sample_documents):
    half_repeated_text = " ".join(["a b c"] * 10 + [f"w{n}" for n in range(30)])
    rows = [
        *sample_documents,
        *make_edge_case_documents(),
        (-1, "a a a a"),
        (-2, "x #|\n \n \nx #|\nx #| "),
        (-3, half_repeated_text),
    ]
    actual = collect_sorted(
        quality.compute_text_statistics(documents(spark, rows)), *BASE_COLUMNS
    )
    assert actual == sort_rows(reference_base_statistics(*row) for row in rows)
    assert {(-1, 4, 4, 0, 0, 4, True), (-2, 6, 9, 6, 1, 6, True)} <= set(actual)
    assert [row[-2:] for row in actual if row[0] == -3] == [(30, False)]


def test_sequential_covering_recovers_true_rules_despite_label_noise():
    rng = np.random.default_rng(1)

    def generate_examples(count):
        features = dict(
            zip(("a", "b", "c", "noise"), rng.random((4, count)), strict=True)
        )
        return features, (features["a"] > 0.9) | (
            (features["b"] > 0.7) & (features["c"] <= 0.3)
        )

    train_features, train_labels = generate_examples(3000)
    rules = learn_decision_list(
        train_features, train_labels ^ (rng.random(3000) < 0.03)
    ).rules
    test_features, test_labels = generate_examples(3000)
    assert (
        np.any([rule.covers(test_features) for rule in rules], axis=0) == test_labels
    ).mean() > 0.98
    assert len(rules) <= 4 and max(len(rule.conditions) for rule in rules) >= 2


def test_random_or_constant_labels_produce_no_rules():
    rng = np.random.default_rng(2)
    features = {"a": rng.random(1000), "constant": np.ones(1000)}
    assert learn_decision_list(features, rng.random(1000) < 0.1) == DecisionList()
    assert learn_decision_list(features, np.ones(1000, bool)) == DecisionList()


def test_first_match_reports_first_matching_rule(spark):
    rules = DecisionList(
        (
            Rule((Condition("a", True, 5), Condition("b", False, 1))),
            Rule((Condition("a", True, 2),)),
        )
    )
    df = create_df(spark, "a int, b int", [(6, 1), (6, 2), (2, 0)])
    assert [row[0] for row in df.select(rules.first_match()).collect()] == [
        "a > 5 AND b <= 1",
        "a > 2",
        None,
    ]


def test_learned_rules_reject_unlabelled_low_quality_text_without_shuffle_or_udfs(
    spark,
):
    transforms = [str, str, str.upper, lambda text: text.replace(" ", "### ")]
    rows = [(n, transforms[n % 4](generate_text(n))) for n in range(160)]
    labels = [(n, int(n % 4 < 2)) for n in range(120)] + [
        (None, 0),
        (3, None),
        (7, 0),
        (9000, 0),
    ]
    corpus = documents(spark, [*rows, *make_edge_case_documents()])
    rules = quality.learn_quality_rules(corpus, create_df(spark, LABELS_SCHEMA, labels))
    kept_by_id = dict(
        collect_sorted(quality.apply_quality_rules(corpus, rules), "doc_id", "kept")
    )
    assert [kept_by_id[n] for n in range(160)] == [n % 4 < 2 for n in range(160)]
    assert kept_by_id[9006] and not kept_by_id[9000] and not kept_by_id[9001]
    plan = get_physical_plan(
        quality.apply_quality_rules(
            spark.range(3).selectExpr("id AS doc_id", "string(id) AS text"), rules
        )
    )
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow"))


def test_empty_input_returns_no_rules_and_no_rows(spark):
    rules = quality.learn_quality_rules(
        documents(spark, []), create_df(spark, LABELS_SCHEMA, [])
    )
    assert (
        rules == DecisionList()
        and quality.apply_quality_rules(documents(spark, []), rules).count() == 0
    )


def test_query_predictions_agree_with_labels(spark, corpus_dir):
    predictions = queries.quality_rules(spark, corpus_dir).join(
        spark.read.parquet(f"{corpus_dir}/labels.parquet"), "doc_id"
    )
    assert (
        predictions.where("NOT base_failed")
        .selectExpr("avg(int(int(kept) = quality))")
        .first()[0]
        > 0.97
    )


def test_rules_generalise_to_held_out_documents(spark, corpus_dir):
    corpus = queries.read_documents(spark, corpus_dir)
    is_held_out = in_fold(0, 3)
    labels = spark.read.parquet(f"{corpus_dir}/labels.parquet").selectExpr(
        "doc_id", "quality AS label"
    )
    predictions = quality.apply_quality_rules(
        corpus, quality.learn_quality_rules(corpus, labels.where(~is_held_out))
    )
    held_out_rows = collect_sorted(
        predictions.join(labels.where(is_held_out), "doc_id").where("NOT base_failed"),
        "label",
        "kept",
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    predicted == label
                    for true_label, predicted in held_out_rows
                    if true_label == label
                ]
            )
            > 0.8
        )
    assert np.mean([predicted == label for label, predicted in held_out_rows]) > 0.95
