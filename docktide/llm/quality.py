"""Quality filtering with fixed base thresholds and a learned decision list, using only built-in Spark expressions.

All statistics are computed per row, so evaluating a corpus takes a single scan and no shuffle.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docktide.llm.corpus import WORD_PATTERN, sample_labelled_texts, sanitize_text
from docktide.llm.decision_list import DecisionList, learn_decision_list
from docktide.llm.expressions import evaluate_once

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = "[#*$%&|<>]"

# Feature columns available to the learned rules.
FEATURES = (
    "n_words",
    "mean_word_length",
    "symbols_per_word",
    "dup_line_share",
    "repeat_word_share",
    "upper_case_share",
    "non_letter_share",
)

_WINDOW_WORDS = 3


def compute_text_statistics(documents: DataFrame) -> DataFrame:
    """Return each document's ``doc_id``, counts, ``base_failed`` flag and the ratios in :data:`FEATURES`.

    - ``n_words`` and ``word_chars``: number of words and their total length in code points.
    - ``n_symbols``: number of characters matching :data:`SYMBOLS`.
    - ``n_dup_lines``: number of lines that contain a word and duplicate an earlier line.
    - ``n_repeat_words``: number of words covered by a trigram that occurs more than once in the text.
    - ``base_failed``: whether the text has too few words or too high a share of repeated words.

    Null and empty texts get 0 for every statistic and therefore fail the base thresholds.
    """
    return _compute_statistics(documents, "doc_id")


def learn_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    min_precision: float = 0.7,
) -> DecisionList:
    """Learn rules to reject low-quality texts that pass the base thresholds.

    ``labels`` has ``doc_id`` and ``label`` (1 for high quality, 0 for low). Statistics for up to ``max_examples``
    labelled texts are collected to the driver. Unless both classes are present, the list is empty and rejects nothing.
    """
    examples_df = _compute_statistics(
        sample_labelled_texts(documents, labels, max_examples), "label"
    )
    rows = sorted(examples_df.select("base_failed", "label", *FEATURES).collect())
    matrix = np.array([row[1:] for row in rows if not row.base_failed], float).reshape(
        -1, 1 + len(FEATURES)
    )
    return learn_decision_list(
        dict(zip(FEATURES, matrix.T[1:], strict=True)), matrix[:, 0] == 0, min_precision
    )


def apply_quality_rules(documents: DataFrame, rules: DecisionList) -> DataFrame:
    """Return :func:`compute_text_statistics` plus ``kept`` and ``rejected_by`` (the first matching rule, or null)."""
    evaluated_df = compute_text_statistics(documents).withColumn(
        "rejected_by", rules.first_match()
    )
    return evaluated_df.withColumn(
        "kept", ~F.col("base_failed") & F.col("rejected_by").isNull()
    )


def _compute_statistics(df: DataFrame, passthrough_col: str) -> DataFrame:
    tokenized_df = df.select(passthrough_col, sanitize_text().alias("text")).select(
        passthrough_col,
        evaluate_once(
            words=F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0),
            lines=F.filter(
                F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        ),
    )
    ngrams_df = tokenized_df.select(
        "*",
        evaluate_once(
            characters=F.array_join("words", ""),
            windows=_sorted_windows(F.col("words")),
        ),
    )
    counts_df = ngrams_df.select(
        passthrough_col,
        evaluate_once(
            n_words=F.size("words").cast("long"),
            word_chars=F.length("characters").cast("long"),
            n_symbols=F.regexp_count("characters", F.lit(SYMBOLS)).cast("long"),
            n_upper=F.regexp_count("characters", F.lit(r"\p{Lu}")),
            n_non_letters=F.regexp_count("characters", F.lit(r"\P{L}")),
            n_lines=F.size("lines"),
            n_dup_lines=(F.size("lines") - F.size(F.array_distinct("lines"))).cast(
                "long"
            ),
            n_repeat_words=_count_repeated_words(F.col("windows")).cast("long"),
        ),
    )
    n_words = F.col("n_words")
    return counts_df.select(
        passthrough_col,
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (
            (n_words < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words)
        ).alias("base_failed"),
        _safe_ratio("word_chars", "n_words").alias("mean_word_length"),
        _safe_ratio("n_symbols", "n_words").alias("symbols_per_word"),
        _safe_ratio("n_dup_lines", "n_lines").alias("dup_line_share"),
        _safe_ratio("n_repeat_words", "n_words").alias("repeat_word_share"),
        _safe_ratio("n_upper", "word_chars").alias("upper_case_share"),
        _safe_ratio("n_non_letters", "word_chars").alias("non_letter_share"),
    )


def _sorted_windows(words: Column) -> Column:
    """Return every word n-gram with its start index (``place``), sorted so that duplicates are adjacent."""

    def build_ngram(_: Column, start: Column) -> Column:
        ngram_text = F.concat_ws(
            " ", *[words[start + offset] for offset in range(_WINDOW_WORDS)]
        )
        return F.struct(ngram_text.alias("words"), start.alias("place"))

    start_words = F.slice(
        words, 1, F.greatest(F.size(words) - (_WINDOW_WORDS - 1), F.lit(0))
    )
    return F.sort_array(F.transform(start_words, build_ngram))


def _count_repeated_words(ngrams: Column) -> Column:
    def is_duplicate(ngram: Column, index: Column) -> Column:
        return ngram["words"].isin(
            F.get(ngrams, index - 1)["words"], F.get(ngrams, index + 1)["words"]
        )

    starts = F.filter(ngrams, is_duplicate)["place"]
    covered_positions = F.flatten(
        F.transform(
            starts, lambda start: F.sequence(start, start + (_WINDOW_WORDS - 1))
        )
    )
    return F.size(F.array_distinct(covered_positions))


def _safe_ratio(numerator: str, denominator: str) -> Column:
    return F.col(numerator) / F.greatest(denominator, F.lit(1))
