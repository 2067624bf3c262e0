"""All credentials in this file are synthetic test data."""

import base64
import hashlib
import math
import random
import re
import string
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from docktide.llm import queries, secrets
from docktide.llm.randomness import chi_squared_tail, normal_tail, run_randomness_tests
from tests.llm.support import documents, make_edge_case_documents
from tests.support import create_df, sort_rows, get_physical_plan, collect_sorted

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = {
    "assign": (ASSIGNMENT_PATTERN, 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}

BASE62 = string.ascii_letters + string.digits


def reference_base_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def random_key(seed, n_bytes=30, encode=base64.b64encode):
    return encode(random.Random(seed).randbytes(n_bytes)).decode()


def battery(spark, tokens):
    results = create_df(spark, "token string", [(token,) for token in tokens]).select(
        run_randomness_tests(F.col("token"))
    )
    return [row[0] for row in results.collect()]


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    parts = [
        "token",
        "API_key",
        "PassWD",
        "ſecret",
        "=",
        ":",
        " ",
        "'",
        "abc",
        "AKIA",
        "X7" * 4,
        "0f" * 6,
        "😀",
        "\n",
    ]
    rows = [
        *make_edge_case_documents(),
        *((n, "".join(rng.choices(parts, k=60))) for n in range(400)),
    ]
    rows.append((-1, "é token=abcdef " * 3000))
    actual = [
        (row.doc_id, [tuple(span) for span in row.spans if span.kind != "random"])
        for row in secrets.scan_secrets(documents(spark, rows)).collect()
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, reference_base_spans(text)) for doc_id, text in rows
    )
    assert {kind for _, spans in actual for kind, _, _ in spans} == set(PATTERNS)


def test_tail_probabilities_are_accurate(spark):
    points = create_df(
        spark, "x double", [(x,) for x in (-3.0, -0.5, 0.0, 1.0, 2.5, 8.0)]
    )
    for x, tail_probability in points.select("x", normal_tail(F.col("x"))).collect():
        assert tail_probability == pytest.approx(
            math.erfc(x / math.sqrt(2)) / 2, rel=0.004
        )
    assert points.select(chi_squared_tail(F.lit(24.996), F.lit(15))).first()[
        0
    ] == pytest.approx(0.05, rel=0.02)


@pytest.mark.parametrize(
    ("encoding", "encode"),
    [
        ("hex", base64.b16encode),
        ("base32", base64.b32encode),
        ("base64", base64.urlsafe_b64encode),
    ],
)
def test_random_keys_have_uniform_p_values(spark, encoding, encode):
    results = battery(spark, [random_key(seed, 40, encode) for seed in range(500)])
    assert (
        Counter(result.encoding for result in results).most_common(1)[0][0] == encoding
    )
    p_values = np.array([result.p_random for result in results])
    assert (p_values < 0.001).mean() < 0.01 and 0.42 < (p_values < 0.5).mean() < 0.58


def test_each_randomness_test_detects_its_target_pattern(spark):
    non_random_tokens = {
        "symbol_uniformity": "a1a11a1aa1a111a1a1a11a11",
        "class_uniformity": "thequickbrownfoxjumpsover",
        "runs": "7203958164038517cafebdfcab",
        "serial_correlation": string.ascii_uppercase
        + string.ascii_lowercase
        + string.digits,
    }
    for name, result in zip(
        non_random_tokens, battery(spark, non_random_tokens.values()), strict=True
    ):
        assert result[name] < 0.001


def test_detects_standalone_keys_and_ignores_long_words(spark):
    benign_text = "Donaudampfschifffahrtsgesellschaft /usr/share/documentation/examples a-rather-long-title-of-a-page "
    benign_text += "MAXIMUM_NUMBER_OF_OPEN_FILES getElementsByTagNameAndNamespace ------------------------"
    rows = [(n, f"{benign_text} {random_key(n)}.") for n in range(200)]
    spans = [
        list(map(tuple, row.spans))
        for row in secrets.scan_secrets(documents(spark, rows)).collect()
    ]
    expected_spans = [("random", len(benign_text) + 1, len(benign_text) + 41)]
    assert (
        all(doc_spans in ([], expected_spans) for doc_spans in spans)
        and spans.count(expected_spans) >= 197
    )


def test_false_positives_raise_cutoff_only_for_their_length_bucket(spark):
    rng = random.Random(3)
    mostly_lowercase = string.ascii_lowercase * 5 + string.ascii_uppercase
    non_secrets = ["".join(rng.choices(mostly_lowercase, k=22)) for _ in range(3000)]
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=k))
        for k in (22, 44)
        for _ in range(300)
    ]
    corpus = documents(spark, list(enumerate(keys + non_secrets)))
    calibrated_cutoffs = secrets.calibrate_cutoffs(corpus)
    assert (
        calibrated_cutoffs["base62/16"] >= 0.05
        and calibrated_cutoffs["base62/32"] == 0.001
    )

    def count_false_positives(cutoffs):
        return (
            corpus.where(F.size(secrets.find_secret_spans(F.col("text"), cutoffs)) > 0)
            .where("doc_id >= 600")
            .count()
        )

    assert count_false_positives(calibrated_cutoffs) < count_false_positives({}) / 4


@pytest.mark.parametrize(
    ("shape", "alphabet", "length"),
    [
        ("sk_live_{}", BASE62, 24),
        ("glpat-{}", BASE62 + "-_", 20),
        ("key-{}-prod", BASE62, 16),
    ],
    ids=["long part", "separators in the key", "short key between labels"],
)
def test_redacts_prefixed_keys_regardless_of_count(spark, shape, alphabet, length):
    # The keys are synthetic test data.
    rng = random.Random(4)
    rows = [
        (n, "Bearer " + shape.format("".join(rng.choices(alphabet, k=length))))
        for n in range(10_000)
    ]
    for n_keys in (10, 10_000):
        redacted_rows = secrets.redact_secrets(
            documents(spark, rows[:n_keys])
        ).collect()
        assert (
            sum(row.text == "Bearer [REDACTED]" for row in redacted_rows)
            >= 0.98 * n_keys
        )


def test_prefixed_non_secrets_have_low_false_positive_rate(spark):
    rng = random.Random(5)
    mostly_lowercase = string.ascii_lowercase * 5 + string.ascii_uppercase
    rows = [
        (n, "id_" + "".join(rng.choices(mostly_lowercase, k=22))) for n in range(1000)
    ]
    assert (
        sum(
            bool(row.spans)
            for row in secrets.scan_secrets(documents(spark, rows)).collect()
        )
        < 20
    )


def test_key_repeated_across_paths_is_counted_once(spark):
    # The key is synthetic test data.
    key = "".join(random.Random(6).choices(BASE62, k=24))
    rows = [(n, f"hooks/services/incoming/{key}/messages/{n}") for n in range(500)]
    assert {
        row.text for row in secrets.redact_secrets(documents(spark, rows)).collect()
    } == {"[REDACTED]"}


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    rows = [
        (1, f"😀 token = '{'0f' * 20}' and AKIA{'X7' * 8}é"),
        (2, "password=hunter22"),
        (2, "password=hunter22"),
    ]
    expected = [
        (1, "😀 [REDACTED]' and [REDACTED]é"),
        (2, "[REDACTED]"),
        (2, "[REDACTED]"),
    ]
    clean_rows = [
        row for row in make_edge_case_documents() if not reference_base_spans(row[1])
    ]
    redacted_df = secrets.redact_secrets(documents(spark, rows + clean_rows))
    assert collect_sorted(redacted_df) == collect_sorted(
        documents(spark, expected + clean_rows)
    )


def test_scans_entire_document_with_many_keys(spark):
    n_keys = 20_000
    line_length = len(random_key(0)) + 1
    corpus = documents(spark, [(1, "\n".join(map(random_key, range(n_keys))))])
    spans = set(
        corpus.select(secrets.find_secret_spans(F.col("text"), {})).collect()[0][0]
    )
    expected_spans = {
        ("random", n * line_length, (n + 1) * line_length - 1) for n in range(n_keys)
    }
    assert spans <= expected_spans and len(spans) > 0.99 * n_keys


def test_empty_input_returns_no_rows(spark):
    assert secrets.scan_secrets(documents(spark, [])).collect() == []


def test_query_matches_reference_on_sample_without_udfs_or_joins(
    spark, sample_dir, sample_documents
):
    def build_expected_row(doc_id, text):
        spans = reference_base_spans(text)
        formatted_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = Counter(kind for kind, _, _ in spans)
        return (
            doc_id,
            *(counts[kind] for kind in PATTERNS),
            hashlib.sha256(formatted_spans.encode()).hexdigest(),
        )

    result = queries.secret_scan(spark, sample_dir)
    assert collect_sorted(result.drop("spans")) == sort_rows(
        build_expected_row(*row) for row in sample_documents
    )
    assert not any(
        node in get_physical_plan(result) for node in ("Python", "Arrow", "Join")
    )
