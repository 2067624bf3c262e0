import random

import pytest
from pyspark.sql import functions as F

from docktide.llm import exact_dedup, queries, queries_sql
from tests.llm.support import DOCUMENTS_SCHEMA, documents, make_edge_case_documents
from tests.support import assert_matches_sql, collect_sorted, write_rows


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    rows = [
        (1, "ab"),
        (3, "a b"),
        (2, "a\nb"),
        (None, "a\tb"),
        (4, "a\u00a0b"),
        (5, "AB"),
        (6, None),
        (7, " "),
    ]
    result = collect_sorted(
        exact_dedup.find_exact_duplicates(documents(spark, rows)),
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
    )
    assert result == [
        (1, 2, 4, False),
        (2, 2, 4, True),
        (3, 2, 4, False),
        (4, 4, 1, True),
        (5, 5, 1, True),
        (6, 7, 2, False),
        (7, 7, 2, True),
        (None, 2, 4, False),
    ]


@pytest.mark.parametrize(("partitions", "fan_in"), [(1, 4), (8, 2), (7, 3)])
def test_skewed_input_matches_sql_across_partition_counts_and_fan_ins(
    spark, tmp_path, partitions, fan_in
):
    rng = random.Random(1)
    rows = [
        (n, f"text{' ' * rng.randrange(3)}{rng.randrange(40_000) if n % 3 else 'hot'}")
        for n in range(60_000)
    ]
    write_rows(
        tmp_path / "documents.parquet",
        DOCUMENTS_SCHEMA,
        rows + make_edge_case_documents(),
    )
    corpus = spark.read.parquet(str(tmp_path / "documents.parquet")).repartition(
        partitions
    )
    result = exact_dedup.find_exact_duplicates(
        corpus, exact_dedup.ExactDedupSettings(fan_in=fan_in)
    )
    assert_matches_sql(result, tmp_path, queries_sql.EXACT_COPIES)


def test_drop_exact_duplicates_keeps_one_full_row_per_group(spark, as_if_large):
    dropped_ids = {9000, 9001, 9009, 2**63 - 1}
    expected = {
        row
        for row in make_edge_case_documents()
        if row[0] not in dropped_ids and row != (None, None)
    }
    result = exact_dedup.drop_exact_duplicates(
        documents(spark, make_edge_case_documents())
    )
    assert collect_sorted(result) == collect_sorted(documents(spark, list(expected)))


def test_hash_collisions_do_not_merge_different_texts(spark, monkeypatch):
    corpus = documents(spark, [(1, "one"), (2, "two"), (3, "one")])
    monkeypatch.setattr(F, "sha2", lambda *_: F.lit("00" * 32))
    assert collect_sorted(
        exact_dedup.find_exact_duplicates(corpus), "doc_id", "keep_id"
    ) == [(1, 1), (2, 2), (3, 1)]
    monkeypatch.setattr(exact_dedup, "_identity", lambda _: F.lit(bytes(44)))
    with pytest.raises(RuntimeError, match="share a digest"):
        exact_dedup.find_exact_duplicates(corpus)


def test_empty_input_returns_no_rows(spark):
    assert exact_dedup.drop_exact_duplicates(documents(spark, [])).collect() == []


def test_query_matches_sql_on_sample(spark, corpus_dir):
    assert_matches_sql(
        queries.exact_copies(spark, corpus_dir), corpus_dir, queries_sql.EXACT_COPIES
    )
