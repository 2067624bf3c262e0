import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from docktide.llm import queries
from docktide.llm.packing import assemble_sequences, pack_pieces
from docktide.llm.packing_plan import plan_layouts
from docktide.llm.tokenization import tokenize_into_pieces, resolve_tokenizer_path
from tests.llm.support import documents, make_edge_case_documents
from tests.support import create_df, sort_rows, collect_sorted


def reference_pieces(rows, vocabulary, capacity):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(vocabulary))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for piece_index, end in enumerate(
            range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
        ):
            start = max(end - capacity, 0)
            yield doc_id, piece_index, start, end - start, ids[start:end].tobytes()


def validate_and_count_tokens(packed_rows, capacity):
    """Assert that each sequence's pieces are contiguous and within capacity, and return per-sequence token counts."""
    token_counts = Counter()
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == token_counts[row.sequence_id]
        token_counts[row.sequence_id] += row.length
    assert max(token_counts.values()) <= capacity
    return token_counts


def count_planned_sequences(histogram, capacity, **options):
    return sum(
        layout.sequences for layout in plan_layouts(histogram, capacity, **options)
    )


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_match_full_text_tokenization(spark, vocabulary):
    rng = random.Random(1)
    parts = [
        " ",
        " ",
        " ",
        "\n",
        "\u00a0",
        "\u2003",
        "'s",
        "the",
        "é",
        "7",
        "!",
        "<|endoftext|>",
    ]
    rows = [
        *make_edge_case_documents(),
        *((n, "".join(rng.choices(parts, k=rng.randint(1, 25)))) for n in range(1000)),
    ]
    pieces = tokenize_into_pieces(
        documents(spark, rows),
        resolve_tokenizer_path(vocabulary),
        end_id=2,
        max_tokens=16,
    )
    assert collect_sorted(pieces) == sort_rows(reference_pieces(rows, vocabulary, 16))


@settings(deadline=None, max_examples=150)
@given(
    st.dictionaries(
        st.integers(1, 50), st.integers(1, 40) | st.integers(1, 10**10), max_size=20
    ),
    st.integers(1, 30),
)
def test_plan_assigns_every_piece_exactly_once(histogram, groups):
    planned_counts = Counter()
    for layout in plan_layouts(histogram, 50, groups):
        assert (
            0
            <= layout.free
            == 50 - sum(length * count for length, count in layout.contents)
            < 50
        )
        for length, count in layout.contents:
            planned_counts[length] += count * layout.sequences
    assert planned_counts == histogram


def test_optimised_configurations_outperform_best_fit():
    histogram = {510: 6000, 270: 6000, 260: 6000, 230: 12_000}
    assert count_planned_sequences(histogram, 1000, small_share=1) == 11_000
    assert 9000 <= count_planned_sequences(histogram, 1000) <= 9090


def test_plan_for_billions_of_pieces_is_near_lower_bound():
    histogram = {length: 10**9 // (length + 200) for length in range(1, 1025)}
    assert (
        count_planned_sequences(histogram, 1024)
        < 1.001 * sum(length * n for length, n in histogram.items()) / 1024
    )


def test_plan_reclaims_capacity_lost_to_length_rounding():
    complementary_histogram = dict.fromkeys(range(30, 71), 100)
    assert (
        count_planned_sequences(complementary_histogram, 100, groups=5)
        == sum(complementary_histogram.values()) // 2
    )


def test_assemble_sequences_concatenates_pieces_in_offset_order(spark):
    pieces = tokenize_into_pieces(
        documents(spark, make_edge_case_documents()),
        resolve_tokenizer_path("byte_bpe_50k.json"),
        2,
        512,
    )
    packed_df = pack_pieces(pieces, 512)
    packed_rows = packed_df.collect()
    expected = defaultdict(bytes)
    validate_and_count_tokens(packed_rows, 512)
    assert sort_rows(row[:5] for row in packed_rows) == collect_sorted(pieces)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        expected[row.sequence_id] += row.ids
    assert (
        dict(collect_sorted(assemble_sequences(packed_df), "sequence_id", "ids"))
        == expected
    )


def test_preserves_conflicting_columns_and_rejects_invalid_lengths(spark):
    schema = "doc_id long, piece int, length long, position string, turn string, carried string, offset string"
    packed_df = pack_pieces(
        create_df(spark, schema, [(None, None, 4, "p", "t", "c", "old")] * 2), 8
    )
    assert collect_sorted(packed_df) == [
        (None, None, 4, "p", "t", "c", 0, offset) for offset in (0, 4)
    ]
    for length in (None, 9):
        with pytest.raises(ValueError, match="between 1 and 8"):
            pack_pieces(create_df(spark, schema, [(1, 0, length, *[None] * 4)]), 8)


def test_empty_input_returns_no_rows(spark):
    assert queries.packing_manifest(documents(spark, [])).collect() == []


def test_query_packs_sample_efficiently(spark, sample_dir, sample_documents):
    packed_rows = queries.packed_sequences(spark, sample_dir).collect()
    expected = [
        (*piece, zlib.crc32(ids))
        for *piece, ids in reference_pieces(sample_documents, "byte_bpe_50k.json", 1024)
    ]
    assert sort_rows(row[:5] for row in packed_rows) == sort_rows(expected)
    token_counts = validate_and_count_tokens(packed_rows, 1024)
    assert len(token_counts) <= 1.03 * token_counts.total() / 1024
