import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from docktide.llm import queries
from docktide.llm.prefix_free import PrefixFreeParse
from docktide.llm.repeats import RepeatSettings, remove_repeats
from tests.llm.support import documents, make_edge_case_documents, generate_text
from tests.support import sort_rows, collect_sorted


def reference_remove_repeats(rows, width):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[start : start + width]
        for text in texts
        for start in range(len(text) - width + 1)
    )
    for (doc_id, _), text in zip(rows, texts, strict=True):
        removal_mask = bytearray(len(text))
        for start in range(len(text) - width + 1):
            if counts[text[start : start + width]] > 1:
                removal_mask[start : start + width] = b"x" * width
        kept_bytes = bytes(
            byte
            for byte, is_removed in zip(text, removal_mask, strict=True)
            if not is_removed
        )
        yield doc_id, len(text), [
            match.span() for match in re.finditer(b"x+", removal_mask)
        ], kept_bytes


def assert_matches_reference(spark, rows, repeat_settings):
    result = remove_repeats(documents(spark, rows), repeat_settings).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in result
    ]
    assert sort_rows(actual) == sort_rows(
        reference_remove_repeats(rows, repeat_settings.min_bytes)
    )


@settings(deadline=None, max_examples=200)
@given(
    st.text("ab\x00é", min_size=1, max_size=40),
    st.integers(1, 6),
    st.integers(1, 9),
    st.integers(1, 12),
)
def test_prefix_free_parse_produces_suffix_array(
    substring, n_copies, trigger_bytes, mean_phrase_bytes
):
    text = (substring * n_copies + "b" + substring).encode()
    parsed = PrefixFreeParse.of(
        np.frombuffer(text, np.uint8), trigger_bytes, mean_phrase_bytes
    )
    assert parsed.sort_suffixes(np.arange(len(text))).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


def test_dictionary_stays_small_for_repetitive_text():
    text = np.frombuffer(generate_text(1, 300).encode() * 100, np.uint8)
    assert len(PrefixFreeParse.of(text).dictionary.values) < len(text) / 50


def test_matches_reference_on_injected_duplicates_and_edge_cases(spark):
    passage = generate_text("passage", 200)
    other_passage = generate_text("other", 200)
    split_passage = generate_text("halves", 200)[:600]
    rows = [
        (1, f"1{passage[:400]}2"),
        (2, f"3{passage[:400]}4"),
        (3, f"5{other_passage[:399]}6"),
        (4, f"7{other_passage[:399]}8"),
        (5, split_passage),
        (6, split_passage[:300]),
        (7, split_passage[300:]),
        (8, "b" * 400),
        (9, "c" * 401),
        (10, "é" + "漢字 " * 200 + "è"),
        (11, generate_text("long", 60_000)[130_000:133_000]),
        *make_edge_case_documents(),
    ]
    assert_matches_reference(spark, rows, RepeatSettings())
    spans = {
        doc_id: doc_spans
        for doc_id, _, doc_spans, _ in reference_remove_repeats(rows[:9], 400)
    }
    assert (spans[1], spans[3], spans[5], spans[8], spans[9]) == (
        [(1, 401)],
        [],
        [],
        [],
        [(0, 401)],
    )


@pytest.mark.parametrize("chosen", [RepeatSettings(14, 3), RepeatSettings(12, 64)])
def test_matches_reference_on_random_binary_alphabet_texts(spark, chosen):
    rng = random.Random(chosen.min_bytes)
    assert_matches_reference(
        spark,
        [(n, "".join(rng.choices("ab", k=rng.randint(0, 90)))) for n in range(40)],
        chosen,
    )


def test_matches_reference_when_hot_passage_is_sharded(spark, as_if_large):
    rows = [
        (
            n,
            f"{generate_text(n, 20)} {generate_text('common', 5 + n % 9)} {generate_text(-n, 20)}",
        )
        for n in range(150)
    ]
    assert_matches_reference(
        spark,
        rows + rows[:5],
        RepeatSettings(min_bytes=48, anchor_bytes=8, max_anchor_stretches=3),
    )


def test_removes_long_duplicate_text_and_heavily_duplicated_text(spark):
    book = generate_text("book", 500_000)
    row = (3, generate_text("row", 100))
    result = remove_repeats(
        documents(spark, [(1, book), (2, f"Preface. {book}"), *[row] * 5000])
    )
    assert collect_sorted(result.groupBy("doc_id", "kept").count()) == [
        (1, b"", 1),
        (2, b"Preface. ", 1),
        (3, b"", 5000),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


def test_query_matches_reference_on_sample(spark, sample_dir, sample_documents):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in reference_remove_repeats(
            sample_documents, 400
        )
    ]
    assert collect_sorted(queries.repeated_passages(spark, sample_dir)) == sort_rows(
        expected
    )
