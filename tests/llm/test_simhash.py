import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from docktide.llm import queries, simhash
from docktide.llm.simhash import SimHashSettings
from tests.llm.support import (
    documents,
    lower_ascii,
    make_edge_case_documents,
    generate_text,
    split_words,
)
from tests.support import create_df, sort_rows, get_physical_plan, collect_sorted


def reference_fingerprint(text):
    words = split_words(lower_ascii(text))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def signed(value):
    return value - (value >> 63 << 64)


def reference_duplicate_groups(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    components = {fingerprint: {fingerprint} for fingerprint in fingerprints}
    for a, b in combinations(list(components), 2):
        if (a ^ b).bit_count() <= 2:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    for (doc_id, _), fingerprint in zip(rows, fingerprints, strict=True):
        ids = [
            row[0]
            for row, other in zip(rows, fingerprints, strict=True)
            if other in components[fingerprint] and row[0] is not None
        ]
        yield doc_id, fingerprint, min(ids, default=None)


@pytest.fixture(scope="module")
def corpus():
    """Return a chain of gradually diverging near-duplicates, a large group of exact duplicates and the edge cases."""
    words = generate_text("chain", 1200).split()
    chain = [(n, " ".join(words[n : n + 1000])) for n in range(120)]
    return [
        *chain,
        *((n, generate_text("copy")) for n in range(200, 300)),
        *make_edge_case_documents(),
    ]


@pytest.mark.parametrize(
    "settings",
    [
        SimHashSettings(),
        SimHashSettings(max_distance=0),
        SimHashSettings(3, 3, segment_bits=8, axis_groups=4),
        SimHashSettings(max_cell_points=4),
        SimHashSettings(max_distance=3, max_cell_points=12),
    ],
)
def test_grid_join_finds_each_pair_within_hamming_distance_once(spark, settings):
    rng = random.Random(1)
    fingerprints = [
        0,
        1 << 63,
        (1 << 64) - 1,
        *(rng.getrandbits(64) for _ in range(20)),
    ]
    for _ in range(700):
        fingerprints.append(
            rng.choice(fingerprints) ^ rng.choice([1, 1, 3]) << rng.randrange(63)
        )
    expected_pairs = [
        pair
        for pair in combinations(set(fingerprints), 2)
        if (pair[0] ^ pair[1]).bit_count() <= settings.max_distance
    ]
    pairs = simhash.find_close_fingerprint_pairs(
        create_df(spark, "fingerprint long", [(signed(v),) for v in set(fingerprints)]),
        settings,
    )
    assert collect_sorted(pairs) == sorted(
        tuple(sorted(map(signed, pair))) for pair in expected_pairs
    )
    assert not any(
        node in get_physical_plan(pairs) for node in ("Cartesian", "NestedLoop")
    )


def test_finds_all_pairs_in_dense_fingerprint_cluster(spark, as_if_large):
    fingerprints = range(1 << 9)
    pairs = simhash.find_close_fingerprint_pairs(
        create_df(spark, "fingerprint long", [(value,) for value in fingerprints])
    )
    assert collect_sorted(pairs) == [
        (a, b) for a, b in combinations(fingerprints, 2) if (a ^ b).bit_count() <= 2
    ]
    assert "midway" in get_physical_plan(pairs)


def test_groups_match_all_pairs_reference(spark, corpus, as_if_large):
    expected = [
        (doc_id, signed(fingerprint), canonical_id)
        for doc_id, fingerprint, canonical_id in reference_duplicate_groups(corpus)
    ]
    assert collect_sorted(
        simhash.find_near_duplicates(documents(spark, corpus))
    ) == sort_rows(expected)
    assert any(
        a[2] == b[2] and (a[1] ^ b[1]).bit_count() > 2
        for a, b in combinations(expected, 2)
    )


def test_drop_near_duplicates_keeps_one_document_per_group(spark, corpus):
    groups = reference_duplicate_groups(corpus)
    canonical_rows = {
        row
        for row, (doc_id, _, canonical_id) in zip(corpus, groups, strict=True)
        if doc_id == canonical_id
    }
    assert collect_sorted(
        simhash.drop_near_duplicates(documents(spark, corpus))
    ) == collect_sorted(documents(spark, list(canonical_rows)))


def test_handles_empty_input_and_blank_texts(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).collect() == []
    assert collect_sorted(
        simhash.find_near_duplicates(documents(spark, [(2, None), (1, " ")]))
    ) == [(1, 0, 1), (2, 0, 1)]


def test_query_matches_reference_on_sample(spark, sample_dir, sample_documents):
    expected = [
        (doc_id, f"{fingerprint:016x}", canonical_id)
        for doc_id, fingerprint, canonical_id in reference_duplicate_groups(
            sample_documents
        )
    ]
    assert collect_sorted(queries.simhash_groups(spark, sample_dir)) == sort_rows(
        expected
    )
