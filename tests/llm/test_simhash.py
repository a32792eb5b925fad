"""Test SimHash fingerprints, edges and connected components against brute-force references."""

import random
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from hazeline.llm.hamming import find_close_pairs, find_spanning_edges
from hazeline.llm.simhash import drop_near_duplicates, group_near_duplicates
from tests.builders import count_size_estimate_digits, make_df
from tests.llm.corpus import (
    make_documents,
    null_first,
    make_edge_case_rows,
    generate_text,
    collect_records,
    count_by_columns,
)


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(
    nodes: set[int], edges: list[tuple[int, int]]
) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if a not in components[b]:
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
    return components


def cluster_by_brute_force(hashes: set[int], max_bits: int = 3) -> dict[int, frozenset]:
    edges = [(a, b) for a in hashes for b in hashes if (a ^ b).bit_count() <= max_bits]
    return reference_components(hashes, edges)


def generate_clustered_hashes(count: int) -> set[int]:
    """Generate hashes by random walks of up to five bit flips per step, including all of 0-31."""
    rng = random.Random(0)
    hashes = [2**64 - 1, *range(32)]
    while len(hashes) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        hashes.append(
            rng.choice(hashes) ^ flip_mask
            if rng.random() < 0.9
            else rng.getrandbits(64)
        )
    return set(hashes)


@pytest.mark.parametrize(("n_pivots", "max_bits"), [(1, 3), (32, 3), (32, 7), (32, 0)])
def test_pivot_pruning_preserves_all_close_pairs(n_pivots, max_bits):
    hashes = np.array(sorted(generate_clustered_hashes(600)), np.uint64)
    buckets = np.arange(len(hashes)) % 2
    pivots = np.random.default_rng(1).integers(2**64, size=n_pivots, dtype=np.uint64)
    batches = find_close_pairs(hashes, buckets, pivots, max_bits)
    actual = [sorted(pair) for a, b in batches for pair in zip(a, b)]
    is_close = np.bitwise_count(hashes[:, None] ^ hashes) <= max_bits
    expected = np.argwhere(np.triu(is_close & (buckets[:, None] == buckets), 1))
    assert sorted(actual) == expected.tolist()


def test_splitting_oversized_buckets_preserves_connected_components(spark):
    hashes = generate_clustered_hashes(300)
    signed_df = make_df(
        spark, "fingerprint bigint", [(h - (h >> 63 << 64),) for h in hashes]
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in find_spanning_edges(signed_df, 3, bucket_size=6).collect()
    ]
    assert reference_components(hashes, edges) == cluster_by_brute_force(hashes)


def test_size_estimates_do_not_compound_across_bucket_splits(spark):
    edges_df = find_spanning_edges(
        spark.range(128).toDF("fingerprint"), 3, bucket_size=6
    )
    assert count_size_estimate_digits(edges_df) < 30


@pytest.fixture(scope="module")
def groups() -> list[list[tuple]]:
    """Return edge-case and near-duplicate rows with their fingerprints, grouped by component."""
    near_duplicates = [
        (200 + n, f"{generate_text(7, 800)} {generate_text(n, n % 6)}")
        for n in range(30)
    ]
    rows = [
        (doc_id, text, reference_simhash(text))
        for doc_id, text in make_edge_case_rows() + near_duplicates
    ]
    components = set(cluster_by_brute_force({row[2] for row in rows}).values())
    assert max(map(len, components)) > 5
    return [[row for row in rows if row[2] in component] for component in components]


def test_assigns_fingerprint_and_min_doc_id_of_group_to_each_row(spark, groups):
    expected = Counter()
    for group in groups:
        min_doc_id = min((row[0] for row in group if row[0] is not None), default=None)
        expected.update(
            (doc_id, fingerprint, min_doc_id) for doc_id, _, fingerprint in group
        )
    docs = make_documents(spark, [row[:2] for group in groups for row in group])
    actual = collect_records(group_near_duplicates(docs), "fingerprint")
    unsigned_rows = [
        row | {"fingerprint": row["fingerprint"] % 2**64} for row in actual
    ]
    assert (
        count_by_columns(unsigned_rows, "doc_id", "fingerprint", "component_id")
        == expected
    )


def test_deduplication_retains_one_row_per_group(spark, groups):
    actual = collect_records(
        drop_near_duplicates(
            make_documents(spark, [row[:2] for g in groups for row in g])
        )
    )
    expected_ids = (min((row[0] for row in group), key=null_first) for group in groups)
    assert Counter(row["doc_id"] for row in actual) == Counter(expected_ids)
