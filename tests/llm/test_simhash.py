"""Test SimHash near-duplicate groups against a brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from flightlake.llm.components import connected_components
from flightlake.llm.hamming import find_hamming_edges, segment_layout
from flightlake.llm.queries import simhash_groups
from flightlake.llm.simhash import drop_near_duplicates, near_duplicate_groups
from flightlake.session import session_settings
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_rows,
    write_corpus,
)
from tests.plan_inspection import NO_BROADCASTS, explain

UINT64_MASK = (1 << 64) - 1


def reference_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(len(words) - 3, 1) if words else 0)
    hash_bits = [
        f"{xxh64_intdigest(' '.join(words[i : i + 4]).encode(), 42):064b}"
        for i in starts
    ]
    majority_bits = [
        "01"[2 * column.count("1") > len(hash_bits)]
        for column in zip(*hash_bits, strict=True)
    ]
    return int("".join(majority_bits) or "0", 2)


def find_connected_components(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {frozenset(component) for component in component_by_node.values()}


def find_near_duplicate_pairs(fingerprints, max_distance):
    pairs = combinations(fingerprints, 2)
    return [
        (a, b) for a, b in pairs if ((a ^ b) & UINT64_MASK).bit_count() <= max_distance
    ]


def test_groups_match_brute_force_on_realistic_and_edge_case_rows(
    spark, small_dir, tmp_path
):
    rows = [
        *read_rows(small_dir, "documents", "doc_id", "text"),
        *make_edge_case_rows(70_000),
    ]
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    distinct_fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    expected = []
    for group in find_connected_components(
        distinct_fingerprints, find_near_duplicate_pairs(distinct_fingerprints, 4)
    ):
        members = [member for member in doc_fingerprints if member[1] in group]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        expected += [
            (doc_id, f"{fingerprint:016x}", min_doc_id)
            for doc_id, fingerprint in members
        ]

    corpus_dir = write_corpus(tmp_path, [(*row, None) for row in rows])
    assert_same_rows(simhash_groups(spark, corpus_dir).collect(), expected)


@pytest.mark.parametrize(("distance", "segments"), [(4, 3), (3, 2)])
def test_hamming_edges_yield_same_components_as_brute_force(spark, distance, segments):
    rng, fingerprints = random.Random(distance), set()
    for _ in range(150):
        current_fingerprint = rng.getrandbits(64)
        for _ in range(4):
            current_fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), distance + rng.randint(0, 1))
            )
            fingerprints.add(current_fingerprint)
    # Add a dense group and a sparse group whose members share a bucket. Both span multiple blocks.
    fingerprints |= {rng.getrandbits(11) << 53 for _ in range(400)}
    fingerprints |= {UINT64_MASK ^ rng.getrandbits(21) for _ in range(400)}
    signed = {fingerprint - (fingerprint >> 63 << 64) for fingerprint in fingerprints}

    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed], "fingerprint bigint"
    )
    edges = find_hamming_edges(
        fingerprints_df, distance, segments, block_size=100
    ).collect()
    pairs = find_near_duplicate_pairs(signed, distance)
    assert find_connected_components(signed, edges) == find_connected_components(
        signed, pairs
    )
    assert len(edges) < len(pairs) / 2


@pytest.mark.parametrize("segments", [2, 3, 4, 7])
@pytest.mark.parametrize("distance", range(8))
def test_segment_layout_covers_all_pairs_within_distance(segments, distance):
    layout = segment_layout(segments, distance)
    bits = [
        bit
        for segment in layout
        for bit in range(segment.shift, segment.shift + segment.bits)
    ]
    assert len(bits) == len(set(bits)) and set(bits) <= set(range(64))
    assert sum(segment.radius + 1 for segment in layout) == distance + 1


def test_connected_components_on_long_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(100, 160), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 550)),
        (7, 7),
        (None, 1),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges * 2, "a bigint, b bigint")
    )
    expected = [(node, 100) for node in range(101, 160)]
    assert collect_sorted_rows(components_df) == expected + [
        (node, 500) for node in (*range(501, 550), 999)
    ]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 3000)
    rows = [
        (5, text),
        (3, text.upper()),
        (4, text + " more"),
        (None, text),
        (8, None),
        (7, ""),
    ]
    rows += [
        (6, generate_text(2, 50)),
        (6, generate_text(2, 50)),
        (6, generate_text(3, 50)),
        (None, generate_text(4, 50)),
    ]
    docs_df = documents(spark, rows, extra=["id", "key", "fingerprint", "root", "salt"])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    with session_settings(spark, NO_BROADCASTS):
        # Expect one shuffle for the texts and one for the group representatives' keys.
        assert explain(deduplicated_df).count("Exchange") == 2
    expected = [rows[1], rows[5], *rows[7:]]
    assert_same_rows(
        deduplicated_df.collect(), [(*row, *docs_df.columns[2:]) for row in expected]
    )


def test_empty_table_has_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
