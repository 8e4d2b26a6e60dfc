import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from shelfsight.llm import queries, simhash
from tests.llm.corpus import TEXTS_SCHEMA, lower_ascii, generate_text, read_texts
from tests.support import assert_rows, track_rows_moved, make_df


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def with_bits(bits):
    return sum(1 << bit for bit in bits)


def find_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def find_near_duplicate_pairs(fingerprints, max_distance=3):
    pairs = combinations(fingerprints, 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def test_near_duplicates_matches_brute_force(spark, any_corpus):
    rows = [(doc_id, fingerprint(text)) for doc_id, text in read_texts(any_corpus)]
    fingerprints = {value for _, value in rows}
    components = find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )

    def get_min_doc_id(value):
        return min(
            {doc_id for doc_id, other in rows if other in components[value]} - {None},
            default=None,
        )

    expected = [
        (doc_id, f"{value:016x}", get_min_doc_id(value)) for doc_id, value in rows
    ]
    assert_rows(queries.near_duplicates(spark, any_corpus), expected)


RINGS = [
    simhash.SegmentRing(),
    simhash.SegmentRing(3, 8, 5),
    simhash.SegmentRing(3, 4, 1),
    simhash.SegmentRing(5, 7, 2),
]


@pytest.mark.parametrize("ring", RINGS[:3])
def test_fingerprints_at_hamming_distance_three_share_a_key(ring):
    key_masks = np.array([mask for _, mask in ring.keys()], np.uint64)
    diff_masks = np.array(list(map(with_bits, combinations(range(64), 3))), np.uint64)
    assert (diff_masks[:, None] & key_masks == 0).any(axis=1).all()


@pytest.mark.parametrize("ring", RINGS)
def test_tiled_buckets_yield_same_components_as_all_pairs(spark, as_if_large, ring):
    rng = random.Random(3)
    values = [rng.getrandbits(64) for _ in range(30)]
    values += [values[0] ^ rng.getrandbits(9) << 20 for _ in range(400)]
    for _ in range(800):
        values.append(
            rng.choice(values) ^ with_bits(rng.sample(range(64), rng.randint(2, 6)))
        )
    signed_values = np.array(list(set(values)), np.uint64).view(np.int64).tolist()
    fingerprints_df = make_df(
        spark, [(value,) for value in signed_values], "fingerprint BIGINT"
    )
    edges = (
        simhash.link_fingerprints(fingerprints_df, ring, tile_size=100)
        .distinct()
        .collect()
    )
    assert find_connected_components(signed_values, edges) == find_connected_components(
        signed_values, find_near_duplicate_pairs(signed_values, ring.max_distance)
    )


@pytest.mark.parametrize("ring", RINGS)
def test_stripes_are_disjoint_and_count_exceeds_max_distance(ring):
    for stripes in map(ring.stripes, range(10)):
        assert len(set(stripes) - {0}) == ring.max_distance + 1
        assert sum(stripes) == 2**64 - 1 and sum(map(int.bit_count, stripes)) == 64


def test_splitting_skewed_bucket_preserves_components(spark):
    """All fingerprints share a key. With tiling alone, that bucket would shuffle 12 million rows."""
    values = np.unique(np.random.default_rng(5).integers(-(1 << 28), 0, 20_000))
    expected_edges = [
        (value, other)
        for i, value in enumerate(values)
        for other in values[:i][np.bitwise_count(values[:i] ^ value) <= 3]
    ]
    fingerprints_df = make_df(
        spark, [(value,) for value in values.tolist()], "fingerprint BIGINT"
    )
    with track_rows_moved(spark) as rows_moved:
        edges = simhash.link_fingerprints(fingerprints_df, tile_size=32).collect()
    assert len(expected_edges) > 1000 and find_connected_components(
        values, edges
    ) == find_connected_components(values, expected_edges)
    assert sum(rows_moved) < 6_000_000


def test_bucket_splitting_terminates_on_duplicate_fingerprints(spark):
    fingerprints_df = make_df(spark, [(0,), (7,)] * 100, "fingerprint BIGINT")
    edges = simhash.link_fingerprints(fingerprints_df, tile_size=4).distinct().collect()
    assert find_connected_components([0, 7], edges)[0] == {0, 7}


def test_dense_cluster_yields_far_fewer_edges_than_matching_pairs(spark):
    """Each fingerprint in the cluster has 377 near duplicates."""
    cluster_df = spark.range(1 << 13).toDF("fingerprint")
    assert simhash.link_fingerprints(cluster_df).distinct().count() < 40 << 13


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    text = generate_text(1, 2000)
    other_text = generate_text(2, 50)
    rows = [
        (None, text),
        (7, f"{text} more"),
        (9, text.upper()[:3] + text[3:]),
        (7, other_text),
    ]
    rows += [(7, other_text), (None, None), (None, " "), (None, generate_text(3, 50))]
    deduplicated_rows = simhash.drop_near_duplicates(
        make_df(spark, rows, TEXTS_SCHEMA)
    ).collect()
    assert sorted(
        ((doc_id, (doc_text or "").strip()) for doc_id, doc_text in deduplicated_rows),
        key=repr,
    ) == sorted(
        [
            (7, f"{text} more"),
            (7, other_text),
            (None, ""),
            (None, generate_text(3, 50)),
        ],
        key=repr,
    )
