"""Tests for SimHash fingerprints and clusters, against brute-force pairwise comparison."""

import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    documents,
    preserves_clashing_columns,
    prose,
    with_clashing_columns,
)
from tickmark.llm.gray_index import GrayIndex, gray_rank
from tickmark.llm.queries import near_duplicates
from tickmark.llm.simhash import drop_near_duplicates, cluster_near_duplicates
from tickmark.llm.tables import read_table


def plain_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def brute_force_clusters(
    fingerprints: dict[int, int], max_distance: int = 3
) -> dict[int, int]:
    component_ids = {}
    for root_id in sorted(fingerprints):
        queue = [] if root_id in component_ids else [root_id]
        for doc_id in queue:
            for other_id, fingerprint in fingerprints.items():
                if (
                    other_id not in component_ids
                    and (fingerprint ^ fingerprints[doc_id]).bit_count() <= max_distance
                ):
                    component_ids[other_id] = root_id
                    queue.append(other_id)
    return component_ids


def test_gray_rank_inverts_the_gray_code():
    ranks = np.array([0, 1, 2, 3, 1000, 2**63, 2**64 - 1], np.uint64)
    assert (gray_rank(ranks ^ (ranks >> np.uint64(1))) == ranks).all()


@pytest.mark.parametrize("size", [2, 5, 64, 301])
def test_index_finds_exactly_the_pairs_within_hamming_distance(size):
    rng = random.Random(size)
    centres = [rng.getrandbits(64) for _ in range(3)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(0, 64, 7), 2)) for _ in range(size)
    )
    codes = np.array([rng.choice(centres) ^ mask for mask in flip_masks], np.uint64)
    codes = codes[np.argsort(gray_rank(codes))]
    actual = GrayIndex(codes).later_neighbours(np.arange(size), np.full(size, size), 3)
    is_near = np.triu(np.bitwise_count(codes[:, None] ^ codes) <= 3, 1)
    assert sorted(zip(*actual)) == sorted(zip(*np.nonzero(is_near)))


def test_splitting_oversized_buckets_preserves_transitive_clusters(stressed):
    words = prose(1, 700).split()
    texts = [" ".join(words[shift : shift + 400]) for shift in range(0, 300, 2)]
    expected = brute_force_clusters(dict(enumerate(map(plain_fingerprint, texts))))
    assert 1 < len(set(expected.values())) < 60
    actual = cluster_near_duplicates(
        documents(stressed, texts), bucket_limit=8
    ).collect()
    assert {row.doc_id: row.component_id for row in actual} == expected


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "One"),
    (5, "oNE\v"),
    (6, "É two"),
    (7, "é two"),
    (None, prose(1, 50)),
    (8, prose(1, 50)),
    (None, prose(2, 50)),
    *[(9, prose(3, 50))] * 3,
    (9, prose(4, 50)),
    (10, "again " * 70_000),
]


def test_handles_edge_case_rows(spark):
    actual = cluster_near_duplicates(documents(spark, EDGE_CASE_ROWS)).collect()
    component_ids = [1, 1, 1, 4, 4, 6, 7, 8, 8, None, 9, 9, 9, 9, 10]
    expected = [
        (doc_id, plain_fingerprint(text), component_id)
        for (doc_id, text), component_id in zip(EDGE_CASE_ROWS, component_ids)
    ]
    assert sorted(((a, b % 2**64, c) for a, b, c in actual), key=str) == sorted(
        expected, key=str
    )


def test_keeps_exactly_one_row_per_cluster(spark):
    deduplicated_df = drop_near_duplicates(
        with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    )
    ids = [row.doc_id for row in deduplicated_df.orderBy("doc_id").collect()]
    assert ids == [None, 1, 4, 6, 7, 8, 9, 9, 10]
    assert preserves_clashing_columns(deduplicated_df)


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents").collect()
    fingerprints = {doc.doc_id: plain_fingerprint(doc.text) for doc in docs}
    component_ids = brute_force_clusters(fingerprints)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in fingerprints
    ]
    assert sorted(map(tuple, near_duplicates(spark, sample_dir).collect())) == sorted(
        expected
    )
