"""Tests for MinHash clustering of synthetic documents, checked against all-pairs Jaccard similarity."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import tuples
from tests.llm.corpus import documents, prose, with_clashing_columns
from tickmark.llm import minhash
from tickmark.llm.arrays import concatenated
from tickmark.llm.minhash import MinHashSettings, cluster_similar_documents
from tickmark.llm.queries import similar_documents
from tickmark.llm.shingles import compute_shingle_sets, signature, hash_words
from tickmark.llm.tables import read_table
from tickmark.llm.tasks import map_groups


def reference_shingles(text: str | None, width: int) -> set:
    words = (text or "").encode().lower().split()
    return set(zip(*(words[shift:] for shift in range(min(width, len(words))))))


def reference_clusters(
    texts: dict[int, str], width: int, threshold: Fraction = Fraction(4, 5)
) -> set:
    shingles = {
        doc_id: reference_shingles(text, width) for doc_id, text in texts.items()
    }
    roots = {doc_id: doc_id for doc_id in shingles}
    ids_by_size = sorted(
        filter(shingles.get, shingles), key=lambda doc_id: len(shingles[doc_id])
    )
    for left, right in combinations(ids_by_size, 2):
        if (
            len(shingles[left]) * threshold.denominator
            < len(shingles[right]) * threshold.numerator
        ):
            continue
        n_common = len(shingles[left] & shingles[right])
        if n_common >= threshold * (
            len(shingles[left]) + len(shingles[right]) - n_common
        ):
            new_root, old_root = sorted([roots[left], roots[right]])
            roots = {
                doc_id: new_root if root == old_root else root
                for doc_id, root in roots.items()
            }
    return {
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    }


def edited(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(n_edits):
        i = rng.randrange(len(words))
        words[i : i + 1] = rng.choices("xyz", k=rng.randrange(3))
    return " ".join(words)


def generate_clusters_and_chains() -> dict[int, str]:
    """Generate clusters with pairs above and below the threshold, plus a chain of cumulative edits."""
    rng, texts = random.Random(0), [prose(9, 80)]
    for _ in range(60):
        texts.append(edited(texts[-1], rng.randint(1, 4), rng))
    for seed, (size, n_words) in enumerate(
        [(250, 40), (40, 12), (30, 300), (2, 50), (3, 5_000)]
    ):
        base = prose(seed, n_words)
        texts += [edited(base, rng.randint(0, n_words // 8), rng) for _ in range(size)]
    texts += [f"{prose(7, 60)} {prose(100 + n, n % 20)}" for n in range(1, 60)]
    rng.shuffle(texts)
    return dict(enumerate(texts))


@pytest.mark.parametrize(
    ("session", "settings"),
    [
        ("spark", MinHashSettings()),
        ("spark", MinHashSettings(1, similarity=0.9, coordinates=64, tile_rows=1)),
        ("stressed", MinHashSettings(2, tile_rows=7)),
    ],
)
def test_clusters_match_all_pairs_reference(request, session, settings):
    texts = generate_clusters_and_chains()
    docs = documents(request.getfixturevalue(session), list(texts.items()))
    expected = reference_clusters(
        texts, settings.shingle_words, settings.match.similarity
    )
    assert 20 < sum(kept for *_, kept in expected) < len(texts) - 50
    assert tuples(cluster_similar_documents(docs, settings)) == expected


def test_query_matches_all_pairs_reference(spark, sample_dir):
    texts = dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    assert tuples(similar_documents(spark, sample_dir)) == reference_clusters(texts, 2)


def test_links_pairs_at_threshold_but_not_below(spark):
    def build_pair(pair_id: int) -> list[str]:
        words = [f"{pair_id}.{i}" for i in range(100)]
        return [" ".join(words[:90]), " ".join(words[10 + pair_id % 2 :])]

    docs = documents(
        spark, [text for pair_id in range(600) for text in build_pair(pair_id)]
    )
    duplicates_df = cluster_similar_documents(docs, MinHashSettings(1)).filter(
        "NOT kept"
    )
    assert tuples(duplicates_df, "doc_id", "component_id") == {
        (n + 1, n) for n in range(0, 1200, 4)
    }


def test_shared_passage_does_not_explode_intermediate_row_count(spark, monkeypatch):
    rng = random.Random(0)
    passage = [f"shared{i}" for i in range(60)]
    vocabulary = [f"word{i}" for i in range(300)]
    texts = [" ".join(passage + rng.sample(vocabulary, 3 + n % 40)) for n in range(800)]
    row_counts = []

    def spy_map_groups(*args):
        df = map_groups(*args)
        row_counts.append(df.count())
        return df

    monkeypatch.setattr(minhash, "map_groups", spy_map_groups)
    clusters_df = cluster_similar_documents(documents(spark, texts), MinHashSettings(1))
    assert tuples(clusters_df) == reference_clusters(dict(enumerate(texts)), 1)
    assert max(row_counts) < 5 * len(texts)


def test_word_hashes_are_consistent_and_collision_free():
    rng = random.Random(0)
    texts = [
        bytes(rng.choices(b"ab\0\xff \n", [60, 3, 3, 1, 1, 1], k=n)) for n in range(300)
    ]
    hashes, offsets = hash_words(*concatenated(pa.array(texts)))
    words = b" ".join(texts).split()
    assert np.diff(offsets).tolist() == [len(text.split()) for text in texts]
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


def test_collisions_follow_binomial_distribution_assumed_by_threshold():
    word_lists = [[f"{pair_id}.{i}" for i in range(50)] for pair_id in range(4_000)]
    texts = [
        " ".join(part).encode()
        for words in word_lists
        for part in (words[:45], words[5:])
    ]
    signatures = np.array(
        [
            signature(shingles, 128)
            for shingles in compute_shingle_sets(pa.array(texts), 1)
        ]
    )
    collisions = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert collisions.mean() == pytest.approx(128 * 0.8, abs=0.3)
    assert collisions.var() == pytest.approx(128 * 0.8 * 0.2, rel=0.1)
    assert collisions.min() > MinHashSettings().match.collisions > 64


def test_handles_edge_case_rows_and_clashing_columns(spark):
    long_text = prose(0, 150_000)
    cases = {
        (1, None): (1, 0, 1, True),
        (2, ""): (2, 0, 2, True),
        (3, " \n"): (3, 0, 3, True),
        (5, "One"): (5, 1, 4, False),
        (4, "\tone "): (4, 1, 4, True),
        (None, "ONE"): (None, 1, 4, False),
        (None, "all alone"): (None, 1, None, False),
        (4, "É a"): (4, 1, 4, True),
        (6, "é a"): (6, 1, 6, True),
        (8, long_text): (8, len(reference_shingles(long_text, 2)), 7, False),
        (7, f"{long_text} more"): (
            7,
            len(reference_shingles(long_text, 2)) + 1,
            7,
            True,
        ),
    }
    docs = with_clashing_columns(
        documents(spark, [*cases, *cases]), "size", "kept", "digest"
    )
    actual = cluster_similar_documents(docs, MinHashSettings(2)).collect()
    assert sorted(map(tuple, actual), key=str) == sorted([*cases.values()] * 2, key=str)


def test_empty_input_and_invalid_settings(spark):
    assert cluster_similar_documents(documents(spark, [])).collect() == []
    for settings in ({"coordinates": 100}, {"similarity": 0.05}, {"shingle_words": 0}):
        with pytest.raises(ValueError):
            MinHashSettings(**settings)
