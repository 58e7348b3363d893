"""Test that the Jaccard join counts every similar pair once and finds the connected components."""

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rainledger.llm import jaccard_join, queries
from rainledger.llm.jaccard_families import is_close_to_core
from rainledger.llm.jaccard_join import drop_near_duplicates, group_similar
from rainledger.llm.jaccard_tiles import link_tiles
from rainledger.llm.set_trie import SetTrie
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_documents,
    generate_text,
)

SETS = st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=12)


def groups(docs, **kwargs):
    return sorted(map(tuple, group_similar(docs, **kwargs).collect()))


@given(SETS, SETS, st.sampled_from([Fraction(1, 3), Fraction(3, 4), Fraction(1)]))
def test_trie_matches_exact_jaccard_similarity(indexed_sets, probe_sets, threshold):
    def encode_sets(sets):
        return [np.array(sorted(tokens)) for tokens in sets], np.array(
            list(map(len, sets))
        )

    matches = SetTrie(*encode_sets(indexed_sets)).similar(
        *encode_sets(probe_sets), threshold
    )
    expected = [
        [len(a & b) >= threshold * len(a | b) for b in indexed_sets] for a in probe_sets
    ]
    assert matches.tolist() == expected


def test_threshold_boundary_transitive_matches_and_short_texts(spark):
    def make_excerpt(seed, start, stop):
        return " ".join(generate_text(seed, stop).split()[start:])

    texts = [
        make_excerpt(1, 0, 404),
        make_excerpt(1, 0, 304),
        make_excerpt(2, 0, 404),
        make_excerpt(2, 0, 303),
    ]
    texts += [
        make_excerpt(3, 0, 104),
        make_excerpt(3, 24, 128),
        make_excerpt(3, 12, 116),
    ]
    texts += ["Two  Words", "two\nwords", "two words more", "É", "é"]
    actual = groups(documents(spark, texts))
    assert [component for _, _, component, _ in actual] == [
        0,
        0,
        2,
        3,
        4,
        4,
        4,
        7,
        7,
        9,
        10,
        11,
    ]
    assert actual == brute_force.find_similarity_clusters(texts)


@pytest.mark.parametrize(("width", "threshold"), [(5, "3/4"), (2, "1/2")])
def test_near_duplicate_clusters_match_brute_force(spark, width, threshold):
    rng = random.Random(width)
    templates = [
        generate_text(seed, size).split()
        for seed, size in enumerate([12, 40, 62, 130, 130, 260])
    ]
    texts = []
    for _ in range(400):
        words = list(rng.choice(templates))
        for _ in range(rng.randrange(5)):
            position = rng.randrange(len(words))
            words[position : position + rng.randrange(3)] = [f"edit{rng.randrange(3)}"]
        texts.append(
            " ".join(words) + f" {generate_text(99, 20)}" * (rng.random() < 0.3)
        )
        if rng.random() < 0.05:
            templates.append(words)
    settings = {
        "width": width,
        "threshold": float(Fraction(threshold)),
        "sets_per_chunk": 16,
    }
    expected = brute_force.find_similarity_clusters(texts, width, threshold)
    assert groups(documents(spark, texts), **settings) == expected
    rows_without_counts = groups(documents(spark, texts), **settings, count_links=False)
    assert rows_without_counts == [row[:3] for row in expected]


@given(
    st.integers(1, 40),
    st.lists(st.sets(st.integers(0, 45), max_size=8), min_size=2, max_size=8),
    st.sampled_from([Fraction(1, 3), Fraction(3, 4), Fraction(1)]),
)
def test_sets_close_to_same_core_are_pairwise_similar(size, edits, threshold):
    sets = [set(range(size)) ^ edit for edit in edits]
    close_sets = [
        s
        for s in sets
        if is_close_to_core(np.array(sorted(s), int), np.arange(size), threshold)
    ]
    assert all(
        len(a & b) >= threshold * len(a | b) for a in close_sets for b in close_sets
    )


def test_is_close_to_core_allows_up_to_half_the_distance_budget():
    core, threshold = np.arange(48), Fraction(3, 4)
    accepted_sizes = [
        size
        for size in range(30, 70)
        if is_close_to_core(np.arange(size), core, threshold)
    ]
    assert accepted_sizes == list(range(42, 57))


@pytest.mark.parametrize(("edits", "count_links"), [(1, True), (3, False)])
def test_large_cluster_avoids_all_pairs_comparison(
    spark, monkeypatch, edits, count_links
):
    rng, original, texts = random.Random(edits), generate_text(1, 180).split(), []
    for i in range(300):
        words = list(original)
        for position in rng.sample(range(len(words)), edits):
            words[position] = f"edit{i}"
        texts += [" ".join(words)] * (2 if i % 50 == 0 else 1)
    tile_counts = []

    def spy_link_tiles(docs, members, *args):
        tile_counts.extend(
            row.last_partner - row.first_partner + 1 for row in members.collect()
        )
        return link_tiles(docs, members, *args)

    monkeypatch.setattr(jaccard_join, "link_tiles", spy_link_tiles)
    actual = groups(documents(spark, texts), sets_per_chunk=16, count_links=count_links)
    assert actual == [
        row[: 3 + count_links] for row in brute_force.find_similarity_clusters(texts)
    ]
    # An all-pairs comparison would replicate each text to all 19 tiles of its chunk.
    assert sum(tile_counts) < 4 * len(texts)


def test_sample_data_matches_brute_force(spark, sample_dir, sample_texts):
    rows = sorted(map(tuple, queries.similar_documents(spark, sample_dir).collect()))
    assert rows == brute_force.find_similarity_clusters(sample_texts)


def test_handles_edge_case_rows(spark):
    rows = group_similar(make_edge_case_documents(spark)).collect()
    duplicates = [(1, 60, 1, 1), (7, 60, 1, 1), (5, 60, 5, 1), (5, 60, 5, 1)]
    empty_docs = [(2, 0, 2, 0), (3, 0, 3, 0), (4, 0, 4, 0), (None, 0, None, 0)]
    singletons = [
        (None, 60, None, 0),
        (6, 60, 6, 0),
        (6, 60, 6, 0),
        (8, 59_996, 8, 0),
        (-9, 1, -9, 0),
    ]
    assert Counter(map(tuple, rows)) == Counter(duplicates + empty_docs + singletons)
    assert groups(documents(spark, [])) == []


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    rows = drop_near_duplicates(make_edge_case_documents(spark)).collect()
    assert_extra_columns_preserved(rows)
    assert Counter(row.doc_id for row in rows) == Counter(
        [1, 2, 3, 4, None, None, 5, 6, 6, 8, -9]
    )
