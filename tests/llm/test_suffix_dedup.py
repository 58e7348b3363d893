"""Tests that long duplicate substrings are fully removed, regardless of bucket boundaries."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rainledger.llm import queries, suffix_dedup
from rainledger.llm.suffix_dedup import remove_repeated_bytes
from rainledger.llm.suffix_sort import common_prefix_lengths, multikey_quicksort
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    make_edge_case_documents,
    generate_text,
)


def kept(spark, texts, **options):
    rows = sorted(remove_repeated_bytes(documents(spark, texts), **options).collect())
    return [(bytes(row.kept), len(row.removed)) for row in rows]


@given(st.lists(st.sampled_from([1, 1, 1, 2, 255]), max_size=80))
def test_multikey_quicksort_orders_suffixes(symbols):
    text = bytes(symbols)
    data = np.array(symbols, np.uint8)
    suffix_array = multikey_quicksort(data, np.arange(len(text)), max_depth=80)
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda offset: text[offset:]
    )


def test_common_prefix_lengths_of_adjacent_suffixes():
    banana = np.frombuffer(b"banana", np.uint8)
    assert common_prefix_lengths(banana, np.array([5, 3, 1, 0, 4, 2]), 6).tolist() == [
        0,
        1,
        3,
        0,
        0,
        2,
    ]


def test_matches_respect_min_length_and_document_boundaries(spark):
    base_text = generate_text(1, 200).replace("é", "e")
    at_min = base_text[:200]
    below_min = base_text[300:499]
    split_text = base_text[600:900]
    texts = [
        f"<{at_min}>",
        f"[{at_min}]",
        f"<{below_min}>",
        f"[{below_min}]",
        split_text,
        split_text[:150],
        split_text[150:],
    ]
    unchanged = [(text.encode(), 0) for text in texts[2:]]
    assert kept(spark, texts) == [(b"<>", 1), (b"[]", 1), *unchanged]


@pytest.mark.parametrize("length", [32, 41, 200])
def test_spliced_and_periodic_texts_match_brute_force(spark, length):
    rng = random.Random(length)
    base_text = generate_text(0, 15 * length)
    texts = ["a" * length, "b" * (length + 1), "xy" * length + "z", "\0" * 2 * length]
    for _ in range(40):
        offsets = rng.choices(range(len(base_text)), k=3)
        texts.append(
            "".join(
                base_text[offset : offset + rng.randrange(3 * length)]
                for offset in offsets
            )
        )
    assert kept(spark, texts, min_length=length) == brute_force.deduplicate_substrings(
        texts, length
    )


def test_detects_duplicates_across_bucket_boundaries(spark, monkeypatch):
    # Nearly every prefix is all spaces, so that prefix spans multiple buckets.
    # Each marker character appears in exactly two texts.
    texts = [f"{n}{' ' * 33}{chr(0x100 + n // 2)}{' ' * 33}{n}" for n in range(1500)]
    expected = brute_force.deduplicate_substrings(texts, 35)
    boundary_results = []
    original_compare = suffix_dedup._compare_across_boundaries

    def compare_spy(bucket_results, length):
        boundary_results.append(original_compare(bucket_results, length))
        return boundary_results[-1]

    monkeypatch.setattr(suffix_dedup, "_compare_across_boundaries", compare_spy)
    assert kept(spark, texts, min_length=35, runs_per_bucket=1500) == expected
    assert boundary_results[0].count() > 0


def test_sample_data_matches_brute_force(spark, sample_dir, sample_texts):
    rows = sorted(queries.repeated_bytes(spark, sample_dir).collect())
    expected = brute_force.deduplicate_substrings(sample_texts, 200)
    sizes = [len(text.encode()) for text in sample_texts]
    assert [tuple(row)[1:] for row in rows] == [
        (
            size,
            size - len(retained_bytes),
            num_spans,
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for size, (retained_bytes, num_spans) in zip(sizes, expected, strict=True)
    ]


def test_handles_edge_case_rows(spark):
    rows = remove_repeated_bytes(make_edge_case_documents(spark)).collect()
    assert_extra_columns_preserved(rows)
    expected = brute_force.deduplicate_substrings(
        [text for _, text, _, _ in EDGE_CASE_ROWS], 200
    )
    assert Counter((bytes(row.kept), len(row.removed)) for row in rows) == Counter(
        expected
    )
    assert kept(spark, []) == []
