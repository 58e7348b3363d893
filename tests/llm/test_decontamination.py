"""Test that decontamination flags exactly the words covered by benchmark n-grams."""

import hashlib
import random
from collections import Counter

from rainledger.llm import queries, skew
from rainledger.llm.decontamination import mark_contamination
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    make_edge_case_documents,
    generate_text,
)


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string").coalesce(2)


def run_mark_contamination(spark, texts, items, **kwargs):
    docs = documents(spark, texts)
    return sorted(mark_contamination(docs, benchmark(spark, items), **kwargs).collect())


def test_contamination_boundary_conditions(spark):
    words = [f"w{n}" for n in range(20)]
    items = [(10, " ".join(words)), (9, " ".join(words[:13])), (3, "Él dijo")]
    ngram = ", ".join(words[:13]).upper()
    texts = [
        f"{ngram} {generate_text(1, 247)}",
        f"{ngram} {generate_text(1, 248)}",
        " ".join(words[:12]),
        " ".join(words[1:]),
        "Él DIJO, él dijo",
    ]
    assert [tuple(row)[-4:] for row in run_mark_contamination(spark, texts, items)] == [
        (260, 13, ["10", "9"], True),
        (261, 13, ["10", "9"], False),
        (12, 0, [], False),
        (19, 19, ["10"], True),
        (4, 2, ["3"], True),
    ]


def test_repetitive_texts_match_brute_force_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    rng = random.Random(0)

    def make_text(num_words):
        return " ".join(rng.choices(["a", "A", "b", "c-"], k=num_words))

    items = [
        (n, make_text(num_words)) for n, num_words in enumerate([3, 4, 5, 6, 9, 14])
    ]
    items.append((None, "c c c c c"))
    texts = [make_text(rng.randrange(40)) for _ in range(150)]
    rows = run_mark_contamination(spark, texts, items, window_words=6)
    expected = brute_force.find_benchmark_hits(texts, items, 6)
    assert [(row.n_words, row.n_hit, row.item_ids) for row in rows] == expected


def test_lower_containment_threshold_matches_edited_passages(spark):
    words = [f"w{n}" for n in range(13)]
    edits = [{0}, {6}, {12}, {3, 9}]
    texts = [
        " ".join("x" if n in positions else w for n, w in enumerate(words))
        for positions in edits
    ]
    rows = run_mark_contamination(spark, texts, [(1, " ".join(words))], containment=0.6)
    assert [row.n_hit for row in rows] == [13, 13, 13, 0]


def test_sample_data_matches_brute_force(spark, sample_dir, sample_table, sample_texts):
    items = [(row["item_id"], row["text"]) for row in sample_table("benchmark")]
    expected = []
    for num_words, num_hits, item_ids in brute_force.find_benchmark_hits(
        sample_texts, items
    ):
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        expected.append(
            (num_words, num_hits, len(item_ids), digest, 20 * num_hits >= num_words > 0)
        )
    rows = sorted(queries.benchmark_overlap(spark, sample_dir).collect())
    assert [tuple(row)[1:] for row in rows] == expected
    assert any(row.contaminated for row in rows)


def test_handles_edge_case_rows(spark):
    items = [
        (1, generate_text(3, 20)),
        (1, generate_text(3, 20)),
        (2, None),
        (3, "?"),
        (None, generate_text(5, 13)),
    ]
    items += [(4, generate_text(2, 15)), (5, generate_text(6, 60_000)[-120:])]
    rows = mark_contamination(
        make_edge_case_documents(spark), benchmark(spark, items)
    ).collect()
    assert_extra_columns_preserved(rows)
    expected = brute_force.find_benchmark_hits(
        [text for _, text, _, _ in EDGE_CASE_ROWS], items
    )
    actual = [(row.n_words, row.n_hit, row.item_ids) for row in rows]
    assert Counter(map(str, actual)) == Counter(map(str, expected))
    assert run_mark_contamination(spark, [], items) == []
    assert [row.n_hit for row in run_mark_contamination(spark, ["some words"], [])] == [
        0
    ]
