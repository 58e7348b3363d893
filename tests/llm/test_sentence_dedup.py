"""Tests that sentence deduplication removes repeated spans and keeps the first occurrence."""

import random
from collections import Counter

from rainledger.llm import queries
from rainledger.llm.sentence_dedup import SpanRule, remove_repeated_sentences
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    make_edge_case_documents,
    generate_text,
)


def run_sentence_dedup(spark, texts, rule=None):
    return sorted(remove_repeated_sentences(documents(spark, texts), rule).collect())


def test_removes_duplicate_passages_after_first_occurrence(spark):
    passage = generate_text(1, 56)
    long_sentence = generate_text(2, 51, sentence_words=51)
    texts = [
        f"Opening. {passage} Yes. No. Maybe.\n{long_sentence}",
        f"Before it. {passage.replace(' ', '  ')} After it.",
        f"Same line. {passage}\nNext line.",
        f"Yes. No. Maybe. Curt sentences repeat by chance.\n{long_sentence}",
        f"{generate_text(3, 24)} Between. {generate_text(3, 24)} End.",
    ]
    rows = run_sentence_dedup(spark, texts)
    assert [row.text for row in rows] == [
        texts[0],
        "Before it. After it.",
        "Same line.\nNext line.",
        "Yes. No. Maybe. Curt sentences repeat by chance.\n",
        f"{generate_text(3, 24)} Between. End.",
    ]
    assert [row.n_spans for row in rows] == [0, 1, 1, 1, 1]
    assert rows[2].n_removed == len(passage.encode()) + 1


def test_random_sentences_match_brute_force(spark):
    rng = random.Random(0)
    sentences = ["A.", "B b!", 'C c c."', "D d d d d d d?", "é e\n", "F\n\n", ") "]
    texts = [" ".join(rng.choices(sentences, k=rng.randrange(14))) for _ in range(120)]
    rule = SpanRule(sentences=3, min_words=6, ample_words=9)
    actual = [row.text.split() for row in run_sentence_dedup(spark, texts, rule)]
    assert actual == brute_force.deduplicate_sentences(texts, rule)


def test_sample_data_matches_brute_force(spark, sample_dir, sample_texts):
    rows = sorted(queries.repeated_sentences(spark, sample_dir).collect())
    expected = brute_force.deduplicate_sentences(sample_texts, SpanRule())
    assert [row.text.split() for row in rows] == [
        " ".join(words).split() for words in expected
    ]


def test_handles_edge_case_rows(spark):
    rows = remove_repeated_sentences(make_edge_case_documents(spark)).collect()
    assert_extra_columns_preserved(rows)
    expected = [
        (doc_id, "" if doc_id == 7 else text) for doc_id, text, _, _ in EDGE_CASE_ROWS
    ]
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(expected)
    assert run_sentence_dedup(spark, []) == []
    assert [row.text for row in run_sentence_dedup(spark, [None, ""])] == [None, ""]
