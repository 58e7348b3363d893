"""Passage deduplication using sliding windows of sentences."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, lit, size, when

from rainledger.llm.arrays import (
    Words,
    distinct,
    find_words,
    flatten,
    hash_sequences,
    is_space,
    iter_chunk_slices,
    run_starts,
)
from rainledger.llm.rows import KEY, KEY_SCHEMA, select_keyed_texts, unpack_row
from rainledger.llm.skew import salted_join, salt, salt_bitmask
from rainledger.llm.spans import remove_spans

_SPANS_SCHEMA = (
    f"{KEY_SCHEMA}, span long, start int, stop int, seen_in_document boolean"
)
_SENTENCE_TERMINATORS = np.frombuffer(b".!?", np.uint8)
_CLOSING_PUNCTUATION = np.frombuffer(b"\"')]", np.uint8)


@dataclass(frozen=True)
class SpanRule:
    """Minimum length for a repeated span of sentences to count as a duplicate.

    A span needs at least ``sentences`` sentences and ``min_words`` words, since a few short
    sentences can repeat by chance. Fewer sentences qualify if they total ``ample_words`` words.
    """

    sentences: int = 3
    min_words: int = 20
    ample_words: int = 30

    def __post_init__(self) -> None:
        if min(self.sentences, self.min_words, self.ample_words) < 1:
            raise ValueError("a span needs at least one sentence and one word")

    def stops(self, word_offsets: np.ndarray) -> np.ndarray:
        """Return the end of the shortest span from each sentence, given cumulative word counts."""
        starts = word_offsets[:-1]
        sentence_stops = np.arange(len(starts)) + self.sentences
        min_word_stops = np.searchsorted(word_offsets, starts + self.min_words)
        ample_word_stops = np.searchsorted(word_offsets, starts + self.ample_words)
        return np.minimum(np.maximum(sentence_stops, min_word_stops), ample_word_stops)


def remove_repeated_sentences(
    docs: DataFrame, rule: SpanRule | None = None
) -> DataFrame:
    """Remove duplicate sentence spans from ``text``, keeping the first occurrence.

    A span is a run of consecutive sentences that satisfies ``rule``. It is a duplicate if it occurs
    in a document with a smaller ``doc_id`` or earlier in the same text. A sentence ends at a line
    break, or at a word ending in ``.``, ``!`` or ``?`` with an optional closing quote or bracket.
    Spans are compared by a 64-bit hash of their words, so matching ignores spacing but is
    case-sensitive. Adds ``n_removed`` and ``n_spans``, the number of bytes and contiguous ranges
    removed.

    Returns one row per input row. Null and empty texts are unchanged, and long texts are not
    truncated. Null ids sort last. Rows that share an id, such as duplicate rows, are not
    deduplicated against each other. Other columns are preserved unless an output column replaces
    them.
    """
    hash_spans = partial(_hash_spans, rule=rule or SpanRule())
    spans = (
        select_keyed_texts(docs)
        .mapInArrow(hash_spans, _SPANS_SCHEMA)
        .select("*", salt(*KEY, "start"))
    )
    repeated_hashes = (
        spans.groupBy("span")
        .agg(
            F.min("key_id").alias("first_id"),
            F.count("*").alias("occurrences"),
            salt_bitmask(),
        )
        .filter(col("occurrences") > 1)
    )
    duplicate_spans = salted_join(spans, repeated_hashes, ["span"]).filter(
        col("seen_in_document") | (col("key_id") > col("first_id"))
    )
    removed_bytes = aggregate(
        "spans", lit(0), lambda acc, span: acc + span.stop - span.start
    )
    return unpack_row(
        remove_spans(docs, duplicate_spans, _keep_line_break),
        text=when(col("row.text").isNotNull(), col("kept").cast("string")),
        n_removed=removed_bytes.cast("long"),
        n_spans=size("spans").cast("long"),
    )


def _hash_spans(
    batches: Iterator[pa.RecordBatch], rule: SpanRule
) -> Iterator[pa.RecordBatch]:
    """Yield the hash and byte range of the shortest spans starting and ending at each sentence.

    Together, these spans cover every sentence of any longer duplicate passage.
    """
    for batch in (
        full_batch[chunk]
        for full_batch in batches
        for chunk in iter_chunk_slices(full_batch["text"])
    ):
        data, offsets = flatten(batch["text"])
        words = find_words(data, offsets, is_space(data))
        word_offsets = _sentence_bounds(data, words)
        sentence_rows = np.searchsorted(words.bounds, word_offsets[:-1], "right") - 1

        count = len(sentence_rows)
        forward_stops = rule.stops(word_offsets)
        backward_starts = count - rule.stops(-word_offsets[::-1])[::-1]
        starts = np.concatenate([np.arange(count), backward_starts])
        stops = np.concatenate([forward_stops, np.arange(1, count + 1)])
        in_bounds = (starts >= 0) & (stops <= count)
        starts, stops = np.divmod(
            distinct((starts * (count + 1) + stops)[in_bounds]), count + 1
        )
        in_same_doc = sentence_rows[starts] == sentence_rows[stops - 1]
        starts = starts[in_same_doc]
        stops = stops[in_same_doc]

        sentence_hashes = hash_sequences(
            words.hashes, word_offsets[:-1], word_offsets[1:]
        )
        span_hashes, rows = (
            hash_sequences(sentence_hashes, starts, stops),
            sentence_rows[starts],
        )
        order = np.argsort(span_hashes, kind="stable")
        seen = np.empty(len(span_hashes), bool)
        seen[order] = ~(run_starts(span_hashes[order]) | run_starts(rows[order]))

        byte_offsets = np.append(words.starts, len(data))[word_offsets]
        yield pa.record_batch(
            {name: batch[name].take(rows) for name in KEY}
            | {
                "span": span_hashes.view(np.int64),
                "start": (byte_offsets[starts] - offsets[rows]).astype(np.int32),
                "stop": (
                    byte_offsets[stops].clip(max=offsets[rows + 1]) - offsets[rows]
                ).astype(np.int32),
                "seen_in_document": seen,
            }
        )


def _sentence_bounds(data: np.ndarray, words: Words) -> np.ndarray:
    """Return the word offset of each sentence, followed by the total word count."""
    last_byte = words.stops - 1
    last_byte -= np.isin(data[last_byte], _CLOSING_PUNCTUATION) & (
        last_byte > words.starts
    )
    after_terminator = (
        np.flatnonzero(np.isin(data[last_byte], _SENTENCE_TERMINATORS)) + 1
    )
    after_line_break = np.searchsorted(words.starts, np.flatnonzero(data == ord("\n")))
    return distinct(np.concatenate([words.bounds, after_terminator, after_line_break]))


def _keep_line_break(kept: bytes, removed: bytes) -> bytes:
    """Restore the newline when a line's last sentences are removed, so lines do not merge."""
    trimmed = kept.rstrip(b" \t")
    if b"\n" in removed and trimmed and not trimmed.endswith(b"\n"):
        return trimmed + b"\n"
    return kept
