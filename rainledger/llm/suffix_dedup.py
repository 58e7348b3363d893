"""Exact substring deduplication with a range-partitioned suffix array.

Shuffling every suffix would move 200 times the corpus size. Instead each *window* (the first
``min_length`` bytes of a suffix) selects an *anchor*, or minimizer: the position within it whose
32-byte *prefix* (the ``lead`` column) has the lowest hash. Equal windows select equal anchors, and
adjacent windows usually share one. Only the suffixes at anchors are therefore partitioned and
sorted, each with the *run* of text that its windows cover, and no duplicate is missed.

1. Splitters sampled from the prefixes range-partition the suffixes into evenly sized buckets.
2. Each bucket sorts its suffixes by multikey quicksort. Two windows are equal if enough bytes
   match both after and before their anchors.
3. A prefix too frequent for one bucket straddles several, the only case in which equal windows can
   land in different buckets. Each bucket's distinct windows with such a prefix are then compared
   across buckets.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    monotonically_increasing_id,
    sha2,
    substring,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from rainledger.llm.arrays import (
    GOLDEN_GAMMA,
    distinct,
    eight_byte_keys,
    flatten,
    mix64,
    partial_batch,
    run_starts,
)
from rainledger.llm.rows import KEY, select_keyed_texts, unpack_row
from rainledger.llm.skew import shuffle_partitions
from rainledger.llm.spans import remove_spans
from rainledger.llm.suffix_sort import common_prefix_lengths, multikey_quicksort
from rainledger.operators.numbering import with_row_number
from rainledger.workspace import materialize

LEAD_BYTES = 32
RUNS_PER_BUCKET = 100_000
# Caps the broadcast splitters at 32 MB. Past this limit, bucket size grows instead.
MAX_BUCKETS = 1 << 20

_RUNS_PER_SAMPLE = 64
_WINDOWS_PER_STEP = 1 << 15
_RUNS_PER_FLUSH = 1 << 18
_RUNS_PER_BLOCK = 1 << 14
_POSITION_BITS = np.uint64((1 << 24) - 1)

# `start` is the run's byte offset in its document; `anchor` is relative to `start`.
_RUN_FIELDS = (*KEY, "start", "size", "anchor", "straddles")
_BLOCKS = pa.schema(
    {
        "bucket": pa.int32(),
        "runs": pa.int32(),
        "size": pa.int64(),
        "packed": pa.binary(),
    }
)
_FINDINGS = pa.schema(
    dict.fromkeys(KEY, pa.int64())
    | {
        "start": pa.int32(),
        "stop": pa.int32(),
        "run": pa.binary(),
        "windows": pa.list_(pa.int32()),
    }
)


def remove_repeated_bytes(
    docs: DataFrame, min_length: int = 200, runs_per_bucket: int = RUNS_PER_BUCKET
) -> DataFrame:
    """Add each document's ``kept`` bytes and the ``removed`` ranges, as (start, stop) pairs.

    A UTF-8 byte of ``text`` is removed if it is in a ``min_length``-byte substring that also occurs
    elsewhere, in the same document or another. All occurrences are removed, including overlapping
    ones, and matches never cross document boundaries. A removal may split a character, so ``kept``
    is binary.

    Every row is returned, and empty input gives empty output. Null text is treated as empty, and
    long texts are not truncated. IDs may be null or duplicated; duplicate rows are treated like any
    other repeated text. Other columns pass through unless they share an output column's name.
    """
    if not LEAD_BYTES <= min_length <= _WINDOWS_PER_STEP:
        raise ValueError(f"min_length must be from {LEAD_BYTES} to {_WINDOWS_PER_STEP}")
    texts = select_keyed_texts(docs)
    splitters = _choose_splitters(texts, min_length, runs_per_bucket)
    partition_fn = partial(
        _partition_runs,
        length=min_length,
        splitters=docs.sparkSession.sparkContext.broadcast(splitters),
    )
    findings = materialize(
        texts.mapInArrow(partition_fn, from_arrow_schema(_BLOCKS))
        .repartitionById(len(splitters) + 1, col("bucket"))
        .mapInArrow(
            partial(_search_bucket, length=min_length), from_arrow_schema(_FINDINGS)
        )
    )
    local_spans = findings.where(col("stop").isNotNull()).select(*KEY, "start", "stop")
    spans = local_spans.unionByName(_compare_across_boundaries(findings, min_length))
    return unpack_row(remove_spans(docs, spans), kept=col("kept"), removed=col("spans"))


def _choose_splitters(
    texts: DataFrame, length: int, runs_per_bucket: int
) -> np.ndarray:
    """Return evenly spaced prefixes from a sample that is sorted on the cluster."""
    prefixes = texts.mapInArrow(partial(_sample_prefixes, length=length), "lead binary")
    # The tiebreaker lets the sort spread a frequent prefix over many tasks.
    sample = materialize(prefixes.withColumn("tie", monotonically_increasing_id()))
    sample_size = sample.count()
    required_buckets = math.ceil(sample_size * _RUNS_PER_SAMPLE / runs_per_bucket)
    num_buckets = min(max(required_buckets, shuffle_partitions(texts)), MAX_BUCKETS)
    ranked = with_row_number(sample, ["lead", "tie"], "number")
    splitters = ranked.where(
        col("number") % (sample_size // num_buckets + 1) == 0
    ).select("lead")
    return np.sort(np.array(splitters.toArrow()["lead"].to_pylist(), f"S{LEAD_BYTES}"))


def _compare_across_boundaries(findings: DataFrame, length: int) -> DataFrame:
    """Return the spans of windows found in multiple buckets. A bucket emits each window once."""
    candidates = findings.select(
        *KEY, "start", "run", explode("windows").alias("offset")
    )
    digest = unhex(sha2(substring("run", col("offset") + 1, length), 256))
    start = col("start") + col("offset")
    windows = candidates.select(*KEY, start.alias("start"), digest.alias("digest"))
    counted = windows.withColumn(
        "buckets", F.count("*").over(Window.partitionBy("digest"))
    )
    stop = col("start") + length
    return counted.where(col("buckets") > 1).select(*KEY, "start", stop.alias("stop"))


def _find_anchors(
    byte_keys: np.ndarray, low: int, high: int, length: int
) -> np.ndarray:
    """Return the anchor (leftmost minimum-hash position) of each window in ``[low, high)``."""
    prefixes_per_window = length - LEAD_BYTES + 1
    count = high - low + prefixes_per_window - 1
    hashes = np.full(count, GOLDEN_GAMMA)
    for offset in range(low, low + LEAD_BYTES, 8):
        hashes = (
            hashes ^ (hashes >> 32) ^ byte_keys[offset : offset + count]
        ) * GOLDEN_GAMMA
    hashes = (hashes & ~_POSITION_BITS) | np.arange(count, dtype=np.uint64)
    covered = 1
    while covered < prefixes_per_window:
        step = min(covered, prefixes_per_window - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered += step
    return low + (hashes & _POSITION_BITS).view(np.int64)


def _find_runs(
    data: np.ndarray, bounds: np.ndarray, length: int
) -> Iterator[np.ndarray]:
    """Yield bounded batches of runs: text index, and start, anchor and stop offsets in ``data``."""
    byte_keys = eight_byte_keys(data)
    split_points = distinct(np.concatenate([bounds, bounds - length + 1]))
    num_windows = len(data) - length + 1
    buffer = []
    for low in range(0, num_windows, _WINDOWS_PER_STEP):
        high = min(low + _WINDOWS_PER_STEP, num_windows)
        anchors = _find_anchors(byte_keys, low, high, length)
        is_start = run_starts(anchors)
        is_start[
            split_points[slice(*np.searchsorted(split_points, [low, high]))] - low
        ] = True
        starts = low + np.flatnonzero(is_start)
        stops = np.append(starts[1:], high) + length - 1
        rows = np.searchsorted(bounds, starts, "right") - 1
        buffer.append(
            np.stack([rows, starts, anchors[is_start], stops])[
                :, stops <= bounds[rows + 1]
            ]
        )
        if (
            high == num_windows
            or sum(runs.shape[1] for runs in buffer) >= _RUNS_PER_FLUSH
        ):
            yield np.concatenate(buffer, axis=1)
            buffer = []


def _extract_prefixes(data: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    return sliding_window_view(data, LEAD_BYTES)[anchors].view(f"S{LEAD_BYTES}").ravel()


def _sample_prefixes(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    rng = np.random.default_rng(TaskContext.get().partitionId())
    for batch in batches:
        data, bounds = flatten(batch["text"])
        for _, _, anchors, _ in _find_runs(data, bounds, length):
            sampled = anchors[rng.integers(_RUNS_PER_SAMPLE, size=len(anchors)) == 0]
            yield pa.record_batch(
                {
                    "lead": pa.array(
                        _extract_prefixes(data, sampled).tolist(), pa.binary()
                    )
                }
            )


def _partition_runs(
    batches: Iterator[pa.RecordBatch], length: int, splitters: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Assign runs to buckets and pack them into compressed, single-bucket blocks."""
    codec = pa.Codec("zstd", compression_level=3)
    partition_id = TaskContext.get().partitionId()
    for batch in batches:
        data, bounds = flatten(batch["text"])
        text = memoryview(data)
        for rows, starts, anchors, stops in _find_runs(data, bounds, length):
            ids, content_keys = (batch[name].to_numpy()[rows] for name in KEY)
            prefixes = _extract_prefixes(data, anchors)
            min_bucket = np.searchsorted(splitters.value, prefixes, "left")
            fanout = (
                np.searchsorted(splitters.value, prefixes, "right") - min_bucket
            ).clip(min=1)
            # A task retry assigns each window to the same bucket, regardless of row order.
            salt = mix64(
                ids + content_keys + partition_id + anchors - bounds[rows]
            ).view(np.int64)
            buckets = min_bucket + salt % fanout
            fields = np.stack(
                [
                    ids,
                    content_keys,
                    starts - bounds[rows],
                    stops - starts,
                    anchors - starts,
                    fanout > 1,
                ]
            )

            order = np.argsort(buckets, kind="stable")
            is_block_start = run_starts(buckets[order])
            is_block_start[::_RUNS_PER_BLOCK] = True
            for block in np.split(order, np.flatnonzero(is_block_start))[1:]:
                extents = zip(
                    starts[block].tolist(), stops[block].tolist(), strict=True
                )
                raw = b"".join(
                    [fields[:, block].tobytes(), *(text[a:b] for a, b in extents)]
                )
                row = (
                    buckets[block[0]],
                    len(block),
                    len(raw),
                    codec.compress(raw, asbytes=True),
                )
                yield pa.record_batch([[value] for value in row], _BLOCKS)


def _unpack_runs(batches: Iterator[pa.RecordBatch]) -> tuple[np.recarray, np.ndarray]:
    """Decompress a bucket's blocks into run metadata and concatenated run bytes."""
    fields = [np.zeros((len(_RUN_FIELDS), 0), np.int64)]
    texts = [np.zeros(0, np.uint8)]
    for block in (row for batch in batches for row in batch.to_pylist()):
        raw = pa.decompress(block["packed"], block["size"], "zstd", asbytes=True)
        header = np.frombuffer(raw, np.int64, len(_RUN_FIELDS) * block["runs"])
        fields.append(header.reshape(len(_RUN_FIELDS), -1))
        texts.append(np.frombuffer(raw, np.uint8, offset=header.nbytes))
    return np.rec.fromarrays(np.hstack(fields), names=_RUN_FIELDS), np.concatenate(
        texts
    )


def _search_bucket(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield a bucket's duplicate spans, then its candidate windows for cross-bucket comparison."""
    runs, data = _unpack_runs(batches)
    anchors = np.cumsum(runs["size"]) - runs["size"] + runs.anchor
    order = multikey_quicksort(data, anchors, length)
    shares_prefix = (
        common_prefix_lengths(data, anchors[order], LEAD_BYTES) == LEAD_BYTES
    )
    order = order[
        shares_prefix | np.roll(shares_prefix, -1) | (runs.straddles[order] == 1)
    ]
    runs, anchors = runs[order], anchors[order]
    is_dup, is_first = _compare_windows(data, anchors, runs, length)

    # All windows of a run overlap at its anchor, so its duplicate windows merge into one span.
    has_dup = is_dup.any(axis=0)
    dup_runs = runs[has_dup]
    is_dup = is_dup[:, has_dup]
    min_lookback = is_dup.argmax(axis=0)
    max_lookback = len(is_dup) - 1 - is_dup[::-1].argmax(axis=0)
    yield partial_batch(
        _FINDINGS,
        **{name: dup_runs[name] for name in KEY},
        start=dup_runs.start + dup_runs.anchor - max_lookback,
        stop=dup_runs.start + dup_runs.anchor - min_lookback + length,
    )

    candidates = np.flatnonzero((runs.straddles == 1) & is_first.any(axis=0))
    boundary_runs = runs[candidates]
    starts = anchors[candidates] - runs.anchor[candidates]
    run_idx, lookback = np.nonzero(is_first[:, candidates].T)
    list_offsets = np.searchsorted(run_idx, np.arange(len(candidates) + 1)).astype(
        np.int32
    )
    yield partial_batch(
        _FINDINGS,
        **{name: boundary_runs[name] for name in (*KEY, "start")},
        run=[
            data[a:b].tobytes()
            for a, b in zip(starts, starts + boundary_runs["size"], strict=True)
        ],
        windows=pa.ListArray.from_arrays(
            list_offsets, boundary_runs.anchor[run_idx] - lookback
        ),
    )


def _compare_windows(
    data: np.ndarray, anchors: np.ndarray, runs: np.recarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks marking duplicate windows and the first occurrence of each distinct window.

    ``anchors`` must be in suffix order. Both masks have one column per anchor and one row per
    lookback, the number of bytes by which a window starts before its anchor.
    """
    lookback_limit = length - LEAD_BYTES
    forward_lcp = common_prefix_lengths(data, anchors, length)
    reverse_anchors = len(data) - anchors
    reverse_order = multikey_quicksort(data[::-1], reverse_anchors, lookback_limit)
    reverse_lcp = common_prefix_lengths(
        data[::-1], reverse_anchors[reverse_order], lookback_limit
    )
    reverse_rank = np.argsort(reverse_order)
    max_lookback = runs.anchor.copy()
    min_lookback = runs.anchor + length - runs["size"]

    is_dup, is_first = np.zeros((2, lookback_limit + 1, len(runs)), bool)
    for lookback in range(lookback_limit + 1):
        run_idx = np.flatnonzero(
            (min_lookback <= lookback) & (lookback <= max_lookback)
        )
        forward_groups = np.cumsum(forward_lcp < length - lookback)[run_idx]
        reverse_groups = np.cumsum(reverse_lcp < lookback)[reverse_rank[run_idx]]
        group_ids = forward_groups * (len(runs) + 1) + reverse_groups
        order = np.argsort(group_ids, kind="stable")
        is_group_start = run_starts(group_ids[order])
        is_first[lookback, run_idx[order]] = is_group_start
        is_dup[lookback, run_idx[order]] = ~(
            is_group_start & np.roll(is_group_start, -1)
        )
    return is_dup, is_first
