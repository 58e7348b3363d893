"""Removal of byte ranges from documents."""

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, collect_set, sort_array
from pyspark.sql.pandas.types import from_arrow_type

from rainledger.llm.rows import KEY, pack_row, key_columns, null_to_empty

_SPAN_TYPE = pa.struct({"start": pa.int32(), "stop": pa.int32()})
_REMOVAL_RESULT_TYPE = pa.struct({"kept": pa.binary(), "spans": pa.list_(_SPAN_TYPE)})

RepairFn = Callable[[bytes, bytes], bytes]


def remove_spans(
    docs: DataFrame, spans: DataFrame, repair: RepairFn | None = None
) -> DataFrame:
    """Return the packed documents with their ``kept`` bytes and the merged ``spans`` removed.

    Each row of ``spans`` has a document key and a UTF-8 byte range ``[start, stop)``.
    ``repair`` may adjust the segment before each removal, given the segment and the removed bytes.
    """

    @arrow_udf(from_arrow_type(_REMOVAL_RESULT_TYPE))
    def remove_ranges_udf(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), ranges, strict=True)
        return pa.array(
            [
                _remove_ranges(text, doc_ranges.as_py() or [], repair)
                for text, doc_ranges in rows
            ],
            _REMOVAL_RESULT_TYPE,
        )

    ranges = sort_array(collect_set(array("start", "stop"))).alias("ranges")
    joined = pack_row(docs, *key_columns()).join(
        spans.groupBy(*KEY).agg(ranges), KEY, "left"
    )
    result = remove_ranges_udf(null_to_empty("row.text").cast("binary"), "ranges")
    return joined.select("row", result.alias("cut")).select("row", "cut.*")


def _remove_ranges(
    text: bytes, ranges: Iterable[list[int]], repair: RepairFn | None
) -> tuple[bytes, list]:
    """Remove sorted, possibly overlapping ranges; return the remaining bytes and merged ranges."""
    merged: list[tuple[int, int]] = []
    for start, stop in ranges:
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], stop))
        else:
            merged.append((start, stop))
    segments, pos = [], 0
    for start, stop in merged:
        segments.append(
            repair(text[pos:start], text[start:stop]) if repair else text[pos:start]
        )
        pos = stop
    return b"".join([*segments, text[pos:]]), merged
