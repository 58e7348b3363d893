"""Helpers for passing input columns through an operator without name collisions.

Input columns are packed into a single ``row`` struct, so they cannot collide with an operator's
intermediate columns. Results are joined back on a composite key of the id and a content hash,
which is never null and distinguishes different rows that share an id.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from rainledger.llm.skew import broadcast_if_small

KEY = ["key_id", "key_content"]
KEY_SCHEMA = "key_id long, key_content long"

_NULL_ID_SENTINEL = 2**63 - 1
_OPERATOR_INPUTS = ("doc_id", "text", "source")


def key_columns(id_column: str = "doc_id", *extra_hash_columns: str) -> list[Column]:
    """Build the two join key columns from an integer id and ``text``. Null ids sort last."""
    row_id = col(id_column).cast("long")
    return [
        coalesce(row_id, lit(_NULL_ID_SENTINEL)).alias("key_id"),
        xxhash64(row_id.isNull(), "text", *extra_hash_columns).alias("key_content"),
    ]


def null_to_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each document's join key and ``text``, replacing null text with an empty string."""
    return docs.select(*key_columns(), null_to_empty("text").alias("text"))


def filter_texts_by_key(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the keyed texts of documents whose key is in the materialized table ``keys_df``.

    Small key tables are broadcast to avoid shuffling the texts.
    """
    keys = broadcast_if_small(keys_df.select(*KEY), keys_df.count())
    return select_keyed_texts(docs).join(keys, KEY, "left_semi")


def pack_row(df: DataFrame, *extra_columns: Column) -> DataFrame:
    """Pack all columns into a ``row`` struct and select ``extra_columns`` alongside it."""
    return df.select(struct("*").alias("row"), *extra_columns)


def unpack_row(packed: DataFrame, **results: Column) -> DataFrame:
    """Unpack the ``row`` struct and append ``results``, replacing columns with the same name."""
    original = {name: col("row")[name] for name in packed.schema["row"].dataType.names}
    columns = {
        name.lower(): column.alias(name)
        for name, column in (original | results).items()
    }
    return packed.select(*columns.values())


def apply_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` and return its rows with only the original columns and values.

    Pass-through columns are temporarily renamed so that operator outputs cannot overwrite them.
    """
    temp_names = [
        name if name.lower() in _OPERATOR_INPUTS else f"extra_{index}"
        for index, name in enumerate(docs.columns)
    ]
    return transform(docs.toDF(*temp_names)).select(*temp_names).toDF(*docs.columns)
