"""Source mixing to target weights by capped water-filling, using only DataFrame operations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    struct,
    try_divide,
    when,
)

from rainledger.llm.ranking import with_random_sort_key, with_running_total
from rainledger.llm.rows import pack_row, null_to_empty, unpack_row
from rainledger.llm.skew import salted_join, salt, salt_bitmask
from rainledger.operators.numbering import with_row_number
from rainledger.workspace import materialize


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null text."""
    return regexp_count(null_to_empty(text), lit(r"[^\x20\x09-\x0D]+")).cast("long")


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = with_row_number(
        docs.select("source").distinct(), [asc_nulls_last("source")], "number"
    )
    weight_index = ((col("number") - 1) % len(weights)).cast("int")
    return sources.select(
        "source", get(lit(list(weights)), weight_index).alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    budget_share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Add per-document ``size`` and ``copies``, and per-source ``source_size`` and ``target``.

    The budget, ``budget_share`` times the total size, is allocated to sources by ``weights``
    (columns ``source`` and ``weight``). Each target is capped at ``max_epochs`` times the source's
    size, and the excess is redistributed to the other sources. Every document gets one copy per
    full epoch of its source. The remaining partial epoch is filled with documents in an order
    determined by ``seed``, which meets the target to within half a document.

    A null source is treated as a separate source. Sources with size 0 or no positive weight get no
    copies, and duplicate weight entries are summed. Null and negative sizes count as 0. Duplicate
    rows and rows with a null ``doc_id`` are treated as ordinary documents. Empty input produces
    empty output. Other columns are preserved unless an output column replaces them.
    """
    if budget_share < 0 or max_epochs <= 0:
        raise ValueError(
            "budget_share must not be negative and max_epochs must be positive"
        )
    stratum = struct("source").alias("stratum")
    packed = pack_row(docs, stratum, greatest(size.cast("long"), lit(0)).alias("size"))
    salted = materialize(with_random_sort_key(packed, seed)).select("*", salt("draw"))

    totals = salted.groupBy("stratum").agg(
        F.sum("size").alias("source_size"), salt_bitmask()
    )
    source_weights = weights.filter(col("weight") > 0).groupBy(stratum)
    source_weights = source_weights.agg(F.sum("weight").cast("double").alias("weight"))
    sources = materialize(
        totals.join(source_weights, "stratum", "left").fillna({"weight": 0.0})
    )
    targets = _allocate_targets(sources, budget_share, max_epochs)

    joined = salted_join(salted, targets, ["stratum"])
    cumulative = with_running_total(joined, ["stratum"], ["draw", "tie"], col("size"))
    full_epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    remainder = col("target") - full_epochs * col("source_size")
    in_partial_epoch = col("before") + col("size") / 2 < remainder
    return unpack_row(
        cumulative,
        size=col("size"),
        source_size=col("source_size"),
        target=col("target"),
        copies=(full_epochs + in_partial_epoch.cast("int")).cast("int"),
    )


def explode_copies(plan: DataFrame) -> DataFrame:
    """Build the mixed dataset by repeating each :func:`plan_mix` output row ``copies`` times."""
    exploded = pack_row(plan, explode(array_repeat(lit(True), col("copies"))))
    return unpack_row(exploded)


def _allocate_targets(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Add each source's ``target``: its weight times a shared scale factor, limited to its cap.

    Each iteration fixes the sources that have reached their cap and increases the scale until the
    others absorb the remaining budget. Only one aggregate row is collected per iteration.
    """
    cap = col("source_size") * float(max_epochs)
    scale = 0.0
    while True:
        is_capped = cap <= col("weight") * scale
        remaining_budget, uncapped_weight = sources.agg(
            F.sum("source_size") * float(budget_share)
            - F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if not uncapped_weight or remaining_budget / uncapped_weight <= scale:
            return sources.withColumn("target", least(cap, col("weight") * scale))
        scale = remaining_budget / uncapped_weight
