"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the Spark session, the output of the previous stage, and the input table
directory. Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rainledger.llm.decontamination import mark_contamination
from rainledger.llm.jaccard_join import drop_near_duplicates
from rainledger.llm.mixing import (
    assign_round_robin_weights,
    plan_mix,
    explode_copies,
    word_count,
)
from rainledger.llm.queries import (
    SHARDS,
    SOURCE_WEIGHTS,
    train_toxicity_model,
    read_table,
)
from rainledger.llm.rows import apply_preserving_columns
from rainledger.llm.sharding import interleave_shards
from rainledger.llm.toxicity import score_toxicity
from rainledger.workspace import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score above 0.5 under a toxicity model trained on ``labels``.

    All rows are scored, including unlabelled rows and those with a null id or text. If there are
    no labels, the model favours neither class and all documents are kept.
    """
    model = train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return apply_preserving_columns(
        docs, lambda df: score_toxicity(df, model).filter(col("score") <= 0.5)
    )


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group.

    Texts that are null or have no words never match, but identical rows are still deduplicated.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.75)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with ``benchmark`` passages.

    Each row is evaluated independently. Texts that are null or have no words are kept.
    """
    benchmark = read_table(spark, sf_dir, "benchmark")
    return apply_preserving_columns(
        docs, lambda df: mark_contamination(df, benchmark).filter(~col("contaminated"))
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights, emitting zero to three copies of each.

    The total word count is roughly preserved. A null source is treated as a separate source, and
    sources with no words are dropped.
    """
    weights = assign_round_robin_weights(docs, SOURCE_WEIGHTS)
    return apply_preserving_columns(
        docs,
        lambda df: explode_copies(
            plan_mix(df, weights, word_count("text"), max_epochs=3)
        ),
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite ``shard`` and ``slot`` for every row, including nulls and duplicates."""
    return interleave_shards(docs, SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to the shared directory as Parquet.

    Every stage processes texts without truncation and returns empty output for empty input.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
