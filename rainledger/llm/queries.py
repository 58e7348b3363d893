"""Queries that run each corpus operator with production settings on a directory of input tables.

The directory contains ``documents``, ``embeddings``, ``pages``, ``benchmark`` and ``labels``, each
stored as ``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    floor,
    lit,
    octet_length,
    sha2,
    transform,
    when,
)

from rainledger.llm.decontamination import mark_contamination
from rainledger.llm.html_text import visible_text
from rainledger.llm.jaccard_join import group_similar
from rainledger.llm.language_id import fit_language_model, identify_language
from rainledger.llm.line_dedup import remove_site_boilerplate
from rainledger.llm.mixing import assign_round_robin_weights, plan_mix, word_count
from rainledger.llm.pivot_search import top_inner_products
from rainledger.llm.rows import null_to_empty
from rainledger.llm.sentence_dedup import remove_repeated_sentences
from rainledger.llm.sharding import interleave_shards
from rainledger.llm.suffix_dedup import remove_repeated_bytes
from rainledger.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity

SHARDS = 8
SOURCE_WEIGHTS = (1, 2, 3)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from a single Parquet file or a directory of files."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Flag documents in the 20% holdout set, which is excluded from all model training."""
    bucket = crc32(col("doc_id").cast("string").cast("binary")) % 5
    return coalesce(bucket == 0, lit(True)).alias("held_out")


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxicity model on the labelled documents outside the holdout set."""
    return fit_toxicity_model(docs, labels.filter(~held_out()))


def repeated_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that already appeared in the same document or an earlier one."""
    docs = read_table(spark, data_dir, "documents")
    return remove_repeated_sentences(docs.select("doc_id", "text"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 matches for every 20th embedding, quantizing components in steps of 1/64."""

    def quantize(component: Column) -> Column:
        scaled = component.cast("double") * 64
        return when(F.abs(scaled) < float("inf"), floor(scaled))

    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", transform("embedding", quantize).alias("vector")
    )
    return top_inner_products(vectors.filter(col("vec_id") % 20 == 0), vectors, k=20)


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in duplicate 200-byte substrings and hash the remaining bytes."""
    docs = read_table(spark, data_dir, "documents")
    size = octet_length(null_to_empty("text")).cast("long")
    return remove_repeated_bytes(docs.select("doc_id", "text"), min_length=200).select(
        "doc_id",
        size.alias("n_bytes"),
        (size - octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to slots in eight shards with balanced row counts, stratified by source."""
    text = null_to_empty("text").cast("binary")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
    )
    return interleave_shards(docs, SHARDS).select(
        *("doc_id", "size", "text_crc32"),
        lit("rows").alias("law"),
        *("shard", "slot"),
        lit(None).cast("int").alias("grown_shard"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a network trained on the non-holdout documents."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_language_model(docs.filter(~held_out()))
    predictions = identify_language(docs.select("doc_id", "text"), model)
    return predictions.select("doc_id", held_out(), "lang_pred", "score")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by 13-grams from benchmark items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return mark_contamination(docs, read_table(spark, data_dir, "benchmark")).select(
        *("doc_id", "n_words", "n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def pages_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's visible text and remove site boilerplate (menus, ads and footers)."""
    pages = read_table(spark, data_dir, "pages")
    return remove_site_boilerplate(
        pages.select("page_id", "url", visible_text("html").alias("text"))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained on non-holdout labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train_toxicity_model(docs, read_table(spark, data_dir, "labels"))
    return score_toxicity(docs, model).select(
        "doc_id", held_out(), "score", "predicted"
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.75 over 5-word shingles."""
    return group_similar(
        read_table(spark, data_dir, "documents"), width=5, threshold=0.75
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words sampled per document with round-robin source weights 1, 2, 3, up to 3 epochs."""
    docs = read_table(spark, data_dir, "documents")
    sizes = docs.select("doc_id", "source", word_count("text").alias("size"))
    plan = plan_mix(
        sizes,
        assign_round_robin_weights(docs, SOURCE_WEIGHTS),
        col("size"),
        max_epochs=3,
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )
