"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, lit

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names the operators use internally, plus one that requires quoting.
INTERNAL_COLUMN_NAMES = (
    "row",
    "key_id",
    "salt",
    "draw",
    "before",
    "total",
    "words",
    "node",
    "a.b c",
)


def generate_text(seed: int, num_words: int, sentence_words: int = 8) -> str:
    """Generate random words in fixed-length sentences. Different seeds share no phrases."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=5))
        for _ in range(num_words)
    ]
    return " ".join(
        f"{w}." if i % sentence_words == 0 else w for i, w in enumerate(words, 1)
    )


def documents(spark, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame from ``texts`` with sequential ids starting at 0."""
    rows = [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(3)


EDGE_CASE_ROWS = [
    (1, generate_text(1, 64), "en", "web"),
    (2, None, "en", "web"),
    (3, "", None, "books"),
    (4, " \t\n ", "de", None),
    (None, generate_text(2, 64), "en", "web"),
    (None, None, None, None),
    (5, generate_text(3, 64), "de", "books"),
    (5, generate_text(3, 64), "de", "books"),
    (6, generate_text(4, 64), "en", None),
    (6, generate_text(5, 64), "en", "web"),
    (7, generate_text(1, 64), "en", "books"),
    (8, generate_text(6, 60_000), "de", "web"),
    (-9, "\x00 Ünï 😀", "de", "Ü"),
]


def make_edge_case_documents(spark) -> DataFrame:
    """Build documents with nulls, blank and long texts, duplicates and column name collisions."""
    docs = spark.createDataFrame(EDGE_CASE_ROWS, DOCUMENT_SCHEMA).coalesce(3)
    extra_columns = [lit(f"my {name}").alias(name) for name in INTERNAL_COLUMN_NAMES]
    return docs.select("*", *extra_columns, create_map(lit("k"), lit(1)).alias("tags"))


def assert_extra_columns_preserved(rows) -> None:
    """Assert that the extra columns from :func:`make_edge_case_documents` are unchanged."""
    assert rows
    for row in rows:
        assert [row[name] for name in INTERNAL_COLUMN_NAMES] == [
            f"my {name}" for name in INTERNAL_COLUMN_NAMES
        ]
        assert row.tags == {"k": 1}
