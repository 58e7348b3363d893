"""Detect benchmark contamination in documents with a prefix-filtered set join.

Each benchmark window is represented as a set of word shingles with their offsets. A document span
can reach the containment threshold only if it contains one of the window's rarest shingles. Only
those shingles are joined with the corpus to generate candidate spans, which are then verified word
by word. The implementation uses only DataFrame operations.
"""

from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    explode_outer,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from rainledger.llm.rows import (
    KEY,
    pack_row,
    key_columns,
    select_keyed_texts,
    null_to_empty,
    filter_texts_by_key,
    unpack_row,
)
from rainledger.llm.skew import broadcast_if_small, salted_join, salt, salt_bitmask
from rainledger.workspace import materialize

SHINGLE_WORDS = 4

# Words are delimited by non-alphanumeric ASCII characters.
_WORD_PATTERN = r"[0-9a-z\x{80}-\x{10FFFF}]+"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def tokenize(text: Column | str) -> Column:
    """Split text into words, lowercasing ASCII letters only. Null text gives an empty array."""
    text = null_to_empty(text)
    # lower() is much faster than translate(), but would also lowercase non-ASCII letters.
    lowercased = when(F.length(text) == octet_length(text), lower(text)).otherwise(
        translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    )
    return regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0)


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    containment: float = 1.0,
    hit_share: float = 0.05,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated`` columns to the documents.

    A window is ``window_words`` consecutive words of a benchmark item (``item_id``, ``text``), or
    the entire item if it is shorter. It matches a document span of the same length when at least
    a ``containment`` fraction of its shingles appear at the same offsets; 1.0 requires identical
    words. ``n_hit`` counts the words covered by matches, and ``item_ids`` lists the matched items,
    sorted as strings. A document is contaminated if it has matches and they cover at least a
    ``hit_share`` fraction of its words.

    All input rows are returned, and empty input gives empty output. Null and empty texts in either
    input have no words, and long texts are not truncated. A ``doc_id`` may be null or duplicated;
    each row is evaluated on its own text. Duplicate items are listed once. Items with a null ID
    count towards ``n_hit`` but are not listed. Other columns pass through unless their names
    collide with the output columns.
    """
    if window_words < 1 or not 0 < containment <= 1:
        raise ValueError(
            "a window needs a word, and containment must be above 0 and at most 1"
        )
    windows = materialize(_benchmark_windows(benchmark, window_words, containment))
    matches = _verify_candidates(_find_candidates(docs, windows), docs, windows)
    hits = matches.select("*", explode_outer("item_ids").alias("item_id")).groupBy(*KEY)
    hits = hits.agg(
        collect_set(struct("start", "length")).alias("stretches"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    hit_positions = transform(
        "stretches", lambda span: sequence(span.start, span.start + span.length - 1)
    )
    hits = hits.withColumn("n_hit", size(array_distinct(flatten(hit_positions))))

    docs_with_counts = pack_row(
        docs, *key_columns(), _word_count("text").alias("n_words")
    )
    n_words = col("n_words")
    n_hit = coalesce("n_hit", lit(0)).cast("long")
    threshold = Fraction(hit_share).limit_denominator()
    return unpack_row(
        docs_with_counts.join(hits, KEY, "left"),
        n_words=n_words,
        n_hit=n_hit,
        item_ids=coalesce("item_ids", array().cast("array<string>")),
        contaminated=(n_hit > 0)
        & (n_hit * threshold.denominator >= n_words * threshold.numerator),
    )


def _word_count(text: Column | str) -> Column:
    """Count the words that :func:`tokenize` would return, without lowercasing the text."""
    return regexp_count(null_to_empty(text), lit(f"(?i){_WORD_PATTERN}")).cast("long")


def _benchmark_windows(
    benchmark: DataFrame, window_words: int, containment: float
) -> DataFrame:
    """Return distinct windows with their item IDs and the shingle count ``needed`` to match."""
    items = benchmark.select(
        col("item_id").cast("string"), tokenize("text").alias("words")
    )
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    sliding_windows = transform(
        starts, lambda start: F.slice("words", start, window_words)
    )
    distinct_windows = (
        items.filter(size("words") > 0)
        .select("item_id", explode(sliding_windows).alias("window"))
        .groupBy("window")
        .agg(collect_set("item_id").alias("item_ids"))
    )
    length = size("window")
    width = least(length, lit(SHINGLE_WORDS))
    num_shingles = length - width + 1
    threshold = Fraction(containment).limit_denominator()
    return distinct_windows.withColumns(
        {
            "window_id": monotonically_increasing_id(),
            "length": length,
            "width": width,
            "shingles": num_shingles,
            "needed": ceil(
                num_shingles.cast("long") * threshold.numerator / threshold.denominator
            ),
        }
    )


def _explode_shingles(
    df: DataFrame, words_col: str, width: int, *keep_cols: Column | str
) -> DataFrame:
    """Return one row per ``width``-word shingle, with its hash and zero-based position ``at``."""
    # The outer explode stops Catalyst from inferring a filter that would tokenize each text again.
    exploded = df.select("*", posexplode_outer(words_col).alias("at", "word"))
    next_words = [get(words_col, col("at") + offset) for offset in range(1, width)]
    shingle_starts = exploded.filter(col("at") + width <= size(words_col))
    return shingle_starts.select(
        *keep_cols, "at", xxhash64("word", *next_words).alias("shingle")
    )


def _find_candidates(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Find document spans (``start``, ``length``) that may match a benchmark window."""
    shingles_by_width = dict(windows.groupBy("width").agg(F.sum("shingles")).collect())
    tokenized = select_keyed_texts(docs).select(*KEY, tokenize("text").alias("words"))
    window_dfs, corpus_dfs = [], []
    for width in shingles_by_width or [SHINGLE_WORDS]:
        windows_for_width = windows.filter(col("width") == width)
        window_dfs.append(
            _explode_shingles(
                windows_for_width,
                "window",
                width,
                "window_id",
                "length",
                "shingles",
                "needed",
            )
        )
        corpus_dfs.append(
            _explode_shingles(
                tokenized, "words", width, *KEY, size("words").alias("n_words")
            )
        )
    window_shingles = reduce(DataFrame.union, window_dfs)
    corpus_shingles = reduce(DataFrame.union, corpus_dfs)

    vocabulary = materialize(window_shingles.select("shingle").distinct())
    vocabulary = broadcast_if_small(vocabulary, sum(shingles_by_width.values()))
    occurrences = materialize(corpus_shingles.join(vocabulary, "shingle", "left_semi"))
    occurrences = occurrences.select("*", salt(*KEY, "at"))
    frequencies = occurrences.groupBy("shingle").agg(
        count("*").alias("frequency"), salt_bitmask()
    )

    rarest_first = Window.partitionBy("window_id").orderBy(
        asc_nulls_first("frequency"), "at"
    )
    prefixes = (
        window_shingles.join(frequencies, "shingle", "left")
        .withColumn("rank", row_number().over(rarest_first))
        .filter(col("rank") <= col("shingles") - col("needed") + 1)
        .select("shingle", "salts", "window_id", "length", col("at").alias("offset"))
    )
    start = col("at") - col("offset")
    long_enough = col("n_words") >= col("length")
    in_bounds = (start >= 0) & (start + col("length") <= col("n_words"))
    candidates = salted_join(occurrences, prefixes, ["shingle"]).filter(
        long_enough & in_bounds
    )
    return candidates.select(*KEY, "window_id", start.alias("start"), "length")


def _verify_candidates(
    candidates: DataFrame, docs: DataFrame, windows: DataFrame
) -> DataFrame:
    """Keep candidates that meet the containment threshold and add their window's ``item_ids``."""
    span = struct("window_id", "start", "length")
    spans_by_doc = materialize(
        candidates.groupBy(*KEY).agg(collect_set(span).alias("places"))
    )
    span_words = F.slice("words", col("start") + 1, col("length"))
    candidate_spans = (
        filter_texts_by_key(docs, spans_by_doc)
        .join(spans_by_doc, KEY)
        .select(*KEY, "places", tokenize("text").alias("words"))
        .select(*KEY, "words", inline("places"))
        .select(*KEY, "window_id", "start", span_words.alias("stretch"))
    )

    def shingle_matches(pos: Column) -> Column:
        return F.slice("stretch", pos, col("width")) == F.slice(
            "window", pos, col("width")
        )

    match_count = size(F.filter(sequence(lit(1), "shingles"), shingle_matches))
    # Both sides are shuffled only for this join, so AQE can split a skewed window_id partition.
    verified = candidate_spans.join(windows, "window_id").filter(
        match_count >= col("needed")
    )
    return verified.select(*KEY, "start", "length", "item_ids")
