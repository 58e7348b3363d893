"""Toxicity scoring by logistic regression over hashed word n-grams and skip-grams.

The model is fitted with FTRL-Proximal (McMahan et al., "Ad Click Prediction: a View from the
Trenches", 2013). Per-feature learning rates let it learn rare insults quickly, and the L1 penalty
leaves almost all weights at exactly zero, so the model is small enough to broadcast.
Features are scaled by their log-count ratio (Wang and Manning, "Baselines and Bigrams", 2012), so
those that are equally common in both classes are regularized most.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, get, lit, octet_length

from rainledger.llm.arrays import (
    GOLDEN_GAMMA,
    distinct,
    eight_byte_keys,
    find_words,
    flatten,
    mix64,
    iter_chunk_slices,
)
from rainledger.llm.ranking import uniform
from rainledger.llm.rows import (
    KEY,
    pack_row,
    key_columns,
    select_keyed_texts,
    null_to_empty,
    unpack_row,
)
from rainledger.llm.sharing import broadcast_with_code
from rainledger.workspace import materialize

HASH_BITS = 22
NUM_FEATURES = 1 << HASH_BITS
# Words are paired with the next word (bigrams) and with the two after it (skip-grams).
PAIR_DISTANCES = (1, 2, 3)
# Word prefixes of these lengths are also features, so the model generalizes to inflections.
STEM_BYTES = (4, 5, 6, 7, 8)
# Pseudocount added to both classes, so that a few occurrences have little effect on the ratio.
SMOOTHING_COUNT = 10

_IS_SEPARATOR = np.array(
    [code < 128 and not chr(code).isalnum() for code in range(256)]
)
_NON_ASCII_PUNCTUATION_PATTERN = r"[^\x00-\x7F\pL\pM\pN]"


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse model holding only nonzero weights: at most 32 MB, and usually a few kB."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL-Proximal settings. The per-feature learning rate is alpha / (beta + gradient norm)."""

    alpha: float = 0.5
    beta: float = 0.1
    l1: float = 8.0
    l2: float = 0.0
    epochs: int = 4

    def fit(
        self,
        examples: Sequence[np.ndarray],
        labels: np.ndarray,
        seed: int,
        values: np.ndarray | float = 1.0,
    ) -> ToxicityModel:
        """Fit a model with online updates from each example's distinct features and label.

        Active features are scaled by ``values``. The scaling is folded into the returned weights.
        """
        # The last coordinate is the bias term, which is active in every example.
        values = np.append(
            np.broadcast_to(np.float32(values), NUM_FEATURES), np.float32(1)
        )
        z_sums, norms = np.zeros((2, NUM_FEATURES + 1), np.float32)
        rng = np.random.default_rng(seed)
        for _ in range(self.epochs):
            for i in rng.permutation(len(examples)):
                active = np.append(examples[i], NUM_FEATURES)
                z = z_sums[active]
                norm = norms[active]
                value = values[active]
                weights = self._weights(z, norm)
                gradient = (
                    _sigmoid((weights * value).sum()) - float(labels[i])
                ) * value
                new_norm = np.sqrt(norm**2 + gradient**2)
                z_sums[active] = z + gradient - (new_norm - norm) / self.alpha * weights
                norms[active] = new_norm
        selected = np.append(
            np.flatnonzero(np.abs(z_sums[:-1]) > self.l1), NUM_FEATURES
        )
        weights = self._weights(z_sums[selected], norms[selected]) * values[selected]
        return ToxicityModel(
            selected[:-1].astype(np.int32), weights[:-1], float(weights[-1])
        )

    def _weights(self, z_sums: np.ndarray, norms: np.ndarray) -> np.ndarray:
        thresholded = z_sums.clip(-self.l1, self.l1) - z_sums
        return thresholded / ((self.beta + norms) / self.alpha + self.l2)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 30_000,
    max_bytes: int = 48 << 20,
    optimizer: FtrlConfig | None = None,
    seed: int = 0,
) -> ToxicityModel:
    """Train on the documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    Training uses a seeded sample of distinct, untruncated texts, limited to ``max_documents`` and
    roughly ``max_bytes``. Each class gets half of both budgets, so the minority class is
    downsampled last. Only the sample is collected to the driver. Null text is treated as empty.
    With no labelled rows, every score is 0.5.
    """
    examples, toxic = _collect_examples(
        _sample_examples(docs, labels, max_documents, max_bytes, seed)
    )
    return (optimizer or FtrlConfig()).fit(
        examples, toxic, seed, log_count_ratios(examples, toxic)
    )


def log_count_ratios(examples: Sequence[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Return each feature's absolute, smoothed log-count ratio between the two classes."""
    counts = np.zeros((2, NUM_FEATURES), np.float32)
    totals = np.ones((2, 1))
    for features, label in zip(examples, labels, strict=True):
        counts[label, features] += 1
        totals[label] += len(features)
    counts *= totals.sum() / totals
    counts += SMOOTHING_COUNT
    log_clean, log_toxic = np.log(counts, out=counts)
    return np.abs(log_toxic - log_clean)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``score``, the probability that the whole ``text`` is toxic, and ``predicted``.

    ``predicted`` is 1 if ``score >= threshold``, otherwise 0. Features are binary and not
    length-normalized, so harmless text does not dilute an insult. Null and empty texts are scored
    on the bias alone. Only the text is read, so duplicate rows get equal scores. Empty input gives
    empty output. Other columns pass through unless they share an output column's name.
    """
    model_bc = broadcast_with_code(docs.sparkSession, model)

    @arrow_udf("double")
    def score_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            margins = [
                _margins(texts[chunk_slice], model_bc.value)
                for chunk_slice in iter_chunk_slices(texts)
            ]
            yield pa.array(_sigmoid(np.concatenate(margins)))

    scored = pack_row(docs, score_udf(null_to_empty("text")).alias("score"))
    score = col("score")
    return unpack_row(scored, score=score, predicted=(score >= threshold).cast("int"))


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int, seed: int
) -> DataFrame:
    """Return a stratified sample of ``text``, ``toxic`` and ``draw``, joining the text in last."""
    size = octet_length(null_to_empty("text"))
    draw = uniform(seed, null_to_empty("text"))
    valid_labels = labels.filter(col("toxic").isin(0, 1)).select(
        "doc_id", col("toxic").cast("int")
    )
    doc_metadata = docs.select(
        "doc_id", *key_columns(), size.alias("size"), draw.alias("draw")
    )
    labelled = materialize(doc_metadata.join(valid_labels, "doc_id"))

    fractions = [1.0, 1.0]
    for label, count, total in (
        labelled.groupBy("toxic").agg(F.count("*"), F.sum("size")).collect()
    ):
        fractions[label] = min(max_documents / 2 / count, max_bytes / 2 / max(total, 1))
    sampled_keys = (
        labelled.withColumn("draw", col("draw") / get(lit(fractions), col("toxic")))
        .filter(col("draw") < 1)
        .groupBy("key_content", "toxic", "draw")
        .agg(F.min("key_id").alias("key_id"))
        .orderBy("draw", "toxic")
        .limit(max_documents)
    )
    sampled_docs = select_keyed_texts(docs).join(broadcast(sampled_keys), KEY)
    return sampled_docs.select("text", "toxic", "draw").distinct()


def _collect_examples(sample: DataFrame) -> tuple[list[np.ndarray], np.ndarray]:
    """Collect the distinct features and label of each sampled text, ordered by ``draw``."""
    table = sample.toArrow().sort_by([("draw", "ascending"), ("toxic", "ascending")])
    examples = []
    for texts in (
        chunk[chunk_slice]
        for chunk in table["text"].chunks
        for chunk_slice in iter_chunk_slices(chunk)
    ):
        text_idx, features = _distinct_features(*hashed_features(texts))
        examples += np.split(
            features, np.searchsorted(text_idx, np.arange(1, len(texts)))
        )
    return examples, table["toxic"].to_numpy()


def hashed_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and feature index of every word, stem and word pair in the texts."""
    cleaned = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_PUNCTUATION_PATTERN, " "
    )
    data, bounds = flatten(cleaned)
    words = find_words(data, bounds, _IS_SEPARATOR.take(data))
    word_text_idx = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    text_idx, hashes = [word_text_idx], [words.hashes]
    prefixes = eight_byte_keys(data)[words.starts]
    lengths = words.stops - words.starts
    for size in STEM_BYTES:
        text_idx.append(word_text_idx[lengths >= size])
        hashes.append(mix64(prefixes[lengths >= size] << (64 - 8 * size)))
    for distance in PAIR_DISTANCES:
        pairs = (
            words.hashes[:-distance] * (2 * distance + 1) + words.hashes[distance:]
        ) * GOLDEN_GAMMA
        same_text = word_text_idx[:-distance] == word_text_idx[distance:]
        text_idx.append(word_text_idx[distance:][same_text])
        hashes.append(pairs[same_text])
    return np.concatenate(text_idx), (np.concatenate(hashes) >> (64 - HASH_BITS)).view(
        np.int64
    )


def _distinct_features(
    text_idx: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = distinct(text_idx * NUM_FEATURES + features)
    return pairs // NUM_FEATURES, (pairs & (NUM_FEATURES - 1)).astype(np.int32)


def _margins(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    text_idx, features = hashed_features(texts)
    in_model = np.isin(features, model.features, kind="table")
    text_idx, features = _distinct_features(text_idx[in_model], features[in_model])
    weights = model.weights[np.searchsorted(model.features, features)]
    return model.bias + np.bincount(text_idx, weights, len(texts))


def _sigmoid(margins):
    return 0.5 + 0.5 * np.tanh(margins / 2)
