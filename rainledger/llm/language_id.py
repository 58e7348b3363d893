"""Language identification with a byte-level convolutional neural network."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    explode,
    get,
    lit,
    map_from_arrays,
    octet_length,
    sequence,
    substring,
    when,
    xxhash64,
)

from rainledger.llm.arrays import flatten, iter_chunk_slices, ranges
from rainledger.llm.byte_network import PADDING, ByteNetwork
from rainledger.llm.ranking import uniform
from rainledger.llm.rows import pack_row, null_to_empty, unpack_row

UNDETERMINED = "und"
WINDOW_BYTES = 128

_WINDOWS_PER_BATCH = 32


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language label for each of its output classes."""

    languages: list[str]
    network: ByteNetwork

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's class probabilities as a byte-weighted mean over all its windows."""
        data, offsets = flatten(texts)
        text_lengths = np.diff(offsets)
        window_counts = -(-text_lengths // WINDOW_BYTES)
        row_indices = np.repeat(np.arange(len(texts)), window_counts)
        starts = ranges(offsets[:-1], window_counts, WINDOW_BYTES)
        bytes_left = offsets[row_indices + 1] - starts
        weights = np.minimum(bytes_left, WINDOW_BYTES) / text_lengths[row_indices]

        view = _window_view(data, self.network)
        mean_probs = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(starts), _WINDOWS_PER_BATCH):
            batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
            probs = self.network.probabilities(
                _pad_windows(view[starts[batch]], bytes_left[batch])
            )
            np.add.at(mean_probs, row_indices[batch], probs * weights[batch, None])
        return mean_probs


def fit_language_model(
    docs: DataFrame,
    max_windows: int = 32_768,
    steps: int = 500,
    kernel_sizes: tuple[int, ...] = (2, 3, 5),
    num_filters: int = 16,
    embedding_dim: int = 8,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on documents with a non-null ``lang`` and at least one letter in ``text``.

    Training uses a seeded sample of at most ``max_windows`` byte windows, drawn from anywhere in
    the texts and balanced across languages. Only that sample is collected to the driver. If no
    document qualifies, the returned model has no languages.
    """
    labelled = docs.filter(col("lang").isNotNull() & _has_letter("text")).select(
        col("lang").cast("string"),
        col("text").cast("binary").alias("bytes"),
        xxhash64("text").alias("content"),
        ceil(octet_length("text") / WINDOW_BYTES).cast("int").alias("windows"),
    )
    window_counts = dict(labelled.groupBy("lang").sum("windows").take(max_windows + 1))
    if len(window_counts) > max_windows:
        raise ValueError("there are more languages than max_windows")
    languages = sorted(window_counts)
    rng = np.random.default_rng(seed)
    network = ByteNetwork.random(
        len(languages), kernel_sizes, num_filters, embedding_dim, rng
    )
    if languages:
        rates = {
            lang: max_windows / len(languages) / n for lang, n in window_counts.items()
        }
        sample = (
            _sample_windows(labelled, rates, network, seed).limit(max_windows).toArrow()
        )
        data, offsets = flatten(sample["window"].combine_chunks())
        windows = _pad_windows(
            _window_view(data, network)[offsets[:-1]], np.diff(offsets)
        )
        labels = np.array(
            [languages.index(lang) for lang in sample["lang"].to_pylist()]
        )
        network.train(windows, labels, steps, rng)
    return LanguageModel(languages, network)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full ``text``, and its ``score``.

    The score is the predicted language's probability; ties go to the first language in the model.
    Texts that are null or contain no letters get ``und`` and 0, as do all texts if the model has no
    languages. Predictions depend only on the text, so duplicate rows get identical results. Empty
    input produces empty output. Other columns are preserved unless an output column replaces them.
    """
    if not model.languages:
        return unpack_row(pack_row(docs), lang_pred=lit(UNDETERMINED), score=lit(0.0))

    @arrow_udf("language int, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        probs = np.concatenate(
            [model.probabilities(texts[chunk]) for chunk in iter_chunk_slices(texts)]
        )
        columns = [probs.argmax(axis=1).astype(np.int32), probs.max(axis=1).clip(0, 1)]
        return pa.StructArray.from_arrays(columns, ["language", "score"])

    packed = pack_row(docs, _has_letter("text").alias("legible"))
    packed = packed.withColumn("best", predict_language(null_to_empty("row.text")))
    language = get(lit(model.languages), col("best.language"))
    return unpack_row(
        packed,
        lang_pred=when(col("legible"), language).otherwise(UNDETERMINED),
        score=when(col("legible"), col("best.score")).otherwise(0.0),
    )


def _has_letter(text_column: str) -> Column:
    return null_to_empty(text_column).rlike(r"\p{L}")


def _sample_windows(
    labelled: DataFrame, rates: dict[str, float], network: ByteNetwork, seed: int
) -> DataFrame:
    """Sample windows at each language's rate, in a seeded order that favours no language."""
    rate = map_from_arrays(lit(list(rates)), lit(list(rates.values())))[col("lang")]

    def sample_key(index: Column) -> Column:
        return uniform(seed, "content", index) / col("rate")

    indices = F.filter(
        sequence(lit(0), col("windows") - 1), lambda i: sample_key(i) < 1
    )
    exploded = labelled.withColumn("rate", rate).withColumn("number", explode(indices))
    start = col("number") * WINDOW_BYTES + 1
    window = substring("bytes", start, WINDOW_BYTES + network.overlap)
    sample = exploded.select(
        sample_key(col("number")).alias("draw"), "lang", window.alias("window")
    )
    return sample.distinct().orderBy("draw", "lang")


def _window_view(data: np.ndarray, network: ByteNetwork) -> np.ndarray:
    """Return a sliding window view with one window starting at each byte."""
    length = WINDOW_BYTES + network.overlap
    return sliding_window_view(np.pad(data, (0, length)), length)


def _pad_windows(windows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Replace the bytes past each window's length with the padding token."""
    return np.where(
        np.arange(windows.shape[1]) < lengths[:, None], windows, np.int16(PADDING)
    )
