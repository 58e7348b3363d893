"""Brute-force reference implementations of the corpus operators."""

import re
import string
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def deduplicate_substrings(
    texts: list[str | None], length: int
) -> list[tuple[bytes, int]]:
    """Remove repeated substrings and return each text's remaining bytes and removed span count."""
    encoded = [(text or "").encode() for text in texts]
    substring_counts = Counter(
        data[start : start + length]
        for data in encoded
        for start in range(len(data) - length + 1)
    )
    results = []
    for data in encoded:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if substring_counts[data[start : start + length]] > 1:
                duplicate_mask[start : start + length] = b"\1" * length
        deduplicated = bytes(
            byte
            for byte, removed in zip(data, duplicate_mask, strict=True)
            if not removed
        )
        results.append((deduplicated, len(re.findall(b"\1+", duplicate_mask))))
    return results


def deduplicate_sentences(texts: list[str | None], rule) -> list[list[str]]:
    """Return each text's words, dropping previously seen sentence spans long enough for ``rule``."""
    seen, results = set(), []
    for text in texts:
        sentences = []
        for line in (text or "").split("\n"):
            sentences.append(())
            for word in re.findall(r"[^ \t-\r]+", line):
                sentences[-1] += (word,)
                if re.search(r"[.!?][\"')\]]?$", word):
                    sentences.append(())
        sentences = [sentence for sentence in sentences if sentence]
        duplicate_indices = set()
        max_span_length = max(rule.sentences, rule.min_words)
        for start in range(len(sentences)):
            for stop in range(
                start + 1, min(start + max_span_length, len(sentences)) + 1
            ):
                span = tuple(sentences[start:stop])
                num_words = sum(map(len, span))
                meets_minimums = (
                    len(span) >= rule.sentences and num_words >= rule.min_words
                )
                if meets_minimums or num_words >= rule.ample_words:
                    duplicate_indices.update(range(start, stop) if span in seen else ())
                    seen.add(span)
        results.append(
            [
                w
                for i, words in enumerate(sentences)
                if i not in duplicate_indices
                for w in words
            ]
        )
    return results


def top_inner_products(queries: dict, candidates: dict, k: int) -> list[tuple]:
    """Return (query id, rank, candidate id, score) for each query's top ``k`` inner products."""
    rows = []
    for query_id, query in queries.items():
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector, strict=False)), vec_id)
            for vec_id, vector in candidates.items()
            if vec_id != query_id
        )
        rows += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return sorted(rows)


def find_benchmark_hits(
    texts: list[str | None], items: list[tuple], ngram_size: int = 13
) -> list[tuple]:
    """Return each text's word count, matched word count and sorted matching benchmark item ids."""

    def tokenize(text):
        return tuple(
            re.findall(
                r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
            )
        )

    ngram_index = defaultdict(set)
    for item_id, text in items:
        if words := tokenize(text):
            for start in range(max(len(words) - ngram_size + 1, 1)):
                ngram_index[words[start : start + ngram_size]].add(item_id)
    lengths = set(map(len, ngram_index))
    results = []
    for words in map(tokenize, texts):
        hit_positions, matched_ids = set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if words[start : start + length] in ngram_index:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= ngram_index[words[start : start + length]]
        results.append(
            (len(words), len(hit_positions), sorted(map(str, matched_ids - {None})))
        )
    return results


def find_similarity_clusters(
    texts: list[str | None], width: int = 5, threshold: str = "3/4"
) -> list:
    """Return each text's index, distinct shingle count, component (smallest index) and degree."""
    shingles = []
    for text in texts:
        words = tuple(re.findall(r"[^ \t-\r]+", (text or "").translate(_LOWER)))
        starts = range(max(len(words) - width + 1, min(len(words), 1)))
        shingles.append({hash(words[start : start + width]) for start in starts})
    components, degrees = list(range(len(shingles))), [0] * len(shingles)
    for a, b in combinations(range(len(shingles)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and overlap >= Fraction(threshold) * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            low, high = sorted((components[a], components[b]))
            components = [low if label == high else label for label in components]
    return list(
        zip(range(len(shingles)), map(len, shingles), components, degrees, strict=True)
    )


def allocate_by_water_filling(sizes: dict, weights: dict, max_epochs: int = 3) -> dict:
    """Allocate the total size across sources by weight, capping each at ``max_epochs`` epochs."""
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = Fraction(
            sum(sizes.values()) - sum(capped.values()), sum(uncapped.values())
        )
        newly_capped = {
            s: max_epochs * sizes[s]
            for s in uncapped
            if scale * uncapped[s] > max_epochs * sizes[s]
        }
        if not newly_capped:
            return capped | {
                source: float(scale * weight) for source, weight in uncapped.items()
            }
        capped |= newly_capped
