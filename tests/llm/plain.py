"""Brute-force reference implementations that compute the corpus operators' expected results."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable
from itertools import combinations

import numpy as np

# Secret type -> (regex pattern, capture group, minimum length of that group).
SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find(a), find(b)))
        parent[high] = low
    return {node: find(node) for node in parent}


def shingles(text: str | None, ngram_size: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + ngram_size])
        for i in range(max(len(words) - ngram_size + 1, bool(words)))
    }


def near_duplicate_groups(docs: list[tuple], ngram_size: int) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text, ngram_size) for doc_id, text in docs}
    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
        and 100 * overlap
        >= 80 * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    components = connected_components(shingle_sets, edges)
    return [
        (i, len(shingle_sets[i]), components[i], components[i] == i) for i, _ in docs
    ]


def embedding_groups(vectors: list[tuple], threshold: float = 0.93) -> list[tuple]:
    normalized = [
        (vec_id, np.array(vector) / np.linalg.norm(vector), label)
        for vec_id, vector, label in vectors
        if label is not None and vector and None not in vector
        if any(vector) and np.isfinite(vector).all()
    ]
    edges = [
        (a, b)
        for (a, x, label_a), (b, y, label_b) in combinations(normalized, 2)
        if label_a == label_b and len(x) == len(y) and x @ y >= threshold
    ]
    components = connected_components((row[0] for row in vectors), edges)
    endpoints = [node for edge in edges for node in edge]
    return [
        (i, endpoints.count(i), components[i], components[i] == i) for i in components
    ]


def secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    findings = [
        (match.start(group), rule_index, kind, match.end(group))
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(
            SECRET_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(findings)]


def without_repeats(
    docs: list[tuple], window_size: int
) -> dict[int, tuple[int, list, bytes]]:
    """Deduplicate substrings, returning (original byte count, removed spans, kept bytes) by ID."""
    seen, results = set(), {}
    for doc_id, text in sorted(docs, key=lambda doc: doc[0]):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            window = data[start : start + window_size]
            if window in seen:
                duplicate_mask[start : start + window_size] = b"\1" * window_size
            seen.add(window)
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[doc_id] = (len(data), spans, deduplicated)
    return results


def find_periodic_runs(
    words: list, min_repeats: int = 4, min_words: int = 6
) -> list[tuple]:
    """Return (start, length, smallest period) for each periodic run by trying every period."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        min_matches = max(min_words, min_repeats * period) - period
        for match in re.finditer(
            b"\1+", (word_ids[:-period] == word_ids[period:]).tobytes()
        ):
            if len(match[0]) >= min_matches:
                periods.setdefault((match.start(), len(match[0]) + period), period)
    return sorted(((*span, p) for span, p in periods.items()), key=lambda run: run[::2])


def remove_periodic_runs(words: list, runs: list[tuple]) -> list:
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in dropped]


def measure_contamination(
    text: str | None, items: list[tuple], ngram_size: int
) -> tuple:
    """Return the word count, contaminated word count, matched item IDs and matched byte spans."""

    def tokenize(text: str | None) -> list[re.Match]:
        return list(re.finditer(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))

    tokens = tokenize(text)
    words = [token[0] for token in tokens]
    hit_mask = bytearray(len(tokens))
    matched_ids = set()
    for item_id, item_text in items:
        item_words = [token[0] for token in tokenize(item_text)]
        size = min(len(item_words), ngram_size)
        ngrams = {
            tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)
        } - {()}
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in ngrams:
                hit_mask[i : i + size] = b"\1" * size
                matched_ids.add("" if item_id is None else str(item_id))
    word_spans = [hit.span() for hit in re.finditer(b"\1+", hit_mask)]
    byte_spans = [
        (tokens[start].start(), tokens[end - 1].end()) for start, end in word_spans
    ]
    return len(words), sum(hit_mask), sorted(matched_ids), byte_spans
