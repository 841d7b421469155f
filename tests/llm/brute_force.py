"""Naive reference implementations of the exact operators in plain Python."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterable, Sequence

import numpy as np
import xxhash

Span = tuple[str, int, int]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def fingerprint(text: str | None) -> int:
    words = [word.encode().lower() for word in split_words(text)]
    shingles = (
        [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def hamming_components(values: Iterable[int], max_distance: int) -> dict[int, int]:
    """Map each value to the smallest unsigned value in its connected component.

    Two values are adjacent if their Hamming distance is at most `max_distance`.
    """
    unvisited = np.array(sorted(set(values)), np.uint64)
    components = {}
    while len(unvisited):
        component_id = int(unvisited[0])
        stack, unvisited = [component_id], unvisited[1:]
        while stack:
            value = stack.pop()
            components[value] = component_id
            is_adjacent = np.bitwise_count(unvisited ^ np.uint64(value)) <= max_distance
            stack = stack + unvisited[is_adjacent].tolist()
            unvisited = unvisited[~is_adjacent]
    return components


def passes_luhn(digits: str) -> bool:
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0


def find_pii_spans(text: str | None) -> list[Span]:
    def extract_digits(value: str) -> str:
        return re.sub("[^0-9]", "", value)

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: all(int(octet) <= 255 for octet in value.split(".")),
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 16 <= len(extract_digits(value)) <= 19
            and passes_luhn(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def find_secret_spans(text: str | None) -> list[Span]:
    key_pattern = "(password|passwd|secret|token|api_?key)"
    rules = {
        "assign": (
            rf"""(?ai){key_pattern}["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            12,
        ),
        "access": ("AKIA[A-Z0-9]+", 0, 18),
        "hex": ("[0-9a-f]+", 0, 16),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in rules.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def format_spans(spans: Iterable[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def remove_duplicate_substrings(
    docs: Sequence[tuple[int, str | None]], window: int
) -> list[tuple]:
    """Return (doc_id, word count, removed word count, deduplicated text) for each document."""
    first_doc_ids, results = {}, []
    for doc_id, text in sorted(docs, key=lambda doc: doc[0]):
        words, removed = split_words(text), set()
        for i in range(len(words) - window + 1):
            if (
                first_doc_ids.setdefault(" ".join(words[i : i + window]), doc_id)
                < doc_id
            ):
                removed.update(range(i, i + window))
        deduplicated = " ".join(
            word for i, word in enumerate(words) if i not in removed
        )
        results.append((doc_id, len(words), len(removed), deduplicated))
    return sorted(results)


def compute_quality_metrics(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, characters in words, symbols, duplicate lines and words in repeated trigrams."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def find_nearest_neighbors(
    ids: np.ndarray, vectors: np.ndarray, k: int
) -> dict[int, list[int]]:
    """Return the top `k` other IDs by inner product for each ID divisible by 20."""
    neighbors = {}
    for row in np.flatnonzero(ids % 20 == 0):
        order = np.lexsort(
            (ids, -(vectors.astype(np.float64) * vectors[row]).sum(axis=1))
        )
        neighbors[int(ids[row])] = ids[order[order != row][:k]].tolist()
    return neighbors
