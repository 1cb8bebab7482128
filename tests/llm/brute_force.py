"""Brute-force reference implementations of the operators, for inputs that fit in memory."""

import re
from collections import Counter
from itertools import groupby

import numpy as np
import xxhash


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(sequence, size):
    return [sequence[start : start + size] for start in range(len(sequence) - size + 1)]


def coverage_mask(flags, size, length):
    """Return a boolean mask over ``length`` positions, marking those covered by a flagged window."""
    mask = np.zeros(length, bool)
    for start in np.flatnonzero(flags):
        mask[start : start + size] = True
    return mask.tolist()


def text_counts(text):
    words = tuple(split_words(text))
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigram_counts = Counter(sliding_windows(words, 3))
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": sum(
            coverage_mask(
                [trigram_counts[trigram] > 1 for trigram in sliding_windows(words, 3)],
                3,
                len(words),
            )
        ),
    }


def dedup_passages(docs, size):
    """Return (id, word count, removed word count, remaining text) for each (id, text) pair."""
    min_doc_ids = {}
    for doc_id, text in docs:
        for window in (
            sliding_windows(tuple(split_words(text)), size)
            if doc_id is not None
            else ()
        ):
            min_doc_ids[window] = min(doc_id, min_doc_ids.get(window, doc_id))
    results = []
    for doc_id, text in docs:
        words = tuple(split_words(text))
        is_duplicate = [
            doc_id is not None and min_doc_ids[window] < doc_id
            for window in sliding_windows(words, size)
        ]
        mask = coverage_mask(is_duplicate, size, len(words))
        results.append(
            (
                doc_id,
                len(words),
                sum(mask),
                " ".join(w for w, removed in zip(words, mask) if not removed),
            )
        )
    return results


def dedup_byte_windows(docs, size):
    """Return (id, byte count, removed run count, remaining bytes) for each (id, text) pair."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    # Count 128-bit digests because storing the windows themselves would take gigabytes.
    counts = Counter(
        xxhash.xxh128_digest(window)
        for _, data in encoded
        for window in sliding_windows(data, size)
    )
    results = []
    for doc_id, data in encoded:
        mask = coverage_mask(
            [
                counts[xxhash.xxh128_digest(window)] > 1
                for window in sliding_windows(data, size)
            ],
            size,
            len(data),
        )
        n_runs = sum(removed for removed, _ in groupby(mask))
        results.append(
            (
                doc_id,
                len(data),
                n_runs,
                bytes(byte for byte, removed in zip(data, mask) if not removed),
            )
        )
    return results


def simhash(text, size=3):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = sliding_windows(words, size) or [words] * bool(words)
    hashes = np.array(
        [
            xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
            for shingle in shingles
        ],
        "u8",
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def components(ids, adjacency):
    """Return the minimum id in each row's connected component, given a symmetric adjacency matrix."""
    component_ids = {}
    unvisited = set(range(len(ids)))
    while unvisited:
        members = [unvisited.pop()]
        for member in members:
            neighbors = unvisited.intersection(
                np.flatnonzero(adjacency[member]).tolist()
            )
            unvisited -= neighbors
            members += neighbors
        component_ids.update(
            dict.fromkeys(members, min(ids[member] for member in members))
        )
    return [component_ids[row] for row in range(len(ids))]


def hamming_components(ids, fingerprints, max_distance=3):
    fingerprints = np.array(fingerprints, np.uint64)
    return components(
        ids,
        [np.bitwise_count(fingerprints ^ fp) <= max_distance for fp in fingerprints],
    )


def cosine_groups(ids, vectors, min_cosine):
    """Return (id, edge count, component id, kept flag) for each vector."""
    vectors = np.array(vectors, np.float64)
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = vectors @ vectors.T / np.outer(norms, norms) >= min_cosine
    np.fill_diagonal(adjacency, False)
    rows = zip(ids, adjacency.sum(axis=1).tolist(), components(ids, adjacency))
    return [
        (vec_id, degree, component_id, vec_id == component_id)
        for vec_id, degree, component_id in rows
    ]


def pattern_spans(text):
    """Return (kind, start, end) for each secret matched by the fixed regex patterns."""
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    text = text or ""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(m[2]) >= 8
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 16
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])
