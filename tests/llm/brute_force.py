"""Brute-force reference implementations of the corpus operators."""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Sequence

import numpy as np
import xxhash


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def windows(sequence: Sequence[str], size: int) -> list[tuple[str, ...]]:
    return [tuple(sequence[i : i + size]) for i in range(len(sequence) - size + 1)]


def remove_repeated_spans(
    texts: Sequence[str | None], window_size: int
) -> list[list[str]]:
    counts = Counter(
        window for text in texts for window in windows(words(text), window_size)
    )
    result = []
    for sequence in map(words, texts):
        starts = [
            i
            for i, window in enumerate(windows(sequence, window_size))
            if counts[window] > 1
        ]
        duplicate_positions = {
            start + offset for start in starts for offset in range(window_size)
        }
        result.append(
            [word for i, word in enumerate(sequence) if i not in duplicate_positions]
        )
    return result


def simhash(text: str | None) -> int:
    sequence = words(lowercase_ascii(text))
    shingles = windows(sequence, min(3, len(sequence))) if sequence else []
    hashes = [
        xxhash.xxh64(" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def component_ids(ids: Sequence[int | None], adjacency: np.ndarray) -> list[int | None]:
    """Return the smallest id in each row's connected component. `adjacency` must be symmetric."""
    result = {}
    for row in range(len(ids)):
        if row not in result:
            members, frontier = {row}, [row]
            while frontier:
                unvisited = (
                    set(np.flatnonzero(adjacency[frontier.pop()]).tolist()) - members
                )
                members |= unvisited
                frontier += unvisited
            non_null_ids = (
                ids[member] for member in members if ids[member] is not None
            )
            result |= dict.fromkeys(members, min(non_null_ids, default=None))
    return [result[row] for row in range(len(ids))]


def build_hamming_adjacency(
    fingerprints: Sequence[int], max_distance: int
) -> np.ndarray:
    values = np.array([value % 2**64 for value in fingerprints], np.uint64)
    return np.bitwise_count(values[:, None] ^ values) <= max_distance


def group_by_cosine_similarity(rows: Sequence[tuple], min_cosine: float) -> list[tuple]:
    adjacency = np.zeros((len(rows), len(rows)), bool)
    indices_by_dim = defaultdict(list)
    for i, (_, vector) in enumerate(rows):
        if (
            vector
            and None not in vector
            and all(map(math.isfinite, vector))
            and any(vector)
        ):
            indices_by_dim[len(vector)].append(i)
    for indices in indices_by_dim.values():
        vectors = np.array([rows[i][1] for i in indices], np.float64)
        squared_norms = (vectors**2).sum(axis=1)
        cosines = vectors @ vectors.T / np.sqrt(np.outer(squared_norms, squared_norms))
        adjacency[np.ix_(indices, indices)] = cosines >= min_cosine
    np.fill_diagonal(adjacency, False)
    ids = [row[0] for row in rows]
    return list(zip(ids, adjacency.sum(axis=1).tolist(), component_ids(ids, adjacency)))


def measure_contamination(
    text: str,
    items: Sequence[tuple],
    window_size: int,
    ngram_size: int,
    min_overlap: float,
) -> tuple:
    """Return the matched word count and sorted matching item ids. Assumes plain lowercase words."""
    sequence = words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        length = min(window_size, len(words(item_text)))
        for item_window in windows(words(item_text), length):
            item_ngrams = set(enumerate(windows(item_window, min(ngram_size, length))))
            for start, doc_window in enumerate(windows(sequence, length)):
                overlap = item_ngrams & set(
                    enumerate(windows(doc_window, min(ngram_size, length)))
                )
                if len(overlap) >= min_overlap * len(item_ngrams):
                    matched_positions.update(range(start, start + length))
                    matched_ids.add(str(item_id))
    return len(matched_positions), sorted(matched_ids)


def tokens(text: str | None) -> list[str]:
    return [*words(lowercase_ascii(text)), " end"]


def count_ngrams(texts: Sequence[str | None], order: int) -> Counter:
    counts = Counter((token,) for text in texts for token in tokens(text))
    for length in range(2, order + 1):
        counts.update(
            ngram
            for text in texts
            for ngram in windows([" end", *tokens(text)], length)
        )
    return counts
