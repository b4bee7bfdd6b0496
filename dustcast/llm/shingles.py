"""Hashes of words and word shingles for whole batches of texts at once.

Everything is computed on arrays over the bytes of many texts, without a Python object per word.
Hashes have 64 bits and are the same on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
BATCH_BYTES = 1_000_000
_BASE = 0x9E3779B97F4A7C15
_random = np.random.default_rng(7)
_BYTE = _random.integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = _random.integers(1, 2**63, 64, np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all output bits; a bijection."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def powers(base: int, n: int) -> np.ndarray:
    """1, base, base squared and so on, modulo 2**64; at least ``n`` of them."""
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, 2 * BATCH_BYTES), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base]


def text_batches(batches: Iterator[pa.RecordBatch], id_column: int = 0, text_column: int = 1) -> Iterator[tuple[list, list[bytes]]]:
    """(ids, texts) with about a megabyte of text each; texts are UTF-8."""
    ids, texts, held = [], [], 0
    for batch in batches:
        for row in range(0, batch.num_rows, 256):
            part = batch.slice(row, 256)
            for doc_id, text in zip(part.column(id_column).to_pylist(), part.column(text_column).to_pylist()):
                ids.append(doc_id)
                texts.append(text or b"")
                held += len(texts[-1])
                if held >= BATCH_BYTES:
                    yield ids, texts
                    ids, texts, held = [], [], 0
    if ids:
        yield ids, texts


def word_hashes(texts: list[bytes], lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of all texts in a row, and where each text's words start (and the end).

    Words are runs of anything but ASCII white space; ``lower`` lower-cases A to Z first.
    """
    data = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)
    edges = np.flatnonzero(np.diff(SPACE[data])) + 1
    starts, ends = edges[::2], edges[1::2]
    values = (_BYTE[LOWER] if lower else _BYTE)[data]
    values *= powers(_BASE, len(data))[:len(data)]
    np.cumsum(values, out=values)
    inverse = powers(pow(_BASE, -1, 2**64), len(data))
    hashes = mix((values[ends - 1] - values[starts - 1]) * inverse[starts] + (ends - starts).astype(np.uint64))
    bounds = np.cumsum([0, *(len(text) + 1 for text in texts)])
    return hashes, np.searchsorted(starts, bounds)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each ``size`` consecutive words; of all words if there are fewer."""
    size = min(size, len(words))
    if not size:
        return words
    n = len(words) - size + 1
    total = np.full(n, size, np.uint64)
    for k in range(size):
        total += words[k:k + n] * _PLACE[k]
    return mix(total)


def shingle_sets(texts: list[bytes], size: int, lower: bool = True) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; none for texts without words."""
    words, bounds = word_hashes(texts, lower)
    whole = shingle_hashes(words, size)
    for start, end in zip(bounds[:-1], bounds[1:]):
        own = whole[start:end - size + 1] if end - start >= size else shingle_hashes(words[start:end], size)
        own = np.sort(own)
        yield own[np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))] if len(own) else own
