"""Words, word hashes and word shingles of whole Arrow text columns, in numpy.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased.
A batch is worked on as one byte array, in blocks that end between texts, so
memory stays bounded by the block size and the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 4 << 20
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: For words without punctuation: every ASCII byte but letters and digits separates.
PUNCTUATION = np.array([x < 128 and not chr(x).isalnum() for x in range(256)])
_random = np.random.default_rng(20240229)
#: A random value for each byte (upper case as lower case) and odd factors for places in a word and a shingle.
_BYTE = _random.integers(1, 2**63, 256, np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_PLACE = _random.integers(1, 2**63, 4096, np.uint64) | np.uint64(1)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that any of their bits can serve as a hash."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def text_blocks(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, UTF-8 bytes, offset of each text and the end) for runs of whole texts; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word, and for each text the index of its first word (then the end)."""
    starts, ends = word_spans(data, offsets)
    return span_hashes(data, starts, ends), np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; spans are not empty and A-Z count as a-z."""
    hashes = np.zeros(len(starts), np.uint64)
    step = 1 << 15
    for i in range(0, len(starts), step):
        s, e = starts[i : i + step], ends[i : i + step]
        low, high = s[0], e[-1]
        values = _BYTE[data[low:high]]
        place = np.arange(high - low, dtype=np.int32)
        place -= np.repeat((s - low).astype(np.int32), np.diff(s, append=high))
        place &= 4095
        values *= _PLACE[place]
        # Every other sum is that of the bytes between two spans.
        cuts = np.stack([s, e], axis=1).ravel() - low
        hashes[i : i + step] = np.add.reduceat(np.append(values, np.uint64(0)), cuts)[::2] + (e - s).astype(np.uint64)
    return mix(hashes)


def word_spans(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end byte of each word; a text's edge ends a word."""
    inside = ~breaks[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside))
    after = np.concatenate((inside, [False]))
    return np.flatnonzero(after & (~before | edge)), np.flatnonzero(before & (~after | edge))


def word_runs(words: np.ndarray, k: int = 5) -> np.ndarray:
    """Hash of the ``k`` words from each place of one text; fewer words make one run, none make none."""
    if not len(words):
        return words
    n = min(k, len(words))
    runs = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        runs += words[i : i + len(runs)] * _PLACE[i]
    return mix(runs)


def shingles(words: np.ndarray, k: int = 5) -> np.ndarray:
    """Sorted hashes of one text's distinct runs of ``k`` words."""
    return np.unique(word_runs(words, k))
