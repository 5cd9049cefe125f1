"""Words and shingles of whole Arrow text columns as 64-bit hashes.

A word is a run of bytes other than space and the ASCII controls 9 to 13. Texts are
hashed about a quarter megabyte at a time, so memory stays bounded by the longest text.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 250_000
BROADCAST_ROWS = 1_000_000
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def unused(df, name: str) -> str:
    """`name`, with underscores in front until no column of `df` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def small(df: DataFrame) -> DataFrame:
    """`df`, a stored table of a few numbers, marked for broadcast if it has at most BROADCAST_ROWS rows.

    Texts then need no shuffle to meet it; beyond that size Spark joins both sides by key.
    """
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def text_slices(batch: pa.RecordBatch, text: str, size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about `size` bytes of text, so that what a task makes of them stays small."""
    ends = np.cumsum(pa.compute.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    begin = 0
    while begin < len(ends):
        before = ends[begin - 1] if begin else 0
        stop = max(begin + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield batch.slice(begin, stop - begin)
        begin = stop


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; a bijection, so it adds no collisions."""
    x = np.asarray(x, dtype=np.uint64).copy()
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64))
RADIX = np.uint64(0x9E3779B97F4A7C15)


def powers(n: int) -> np.ndarray:
    """RADIX to the powers 0 to n - 1, modulo 2**64."""
    out = np.full(max(n, 1), RADIX, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


@dataclass
class Words:
    """Words of consecutive texts: text i owns words `first[i]` to `first[i + 1] - 1`."""

    row: int              # number of the block's first text within its batch
    data: np.ndarray      # the texts' bytes, one after the other
    text_at: np.ndarray   # where each text starts in `data`, and its end
    starts: np.ndarray    # where each word starts in `data`
    first: np.ndarray
    place: np.ndarray     # of each byte, counted from the start of its word
    lower: bool
    space: np.ndarray     # which bytes separate words

    def __len__(self) -> int:
        return len(self.first) - 1

    def hashes(self, prefix: int = 0) -> np.ndarray:
        """One hash per word, or per word's first `prefix` bytes."""
        if not len(self.starts):
            return np.empty(0, dtype=np.uint64)
        own = self.data[self.starts[0]:]
        code = BYTE_CODE[LOWER[own] if self.lower else own]
        code[self.space[own]] = 0
        if prefix:
            code[self.place >= prefix] = 0
        code *= powers(int(self.place.max()) + 1)[self.place]
        return mix(np.add.reduceat(code, self.starts - self.starts[0]))

    def shingles(self, width: int, hashes: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of `width` words, and where each text's runs begin.

        A text with fewer words has its whole sequence as one run; one without words has none.
        """
        h = self.hashes() if hashes is None else hashes
        n = np.diff(self.first)
        runs = np.where(n >= width, n - width + 1, np.minimum(n, 1))
        begins = np.concatenate(([0], np.cumsum(runs)))
        # place of each run's first word
        at = np.arange(begins[-1]) + np.repeat(self.first[:-1] - begins[:-1], runs)
        length = np.repeat(np.minimum(n, width), runs)
        out = np.zeros(begins[-1], dtype=np.uint64)
        padded = np.concatenate((h, np.zeros(width, dtype=np.uint64)))
        for k in range(width):
            out = out * RADIX + np.where(k < length, padded[at + k], np.uint64(0))
        return mix(out + length.astype(np.uint64)), begins


def word_blocks(texts: pa.Array, lower: bool = True, space: np.ndarray = IS_SPACE) -> Iterator[Words]:
    """Split a text column into blocks of consecutive texts; a null counts as empty."""
    texts = pa.array(texts) if not isinstance(texts, (pa.Array, pa.ChunkedArray)) else texts
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.empty(0, dtype=np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + BLOCK_BYTES, side="right")) - 1)
        own = data[ends[row]:ends[stop]]
        at = ends[row:stop + 1] - ends[row]
        between = space[own]
        start = ~between
        start[1:] &= between[:-1]
        heads = at[:-1][at[:-1] < len(own)]
        start[heads] = ~between[heads]
        starts = np.flatnonzero(start)
        first = np.searchsorted(starts, at)
        spans = np.diff(np.append(starts, len(own)))
        place = np.arange(spans.sum()) - np.repeat(np.cumsum(spans) - spans, spans)
        yield Words(row, own, at, starts, first, place, lower, space)
        row = stop
