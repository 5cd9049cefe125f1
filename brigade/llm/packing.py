"""Packing of documents into token sequences of several lengths for training.

Windows come in tiers, each half as long as the one before. A document is routed to the
shortest window that holds it; one longer than the longest window fills as many of those as it
can first. The gap that a document leaves in its window is filled from the shorter tiers: by the
longest document that fits, and at the end by cutting one. So windows are full, and the last
tokens of a pool, fewer than a window, are cut into windows of the shorter lengths.

Every task packs its own documents, a pool of some million tokens at a time, so nothing is
shuffled and memory depends neither on the table nor on how rows are spread over tasks.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brigade.llm.byte_pairs import Codec
from brigade.llm.words import text_slices

LONGEST = 1024             # tokens in the longest window, a power of two
POOL_TOKENS = 2_000_000    # tokens that are packed together
STEP_TOKENS = 65_536       # tokens of one training step
END = 0                    # id that closes every document

Piece = tuple[int, int, int]  # document, first token, tokens


class Shelf:
    """Pieces shorter than a window, found by length."""

    def __init__(self, longest: int):
        self.of = [[] for _ in range(longest + 1)]
        self.lengths = 0  # one bit for each length that is there

    def put(self, piece: Piece) -> None:
        self.of[piece[2]].append(piece)
        self.lengths |= 1 << piece[2]

    def take(self, length: int) -> Piece:
        piece = self.of[length].pop()
        if not self.of[length]:
            self.lengths ^= 1 << length
        return piece

    def longest(self, most: int) -> int:
        """The greatest length there is up to `most`, or 0."""
        return max((self.lengths & ((2 << most) - 1)).bit_length() - 1, 0)

    def fill(self, gap: int) -> Iterator[Piece]:
        """Pieces for a gap: whole ones as long as any fits, then the front of a longer one."""
        while gap and self.lengths:
            if length := self.longest(gap):
                piece = self.take(length)
            else:
                shortest = (self.lengths & -self.lengths).bit_length() - 1
                number, start, length = self.take(shortest)
                self.put((number, start + gap, length - gap))
                piece = number, start, gap
            gap -= piece[2]
            yield piece


def pack(sizes: list[int], longest: int = LONGEST) -> list[tuple[int, list[Piece]]]:
    """Windows (length, pieces) that hold documents of `sizes` tokens, each token once and no padding."""
    windows, shelf = [], Shelf(longest)
    for number, size in enumerate(sizes):
        whole = size - size % longest
        windows += [(longest, [(number, start, longest)]) for start in range(0, whole, longest)]
        if size > whole:
            shelf.put((number, whole, size - whole))
    tier = longest
    while length := shelf.longest(longest):
        while tier >= 2 * length:
            tier //= 2
        pieces = [shelf.take(length)]
        pieces += shelf.fill(tier - length)
        total = sum(piece[2] for piece in pieces)
        if total == tier:
            windows.append((tier, pieces))
            continue
        # all that is left: cut at the powers of two that make up its length
        for power in (1 << n for n in range(tier.bit_length(), -1, -1) if total >> n & 1):
            own, room = [], power
            while room:
                number, start, size = pieces.pop(0)
                if size > room:
                    pieces.insert(0, (number, start + room, size - room))
                own.append((number, start, min(size, room)))
                room -= own[-1][2]
            windows.append((power, own))
    return windows


def deal_steps(windows: list[tuple[int, list[Piece]]], tokens: int = STEP_TOKENS) -> list[int]:
    """The step of each window: windows of one length, about `tokens` in all, with even attention work.

    The work of a window grows with the squares of its pieces. Windows are dealt to the steps by
    falling work, back and forth.
    """
    steps, first = [0] * len(windows), 0
    for length in sorted({length for length, _ in windows}, reverse=True):
        own = sorted((n for n, w in enumerate(windows) if w[0] == length), key=lambda n: (-sum(p[2] ** 2 for p in windows[n][1]), n))
        count = -(-len(own) * length // tokens)
        for place, n in enumerate(own):
            turn, at = divmod(place, count)
            steps[n] = first + (count - 1 - at if turn % 2 else at)
        first += count
    return steps


def pack_documents(docs: DataFrame, vocabulary_file: str, longest: int = LONGEST, pool: int = POOL_TOKENS) -> DataFrame:
    """One row for each piece of a document in a training sequence.

    doc_id, start (tokens of the document before the piece), length, ids (binary, the piece's token ids as
    little-endian 32-bit integers), doc_tokens (the document's, with the id END that closes it),
    sequence_id, offset (tokens of the sequence before the piece), window (the sequence's length, a power of
    two up to `longest`) and step_id, sequences of one length to be trained on together.

    Sequences have no padding. A null or empty text is only the closing id. Repeated rows are documents of
    their own, null ids are kept, other columns of `docs` (doc_id, text) are left out. An empty table gives no rows.
    """
    data = docs.sparkSession.sparkContext.broadcast(Path(vocabulary_file).read_bytes())
    schema = T.StructType([docs.schema["doc_id"], *(T.StructField(name, kind) for name, kind in (
        ("start", T.LongType()), ("length", T.LongType()), ("ids", T.BinaryType()), ("doc_tokens", T.LongType()),
        ("sequence_id", T.LongType()), ("offset", T.LongType()), ("window", T.IntegerType()), ("step_id", T.LongType())))])

    def packed(keys: list[pa.Array], ids: list[np.ndarray], sequence: int, step: int) -> tuple[pa.RecordBatch, int, int]:
        windows = pack([len(own) for own in ids], longest)
        steps = deal_steps(windows)
        rows = [(number, start, length, ids[number][start:start + length].tobytes(), len(ids[number]), sequence + n, window, step + steps[n])
                for n, (window, pieces) in enumerate(windows) for number, start, length in pieces]
        number, start, length, data, tokens, own, window, steps_of = zip(*rows)
        length = np.array(length, dtype=np.int64)
        before = np.cumsum(length) - length
        heads = np.flatnonzero(np.diff(own, prepend=-1))
        offset = before - np.repeat(before[heads], np.diff(np.append(heads, len(own))))
        batch = pa.record_batch([
            pa.concat_arrays(keys).take(pa.array(number)), pa.array(start, pa.int64()), pa.array(length), pa.array(data, pa.binary()),
            pa.array(tokens, pa.int64()), pa.array(own, pa.int64()), pa.array(offset), pa.array(window, pa.int32()), pa.array(steps_of, pa.int64())], schema.names)
        return batch, sequence + len(windows), step + max(steps) + 1

    def each(batches):
        codec = Codec.of(data.value)
        sequence = step = TaskContext.get().partitionId() << 33
        keys, ids, waiting = [], [], 0
        for batch in batches:
            for part in text_slices(batch, "text"):
                keys.append(part.column("doc_id"))
                found = [np.append(codec.encode(t or ""), np.int32(END)).astype("<i4") for t in part.column("text").to_pylist()]
                ids += found
                waiting += sum(map(len, found))
                if waiting >= pool:
                    rows, sequence, step = packed(keys, ids, sequence, step)
                    yield rows
                    keys, ids, waiting = [], [], 0
        if ids:
            yield packed(keys, ids, sequence, step)[0]

    return docs.select("doc_id", F.col("text")).mapInArrow(each, schema)
