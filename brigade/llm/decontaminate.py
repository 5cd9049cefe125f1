"""Documents that hold passages of a benchmark.

A document is read through windows as long as each benchmark item. Windows and items get a
64-bit fingerprint of their weighted word shingles (SimHash). The fingerprint is cut into five
blocks; within a distance of RADIUS at least one block differs in at most a fifth of that many
bits, so listing each item under all such block values finds every item within the radius. The
pairs found are then compared by the weighted share of common shingles.

A window can only be similar if enough of its weight lies in shingles that the benchmark has,
so fingerprints are made of those windows alone.
"""

from dataclasses import dataclass, field
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from brigade.llm.words import IS_SPACE, mix, word_blocks
from brigade.runtime import materialize

WIDTH = 5            # words in a shingle
SIMILAR = 0.8        # least weighted share of common shingles
RADIUS = 19          # two texts at SIMILAR differ in 10 of 64 bits on average, in over 19 about once in a thousand
BLOCKS = ((0, 13), (13, 13), (26, 13), (39, 13), (52, 12))  # first bit and length
ITEMS = 4_000        # benchmark items held in memory at once
WINDOWS = 2_000      # places of a text whose windows are looked up at once

# Punctuation separates words here, so that quotes and commas around a passage do not matter.
SEPARATORS = IS_SPACE | np.isin(np.arange(256), np.frombuffer(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~", dtype=np.uint8))


def fingerprints(shingles: np.ndarray, weights: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """SimHash of each stretch `begins` to `ends` of weighted shingles."""
    bits = (mix(shingles)[:, None] >> np.arange(64, dtype=np.uint64)) & np.uint64(1)
    votes = np.concatenate((np.zeros((1, 64)), np.cumsum((bits.astype(np.float64) * 2 - 1) * weights[:, None], axis=0)))
    return np.packbits(votes[ends] - votes[begins] > 0, axis=1, bitorder="little").view(np.uint64)[:, 0]


def next_same(shingles: np.ndarray) -> np.ndarray:
    """For each shingle the place where it comes next, or a place beyond every window."""
    order = np.argsort(shingles, kind="stable")
    out = np.full(len(shingles), 2 * len(shingles) + 1)
    same = shingles[order[1:]] == shingles[order[:-1]]
    out[order[:-1][same]] = order[1:][same]
    return out


def distinct_weight(at: np.ndarray, again: np.ndarray, weight: np.ndarray, begins: np.ndarray, length: int) -> np.ndarray:
    """Weight of the shingles at places `at` within each window of `length` from `begins`, repeated ones once.

    `again` tells where each comes next; one that comes again within the window is left out.
    """
    def before(places, weights, limit):
        order = np.argsort(places, kind="stable")
        return np.concatenate(([0.0], np.cumsum(weights[order])))[np.searchsorted(places[order], limit)]

    found = before(at, weight, begins + length) - before(at, weight, begins)
    twice = again - at < length
    if twice.any():
        at, again, weight = at[twice], again[twice], weight[twice]
        found -= before(again - length + 1, weight, begins + 1) - before(at, weight, begins)
    return found


@dataclass
class Benchmark:
    """Items ready for lookup by fingerprint."""

    ids: np.ndarray
    sets: list[np.ndarray]
    known: np.ndarray            # all shingles of the items, and those that several items of the whole benchmark have, sorted
    weight: np.ndarray           # of each: rare ones weigh more
    mine: np.ndarray             # whether the items here have it
    unknown: float               # weight of any other shingle
    total: np.ndarray            # weight of each item's shingles
    prints: np.ndarray
    under: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)
    low_bits: np.ndarray = field(default_factory=lambda: np.zeros(1 << 20, dtype=bool))  # of the known shingles

    @classmethod
    def of(cls, ids: list, texts: list[str], shared: tuple[int, np.ndarray, np.ndarray] | None = None) -> "Benchmark":
        """`shared` is what `shared_shingles` tells of the whole benchmark, if these items are a piece of it."""
        found = []
        for block in word_blocks(pa.array(texts, pa.string()), space=SEPARATORS):
            runs, begins = block.shingles(WIDTH)
            found += [runs[a:b] for a, b in zip(begins[:-1], begins[1:])]
        keep = [n for n, runs in enumerate(found) if len(runs)]
        ids, runs = np.array(ids, dtype=object)[keep], [found[n] for n in keep]
        sets = [np.unique(r) for r in runs]
        known, often = np.unique(np.concatenate([np.empty(0, np.uint64), *sets]), return_counts=True)
        items, mine = len(runs), np.ones(len(known), dtype=bool)
        if shared is not None:
            items, several, times = shared
            here, known = known, np.union1d(known, several)
            often, mine = np.ones(len(known), dtype=np.int64), np.isin(known, here, assume_unique=True)
            often[np.searchsorted(known, several)] = times
        own = cls(ids, sets, known, 1 + np.log(items / often), mine, 1 + np.log(max(items, 1)), np.empty(0), np.empty(0, np.uint64))
        own.total = np.array([own.weigh(one)[0].sum() for one in sets])
        own.low_bits[(known[mine] & np.uint64(0xFFFFF)).astype(np.intp)] = True
        if len(runs):
            ends = np.cumsum([len(r) for r in runs])
            flat = np.concatenate(runs)
            own.prints = fingerprints(flat, own.weigh(flat)[0], ends - [len(r) for r in runs], ends)
        for first, length in BLOCKS:
            near = [sum((1 << b for b in flipped), 0) for n in range(RADIUS // len(BLOCKS) + 1) for flipped in combinations(range(length), n)]
            value = ((own.prints >> np.uint64(first)) & np.uint64((1 << length) - 1)).astype(np.int64)
            listed = (value[:, None] ^ np.array(near)[None, :]).ravel()
            order = np.argsort(listed, kind="stable")
            own.under.append((np.searchsorted(listed[order], np.arange((1 << length) + 1)), (order // len(near)).astype(np.int32)))
        return own

    def weigh(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The weight of each shingle, and whether the items here have it."""
        if not len(self.known):
            return np.full(len(shingles), self.unknown), np.zeros(len(shingles), dtype=bool)
        at = np.minimum(np.searchsorted(self.known, shingles), len(self.known) - 1)
        has = self.known[at] == shingles
        return np.where(has, self.weight[at], self.unknown), has & self.mine[at]

    def places(self, shingles: np.ndarray) -> np.ndarray:
        """Where `shingles` are ones that the benchmark has."""
        at = np.flatnonzero(self.low_bits[(shingles & np.uint64(0xFFFFF)).astype(np.intp)])
        return at[self.weigh(shingles[at])[1]]

    def within(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs (place in `prints`, item) whose fingerprints differ in at most RADIUS bits."""
        pairs = []
        for (first, length), (begins, items) in zip(BLOCKS, self.under):
            value = ((prints >> np.uint64(first)) & np.uint64((1 << length) - 1)).astype(np.int64)
            listed = begins[value + 1] - begins[value]
            place = np.repeat(np.arange(len(prints)), listed)
            item = items[np.arange(listed.sum()) + np.repeat(begins[value] - np.cumsum(listed) + listed, listed)]
            near = np.bitwise_count(self.prints[item] ^ prints[place]) <= RADIUS
            pairs.append(place[near] * len(self.prints) + item[near])
        return np.divmod(np.unique(np.concatenate(pairs)), len(self.prints))

    def leaks(self, shingles: np.ndarray) -> dict[int, tuple[float, int, int]]:
        """Items in a document: number to (similarity, first shingle, shingles), the most similar window of each."""
        best: dict[int, tuple[float, int, int]] = {}
        weight, has = self.weigh(shingles)
        if not has.any():
            return best
        place, again = np.arange(len(shingles)), next_same(shingles)
        known = np.flatnonzero(has)
        of_item: dict[int, np.ndarray] = {}
        for length in sorted({min(len(s), len(shingles)) for s in self.sets}):
            begins = np.arange(len(shingles) - length + 1)
            total = distinct_weight(place, again, weight, begins, length)
            shared = distinct_weight(known, again[known], weight[known], begins, length)
            can = begins[shared >= SIMILAR * total - 1e-9]
            # windows far apart in a long text are looked up apart, as what lies between them takes memory
            for some in np.split(can, np.flatnonzero(np.diff(can // WINDOWS)) + 1) if len(can) else ():
                low, high = some[0], some[-1] + length
                window, item = self.within(fingerprints(shingles[low:high], weight[low:high], some - low, some - low + length))
                own, other = total[some[window]], self.total[item]
                fits = np.minimum(own, other) >= SIMILAR * np.maximum(own, other) - 1e-9
                window, item = window[fits], item[fits]
                for number in np.unique(item).tolist():
                    if number not in of_item:
                        of_item[number] = known[np.isin(shingles[known], self.sets[number])]
                    at, begin = of_item[number], some[window[item == number]]
                    both = distinct_weight(at, again[at], weight[at], begin, length)
                    similar = np.round(both / (total[begin] + self.total[number] - both), 9)
                    most = int(similar.argmax())
                    if similar[most] >= SIMILAR and similar[most] > best.get(number, (0,))[0]:
                        best[number] = (float(similar[most]), int(begin[most]), length)
        return best


def shared_shingles(items: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """How many items have words, the shingles that several items have, sorted, and in how many each occurs.

    A shingle of one item weighs as much as one that the benchmark lacks, so it needs no count.
    """
    def each(batches):
        for batch in batches:
            for block in word_blocks(batch.column("text"), space=SEPARATORS):
                runs, begins = block.shingles(WIDTH)
                sets = [np.unique(runs[a:b]) for a, b in zip(begins[:-1], begins[1:]) if b > a]
                # the first shingle of each item stands for the item
                heads = np.concatenate([np.empty(0, np.int64), *(np.arange(len(one)) == 0 for one in sets)]).astype(np.int64)
                yield pa.record_batch([pa.array(np.concatenate([np.empty(0, np.uint64), *sets]).view(np.int64)), pa.array(heads)], ["shingle", "items"])

    counts = materialize(items.select("text").mapInArrow(each, "shingle long, items long")
                         .groupBy("shingle").agg(F.count("*").alias("times"), F.sum("items").alias("items")))
    several = counts.where("times > 1").select("shingle", "times").toPandas()
    shingles = several["shingle"].to_numpy(dtype=np.int64).view(np.uint64)
    order = np.argsort(shingles)
    return counts.agg(F.sum("items")).first()[0] or 0, shingles[order], several["times"].to_numpy(dtype=np.int64)[order]


def _passes(docs: DataFrame, benchmark: DataFrame, most: int):
    """The benchmark in shared pieces of about `most` items, which weigh shingles alike."""
    items = benchmark.where("text is not null").select("item_id", "text").distinct()
    passes = max(1, -(-items.count() // most))
    shared = shared_shingles(items) if passes > 1 else None
    for number in range(passes):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == number).collect()
        yield docs.sparkSession.sparkContext.broadcast(Benchmark.of([r["item_id"] for r in rows], [r["text"] for r in rows], shared))


def _leaks(texts: pa.Array, own: Benchmark):
    """(number of the text, words in it, its leaks) for each text that holds an item."""
    for block in word_blocks(texts, space=SEPARATORS):
        runs, begins = block.shingles(WIDTH)
        for n in np.unique(np.searchsorted(begins, own.places(runs), side="right") - 1):
            if found := own.leaks(runs[begins[n]:begins[n + 1]]):
                yield block.row + n, int(block.first[n + 1] - block.first[n]), found


def find_leaks(docs: DataFrame, benchmark: DataFrame, most: int = ITEMS) -> DataFrame:
    """One row per document and benchmark item that it holds.

    doc_id, item_id, similarity (0.8 to 1), first_word (from 0) and n_words of the most similar
    window. Clean documents have no row, nor do null or empty texts. Items with fewer than
    WIDTH words match as a whole. `benchmark` (item_id, text) is taken about `most` items at a time, each
    time with one pass over `docs`. Repeated rows give repeated results.
    """
    item = benchmark.schema["item_id"].dataType
    schema = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("item_id", item), T.StructField("similarity", T.DoubleType()),
                           T.StructField("first_word", T.LongType()), T.StructField("n_words", T.LongType())])
    kinds = to_arrow_schema(schema)

    def each(shared):
        def search(batches):
            own = shared.value
            for batch in batches:
                ids = batch.column("doc_id").to_pylist()
                found = [(ids[n], own.ids[item], similarity, first, min(length + WIDTH - 1, words))
                         for n, words, leaks in _leaks(batch.column("text"), own)
                         for item, (similarity, first, length) in sorted(leaks.items())]
                yield pa.record_batch([pa.array(c, kind.type) for c, kind in zip(list(zip(*found)) or [()] * 5, kinds)], schema=kinds)

        return search

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return reduce(DataFrame.unionByName, (rows.mapInArrow(each(shared), schema) for shared in _passes(docs, benchmark, most)))


def mark_leaks(docs: DataFrame, benchmark: DataFrame, name: str = "leaky") -> DataFrame:
    """`docs` with column `name` (boolean): whether the text holds a benchmark item. An older one of that name goes."""
    docs = docs.drop(name).withColumn(name, F.lit(False))
    columns = docs.schema

    def each(shared):
        def search(batches):
            for batch in batches:
                leaky = batch.column(name).to_numpy(zero_copy_only=False).copy()
                leaky[[n for n, _, _ in _leaks(batch.column("text"), shared.value)]] = True
                yield batch.set_column(batch.num_columns - 1, name, pa.array(leaky))

        return search

    for shared in _passes(docs, benchmark, ITEMS):
        docs = docs.mapInArrow(each(shared), columns)
    return docs
