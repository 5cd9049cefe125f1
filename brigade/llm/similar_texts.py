"""Groups of texts whose sets of word shingles are nearly equal.

Two texts link when `100 * |A & B| >= percent * |A | B|` over their sets of distinct
`width`-word shingles. Every text gets the group that its links reach, directly or
through other texts. No link between different texts is lost:

1. Each set becomes a row of 64-bit parity words: a shingle flips one bit of one word.
   Two sets that differ in d shingles differ in at most d bits, hence in at most d
   words. Sizes within one band share the number of words, chosen above the largest d
   that a link allows, so linked texts agree on at least one word; each text only needs
   to offer its d + 1 fullest words, since both sides order them alike.
2. Texts that share a word are compared by a short parity sketch of the whole set, whose
   Hamming distance is again at most d. What passes forms small clusters.
3. Inside a cluster the sets themselves are intersected.

Texts with equal sets are one node from the start. Groups beyond `PART` rows or shingles
are cut into parts and every pair of parts is a task of its own. Shingles that a large
share of texts have are left out of the parity words (not of the comparison): leaving the
same shingles out everywhere can only lower the distance, so this costs no links.

Nodes are 64-bit hashes; among a billion different texts, the odds that any two share one
are about 3 in 100.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brigade.functions.components import connect
from brigade.llm.words import mix, small, text_slices, unused, word_blocks
from brigade.runtime import materialize

PART_ROWS = 20_000       # texts of one shared word that are compared in one task
PART_SHINGLES = 3_000_000
LINKS = 10_000           # links that a task passes on at once
COMMON_SHARE = 100       # common: in at least one of so many texts
COMMON_LEAST = 50        # and in no fewer texts than these
COUNTED = 2_000_000      # shingles that a task counts at once


@dataclass(frozen=True)
class Likeness:
    """When two texts link: shingle width in words, and the least percentage of shared shingles."""

    width: int = 5
    percent: int = 80

    def difference(self, sizes):
        """Most shingles in which linked sets with `sizes` shingles in total can differ."""
        return sizes * (100 - self.percent) // (100 + self.percent)

    def bands(self, n: int) -> Iterator[tuple[int, int]]:
        """(band, its largest size) of each band in which a set of n shingles takes part.

        A set near the upper end of its band also joins the next, where larger partners are.
        """
        low, band = 1, 0
        while (high := max(low + 1, low * 100 // self.percent + 1, low * 13 // 10)) <= n:
            low, band = high, band + 1
        yield band, high - 1
        if n * 100 >= self.percent * high:
            yield band + 1, max(high + 1, high * 100 // self.percent + 1, high * 13 // 10) - 1


def parity(shingles: np.ndarray, words: int) -> np.ndarray:
    """`words` 64-bit words in which every shingle flips one bit."""
    out = np.zeros(words, dtype=np.uint64)
    place = (shingles >> np.uint64(6)) % np.uint64(words)
    np.bitwise_xor.at(out, place.astype(np.intp), np.uint64(1) << (shingles & np.uint64(63)))
    return out


def sketch_level(sizes):
    """The sketch of a whole set of so many shingles has 2 to this power words: about one bit for each shingle."""
    return np.ceil(np.log2(np.maximum(sizes, 64) / 64)).astype(np.int64)


def sketches_of(rows: pd.DataFrame, level: int) -> np.ndarray:
    """The sketches of `rows`, none of them below `level`, shortened to that level: one row of words each.

    A sketch gives the next shorter one when its halves are combined.
    """
    own, out = sketch_level(rows["n_shingles"].to_numpy()), np.empty((len(rows), 1 << level), dtype=np.uint64)
    for longer in np.unique(own):
        at = np.flatnonzero(own == longer)
        words = np.frombuffer(b"".join(rows["fold"].to_numpy()[at]), dtype=np.uint64).reshape(len(at), -1)
        while words.shape[1] > 1 << level:
            half = words.shape[1] // 2
            words = words[:, :half] ^ words[:, half:]
        out[at] = words
    return out


def offered(shingles: np.ndarray, n: int, like: Likeness) -> np.ndarray:
    """Keys of the parity words by which a set of n shingles can be found."""
    keys = []
    for band, largest in like.bands(n):
        if most := like.difference(2 * largest):
            words = parity(shingles, most + most // 4 + 1)
            full = np.bitwise_count(words).astype(np.uint64) << np.uint64(56) | mix(words) >> np.uint64(8)
            reach = like.difference(n + min(largest, n * 100 // like.percent))
            top = np.argsort(~full, kind="stable")[: reach + 1]
            keys.append(mix(words[top] ^ mix(top.astype(np.uint64) + np.uint64(band << 40))))
    return np.concatenate(keys) if keys else np.empty(0, dtype=np.uint64)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text."""
    for block in word_blocks(texts):
        runs, begins = block.shingles(width)
        for a, b in zip(begins[:-1], begins[1:]):
            yield np.unique(runs[a:b])


def common_shingles(docs: DataFrame, width: int) -> np.ndarray:
    """Shingles that at least one in COMMON_SHARE texts have, counted over all texts.

    Copies within a task count once. A task counts COUNTED shingles at a time and passes on no counts below
    a quarter of that share, so only a shingle near the limit can be missed. At most COMMON_SHARE times the
    mean number of shingles can be that common.
    """
    least = max(COMMON_LEAST, docs.count() // COMMON_SHARE)

    def frequent(sets):
        shingle, n = np.unique(np.concatenate(sets), return_counts=True)
        often = (n > 1) & (4 * COMMON_SHARE * n >= len(sets))
        return pa.record_batch([pa.array(shingle[often].view(np.int64)), pa.array(n[often])], ["shingle", "n"])

    def each(batches):
        seen, sets, waiting = set(), [], 0
        for batch in batches:
            for found in shingle_sets(batch.column(0), width):
                if len(found) and (node := int(found.sum())) not in seen:
                    seen.add(node)
                    sets.append(found)
                    waiting += len(found)
                if waiting >= COUNTED:
                    yield frequent(sets)
                    sets, waiting = [], 0
        if sets:
            yield frequent(sets)

    counts = docs.select("text").mapInArrow(each, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    rows = counts.where(F.col("n") >= least).select("shingle").toPandas()
    return np.sort(rows["shingle"].to_numpy(dtype=np.int64).view(np.uint64))


def _sketches(like: Likeness, common: np.ndarray):
    def each(batches):
        seen = set()  # copies within a task need no keys of their own
        for batch in (part for whole in batches for part in text_slices(whole, "text")):
            rows = []
            for found in shingle_sets(batch.column("text"), like.width):
                if len(found):
                    node = int(mix(found.sum(keepdims=True)).view(np.int64)[0])
                    if node in seen:
                        rows.append((len(found), node, None, None))
                        continue
                    seen.add(node)
                    rare = found[~np.isin(found, common, assume_unique=True)] if len(common) else found
                    keys = offered(rare, len(found), like).view(np.int64)
                    rows.append((len(found), node, parity(found, 1 << int(sketch_level(len(found)))).tobytes(), keys))
                else:
                    rows.append((0, None, None, None))
            n, node, fold, keys = zip(*rows) if rows else ((), (), (), ())
            yield pa.record_batch(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(n, pa.int64()), pa.array(node, pa.int64()),
                 pa.array(fold, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "text_hash", "n_shingles", "node", "fold", "keys"])

    return each


def in_parts(df: DataFrame, group: str, weight, most: int) -> DataFrame:
    """Add `unit`: rows of one group meet in some unit, and no unit outweighs `2 * most` by much.

    A group within `most` is one unit; a heavier one is cut into parts by node, and each
    pair of parts is a unit.
    """
    parts = df.groupBy(group).agg(F.ceil(F.sum(weight) / F.lit(most)).cast("int").alias("parts"))
    mine = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                        lambda other: F.xxhash64(F.col(group), F.least(other, mine), F.greatest(other, mine)))
    return df.join(parts, group).withColumn("unit", F.explode(pairs)).drop("parts")


def reach(count: int, near) -> np.ndarray:
    """Label the members 0 to count - 1 by the first member of their group.

    `near(i, others)` tells which of `others` link to member i. A member that was reached
    is never compared again with those reached before it.
    """
    label, left = np.arange(count), np.arange(count)
    while len(left):
        first, left = left[0], left[1:]
        queue = [first]
        while queue and len(left):
            hit = near(queue.pop(), left)
            found = left[hit]
            label[found] = first
            queue.extend(found)
            left = left[~hit]
    return label


def near_sketches(folds: np.ndarray, sizes: np.ndarray, like: Likeness):
    """Which texts can link, judged by sketches of equal length."""
    def near(i, others):
        distance = np.bitwise_count(folds[others] ^ folds[i]).sum(axis=1)
        return distance <= like.difference(sizes[others] + sizes[i])

    return near


def near_sets(sets: list[np.ndarray], like: Likeness):
    """Which sets link: sketches as long as the sets ask for, then the sets themselves."""
    sizes = np.array([len(s) for s in sets])
    # linked sizes differ by less than half, so one of the two lengths that a set has fits both
    level = np.ceil(np.log2(np.maximum(sizes, 16) / 8)).astype(int)
    own = {k: (at := np.flatnonzero((level == k) | (level == k + 1)), np.stack([parity(sets[i], 1 << k) for i in at]))
           for k in {*level, *(level - 1)}}

    def near(i, others):
        hit = np.zeros(len(others), dtype=bool)
        for k in (level[i], level[i] - 1):
            at, sketch = own[k]
            can = np.flatnonzero((np.maximum(level[i], level[others]) == level[i]) & (level[others] == k)
                                 | (k == level[i]) & (level[others] == k + 1))
            if len(can):
                there = np.searchsorted(at, others[can])
                distance = np.bitwise_count(sketch[there] ^ sketch[np.searchsorted(at, i)]).sum(axis=1)
                hit[can] = distance <= like.difference(sizes[others[can]] + sizes[i])
        for k in np.flatnonzero(hit):
            both = len(np.intersect1d(sets[i], sets[others[k]], assume_unique=True))
            hit[k] = 100 * both >= like.percent * (sizes[i] + sizes[others[k]] - both)
        return hit

    return near


def _whole_units(batches) -> Iterator[pd.DataFrame]:
    """Rows sorted by unit, passed on so that each unit's rows come together."""
    rest = None
    for batch in batches:
        rows = pd.concat([rest, batch]) if rest is not None else batch
        if len(rows):
            last = rows["unit"].to_numpy() == rows["unit"].iloc[-1]
            rest = rows[last]
            if not last.all():
                yield rows[~last]
    if rest is not None and len(rest):
        yield rest


def _plausible(like: Likeness):
    """Links within each unit, by sketch: every row's node beside the first node of its group."""
    def links(rows: pd.DataFrame, level: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        node, size, unit = (rows[c].to_numpy() for c in ("node", "n_shingles", "unit"))
        folds = sketches_of(rows, level)
        begins = np.flatnonzero(np.concatenate(([True], unit[1:] != unit[:-1])))
        counts = np.diff(np.append(begins, len(unit)))
        # pairs, by far the most frequent, are compared all at once
        a = begins[counts == 2]
        close = np.bitwise_count(folds[a] ^ folds[a + 1]).sum(axis=1) <= like.difference(size[a] + size[a + 1])
        yield node[a[close]], node[a[close] + 1]
        for a, n in zip(begins[counts > 2], counts[counts > 2]):
            label = reach(n, near_sketches(folds[a:a + n], size[a:a + n], like))
            own = np.flatnonzero(label != np.arange(n))
            yield node[a + own], node[a + label[own]]

    def each(batches):
        for rows in _whole_units(batches):
            # every unit is compared by sketches as long as its smallest set has
            level = sketch_level(rows.groupby("unit")["n_shingles"].transform("min").to_numpy())
            found = [pair for k in np.unique(level) for pair in links(rows[level == k], int(k))]
            yield pd.DataFrame({"a": np.concatenate([x for x, _ in found]), "b": np.concatenate([y for _, y in found])}).drop_duplicates()

    return each


def _each_unit(batches) -> Iterator[pa.Table]:
    """The rows of one unit after another, from batches sorted by unit."""
    own, last = [], None
    for batch in batches:
        unit = batch.column("unit").to_numpy()
        begins = np.flatnonzero(np.concatenate((np.ones(min(len(unit), 1), dtype=bool), unit[1:] != unit[:-1])))
        for a, b in zip(begins, np.append(begins[1:], len(unit))):
            if own and unit[a] != last:
                yield pa.Table.from_batches(own)
                own = []
            own.append(batch.slice(a, b - a))
            last = unit[a]
    if own:
        yield pa.Table.from_batches(own)


def _linked(like: Likeness):
    """Links within each unit, by the shingle sets themselves."""
    def each(batches):
        a, b, waiting = [], [], 0
        for rows in _each_unit(batches):
            node, at = np.unique(rows.column("node").to_numpy(), return_index=True)
            sets = list(shingle_sets(rows.column("text").take(pa.array(at)), like.width))
            label = reach(len(node), near_sets(sets, like))
            moved = label != np.arange(len(node))
            a.append(node[moved])
            b.append(node[label[moved]])
            waiting += len(a[-1])
            if waiting >= LINKS:
                yield pa.record_batch([np.concatenate(a), np.concatenate(b)], ["a", "b"])
                a, b, waiting = [], [], 0
        if waiting:
            yield pa.record_batch([np.concatenate(a), np.concatenate(b)], ["a", "b"])

    return each


def similar_texts(docs: DataFrame, like: Likeness = Likeness(), part_rows: int = PART_ROWS,
                  part_shingles: int = PART_SHINGLES) -> DataFrame:
    """One row per row of `docs` (doc_id, text): doc_id, text_hash, n_shingles, group_node, component_id.

    `component_id` is the smallest doc_id that links reach, the row's own included; null
    ids are passed over. A text without words (or a null text) has no shingles, links with
    nothing, has no `group_node` and keeps its own doc_id. Repeated rows are kept.
    """
    docs = docs.select("doc_id", "text")
    common = common_shingles(docs, like.width)
    rows = materialize(docs.withColumn("text_hash", F.xxhash64("text")).mapInArrow(
        _sketches(like, common),
        "doc_id long, text_hash long, n_shingles long, node long, fold binary, keys array<long>"))
    nodes = rows.where("fold is not null").select("node", "n_shingles", "fold").dropDuplicates(["node"])

    # the same filter stands on both sides of the join below, so that one shuffle serves both
    keys = rows.select("node", F.explode("keys").alias("key")).where("key is not null").repartition("key")
    # near copies share many words: one of the words that the very same texts share is enough
    who = F.xxhash64("node")
    shared = keys.groupBy("key").agg(
        F.min("node").alias("low"), F.max("node").alias("high"), F.count("*").alias("n"),
        F.sum(F.shiftrightunsigned(who, 32)).alias("who"), F.sum(F.pmod(who, F.lit(1 << 32))).alias("else_who")).where("low < high")
    telling = shared.groupBy("low", "high", "n", "who", "else_who").agg(F.min("key").alias("key")).select("key")
    members = materialize(keys.join(telling, "key").distinct())
    met = in_parts(members, "key", F.lit(1), part_rows).join(nodes, "node")
    plausible = (met.select("unit", "node", "n_shingles", "fold").repartition("unit").sortWithinPartitions("unit")
                 .mapInPandas(_plausible(like), "a long, b long").distinct())

    clusters = connect(plausible)
    # one text of each node in a cluster
    wanted = rows.join(clusters, "node").groupBy("node", "root", "n_shingles").agg(
        F.min(F.struct("doc_id", "text_hash")).alias("text_of"))
    wanted = materialize(wanted.withColumn("text_key", F.xxhash64("text_of.doc_id", "text_of.text_hash")).drop("text_of"))
    units = materialize(in_parts(wanted, "root", "n_shingles", part_shingles).select("unit", "node", "text_key"))
    texts = docs.withColumn("text_key", F.xxhash64("doc_id", F.xxhash64("text"))).join(small(units), "text_key")
    links = (texts.select("unit", "node", "text").repartition("unit").sortWithinPartitions("unit")
             .mapInArrow(_linked(like), "a long, b long").distinct())
    groups = connect(links)

    placed = rows.select("doc_id", "text_hash", "n_shingles", "node").join(groups, "node", "left").select(
        "doc_id", "text_hash", "n_shingles", F.coalesce("root", "node").alias("group_node"))
    lowest = placed.where("group_node is not null").groupBy("group_node").agg(F.min("doc_id").alias("lowest"))
    return placed.join(lowest, "group_node", "left").select(
        "doc_id", "text_hash", "n_shingles", "group_node", F.coalesce("lowest", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, like: Likeness = Likeness()) -> DataFrame:
    """`docs` with one row of every group of similar texts: one with the lowest doc_id.

    Rows without words all stay. Null ids come last. Of rows that are alike in doc_id and text
    one stays.
    """
    key, place = unused(docs, "key"), unused(docs, "place")
    groups = materialize(similar_texts(docs, like).where("group_node is not null")
                         .select("group_node", "doc_id", "text_hash", F.xxhash64("doc_id", "text_hash").alias("key")))
    chosen = groups.groupBy("group_node").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_hash")).alias("kept"))
    chosen = chosen.select(F.xxhash64("kept.doc_id", "kept.text_hash").alias("key"))
    often = groups.groupBy("key").agg((F.count("*") > 1).alias("often"))
    chosen = materialize(chosen.join(often, "key").select(F.col("key").alias(key), "often"))

    wordless = F.coalesce(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(True))
    order = Window.partitionBy(key).orderBy(F.length("text"))
    worded = docs.where(~wordless).withColumn(key, F.xxhash64("doc_id", F.xxhash64("text")))
    once = worded.join(small(chosen.where("not often").select(key)), key, "left_semi").drop(key)
    repeated = (worded.join(small(chosen.where("often").select(key)), key, "left_semi")
                .withColumn(place, F.row_number().over(order)).where(F.col(place) == 1).drop(place, key))
    return docs.where(wordless).unionByName(once).unionByName(repeated)
