"""Rules for text quality: plain measures, and likeness to a trusted part of the corpus.

Single words and word pairs are counted by their 64-bit hashes. How often each stands in trusted
texts and in the whole corpus gives its log-likelihood ratio; a text's ratio is the mean over its
words and pairs, so length does not matter. Every text is held against the same threshold:
nothing is drawn at random.

Common words and pairs make up most of a text, so their ratios are sent to every task. All others
are dealt out by hash, and the tasks that count them send back one sum per text. A sample tells
which are common; it decides the way that a count takes, not its value.
"""

from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brigade.llm.similar_texts import small
from brigade.llm.words import IS_SPACE, Words, word_blocks
from brigade.runtime import materialize

LEAST_RATIO = -0.15
PRIOR = 5.0              # a word or pair expected less often than this says little
COMMON = 1 << 18         # words and pairs whose ratios are sent to every task
COMMON_SAMPLE = 5_000    # texts from which they are taken
PART_GRAMS = 4_000_000   # other words and pairs counted in one task
TURNS = 2                # the parts are counted in so many turns, so that a shuffle holds only some of them
UNIT = 1 << 24           # ratios are added up as whole numbers of 1 / UNIT, so that order does not matter
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", dtype=np.uint8))


def grams(block: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every word and word pair, and the text that each belongs to."""
    words = block.hashes()
    pairs, begins = block.shingles(2, words)
    of_word = np.repeat(np.arange(len(block)), np.diff(block.first))
    of_pair = np.repeat(np.arange(len(block)), np.diff(begins))
    return np.concatenate((words, pairs)), np.concatenate((of_word, of_pair))


def _sums(mask: np.ndarray, at: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(mask)))
    return total[at[1:]] - total[at[:-1]]


def measures(block: Words) -> dict[str, np.ndarray]:
    """The plain measures of each text; see `score_texts`."""
    characters = ((block.data & 0xC0) != 0x80) & ~IS_SPACE[block.data]
    runs, begins = block.shingles(3)
    lines, repeats = [], []
    for n in range(len(block)):
        own = [x for x in block.data[block.text_at[n]:block.text_at[n + 1]].tobytes().split(b"\n") if x.strip(b" \t\x0b\x0c\r")]
        lines.append(len(own) - len(set(own)) if len(own) > 1 else 0)
        words, mine = block.first[n + 1] - block.first[n], runs[begins[n]:begins[n + 1]]
        covered = np.zeros(words, dtype=bool)
        if words > 3:
            _, which, counts = np.unique(mine, return_inverse=True, return_counts=True)
            again = counts[which] > 1
            for k in range(3):
                covered[k:words - 2 + k] |= again
        repeats.append(int(covered.sum()))
    return dict(zip(MEASURES, (np.diff(block.first), _sums(characters, block.text_at), _sums(SYMBOLS[block.data], block.text_at),
                               np.array(lines), np.array(repeats))))


def common_grams(docs: DataFrame, most: int) -> np.ndarray:
    """The `most` most frequent words and pairs of some thousand texts, sorted by hash."""
    def each(batches):
        for batch in batches:
            for block in word_blocks(batch.column("text"), lower=False):
                found, n = np.unique(grams(block)[0], return_counts=True)
                yield pa.record_batch([pa.array(found.view(np.int64)), pa.array(n)], ["gram", "n"])

    some = docs.select("text").sample(min(1.0, COMMON_SAMPLE / max(docs.count(), 1)), seed=0)
    rows = (some.mapInArrow(each, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).where("n > 1")
            .orderBy(F.desc("n"), "gram").limit(most).select("gram").toPandas())
    return np.sort(rows["gram"].to_numpy(dtype=np.int64).view(np.uint64))


def places(common: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Where `common` has each of `found`; its length for those that it lacks."""
    if not len(common):
        return np.zeros(len(found), dtype=np.intp)
    at = np.searchsorted(common, found)
    return np.where(common[np.minimum(at, len(common) - 1)] == found, at, len(common))


def units(whole: np.ndarray, good: np.ndarray, share: float) -> np.ndarray:
    """Log-likelihood ratios, in UNITs, of what the corpus has `whole` times and trusted texts `good` times.

    `share` is the trusted texts' part of all words and pairs.
    """
    return np.rint(np.log((good + PRIOR) / (whole * share + PRIOR)) * UNIT).astype(np.int64)


def count_common(docs: DataFrame, common: np.ndarray) -> np.ndarray:
    """How often the corpus and its trusted texts have each of `common`, and last all other words and pairs."""
    def each(batches):
        counts = np.zeros((2, len(common) + 1), dtype=np.int64)
        for batch in batches:
            good = batch.column("trusted").to_numpy(zero_copy_only=False)
            for block in word_blocks(batch.column("text"), lower=False):
                found, text = grams(block)
                at = places(common, found)
                counts[0] += np.bincount(at, minlength=len(common) + 1)
                counts[1] += np.bincount(at[good[block.row + text]], minlength=len(common) + 1)
        at = np.flatnonzero(counts[0])
        yield pa.record_batch([pa.array(at), pa.array(counts[0, at]), pa.array(counts[1, at])], ["place", "whole", "good"])

    rows = (docs.select("text", "trusted").mapInArrow(each, "place long, whole long, good long")
            .groupBy("place").agg(F.sum("whole").alias("whole"), F.sum("good").alias("good")).toPandas())
    counts = np.zeros((2, len(common) + 1), dtype=np.int64)
    counts[:, rows["place"]] = rows["whole"], rows["good"]
    return counts


def rare_sums(docs: DataFrame, common, share: float, parts: int) -> DataFrame:
    """Per `key` of `docs`: rare_total, the ratios in UNITs of all words and pairs not in `common`, and their number rare_n."""
    def deal(batches, turn):
        for batch in batches:
            keys = batch.column("key").to_numpy()
            good = batch.column("trusted").to_numpy(zero_copy_only=False)
            for block in word_blocks(batch.column("text"), lower=False):
                found, text = grams(block)
                place, of_turn = np.divmod(((found >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64), TURNS)
                now = np.flatnonzero(of_turn == turn)
                now = now[places(common.value, found[now]) == len(common.value)]
                found, text = found[now], text[now]
                # by part, then by text
                own = place[now] * len(block) + text
                order = np.argsort(own, kind="stable")
                found, own = found[order], own[order]
                run = np.flatnonzero(np.diff(own, prepend=-1))
                part, text = np.divmod(own[run], len(block))
                n = np.diff(np.append(run, len(own))).astype(np.int32)
                first = np.flatnonzero(np.diff(part, prepend=-1))
                rows = [(found[run[a]:run[b] if b < len(run) else None].tobytes(), keys[block.row + text[a:b]].tobytes(),
                         n[a:b].tobytes(), good[block.row + text[a:b]].tobytes()) for a, b in zip(first, np.append(first[1:], len(run)))]
                yield pa.record_batch([pa.array(part[first], pa.int32()), *(pa.array(c, pa.binary()) for c in list(zip(*rows)) or [()] * 4)],
                                      ["part", "grams", "keys", "n", "good"])

    def weigh(batches):
        rows = [batch for batch in batches if batch.num_rows]
        if not rows:
            return
        joined = lambda name, kind: np.frombuffer(b"".join(x for batch in rows for x in batch.column(name).to_pylist()), dtype=kind)
        n, keys = joined("n", np.int32), joined("keys", np.int64)
        _, which, whole = np.unique(joined("grams", np.uint64), return_inverse=True, return_counts=True)
        good = np.bincount(which, weights=np.repeat(joined("good", bool), n), minlength=len(whole))
        total = np.add.reduceat(units(whole, good, share)[which], np.cumsum(n) - n)
        yield pa.record_batch([pa.array(keys), pa.array(total), pa.array(n, pa.int64())], ["key", "total", "n"])

    def counted(turn):
        dealt = docs.select("key", "text", "trusted").mapInArrow(
            lambda batches: deal(batches, turn), "part int, grams binary, keys binary, n binary, good binary")
        return materialize(dealt.repartitionById(-(-parts // TURNS), "part").mapInArrow(weigh, "key long, total long, n long")
                           .groupBy("key").agg(F.sum("total").alias("rare_total"), F.sum("n").alias("rare_n")))

    turns = reduce(DataFrame.unionByName, [counted(turn) for turn in range(TURNS)])
    return turns.groupBy("key").agg(F.sum("rare_total").alias("rare_total"), F.sum("rare_n").alias("rare_n"))


def score_texts(docs: DataFrame, trusted: DataFrame, least: float = LEAST_RATIO, most_common: int = COMMON,
                part_grams: int = PART_GRAMS) -> DataFrame:
    """One row per document: doc_id, the measures, likelihood_ratio and likely.

    n_words; word_chars, code points in words; n_symbols, characters of #*$%&|<>; n_dup_lines,
    lines with a word that equal an earlier line; n_repeat_words, words within runs of three
    that occur twice or more. `trusted` names texts by doc_id; all of them are
    counted. A text without words (or a null text) has ratio 0. `likely` is ratio >= `least`.
    """
    ids = trusted.select(F.col("doc_id").cast("long")).where("doc_id is not null").distinct()
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64(F.col("doc_id").cast("long"), "text").alias("key"))
    marked = docs.join(small(materialize(ids.withColumn("is_trusted", F.lit(True)))), "doc_id", "left").select(
        "key", "text", F.coalesce("is_trusted", F.lit(False)).alias("trusted"))

    common = common_grams(docs, most_common)
    whole, good = count_common(marked, common)
    share = float(good.sum() / max(whole.sum(), 1))
    context = docs.sparkSession.sparkContext
    known, weights = context.broadcast(common), context.broadcast(np.append(units(whole[:-1], good[:-1], share), 0))
    # a few tasks at least, however small the corpus
    rare = rare_sums(marked, known, share, max(8, -(-int(whole[-1]) // part_grams)))
    longs = ("key", *MEASURES, "n_grams", "n_rare", "total")

    def each(batches):
        for batch in batches:
            parts = []
            for block in word_blocks(batch.column("text"), lower=False):
                found, text = grams(block)
                at = places(known.value, found)
                total = np.bincount(text, weights=weights.value[at], minlength=len(block))
                parts.append(pd.DataFrame(measures(block)).assign(
                    n_grams=np.bincount(text, minlength=len(block)), total=total.astype(np.int64),
                    n_rare=np.bincount(text[at == len(known.value)], minlength=len(block))))
            rows = pd.concat(parts) if parts else pd.DataFrame({c: [] for c in longs[1:]})
            yield pa.record_batch([batch.column("doc_id"), batch.column("key"), *(pa.array(rows[c].to_numpy(), pa.int64()) for c in longs[1:])],
                                  ["doc_id", *longs])

    scored = docs.mapInArrow(each, T.StructType([T.StructField(name, T.LongType()) for name in ("doc_id", *longs)]))
    # rows equal in doc_id and text share a key, and with it the sum over all of them
    of_rare = F.coalesce(F.col("rare_total") / (F.col("rare_n") / F.col("n_rare")), F.lit(0.0))
    ratio = (F.col("total") + of_rare) / UNIT / F.greatest("n_grams", F.lit(1))
    return scored.join(rare, "key", "left").select("doc_id", *MEASURES, ratio.alias("likelihood_ratio")).withColumn(
        "likely", F.col("likelihood_ratio") >= least)
