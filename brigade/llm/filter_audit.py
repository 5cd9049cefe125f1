"""How document filters interact: what each would remove, in every order they could run.

Each filter is a condition that fails a text. A document's failures form a row of a mask matrix,
0 where it fails and infinite elsewhere; an order of filters has an inverse permutation, the
position of each filter in it. Their min-plus product is the step at which the order removes the
document. Documents with equal failures behave alike, so they are counted together first, and
the product only needs one row for each of the 32 masks.
"""

import hashlib
import re
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brigade.llm.words import text_slices
from brigade.runtime import materialize

FILTERS = "ABCDE"
SHORT = 100            # A fails texts with fewer words
VARIED = 80            # B fails texts in which fewer words than this percentage are different
CAPITALS = 10          # C fails texts in which more characters than this percentage are A to Z
SYMBOLS = b"#$%&*|"    # D fails texts with any of these
CAPITAL_LETTERS = bytes(range(ord("A"), ord("Z") + 1))
SPACE = re.compile(rb"[\x20\x09-\x0D]")
PIECE = 1_000_000      # bytes of a text that are split into words at once
NEVER = len(FILTERS) + 1


def count_words(text: bytes) -> tuple[int, int]:
    """Words, and different words; a word is a run of bytes other than space and the controls 9 to 13."""
    total, different, begin = 0, set(), 0
    while begin < len(text):
        end = SPACE.search(text, begin + PIECE)
        end = end.start() if end else len(text)
        words = text[begin:end].split()
        total += len(words)
        different.update(words)
        begin = end
    return total, len(different)


def failures(text: bytes, characters: int) -> int:
    """The filters A to D that the text fails, one bit each."""
    words, different = count_words(text)
    capitals = len(text) - len(text.translate(None, CAPITAL_LETTERS))
    failed = (words < SHORT, 100 * different < VARIED * words, 100 * capitals > CAPITALS * characters,
              len(text.translate(None, SYMBOLS)) < len(text))
    return sum(1 << n for n, fails in enumerate(failed) if fails)


def document_failures(docs: DataFrame, part: str) -> DataFrame:
    """doc_id, part, mask (of A to E) of each row of `docs`.

    E fails a text that a row with a smaller doc_id has too; a null id is neither smaller nor larger
    than another. Texts are told apart by 128 bits of a cryptographic hash.
    """
    def each(batches):
        for batch in batches:
            for rows in text_slices(batch, "text"):
                characters = pa.compute.utf8_length(rows.column("text")).fill_null(0).to_pylist()
                texts = [t or b"" for t in rows.column("text").cast(pa.large_binary()).to_pylist()]
                masks = [failures(t, n) for t, n in zip(texts, characters)]
                same = [hashlib.blake2b(t, digest_size=16).digest() for t in texts]
                yield pa.record_batch([rows.column("doc_id"), rows.column("part"), pa.array(masks, pa.int32()), pa.array(same, pa.binary())],
                                      ["doc_id", "part", "mask", "same"])

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col(part), F.lit("")).cast("string").alias("part"), "text")
    marked = materialize(rows.mapInArrow(each, "doc_id long, part string, mask int, same binary"))
    # only the first of equal texts is looked up, so a text that a third of all rows have makes no heavy key
    first = marked.groupBy("same").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    later = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return marked.join(first, ["doc_id", "same"], "left").select(
        "doc_id", "part", (F.col("mask") + F.when(later, 1 << FILTERS.index("E")).otherwise(0)).alias("mask"))


def removal_steps(orders: np.ndarray) -> np.ndarray:
    """The step (from 1) at which each order removes documents of each mask; NEVER if it keeps them.

    `orders` holds filter numbers, one row for each order; the result has a row for each mask.
    """
    count = orders.shape[1]
    position = np.argsort(orders, axis=1) + 1
    mask = np.where(np.arange(1 << count)[:, None] >> np.arange(count) & 1, 0, count + 1)
    return np.minimum((mask[:, None, :] + position[None, :, :]).min(axis=2), count + 1)


def audit_orders(counts: pd.DataFrame) -> pd.DataFrame:
    """One row for each order and step, from one part's documents counted by mask (mask, n, good, toxic)."""
    orders = np.array(list(permutations(range(len(FILTERS)))))
    steps = removal_steps(orders)[counts["mask"]]
    n = counts["n"].to_numpy()
    at = (np.arange(len(orders)), steps)  # scatters every mask's documents over the steps of every order

    def scatter(weight: np.ndarray) -> np.ndarray:
        out = np.zeros((len(orders), NEVER + 1), dtype=np.int64)
        np.add.at(out, (np.broadcast_to(at[0], steps.shape), at[1]), weight[:, None])
        return out[:, 1:NEVER]

    removed = scatter(n)
    fails = counts["mask"].to_numpy()[:, None] >> np.arange(len(FILTERS)) & 1
    failing = (n[:, None] * fails).sum(axis=0)
    alone = (n[:, None] * (fails & (fails.sum(axis=1) == 1)[:, None])).sum(axis=0)
    shares = np.zeros(len(FILTERS), dtype=np.int64)
    np.add.at(shares, orders, removed)
    columns = {
        "filter_order": np.repeat(["".join(FILTERS[f] for f in order) for order in orders], len(FILTERS)),
        "step": np.tile(np.arange(1, NEVER), len(orders)),
        "kept": n.sum() - removed.cumsum(axis=1), "removed": removed, "redundant": failing[orders] - removed,
        "unique_fails": alone[orders], "good_lost": scatter(counts["good"].to_numpy()),
        "toxic_lost": scatter(counts["toxic"].to_numpy()), "shapley": shares[orders]}
    return pd.DataFrame({name: np.ravel(values) for name, values in columns.items()})


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """What every filter removes at every step of all 120 orders, for each value of column `part`.

    part, filter_order, step, and counts of documents: kept after the step, removed at it, redundant
    (failing its filter but gone before), unique_fails (failing no other filter), good_lost and
    toxic_lost (removed and labelled so), shapley (removed by the filter, summed over all orders).

    `docs` has doc_id and text, `labels` doc_id, quality and toxic. A null part counts as an empty
    one, a null text as an empty text. Repeated rows are documents of their own; of repeated labels any 1 counts.
    An empty table gives no rows.
    """
    known = labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    counts = document_failures(docs, part).join(known, "doc_id", "left").groupBy("part", "mask").agg(
        F.count("*").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"))

    def of_part(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return audit_orders(rows).assign(part=key[0])

    names = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    return counts.groupBy("part").applyInPandas(
        of_part, "part string, filter_order string, step int, " + ", ".join(f"{name} long" for name in names))
