"""A toxicity classifier learned from confirmed toxic texts and unlabelled ones.

Most texts carry no label, and an unlabelled text may well be toxic. The risk of a linear model
over hashed words is therefore estimated from positive and unlabelled texts alone: with the
share of toxic texts (the prior), the part of the unlabelled risk that toxic texts cause is
taken off again, and what remains is kept from falling below zero.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brigade.llm.words import Words, word_blocks

FEATURES = 1 << 18
PREFIXES = (4, 6)        # lengths of word beginnings, in bytes, that count as features
TELLING = 4.0            # standard deviations by which toxic texts must have a feature more often
POSITIVE_TEXTS = 3_000   # texts that the model is fitted on, chosen by hash
UNLABELLED_TEXTS = 9_000


def features(block: Words) -> list[np.ndarray]:
    """The distinct hashed words and word beginnings of each text."""
    found = (np.stack([block.hashes(), *map(block.hashes, PREFIXES)], axis=1) % np.uint64(FEATURES)).astype(np.int32)
    return [np.unique(found[a:b]) for a, b in zip(block.first[:-1], block.first[1:])]


@dataclass
class Model:
    weights: np.ndarray
    bias: float

    def margins(self, texts: list[np.ndarray]) -> np.ndarray:
        sizes = np.array([len(t) for t in texts], dtype=np.int64)
        total = np.zeros(len(texts))
        if sizes.any():
            own = np.repeat(np.arange(len(texts)), sizes)
            total = np.bincount(own, weights=self.weights[np.concatenate(texts)], minlength=len(texts))
        return total + self.bias


def fit(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, rounds: int = 300,
        rate: float = 0.05, decay: float = 1e-4) -> Model:
    """Minimise the non-negative positive-unlabelled risk of the logistic loss.

    Only features that toxic texts have clearly more often get a weight. Each round takes one
    step over all texts. Where the corrected risk of the negatives falls below zero, the step
    goes up that part instead, which keeps the model from fitting noise.
    """
    n, m = max(len(positive), 1), max(len(unlabelled), 1)
    often, elsewhere = (np.bincount(np.concatenate([np.empty(0, np.int32), *texts]), minlength=FEATURES) for texts in (positive, unlabelled))
    expected = elsewhere * (n / m)
    telling = np.flatnonzero((often - expected) / np.sqrt(expected + n / m + 1) > TELLING)
    slot = np.full(FEATURES, -1)
    slot[telling] = np.arange(len(telling))

    texts = [*positive, *unlabelled]
    at = slot[np.concatenate([np.empty(0, np.int32), *texts])]
    own = np.repeat(np.arange(len(texts)), np.array([len(t) for t in texts], dtype=np.int64))[at >= 0]
    at = at[at >= 0]
    is_positive = np.arange(len(texts)) < len(positive)
    weights = np.zeros(len(telling) + 1)  # the last is the bias
    weights[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, rounds + 1):
        margin = np.bincount(own, weights=weights[at], minlength=len(texts)) + weights[-1]
        p = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        as_negative = np.logaddexp(0, margin)
        negative = as_negative[~is_positive].sum() / m - prior * as_negative[is_positive].sum() / n
        slope = np.where(is_positive, -prior * p / n, p / m)  # of the negatives' risk
        slope = np.where(is_positive, slope - prior * (1 - p) / n, slope) if negative >= 0 else -slope
        gradient = np.bincount(at, weights=slope[own], minlength=len(weights)) + decay * weights
        gradient[-1] = slope.sum()
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
        weights -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    model = Model(np.zeros(FEATURES), float(weights[-1]))
    model.weights[telling] = weights[:-1]
    return model


def train(docs: DataFrame, labels: DataFrame, positives: int = POSITIVE_TEXTS, unlabelled: int = UNLABELLED_TEXTS) -> Model:
    """Fit on at most `positives` confirmed toxic texts and `unlabelled` other texts.

    `labels` (doc_id, toxic) gives the confirmed texts and the prior, the toxic share of its
    rows. Both samples are chosen by a hash of doc_id; only their features reach the driver.
    Without any confirmed text the model scores everything near 0.
    """
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = known.agg(F.avg("toxic")).first()[0] or 0.0
    order = (F.xxhash64(F.lit("fit"), "doc_id"), "doc_id")
    good = np.sort(known.where("toxic = 1").orderBy(*order).limit(positives).toPandas()["doc_id"].to_numpy(dtype=np.int64))
    others = docs.select("doc_id").where("doc_id is not null").orderBy(*order).limit(unlabelled)
    rest = np.sort(others.toPandas()["doc_id"].to_numpy(dtype=np.int64))

    def each(batches):
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            batch = batch.filter(pa.array(np.isin(ids, good) | np.isin(ids, rest)))
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            found = [f.tobytes() for block in word_blocks(batch.column("text")) for f in features(block)]
            yield pa.record_batch([pa.array(ids), pa.array(found, pa.binary())], ["doc_id", "found"])

    chosen = docs.where("doc_id is not null").select("doc_id", "text")
    rows = chosen.mapInArrow(each, "doc_id long, found binary").toPandas().sort_values(["doc_id", "found"])
    found, ids = [np.frombuffer(f, dtype=np.int32) for f in rows["found"]], rows["doc_id"].to_numpy(dtype=np.int64)
    pick = lambda wanted: [found[k] for k in np.flatnonzero(np.isin(ids, wanted))]
    return fit(pick(good), pick(rest), min(max(share, 0.001), 0.5))


def score_toxicity(docs: DataFrame, model: Model, name: str = "toxicity") -> DataFrame:
    """Add column `name` (double, 0 to 1) of every whole text; a null text scores as an empty one.

    Other columns are kept; an older one of that name goes. Repeated rows score alike.
    """
    docs = docs.drop(name)
    shared = docs.sparkSession.sparkContext.broadcast((model.weights.astype(np.float32), model.bias))

    def each(batches):
        own = Model(*shared.value)
        for batch in batches:
            margins = [own.margins(features(block)) for block in word_blocks(batch.column("text"))]
            margin = np.concatenate([np.empty(0), *margins])
            yield batch.append_column(name, pa.array(1 / (1 + np.exp(-np.clip(margin, -30, 30)))))

    return docs.mapInArrow(each, T.StructType([*docs.schema.fields, T.StructField(name, T.DoubleType())]))
