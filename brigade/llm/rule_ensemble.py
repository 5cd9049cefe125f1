"""A quality classifier made of readable rules over text statistics.

Small decision trees propose conditions that occur together; every path through a tree becomes
a rule. A logistic model with lasso penalty then weighs the rules and sets most weights to
zero. The rules that remain are compiled into one Spark column expression.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brigade.llm.words import word_blocks
from brigade.runtime import materialize

LABELLED_TEXTS = 20_000  # labelled texts that the rules are fitted on, chosen by hash
STATISTICS = ("words", "word_bytes", "lines", "upper_share", "digit_share", "mark_share", "symbol_share",
              "distinct_share", "again_share")


def _class(characters: bytes) -> np.ndarray:
    return np.isin(np.arange(256), np.frombuffer(characters, dtype=np.uint8))


UPPER, DIGIT = _class(bytes(range(65, 91))), _class(b"0123456789")
MARK, SYMBOL = _class(b"!?.,;:'\"()-"), _class(b"#*$%&|<>@=+/\\^~_{}[]")


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and STATISTICS of every whole text; shares lie between 0 and 1.

    Shares of characters are taken of the text's bytes. distinct_share: different words among
    all; again_share: words equal to the one before. A text without words, or a null text, has
    0 everywhere.
    """
    def each(batches):
        for batch in batches:
            parts = [np.empty((0, len(STATISTICS)))]
            for block in word_blocks(batch.column("text"), lower=False):
                total = lambda mask: np.diff(np.concatenate(([0], np.cumsum(mask)))[block.text_at])
                words, size, h = np.diff(block.first), np.maximum(np.diff(block.text_at), 1), block.hashes()
                again = np.concatenate(([False], h[1:] == h[:-1])) if len(h) else np.empty(0, bool)
                again[block.first[:-1][block.first[:-1] < len(h)]] = False
                visible = total(block.data > 32)
                distinct = np.array([len(np.unique(h[a:b])) for a, b in zip(block.first[:-1], block.first[1:])])
                many = np.maximum(words, 1)
                parts.append(np.stack([
                    words, visible / many, total(block.data == 10) + (words > 0), total(UPPER[block.data]) / size,
                    total(DIGIT[block.data]) / size, total(MARK[block.data]) / size, total(SYMBOL[block.data]) / size,
                    distinct / many, np.diff(np.concatenate(([0], np.cumsum(again)))[block.first]) / many], axis=1) * (words > 0)[:, None])
            table = np.concatenate(parts)
            yield pa.record_batch([batch.column("doc_id"), *(pa.array(c) for c in table.T.copy())], ["doc_id", *STATISTICS])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(each, T.StructType([
        T.StructField("doc_id", T.LongType()), *(T.StructField(s, T.DoubleType()) for s in STATISTICS)]))


@dataclass(frozen=True)
class Rule:
    """Holds where every statistic lies above its lower and at or below its upper bound."""

    bounds: tuple[tuple[str, float, float], ...]

    def column(self) -> Column:
        held = F.lit(True)
        for name, low, high in self.bounds:
            held &= (F.col(name) > low) & (F.col(name) <= high)
        return held.cast("double")


@dataclass(frozen=True)
class Ensemble:
    rules: tuple[tuple[Rule, float], ...]
    bias: float

    def score(self) -> Column:
        """The probability of good quality, over the columns STATISTICS."""
        total = F.lit(self.bias)
        for rule, weight in self.rules:
            total += rule.column() * weight
        return 1 / (1 + F.exp(-total))


def paths(description: str) -> set[Rule]:
    """Every path to a node, as a rule, from the printed form of a forest."""
    found, open_ = set(), []
    for line in description.splitlines():
        text = line.strip()
        if text.startswith("Tree"):
            open_ = []
        elif text.startswith(("If", "Else")):
            depth = len(line) - len(text)
            while open_ and open_[-1][0] >= depth:
                open_.pop()
            _, number, sign, bound = text[text.index("(") + 1:-1].split()
            open_.append((depth, STATISTICS[int(number)], sign, float(bound)))
            limits: dict[str, list[float]] = {}
            for _, name, sign, bound in open_:
                low_high = limits.setdefault(name, [-np.inf, np.inf])
                low_high[sign == "<="] = (min if sign == "<=" else max)(low_high[sign == "<="], bound)
            found.add(Rule(tuple(sorted((name, *both) for name, both in limits.items()))))
    return found


def fit(statistics: DataFrame, labels: DataFrame, most: int = LABELLED_TEXTS, trees: int = 12, depth: int = 3,
        penalty: float = 0.002) -> Ensemble:
    """Learn rules from `labels` (doc_id, label 0 or 1), at most `most` of them, chosen by a hash of doc_id.

    With labels of one kind only, or none, every text gets the share of good ones (0.5 without labels).
    """
    known = labels.where("label is not null and doc_id is not null").groupBy("doc_id").agg(F.max("label").cast("double").alias("label"))
    some = known.orderBy(F.xxhash64(F.lit("fit"), "doc_id"), "doc_id").limit(most)
    rows = materialize(statistics.dropDuplicates(["doc_id"]).join(some, "doc_id").select("label", *STATISTICS))
    share = rows.agg(F.avg("label")).first()[0]
    if share is None or share in (0.0, 1.0):
        share = 0.5 if share is None else min(max(share, 0.001), 0.999)
        return Ensemble((), float(np.log(share / (1 - share))))
    table = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(rows)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=1, featureSubsetStrategy="sqrt").fit(table)
    rules = sorted(paths(forest.toDebugString), key=lambda r: r.bounds)
    if not rules:
        return Ensemble((), float(np.log(share / (1 - share))))
    held = rows.select("label", F.array(*(r.column() for r in rules)).alias("held"))
    names = [f"rule{n}" for n in range(len(rules))]
    table = VectorAssembler(inputCols=names, outputCol="features").transform(
        held.select("label", *(F.col("held")[n].alias(name) for n, name in enumerate(names))))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=40, standardization=False).fit(table)
    weights = lasso.coefficients.toArray()
    return Ensemble(tuple((rules[n], float(weights[n])) for n in np.flatnonzero(weights)), float(lasso.intercept))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, STATISTICS and `quality` (0 to 1) of every document, by rules learned from `labels`."""
    statistics = materialize(text_statistics(docs))
    return statistics.withColumn("quality", fit(statistics, labels).score())
