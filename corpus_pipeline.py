"""From raw documents to token ids for training, in five stages.

Every stage takes (spark, docs, location): the documents that the stage before kept, and the
folder with the tables `labels` and `benchmark`. All but the last return the columns they were
given. `run` stores each stage below the shared checkpoint folder.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brigade.llm import byte_pairs, decontaminate, toxicity
from brigade.llm.queries import table, vocabulary
from brigade.llm.repeated_passages import remove_repeated_passages
from brigade.llm.similar_texts import keep_one_of_each
from brigade.llm.words import unused
from brigade.runtime import materialize

VISIBLE = r"[^\x20\x09-\x0D]"


def drop_toxic(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents that the toxicity model scores below one half."""
    model = toxicity.train(docs, table(spark, location, "labels"))
    score = unused(docs, "toxicity")
    return toxicity.score_toxicity(docs, model, score).where(F.col(score) < 0.5).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents without passages that an earlier one has; those made up of nothing else go."""
    removed = unused(docs, "removed")
    cut = remove_repeated_passages(docs, name=removed)
    return cut.where((F.col(removed) == 0) | F.col("text").rlike(VISIBLE)).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return keep_one_of_each(docs).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaky = unused(docs, "leaky")
    return decontaminate.mark_leaks(docs, table(spark, location, "benchmark"), leaky).where(~F.col(leaky)).select(*docs.columns)


def to_tokens(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """doc_id and token_ids of every document."""
    return byte_pairs.encode(docs.select("doc_id", "text"), vocabulary("byte_bpe_multi_50k.tiktoken")).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("repeated passages", cut_repeated_passages),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """All stages over the table `documents`."""
    docs = table(spark, location, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, location))
    return docs
