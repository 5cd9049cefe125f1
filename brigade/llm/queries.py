"""The operators of this package applied to a folder with `documents`, `labels`, `benchmark` and `embeddings`.

Every function takes (spark, location), works on the whole table and returns one row per
document unless it says otherwise.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brigade.llm import byte_pairs, decontaminate, likelihood, rule_ensemble, secret_scan, sharding, toxicity
from brigade.llm.filter_audit import audit_filters
from brigade.llm.packing import pack_documents
from brigade.llm.repeated_passages import remove_repeated_passages
from brigade.llm.similar_texts import Likeness, similar_texts
from brigade.llm.token_counts import count_tokens
from brigade.llm.whitening import whiten

SHARDS = 40
TOKEN_LIMIT = 512


def table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet")


def vocabulary(name: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(parts: int) -> Column:
    """The part, 0 to parts - 1, into which a document's id falls; null without an id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def benchmark_leaks(spark: SparkSession, location: str) -> DataFrame:
    """One row per document and benchmark item that it holds."""
    return decontaminate.find_leaks(table(spark, location, "documents"), table(spark, location, "benchmark"))


def similar_documents(spark: SparkSession, location: str) -> DataFrame:
    """Groups of documents that share 90 % of their three-word shingles."""
    groups = similar_texts(table(spark, location, "documents"), Likeness(width=3, percent=90))
    return groups.select("doc_id", "n_shingles", "component_id")


def quality_rules(spark: SparkSession, location: str) -> DataFrame:
    """Text measures, and whether a document is long, varied and like those labelled good."""
    good = table(spark, location, "labels").where("quality = 1")
    scored = likelihood.score_texts(table(spark, location, "documents"), good)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return scored.select("doc_id", *likelihood.MEASURES, failed.alias("base_failed"), (~failed & F.col("likely")).alias("kept"),
                         "likelihood_ratio")


def documents_without_repeats(spark: SparkSession, location: str) -> DataFrame:
    """Documents with passages cut out that an earlier document has too; `removed` counts them."""
    return remove_repeated_passages(table(spark, location, "documents"))


def toxicity_scores(spark: SparkSession, location: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out from training."""
    docs = table(spark, location, "documents").select("doc_id", "text")
    model = toxicity.train(docs, table(spark, location, "labels").where(fold(5) != 0))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", F.coalesce(fold(5) == 0, F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def document_shards(spark: SparkSession, location: str) -> DataFrame:
    """Shard and slot of every document, and its shard once there is one more."""
    placed = sharding.shard_rows(table(spark, location, "documents"), sharding.even_tree(SHARDS))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def secret_spans(spark: SparkSession, location: str) -> DataFrame:
    """Where documents hold credentials: counts, a digest of the base kinds' spans, and all spans."""
    found = secret_scan.find_secrets(table(spark, location, "documents").select("doc_id", "text"))
    base = [rule.kind for rule in secret_scan.BASE_RULES]
    of_kind = lambda *kinds: F.filter("secrets", lambda s: s["kind"].isin(*kinds))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", *(F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in base),
        F.sha2(joined(of_kind(*base)).cast("binary"), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))


def quality_scores(spark: SparkSession, location: str) -> DataFrame:
    """Quality of every document by learned rules; a third of the labels is held out from training."""
    labels = table(spark, location, "labels").where(fold(3) != 1).select("doc_id", F.col("quality").alias("label"))
    return rule_ensemble.score_quality(table(spark, location, "documents"), labels).select(
        "doc_id", F.coalesce(fold(3) == 1, F.lit(False)).alias("held_out"), F.col("quality").alias("score"),
        (F.col("quality") >= 0.5).cast("int").alias("predicted"))


def token_counts(spark: SparkSession, location: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a model's context of 512."""
    docs = table(spark, location, "documents").select("doc_id", "text")
    return count_tokens(docs, vocabulary("byte_bpe_50k.json")).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def token_round_trip(spark: SparkSession, location: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they give back."""
    ranks = vocabulary("byte_bpe_multi_50k.tiktoken")
    docs = table(spark, location, "documents").select("doc_id", "text")
    decoded = byte_pairs.encode(docs, ranks, check="decoded")
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return decoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                          F.sha2(ids.cast("binary"), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def filter_order_audit(spark: SparkSession, location: str) -> DataFrame:
    """What five text filters remove in each order they can run, by language: one row per language, order and step."""
    return audit_filters(table(spark, location, "documents"), table(spark, location, "labels"))


def whitened_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """The sixteen strongest whitened components of every embedding: one row per vector and component."""
    return whiten(table(spark, location, "embeddings"))


def packed_sequences(spark: SparkSession, location: str) -> DataFrame:
    """Where each piece of every document stands in training sequences of up to 1,024 tokens: one row per piece."""
    packed = pack_documents(table(spark, location, "documents"), vocabulary("byte_bpe_50k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
                         "window", "step_id")
