import corpus_pipeline
from pyspark.sql import functions as F

from tests.llm.conftest import ODD


def test_stages_keep_columns_and_clean_documents(spark, documents, prose, scratch):
    passage, item, copied = prose(60, 1), prose(30, 2), prose(90, 3)
    clean = [prose(100, 10 + n) for n in range(5)]
    texts = [*clean, f"a\n{passage}", f"b\n{passage}", f"{prose(50, 4)} {item}", copied.replace(" ", "\n", 1), copied.replace(" ", "  ", 1), *ODD]
    extra = {"toxicity": F.lit("own"), "removed": F.lit("own"), "leaky": F.lit("own"), "key": F.lit("own"), "place": F.lit("own")}
    docs = documents(texts).withColumns(extra)
    documents(texts).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, 0, 1)], "doc_id long, toxic int, quality int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, scratch)
        assert kept.columns == docs.columns, name
        rows = {r["doc_id"]: r for r in kept.collect()}
        assert all(rows[n]["text"] == texts[n - 1] and rows[n]["leaky"] == "own" for n in range(1, 6)), name
    result = {r["doc_id"]: r["token_ids"] for r in corpus_pipeline.run(spark, scratch).collect()}
    assert set(range(1, 8)) <= set(result) and 8 not in result and len({9, 10} & set(result)) == 1
    assert sum(len(ids) > 0 for ids in result.values()) >= 8
