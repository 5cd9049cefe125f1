import time
from pathlib import Path

from pyspark.sql import functions as F

from brigade.runtime import materialize


def test_stored_stages_leave_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = lambda: {f for folder in disk.localDirsString() for f in Path(folder).rglob("shuffle_*.data")}
    before = files()
    stored = materialize(spark.range(50_000).groupBy((F.col("id") % 1000).alias("k")).count())
    end = time.monotonic() + 10  # files are removed in the background
    while files() - before and time.monotonic() < end:
        time.sleep(0.1)
    assert not files() - before
    assert stored.count() == 1000
