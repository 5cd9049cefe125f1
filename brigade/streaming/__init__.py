"""Structured Streaming jobs.

Each job reads tables as file streams, keeps its progress in a checkpoint folder
below its target and writes every micro-batch idempotently (a replayed batch id
overwrites its own output), so a restart resumes without losing or repeating rows.
A job run with the same target continues where the last run stopped.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from brigade.sources.schemas import SCHEMAS


def read_stream(spark: SparkSession, location: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream table `name` of folder `location`; new files are picked up by the next micro-batch.

    The table is a folder `<name>.parquet` of part files, or files named `<name>.parquet`
    in `location` and its sub-folders (say, one sub-folder per delivery).
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    own = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{location}/{name}.parquet")
    files = own.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(own) and files.getFileStatus(own).isDirectory():
        return reader.parquet(f"{location}/{name}.parquet")
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(location)


def read_written(spark: SparkSession, root: str) -> DataFrame | None:
    """What earlier micro-batches wrote below `root`, or None before the first of them.

    Any other failure to read is raised: taking it for "nothing written" would start over.
    """
    try:
        return spark.read.parquet(root)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"
