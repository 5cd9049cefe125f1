"""Loading the raw tables into typed copies."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brigade.runtime import new_run_folder
from brigade.sources.schemas import TABLE_NAMES
from brigade.sources.sinks import write_table
from brigade.sources.tables import check_parts, read_table, table_path


def load_restaurant_tables(spark: SparkSession, location: str, target: str | None = None,
                           fmt: str = "parquet") -> DataFrame:
    """Read the twelve tables with their declared schemas (failing on a missing column
    or a type mismatch), write typed copies below `target` and report the rows read
    per table, identical repeats included."""
    target = target or new_run_folder(spark, "typed_tables")
    counts = []
    for name in TABLE_NAMES:
        table = read_table(spark, location, name, fmt)
        check_parts(table, name, fmt)
        write_table(table, table_path(target, name))
        copy = read_table(spark, target, name, verify=False)
        counts.append(copy.agg(F.count(F.lit(1)).cast("long").alias("row_count"))
                      .select(F.lit(name).alias("table_name"), "row_count"))
    return reduce(DataFrame.unionByName, counts)
