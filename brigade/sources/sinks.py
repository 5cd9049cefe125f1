"""Sinks: JSON documents and typed table copies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brigade.functions.ordered import keys_after
from brigade.sources.schemas import SCHEMAS


def write_json_documents(df: DataFrame, path: str, mode: str = "errorifexists", compression: str | None = None) -> None:
    """Write one JSON document per row, keeping null fields as null and empty arrays
    as []. Parts are written in parallel, one file per partition, compressed on demand."""
    df.write.mode(mode).option("ignoreNullFields", "false").json(path, compression=compression)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", fmt: str = "parquet") -> None:
    """Write a typed copy of a table."""
    df.write.mode(mode).format(fmt).save(path)


def write_result(outcomes: DataFrame, tables: dict, target: str, added: dict | None = None) -> dict:
    """Write a write job's outcomes and changed tables below `target`, one folder each,
    and return the folder of each. A table that only grows (listed in `added`) gets
    just its new rows, to be read together with the stored table; any other changed
    table is written whole."""
    added = added or {}
    paths = {"outcomes": f"{target}/outcomes"}
    outcomes.write.mode("errorifexists").parquet(paths["outcomes"])
    for name, df in tables.items():
        paths[name] = f"{target}/{name}"
        (added.get(name, df)).write.mode("errorifexists").parquet(paths[name])
    return paths


def append_rows(table: DataFrame, rows: DataFrame, key: str, order_by: str, now=None,
                defaults=("created_at", "order_time")) -> tuple:
    """Multi-row insert into `table`: each new row gets the next identity key
    (largest stored key + 1, + 2, ... in `order_by` order), a null time column named
    in `defaults` is filled with `now`, and columns missing from `rows` are null.

    Returns (whole table, new rows with their keys).
    """
    largest = table.agg(F.max(key)).first()[0] or 0
    keyed = keys_after(rows, order_by, key, int(largest))
    columns = []
    for field in table.schema.fields:
        if field.name in keyed.columns:
            col = F.col(field.name)
        else:
            col = F.lit(None)
        if field.name in defaults and now is not None:
            col = F.coalesce(col, F.lit(now).cast(field.dataType))
        columns.append(col.cast(field.dataType).alias(field.name))
    new_rows = keyed.select(*columns)
    return table.unionByName(new_rows), new_rows


def read_jdbc_table(spark, url: str, name: str, partition_column: str | None = None, lower: int = 0,
                    upper: int = 0, partitions: int = 1, properties: dict | None = None) -> DataFrame:
    """Read one restaurant table from a database over JDBC in parallel ranges of
    `partition_column`, then cast every column to its declared type."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", name)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", partitions))
    raw = reader.load()
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])
