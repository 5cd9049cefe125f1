"""Typed scans of the restaurant tables.

Every table is read with its declared schema, so a file that lacks a column or stores
it with another type fails at load time instead of producing wrong answers later.
Reads stay lazy: Catalyst prunes the columns and pushes the filters of each query
down to the scan.
"""

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from brigade.sources.schemas import SCHEMAS, TABLE_NAMES


PART_READERS = 16  # part files whose schemas are read at once


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_path(location, name, fmt="parquet"):
    suffix = f".{fmt}" if fmt in ("parquet", "orc", "json", "csv") else ""
    return f"{location.rstrip('/')}/{name}{suffix}"


def check_schema(name, actual):
    """Raise SchemaMismatch unless `actual` has every declared column with its type."""
    declared = SCHEMAS[name]
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()},"
                f" declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def check_parts(table: DataFrame, name: str, fmt: str = "parquet") -> None:
    """Raise SchemaMismatch if any part file of a stored table lacks a declared column or has another type.

    Spark takes a table's schema from some of its files and fills what others lack with nulls.
    """
    if fmt in ("parquet", "orc"):
        schema_of = lambda path: table.sparkSession.read.format(fmt).load(path).schema
        with ThreadPoolExecutor(PART_READERS) as readers:
            for schema in readers.map(schema_of, table.inputFiles()):
                check_schema(name, schema)


_verified = set()


def read_table(spark: SparkSession, location: str, name: str, fmt: str = "parquet",
               verify: bool = True) -> DataFrame:
    """Read one table with its declared schema.

    With `verify`, the stored schema (a footer read for Parquet, no data scan) is
    compared with the declared one first, once per path and application.
    """
    path = table_path(location, name, fmt)
    seen = (spark.sparkContext.applicationId, path)
    if verify and fmt in ("parquet", "orc") and seen not in _verified:
        check_schema(name, spark.read.format(fmt).load(path).schema)
        _verified.add(seen)
    return spark.read.format(fmt).schema(SCHEMAS[name]).load(path)


def load_tables(spark: SparkSession, location: str, names=TABLE_NAMES, fmt: str = "parquet",
                verify: bool = True) -> dict:
    """Map each table name to its typed, lazy DataFrame."""
    return {name: read_table(spark, location, name, fmt, verify) for name in names}
