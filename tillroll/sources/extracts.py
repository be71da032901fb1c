"""Typed readers and writers for the raw extracts.

Every read names its schema up front: no inference, no driver-side sampling,
and a value that does not fit its declared type fails the job instead of
turning into a null.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from tillroll.sources.schemas import EXTRACTS


def extract_path(source_dir: str, name: str) -> str:
    """Path of one extract inside a folder of extracts (``<dir>/<name>.parquet``)."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def landing_pattern(source_dir: str, name: str) -> str:
    """Glob a file stream can watch for one extract.

    A file stream needs a folder or a glob; the pattern matches the extract
    whether it is delivered as one file or as a folder of part files.
    """
    return f"{source_dir.rstrip('/')}/{name}.parquet*"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one Parquet extract with its declared schema."""
    return spark.read.schema(EXTRACTS[name]).parquet(extract_path(source_dir, name))


def require_columns(spark: SparkSession, source_dir: str, name: str) -> None:
    """Fail if a Parquet extract lacks a declared column, which a typed read would fill with nulls."""
    there = spark.read.parquet(extract_path(source_dir, name)).columns
    if missing := [c for c in EXTRACTS[name].names if c not in there]:
        raise ValueError(f"extract {name} has no column {', '.join(missing)}")


@dataclass(frozen=True)
class Extracts:
    """The five raw extracts of one delivery, as typed DataFrames."""

    dim_locations: DataFrame
    qu_location_crosswalk: DataFrame
    toast_transactions: DataFrame
    qu_transactions: DataFrame
    r365_gl_entries: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, source_dir: str) -> "Extracts":
        return cls(**{name: read_table(spark, source_dir, name) for name in EXTRACTS})

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in EXTRACTS}


def read_extract(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a comma-separated extract with a header row and a declared schema.

    The header must name the declared columns (``enforceSchema=False``), any
    value that fails to parse aborts the read (``FAILFAST``), an empty field
    is null and a quoted empty string stays an empty string.
    """
    return spark.read.csv(
        path,
        schema=schema,
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
        dateFormat="yyyy-MM-dd",
        nullValue="",
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        multiLine=False,
    )


#: How values of each type are written in a CSV delivery; a money amount has at most two decimals.
CSV_VALUES = {"date": r"^\d{4}-\d\d-\d\d$", "int": r"^[+-]?\d+$", "bigint": r"^[+-]?\d+$", "decimal(12,2)": r"^[+-]?\d+(\.\d{1,2})?$"}


def _typed(field: StructField) -> Column:
    """A text column as the declared type; a value that doesn't fit fails the job, and so does a null where none may be."""
    value, kind = F.nullif(F.col(field.name), F.lit("")), field.dataType.simpleString()
    typed = F.when(value.rlike(CSV_VALUES[kind]), value.try_cast(field.dataType)) if kind in CSV_VALUES else value
    fault = F.raise_error(F.concat(F.lit(f"{field.name} can't be "), F.coalesce(value, F.lit("empty"))))
    fits = typed.isNotNull() | (value.isNull() & F.lit(field.nullable))
    return F.when(fits, typed).otherwise(fault).alias(field.name)


def read_csv_extract(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an extract of a CSV delivery, its columns bound by the header's names in any order.

    An empty field is null; every other text stays as it is, with its spaces,
    quotes and line breaks. As quoted values may hold line breaks, a file is
    read by one task: large extracts are delivered in several files, all with the same header.
    """
    options = {"header": True, "multiLine": True, "escape": '"', "mode": "FAILFAST"}
    header = spark.read.csv(path, **options).columns
    if sorted(header) != sorted(schema.names):
        raise ValueError(f"{path} has columns {', '.join(header)} instead of {', '.join(schema.names)}")
    texts = StructType([StructField(name, StringType()) for name in header])
    return spark.read.csv(path, schema=texts, enforceSchema=False, **options).select(*map(_typed, schema))


def delivery_schema(feed: str) -> StructType:
    """Columns of a feed's rows with the day each was received."""
    return StructType([*EXTRACTS[f"{feed}_transactions"], StructField("received_date", DateType())])


def read_deliveries(spark: SparkSession, source_dir: str, feed: str) -> DataFrame:
    """POS rows of one feed with the day each was received (``<feed>_deliveries``)."""
    return spark.read.schema(delivery_schema(feed)).parquet(extract_path(source_dir, f"{feed}_deliveries"))


def replace_table(spark: SparkSession, table: str, path: str, schema: StructType) -> None:
    """Let ``table`` name the Parquet files at ``path`` instead of those it named before, which stay on storage."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {table.rsplit('.', 1)[0]}")
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.catalog.createTable(table, path=path, source="parquet", schema=schema)


def write_extract(df: DataFrame, path: str, columns: Iterable[str]) -> None:
    """Write ``df`` as a comma-separated extract with a header and a fixed column order.

    Dates are written as ``YYYY-MM-DD``, decimals keep their scale, nulls are
    empty fields and empty strings are written quoted so they read back as
    empty strings. An existing target folder is replaced.
    """
    (
        df.select(*columns)
        .write.mode("overwrite")
        .option("header", True)
        .option("dateFormat", "yyyy-MM-dd")
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def reset_tables(spark: SparkSession, namespace: str, schemas: Mapping[str, StructType], location: str) -> None:
    """Drop and recreate empty typed tables, so a reload never appends to old rows."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")
    for name, schema in schemas.items():
        table = f"{namespace}.{name}"
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        (
            spark.createDataFrame([], schema)
            .write.mode("overwrite")
            .format("parquet")
            .option("path", f"{location.rstrip('/')}/{name}")
            .saveAsTable(table)
        )


def load_tables(spark: SparkSession, frames: Mapping[str, DataFrame], namespace: str) -> DataFrame:
    """Append each frame to its typed table by column name; report rows per table.

    The report is computed from the stored tables, so it counts what landed,
    repeats included.
    """
    for name, frame in frames.items():
        frame.write.mode("append").format("parquet").saveAsTable(f"{namespace}.{name}")
    counts = [
        spark.table(f"{namespace}.{name}").groupBy().count().select(
            F.lit(name).alias("table_name"), F.col("count").cast("bigint").alias("row_count")
        )
        for name in frames
    ]
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out
