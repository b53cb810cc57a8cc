"""Readers for the raw archive dump."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mise.schemas import RAW_SCHEMA


def read_dump_json(spark: SparkSession, path: str) -> DataFrame:
    """Read a dump given as JSON Lines (or one-line JSON arrays) with the fixed nine-string schema.

    Parsing is permissive: missing fields are NULL, extra fields are dropped and a corrupt line
    becomes an all-NULL row, which then has no host and is caught by the host audit.
    """
    return spark.read.schema(RAW_SCHEMA).json(path)


def infer_json_schema(spark: SparkSession, path: str) -> DataFrame:
    """Column names and inferred type names of a JSON Lines dump, inferred from every row.

    A field that is absent or NULL in every row is reported as string. Names that differ only in case are
    fields of their own.
    """
    setting = "spark.sql.caseSensitive"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        inferred = spark.read.option("samplingRatio", 1.0).option("dropFieldIfAllNull", False).json(path)
    finally:
        spark.conf.set(setting, before)
    fields = [
        (f.name, "string" if isinstance(f.dataType, T.NullType) else f.dataType.simpleString())
        for f in inferred.schema.fields
        if f.name != spark.conf.get("spark.sql.columnNameOfCorruptRecord", "_corrupt_record")
    ]
    schema = "column_name string, data_type string"
    return spark.createDataFrame(fields, schema)


def with_date_parsed(raw: DataFrame) -> DataFrame:
    """The raw table with datePublished converted to a date (bad text gives NULL)."""
    from mise.functions import publish_date

    return raw.withColumn("datePublished", publish_date(F.col("datePublished")))


def write_json_lines(df: DataFrame, path: str, overwrite: bool = True) -> str:
    """Write rows as JSON Lines (NULL fields left out), replacing ``path`` by default."""
    df.write.mode("overwrite" if overwrite else "errorifexists").json(path)
    return path
