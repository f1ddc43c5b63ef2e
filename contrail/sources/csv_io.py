"""Headed CSV at the edges of the pipeline: raw exports in, lookup lists out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text that spreadsheet exports use for a missing value; read as null.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None", "<NA>", "#N/A", "#NA")


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a headed CSV. With a schema, columns are selected by header name and
    converted with ``try_cast`` so one bad cell gives a null, not a failed job.
    Without one, each column gets the narrowest type that fits all its values."""
    raw = spark.read.option("header", True).option("inferSchema", schema is None).csv(path)
    if schema is None:
        return raw
    return csv_scan_typed(raw, schema)


def csv_scan_typed(raw: DataFrame, schema: T.StructType) -> DataFrame:
    """Convert an all-text frame to ``schema``; missing-value tokens become null."""
    cols = []
    lower = {c.lower(): c for c in raw.columns}
    for field in schema.fields:
        src = lower.get(field.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        c = F.col(f"`{src}`")
        c = F.when(c.isin(*MISSING_TOKENS), None).otherwise(c)
        if isinstance(field.dataType, T.StringType):
            cols.append(c.alias(field.name))
        elif isinstance(field.dataType, (T.IntegerType, T.LongType)):
            # '1.00' is a whole number in exported sheets; go through double.
            cols.append(F.floor(c.try_cast("double")).try_cast(field.dataType).alias(field.name))
        else:
            cols.append(c.try_cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def import_csv(spark: SparkSession, path: str, schema: T.StructType, table: str, rejects: str,
               missing: tuple[str, ...] = tuple(t for t in MISSING_TOKENS if t != "None"),
               renamed: dict[str, str] | None = None) -> DataFrame:
    """Load exported CSV files as a typed Parquet table at ``table``.

    The files share one header line, in any column order; columns outside ``schema``,
    such as the blank one after a closing comma, are left out. Text stays as written,
    line breaks within quotes included, but a field that is wholly one of ``missing``
    is null. A record with another number of fields, or with a value that is not of
    its column's type, is written as text to ``rejects`` instead. Returns the table,
    with column names of ``schema`` changed by ``renamed`` and put in lower case.
    """
    options = dict(header=True, multiLine=True, quote='"', escape='"')
    names = spark.read.options(**options).csv(path).columns
    text = T.StructType([T.StructField(c, T.StringType()) for c in [*names, "_broken"]])
    rows = spark.read.options(**options, columnNameOfCorruptRecord="_broken").schema(text).csv(path)
    known = {c.lower(): F.when(~F.col(f"`{c}`").isin(*missing), F.col(f"`{c}`")) for c in names}
    typed = [known[f.name.lower()].try_cast(f.dataType).alias(f.name) for f in schema]
    misfits = [known[f.name.lower()].isNotNull() & known[f.name.lower()].try_cast(f.dataType).isNull() for f in schema]
    broken = F.col("_broken").isNotNull() | F.greatest(*misfits)
    rows.where(broken).write.mode("overwrite").parquet(rejects)
    normalize_columns(rows.where(~broken).select(*typed), renamed).write.mode("overwrite").parquet(table)
    return spark.read.parquet(table)


def normalize_columns(df: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Rename columns by ``mapping`` (exact header to new name), then lower-case all headers."""
    mapping = mapping or {}
    return df.toDF(*[mapping.get(c, c).lower() for c in df.columns])


def csv_sink(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a headed CSV folder without an index column (the folder must not exist
    unless another ``mode`` is asked for)."""
    df.write.mode(mode).option("header", True).csv(path)
