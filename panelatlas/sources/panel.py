"""Reading delivered panel rows with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelatlas.functions.numbers import parse_decimal
from panelatlas.settings import Columns

# Panel rows as delivered: indicators are raw CSV text until ingest_panel
# turns them into numbers.
RAW_PANEL_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("upload_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("kode_wilayah", T.StringType()),
        T.StructField("wilayah", T.StringType()),
        T.StructField("geo_name", T.StringType()),
        T.StructField("provinsi", T.StringType()),
        T.StructField("tahun", T.IntegerType()),
        T.StructField("ipm", T.StringType()),
        T.StructField("kemiskinan", T.StringType()),
        T.StructField("catatan", T.StringType()),
    ]
)

# Columns without which no job can run: the row order, the names, the year
# and both indicators.
REQUIRED_COLUMNS = ("row_id", "wilayah", "geo_name", "tahun", "ipm", "kemiskinan")


class MissingColumnsError(ValueError):
    """The input lacks a column the jobs need."""


def check_columns(present, required=REQUIRED_COLUMNS) -> None:
    missing = [c for c in required if c not in set(present)]
    if missing:
        raise MissingColumnsError(f"panel input lacks required columns: {missing}")


def _read_csv(spark: SparkSession, path: str, required) -> DataFrame:
    """Headed CSV files with every field as text; an empty field is null.
    Folders below ``path`` are read too. A file whose header differs from that
    of the others fails the read."""
    options = {"header": True, "multiLine": True, "escape": '"', "recursiveFileLookup": True}
    header = spark.read.options(**options).csv(path).columns
    check_columns(header, required)
    strings = T.StructType([T.StructField(c, T.StringType()) for c in header])
    return spark.read.schema(strings).options(
        **options, enforceSchema=False, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, emptyValue="").csv(path)


def _whole_number(c: str, to: str) -> F.Column:
    """Text as a whole number, also when written as ``2019.0``; otherwise null."""
    return F.regexp_replace(c, r"\.0+\s*$", "").try_cast(to)


DELIVERED_COLUMNS = ("kode_wilayah", "wilayah", "geo_name", "provinsi", "tahun", "ipm", "kemiskinan", "catatan")


def read_delivered_files(spark: SparkSession, path: str) -> DataFrame:
    """Typed rows of panel files as they are delivered: headed CSV files, each
    in a folder that ends in the number of its upload.

    ``record_no`` counts a file's records from 1; a line break inside a field
    starts no record. Indicators that are no plain numbers are null. The read
    fails before any job when the names, the year or an indicator are missing.
    """
    raw = _read_csv(spark, path, [c for c in REQUIRED_COLUMNS if c != "row_id"])
    texts = [c if c in raw.columns else F.lit(None).cast("string").alias(c) for c in DELIVERED_COLUMNS]
    # A file with line breaks in its fields is read by one task, in order.
    rows = raw.select(*texts, F.col("_metadata.file_path").alias("_file"), F.monotonically_increasing_id().alias("_at"))
    rows = rows.withColumns({
        "upload_id": F.regexp_extract("_file", r"([0-9]+)/[^/]+$", 1).try_cast("long"),
        "record_no": F.row_number().over(Window.partitionBy("_file").orderBy("_at")).cast("long"),
        "tahun": _whole_number("tahun", "int"), "ipm": parse_decimal("ipm"), "kemiskinan": parse_decimal("kemiskinan")})
    return rows.select("upload_id", "record_no", *DELIVERED_COLUMNS)


def read_panel(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read raw panel rows with the declared schema, never inferring types.

    ``fmt`` is ``"parquet"`` or ``"csv"`` (a headed file as delivered). The
    read fails before any job starts when a required column is absent;
    optional columns that are absent read as null, as do values that are not
    of their column's type.
    """
    if fmt == "csv":
        raw = _read_csv(spark, path, REQUIRED_COLUMNS)
        cols = []
        for f in RAW_PANEL_SCHEMA.fields:
            if f.name not in raw.columns:
                cols.append(F.lit(None).cast(f.dataType).alias(f.name))
            elif isinstance(f.dataType, (T.IntegerType, T.LongType)):
                cols.append(_whole_number(f.name, f.dataType.simpleString()).alias(f.name))
            else:
                cols.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
        extra = [c for c in raw.columns if c not in RAW_PANEL_SCHEMA.fieldNames()]
        return raw.select(*cols, *extra)
    present = spark.read.format(fmt).load(path).columns
    check_columns(present)
    return spark.read.schema(RAW_PANEL_SCHEMA).format(fmt).load(path)


def ingest_panel(raw: DataFrame, cols: Columns = Columns()) -> DataFrame:
    """Panel rows with both indicators parsed as doubles.

    Every other column passes through byte for byte. Indicator text that is
    not a plain decimal number becomes null; see
    :func:`panelatlas.functions.parse_decimal`.
    """
    check_columns(raw.columns, (cols.row_id, cols.label, cols.name, cols.time, *cols.metrics))
    return raw.withColumns({m: parse_decimal(F.col(m)) for m in cols.metrics})
