"""CSV deliveries: written so that they read back unchanged, and loaded with malformed records set aside."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from irradiant.functions.missing import nan_to_null

# Quotes are doubled, so backslashes stand for themselves.  A missing value is empty, an empty text is "".
CSV_FORMAT = {
    "quote": '"', "escape": '"', "nullValue": "", "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}
# What the reader takes for a missing value instead of an empty text; no text consists of these characters.
MISSING = "\x00missing\x00"
RECORD = "_record"


@dataclass
class Delivery:
    """``loaded`` has the declared columns, ``set_aside`` the text of each malformed record, ``report`` one row of counts."""

    loaded: DataFrame
    set_aside: DataFrame
    report: DataFrame


def write_delivery(df: DataFrame, path: str) -> str:
    """Write ``df`` as CSV files with a header line each; NULL and NaN are both missing values."""
    nan_to_null(df).write.options(**CSV_FORMAT).option("header", True).csv(path)
    return path


def load_delivery(spark: SparkSession, path: str, schema: T.StructType, out: str) -> Delivery:
    """Load the CSV files under ``path`` with ``schema`` into tables under the new folder ``out``.

    A record with too few or too many fields, or with a value that is not of
    its column's type, is malformed: it goes to ``set_aside`` as delivered, and
    no part of it is loaded.  Values may hold line breaks, so each file is read
    by one task; a large delivery should come in many files.
    """
    # every column is nullable, as any value may be missing
    fields = [T.StructField(f.name, f.dataType) for f in schema.fields]
    full = T.StructType([*fields, T.StructField(RECORD, T.StringType())])
    options = CSV_FORMAT | {"nullValue": MISSING, "emptyValue": "", "header": "true", "multiLine": "true", "columnNameOfCorruptRecord": RECORD}
    # parsed once: the files are not read again for the counts or the malformed records
    spark.read.schema(full).options(**options).csv(path).write.parquet(f"{out}/parsed")
    parsed = spark.read.schema(full).parquet(f"{out}/parsed")
    malformed = F.col(RECORD).isNotNull()
    parsed.filter(malformed).select(F.col(RECORD).alias("record")).write.parquet(f"{out}/set_aside")
    counts = parsed.agg(F.count_if(~malformed).alias("loaded"), F.count_if(malformed).alias("set_aside"))
    counts.write.parquet(f"{out}/report")
    loaded = parsed.filter(~malformed).drop(RECORD)
    return Delivery(loaded, spark.read.parquet(f"{out}/set_aside"), spark.read.parquet(f"{out}/report"))
