"""Headered UTF-8 CSV in and out, safe for quoted line breaks and quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Options that make values with commas, doubled quotes and line breaks
# survive a write and a read back; a UTF-8 byte-order mark and CRLF line
# ends are accepted on read.
READ_OPTIONS = dict(header=True, multiLine=True, escape='"', quote='"', encoding="UTF-8")
WRITE_OPTIONS = dict(header=True, escape='"', quote='"', encoding="UTF-8", quoteAll=True,
                     ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)


def read_csv(spark: SparkSession, path: str, schema: StructType | str, keep_empty: bool = True) -> DataFrame:
    """Read headered CSV files with a declared schema.

    With ``keep_empty`` a quoted empty field reads as '' rather than NULL.
    """
    opts = dict(READ_OPTIONS)
    if keep_empty:
        opts["nullValue"] = "\u0000"
    return spark.read.options(**opts).schema(schema).csv(path)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as headered, fully quoted UTF-8 CSV, replacing ``path``."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)
