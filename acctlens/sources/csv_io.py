"""Headered UTF-8 CSV export and import that round-trips free text.

Captions and biographies hold commas, quotes, newlines, emoji and Korean.
Fields holding separators, quotes or line breaks are quoted and quotes are
doubled, so a reader that follows RFC 4180 (and Spark with the same options)
gets the text back byte for byte.  An empty string is written as ``""`` and a
NULL as an empty field, which keeps the two apart.  Leading and trailing
spaces are kept.

Spark's reader turns any field equal to its ``nullValue`` into NULL, quoted or
not.  So the reader maps a quoted empty field to a one-character NUL sentinel
first, and the sentinel back to the empty string afterwards; only a text that
is exactly one NUL character would not survive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_EMPTY = "\u0000"

_WRITE_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quoteAll": "false",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": _TS_FORMAT,
    "timestampNTZFormat": _TS_FORMAT,
    "dateFormat": "yyyy-MM-dd",
    "lineSep": "\n",
}

_READ_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": _EMPTY,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": _TS_FORMAT,
    "timestampNTZFormat": _TS_FORMAT,
    "dateFormat": "yyyy-MM-dd",
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, path: str, *, headers: list[str] | None = None,
              single_file: bool = False) -> None:
    """Write ``df`` as headered CSV under ``path`` (a folder of part files).

    ``headers`` renames columns for the header row only (for example
    localised names).  ``single_file=True`` writes one part file, which is
    meant for report-sized outputs; large tables stay split across tasks.
    Rows keep their order when ``df`` is sorted and ``single_file`` is set.
    """
    out = df.toDF(*headers) if headers else df
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").options(**_WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType,
             *, headers: list[str] | None = None) -> DataFrame:
    """Read CSV written by :func:`write_csv` back with a declared schema.

    When the file was written with ``headers``, pass the same list so the
    header row is matched to the schema's columns by position.
    """
    reader = spark.read.options(**_READ_OPTIONS)
    if headers:
        renamed = T.StructType([T.StructField(h, f.dataType, True)
                                for h, f in zip(headers, schema.fields)])
        df = reader.schema(renamed).csv(path).toDF(*[f.name for f in schema.fields])
    else:
        df = reader.schema(schema).csv(path)
    strings = {f.name for f in schema.fields if isinstance(f.dataType, T.StringType)}
    return df.select(*[
        F.when(F.col(c) == F.lit(_EMPTY), F.lit("")).otherwise(F.col(c)).alias(c) if c in strings else F.col(c)
        for c in df.columns])
