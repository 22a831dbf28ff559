"""Declared schemas of the input tables.

Reading with a declared schema avoids inference, keeps types stable across
files and lets a job fail early when a required column is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

_L, _S, _D = T.LongType(), T.StringType(), T.DateType()
_TS, _NTZ = T.TimestampType(), T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


DAILY_SUMMARY = _struct(
    ("id", _L), ("name", _S), ("date", _D),
    ("follows_count", _L), ("followers_count", _L), ("media_count", _L),
    ("like_count", _L), ("comments_count", _L),
    ("profile_picture_url", _S), ("biography", _S), ("website", _S),
    ("loaded_at", _TS),
)

LATEST_MEDIA = _struct(
    ("permalink", _S), ("media_id", _L), ("name", _S), ("timestamp", _NTZ),
    ("date", _D), ("like_count", _L), ("comments_count", _L),
    ("media_type", _S), ("media_url", _S), ("caption", _S),
)

ACCOUNT_SNAPSHOTS = _struct(
    ("id", _L), ("name", _S), ("date", _D), ("fetched_at", _TS),
    ("follows_count", _L), ("followers_count", _L), ("media_count", _L),
    ("profile_picture_url", _S), ("biography", _S), ("website", _S),
)

MEDIA_FETCHES = _struct(
    ("media_id", _L), ("permalink", _S), ("name", _S), ("timestamp", _NTZ),
    ("date", _D), ("fetched_at", _TS), ("like_count", _L),
    ("comments_count", _L), ("media_type", _S), ("media_url", _S),
    ("caption", _S),
)

ACCOUNT_GROUPS = _struct(("group_name", _S), ("name", _S), ("added_on", _D))

REPORT_LOG = _struct(
    ("report_date", _D), ("table_name", _S), ("written_at", _TS),
    ("row_count", _L), ("status", _S),
)

TABLES: dict[str, T.StructType] = {
    "daily_summary": DAILY_SUMMARY,
    "latest_media": LATEST_MEDIA,
    "account_snapshots": ACCOUNT_SNAPSHOTS,
    "media_fetches": MEDIA_FETCHES,
    "account_groups": ACCOUNT_GROUPS,
    "report_log": REPORT_LOG,
}

# Columns a snapshot table must carry; the rest are optional display fields.
REQUIRED: dict[str, tuple[str, ...]] = {
    "daily_summary": ("id", "name", "date", "follows_count", "followers_count",
                      "media_count", "like_count", "comments_count", "loaded_at"),
    "latest_media": ("permalink", "name", "timestamp", "date", "like_count",
                     "comments_count", "media_type"),
    "account_snapshots": ("id", "name", "date", "fetched_at", "follows_count",
                          "followers_count", "media_count"),
    "media_fetches": ("media_id", "permalink", "name", "timestamp", "date",
                      "fetched_at", "like_count", "comments_count", "media_type"),
    "account_groups": ("group_name", "name"),
    "report_log": ("report_date", "table_name", "written_at", "status"),
}


class MissingColumnsError(ValueError):
    """Raised when an input lacks columns a job cannot work without."""


def conform(df: DataFrame, schema: T.StructType, required: tuple[str, ...] = ()) -> DataFrame:
    """Select ``schema``'s columns from ``df`` with its types.

    Required columns must be present; optional ones that are absent become
    typed NULLs, so downstream code sees one stable schema.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnsError(f"missing required columns: {', '.join(missing)}")
    if list(present.items()) == [(f.name, f.dataType) for f in schema.fields]:
        return df
    from pyspark.sql import functions as F

    return df.select(*[
        f.name if present.get(f.name) == f.dataType
        else (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields])
