"""Change windows and watermark cut-offs on change times."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NO_WATERMARK = datetime(1900, 1, 1)


def _ts(value: datetime | str) -> datetime:
    return value if isinstance(value, datetime) else datetime.fromisoformat(str(value))


def ts_lit(value: datetime | str):
    """A ``timestamp_ntz`` literal of a wall-clock time, independent of any time zone."""
    return F.lit(_ts(value).isoformat(sep=" ")).cast("timestamp_ntz")


def change_window(df: DataFrame, ts_col: str, window: tuple | None) -> DataFrame:
    """Keep rows whose ``ts_col`` lies in the half-open ``[start, end)``; ``None`` keeps all."""
    if window is None:
        return df
    start, end = (_ts(w) for w in window)
    c = F.col(ts_col)
    return df.filter((c >= ts_lit(start)) & (c < ts_lit(end)))


def cutoff(watermark: datetime | str | None, overlap_hours: int = 4) -> datetime:
    """Lower bound of an increment: the watermark (1900-01-01 when absent) less the overlap."""
    base = NO_WATERMARK if watermark is None else _ts(watermark)
    return base - timedelta(hours=overlap_hours)


def changed_since(df: DataFrame, ts_col: str, watermark: datetime | str | None,
                  overlap_hours: int = 4) -> DataFrame:
    """Rows with ``ts_col >= watermark - overlap``; a literal bound reaches the Parquet scan.

    NULL change times never qualify.
    """
    return df.filter(F.col(ts_col) >= ts_lit(cutoff(watermark, overlap_hours)))
