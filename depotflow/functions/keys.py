"""Surrogate keys of the fact tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def item_key(sku="caskuc") -> Column:
    """Item-master key: upper-case hex MD5 of ``'B-' || sku`` (NULL sku gives NULL)."""
    s = F.col(sku) if isinstance(sku, str) else sku
    return F.upper(F.md5(F.concat(F.lit("B-"), s)))


def outbound_key(*parts) -> Column:
    """Outbound key: hex MD5 of ``'B'`` and the parts with no separator; NULL if any is NULL."""
    cols = [F.col(p).cast("string") if isinstance(p, str) else p.cast("string") for p in parts]
    return F.md5(F.concat(F.lit("B"), *cols))
