"""Business codes and labels of the warehouse, as column expressions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Brand codes of the item master and the label billing reports for each.
BRAND_LABELS = {"12": "GG", "13": "BV", "14": "YSL", "15": "AMQ", "18": "BAL"}

# Grades of stock the order system can see.
VISIBLE_GRADES = ["1ST", "QIN", "TBR", "PLO", "EQI", "RPL", "ERP", "2ND", "SPL", "E2P", "PPL",
                  "EPL", "E1P", "FRE", "FPL", "SHO", "OVE", "DAM", "DPL", "EDP", "FRC", "BCN"]

# Stock owners the order system can see.
VISIBLE_OWNERS = ["AMG", "AMF", "AMM", "BAG", "BAF", "BAM", "BVG", "BVF", "BVM", "GUG", "GUF",
                  "GUM", "SLG", "SLF", "SLM"]

# Block reasons that leave stock visible but blocked.
BLOCKED_REASONS = ["PTW", "RMQ"]

# Location ids of the two automated storage cells.
DMS_STATIC_LOCATION = 3874
DMS_FLEX_LOCATION = 3875

# Barcode value excluded from the item master's latest barcode.
EXCLUDED_EAN = "3617132449729"

# Grades of sample stock in the receiving counters.
SAMPLE_GRADES = ["T49", "ZAL"]

ON_HAND_STOCK_TYPE = "200"


def brand_label(code) -> Column:
    """Billing brand label; codes without a label pass through unchanged."""
    c = _col(code)
    expr = None
    for key, label in BRAND_LABELS.items():
        expr = F.when(c == key, label) if expr is None else expr.when(c == key, label)
    return expr.otherwise(c)


def signed_quantity(quantity="vgqmvg", sign="vgsmvg") -> Column:
    """Movement quantity with its sign: '+' adds, any other sign (NULL too) subtracts."""
    q = _col(quantity)
    return F.when(_col(sign) == "+", q).otherwise(-q)


def padded_id(year, number) -> Column:
    """Identifier ``YY/NNNNNNNNN``: year padded to 2 and number to 9 digits.

    Like the source, padding cuts values longer than the width.
    """
    return F.concat(F.lpad(_col(year).cast("string"), 2, "0"), F.lit("/"),
                    F.lpad(_col(number).cast("string"), 9, "0"))


def service_code(slot) -> Column:
    """Service code of a request slot: its first 7 characters, blanks trimmed."""
    return F.trim(F.substring(_col(slot), 1, 7))


def service_cluster(description) -> Column:
    """Cluster of a catalog text: between the first and second '#', ')' removed.

    A text without '#' gives ''.
    """
    return F.replace(F.split_part(_col(description), F.lit("#"), F.lit(2)), F.lit(")"), F.lit(""))


def service_cluster_legacy(description) -> Column:
    """Older cluster rule: everything after the first '#', ')' removed.

    Without '#' the whole text is kept; an empty result is NULL.
    """
    d = _col(description)
    after = F.substring(d, F.instr(d, "#") + 1, 1 << 30)
    return F.nullif(F.replace(after, F.lit(")"), F.lit("")), F.lit(""))


def is_cancelled(units_to_pick="pet1pp", sender_cancel="petsol") -> Column:
    """Cancelled preparation: nothing to pick, or cancelled by the sender.

    Three-valued: NULL when the pieces are unknown and the sender flag does not decide.
    """
    p = _col(units_to_pick)
    return (p == 0) | ((_col(sender_cancel) == "1") & (p > 0))


def any_of(conditions) -> Column:
    return reduce(lambda a, b: a | b, conditions)


def storage_area(aisle="emc1em", location_id="emnemp") -> Column:
    """Storage area of a location, first matching rule wins."""
    a, loc = _col(aisle), _col(location_id)

    def starts(*prefixes):
        return any_of([a.startswith(p) for p in prefixes])

    return (F.when(starts("1S", "2S", "1T", "2T", "3T"), "SHELVES")
            .when(starts("0R"), "RACKS")
            .when(starts("1G", "2G", "3G", "0G"), "GOH")
            .when(loc == DMS_STATIC_LOCATION, "DMS_STATIC")
            .when(loc == DMS_FLEX_LOCATION, "DMS_FLEX")
            .when(a.endswith("CD") | a.endswith("CS"), "CONSIGNMENT")
            .when(starts("0D"), "DANGEROUS")
            .when(starts("1J", "2J", "3J", "0J"), "JEWELRY")
            .otherwise("OTH"))


def building_physical(building="emc5em", location_id="emnemp") -> Column:
    loc = _col(location_id)
    return (F.when(loc == DMS_STATIC_LOCATION, "B1").when(loc == DMS_FLEX_LOCATION, "B2")
            .otherwise(_col(building)))


def location_text(*parts) -> Column:
    """Concatenated location parts; NULL if any part is NULL."""
    cols = parts or ("emc1em", "emc2em", "emc3em", "emc4em", "emc5em")
    return F.concat(*[_col(c) for c in cols])


def visibility(grade="gecqal", item="gecart", owner="gecprp", block="gecmbg",
               hidden_extra: Column | None = None) -> Column:
    """Visibility of a stock row to the order system.

    NOT_VISIBLE for a grade or owner outside the lists (NULL passes) or an item
    not starting with '8'; then VISIBLE_BLOCKED for the blocking reasons; else
    VISIBLE.  ``hidden_extra`` adds further hiding tests when their inputs exist.
    """
    g, i, o = _col(grade), _col(item), _col(owner)
    hidden = (F.coalesce(~g.isin(VISIBLE_GRADES), F.lit(False))
              | ~F.coalesce(i.startswith("8"), F.lit(False))
              | F.coalesce(~o.isin(VISIBLE_OWNERS), F.lit(False)))
    if hidden_extra is not None:
        hidden = hidden | F.coalesce(hidden_extra, F.lit(False))
    return (F.when(hidden, "NOT_VISIBLE")
            .when(_col(block).isin(BLOCKED_REASONS), "VISIBLE_BLOCKED")
            .otherwise("VISIBLE"))


def capped(value, cap) -> Column:
    """``least(value, cap)`` with SQL NULL semantics: NULL if either is NULL."""
    v, c = _col(value), _col(cap)
    return F.when(v.isNull() | c.isNull(), F.lit(None)).when(v > c, c).otherwise(v)
