"""Item master and barcode products.

The item master gives one row per item and activity with its latest EAN13
barcode, measurements, hashed key and last change time; the barcode products
audit and decode the barcode table it draws from.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.functions.codes import EXCLUDED_EAN
from depotflow.functions.dates import date_from_ymd, latest_change, timestamp_from_date_time, \
    timestamp_from_parts
from depotflow.functions.keys import item_key
from depotflow.operators.relational import latest_per_key, top_ties_per_key
from depotflow.operators.windows import change_window, changed_since


def barcode_change_times(barcodes: DataFrame) -> DataFrame:
    """Creation and change timestamps of every barcode row, decoded from split parts.

    Creation years are two-digit and always read in the 2000s; the change stamp
    carries its century.  Impossible parts give NULL.
    """
    created = timestamp_from_date_time(
        date_from_ymd(F.col("viacre") + 2000, "vimcre", "vijcre"), "vihcre")
    changed = timestamp_from_parts("vismaj", "viamaj", "vimmaj", "vijmaj", "vihmaj")
    return barcodes.select("vicact", "vicart", "vicivl", created.alias("created"),
                           changed.alias("changed"))


BARCODE_CHANGE_TIMES_SQL = """
WITH b AS (
  SELECT *, vismaj * 100 + viamaj AS cy FROM barcodes
)
SELECT vicact, vicart, vicivl,
  CASE WHEN viacre + 2000 BETWEEN 1 AND 9999 AND vimcre BETWEEN 1 AND 12 AND vijcre BETWEEN 1 AND 31
        AND vihcre BETWEEN 0 AND 235959 AND (vihcre // 100) % 100 <= 59 AND vihcre % 100 <= 59
        AND try_cast(format('{:04d}-{:02d}-{:02d}', viacre + 2000, vimcre, vijcre) AS DATE) IS NOT NULL
       THEN make_timestamp(viacre + 2000, vimcre, vijcre, vihcre // 10000, (vihcre // 100) % 100, vihcre % 100)
  END AS created,
  CASE WHEN cy BETWEEN 1 AND 9999 AND vimmaj BETWEEN 1 AND 12 AND vijmaj BETWEEN 1 AND 31
        AND vihmaj BETWEEN 0 AND 235959 AND (vihmaj // 100) % 100 <= 59 AND vihmaj % 100 <= 59
        AND try_cast(format('{:04d}-{:02d}-{:02d}', cy, vimmaj, vijmaj) AS DATE) IS NOT NULL
       THEN make_timestamp(cy, vimmaj, vijmaj, vihmaj // 10000, (vihmaj // 100) % 100, vihmaj % 100)
  END AS changed
FROM b
"""


def _ean13(barcodes: DataFrame, excluded: str | None = EXCLUDED_EAN) -> DataFrame:
    eans = barcodes.filter(F.col("victyi") == "EAN13")
    return eans if excluded is None else eans.filter(F.col("vicivl") != excluded)


def _newest_first():
    """Creation parts descending with NULLs first, then value and activity for repeatable ties."""
    return ([F.col(c).desc_nulls_first() for c in ("viacre", "vimcre", "vijcre", "vihcre")]
            + [F.col("vicivl").asc(), F.col("vicact").asc_nulls_first()])


def latest_barcode(barcodes: DataFrame, excluded: str | None = EXCLUDED_EAN) -> DataFrame:
    """Newest EAN13 barcode per item, exactly one row per item.

    Creation parts sort descending with NULLs first; two-digit years compare as
    numbers.  Among rows tied on all parts the smallest value is taken.  The
    ``excluded`` barcode and missing values never count; with None all do.
    """
    latest = latest_per_key(_ean13(barcodes, excluded), ["vicart"],
                            _newest_first())
    return latest.select("vicart", "vicact", "vicivl", "viacre", "vimcre", "vijcre", "vihcre")


LATEST_BARCODE_SQL = """
SELECT vicart, vicact, vicivl, viacre, vimcre, vijcre, vihcre FROM (
  SELECT *, row_number() OVER (PARTITION BY vicart ORDER BY viacre DESC NULLS FIRST,
     vimcre DESC NULLS FIRST, vijcre DESC NULLS FIRST, vihcre DESC NULLS FIRST, vicivl, vicact NULLS FIRST) AS rn
  FROM barcodes WHERE victyi = 'EAN13' AND vicivl IS NOT NULL AND vicivl <> '3617132449729'
) WHERE rn = 1
"""


def latest_barcode_ties(barcodes: DataFrame) -> DataFrame:
    """Newest barcodes per item and activity, keeping ties on the creation stamp.

    The stamp is the unpadded creation parts as text, compared as text; rows
    with any NULL part have no stamp and never win.
    """
    stamped = barcodes.select(
        "vicact", "vicart", "victyi", "vicivl",
        F.concat(*[F.col(c).cast("string") for c in ("viacre", "vimcre", "vijcre", "vihcre")])
        .alias("stamp"))
    return top_ties_per_key(stamped, ["vicact", "vicart"], "stamp")


LATEST_BARCODE_TIES_SQL = """
WITH s AS (
  SELECT vicact, vicart, victyi, vicivl,
         CAST(viacre AS VARCHAR) || CAST(vimcre AS VARCHAR) || CAST(vijcre AS VARCHAR) || CAST(vihcre AS VARCHAR) AS stamp
  FROM barcodes
), m AS (
  SELECT vicact, vicart, max(stamp COLLATE "C") AS best FROM s GROUP BY vicact, vicart
)
SELECT s.vicact, s.vicart, s.victyi, s.vicivl, s.stamp FROM s JOIN m
  ON s.vicact IS NOT DISTINCT FROM m.vicact AND s.vicart IS NOT DISTINCT FROM m.vicart
WHERE s.stamp = m.best
"""


def item_measurements(articles: DataFrame) -> DataFrame:
    """Computed volume, measurement mode and the gap to the recorded volume of each item."""
    return articles.select("cacact", "caskuc", calculated_volume().alias("calculated_volume"),
                           measurement_mode().alias("measurement_mode"),
                           (F.col("capvol") - calculated_volume()).cast("decimal(38,6)")
                           .alias("volume_gap"))


def calculated_volume():
    """Height x width x depth / 1000, exact; NULL if a factor is NULL."""
    return (F.col("caphgh") * F.col("capwid") * F.col("capdpt") / F.lit(1000)).cast("decimal(38,6)")


def measurement_mode():
    return (F.when(F.col("catrcu") == "1", "Cubiscan")
            .when(F.col("capvol") == 0, "Not Measured")
            .otherwise("Manual"))


ITEM_MEASUREMENTS_SQL = """
SELECT cacact, caskuc,
  CAST(caphgh * capwid * capdpt / 1000 AS DECIMAL(38,6)) AS calculated_volume,
  CASE WHEN catrcu = '1' THEN 'Cubiscan' WHEN capvol = 0 THEN 'Not Measured' ELSE 'Manual' END AS measurement_mode,
  CAST(capvol - CAST(caphgh * capwid * capdpt / 1000 AS DECIMAL(38,6)) AS DECIMAL(38,6)) AS volume_gap
FROM articles
"""


# Item attributes the detailed item master carries, with their report names.
ITEM_DETAIL_COLUMNS = {
    "castno": "sku_type", "calmod": "model", "capart": "part", "cacolc": "colour", "casizc": "size",
    "caprca": "product_category", "cahffg": "hang_flat_flag", "catcit": "cites_flag", "caiham": "dangerous_flag",
    "caical": "alcohol_flag", "capwgh": "piece_weight", "cawtum": "weight_uom", "caphgh": "piece_height",
    "capwid": "piece_width", "capdpt": "piece_depth", "cavuom": "volume_uom", "cadcub": "measurement_date",
    "castac": "stackable_flag", "cafrag": "fragile_flag", "camdin": "made_in",
}


def item_master_detail(articles: DataFrame, barcodes: DataFrame,
                       window: tuple[datetime | str, datetime | str] | None = None) -> DataFrame:
    """The item master with every replicated item attribute, for reports that need more than the fact."""
    base = item_master(articles, barcodes, window, keep=list(ITEM_DETAIL_COLUMNS))
    return base.select(*[c for c in base.columns if c not in ITEM_DETAIL_COLUMNS],
                       *[F.col(k).alias(v) for k, v in ITEM_DETAIL_COLUMNS.items()])


def item_master(articles: DataFrame, barcodes: DataFrame,
                window: tuple[datetime | str, datetime | str] | None = None,
                keep: list[str] | None = None) -> DataFrame:
    """One row per item and activity with its latest EAN13 barcode and last change time.

    The latest barcode is chosen per item over all activities and kept only when
    it belongs to the row's activity.  ``updated_date`` is the later of the
    item's change time and the chosen barcode's change stamp, NULLs counted as
    1900-01-01.  ``window`` keeps rows whose ``updated_date`` falls in
    ``[start, end)``.
    """
    latest = _ean13(barcodes)
    latest = latest_per_key(latest, ["vicart"],
                            _newest_first())
    latest = latest.select(
        "vicact", "vicart", "vicivl",
        timestamp_from_parts("vismaj", "viamaj", "vimmaj", "vijmaj", "vihmaj").alias("ean_changed"))
    a = articles.alias("a")
    b = latest.alias("b")
    joined = a.join(b, (F.col("b.vicart") == F.col("a.caskuc")) & (F.col("b.vicact") == F.col("a.cacact")),
                    "left")
    out = joined.select(
        item_key(F.col("a.caskuc")).alias("pk"),
        F.col("a.cacact").alias("activity"),
        F.col("a.caskuc").alias("sku"),
        F.col("b.vicivl").alias("ean"),
        F.col("a.cabrdc").alias("brand"),
        F.col("a.cadesc").alias("description"),
        F.col("a.capvol").alias("piece_volume"),
        calculated_volume().alias("calculated_volume"),
        measurement_mode().alias("measurement_mode"),
        latest_change(F.col("a.cadmaj"), F.col("b.ean_changed")).alias("updated_date"),
        F.lit("0").alias("isdeleted"),
        *[F.col(f"a.{c}") for c in (keep or [])],
    )
    return change_window(out, "updated_date", window)


ITEM_MASTER_SQL = """
WITH e AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY vicart ORDER BY viacre DESC NULLS FIRST,
       vimcre DESC NULLS FIRST, vijcre DESC NULLS FIRST, vihcre DESC NULLS FIRST, vicivl, vicact NULLS FIRST) AS rn
    FROM barcodes WHERE victyi = 'EAN13' AND vicivl IS NOT NULL AND vicivl <> '3617132449729'
  ) WHERE rn = 1
), ec AS (
  SELECT vicact, vicart, vicivl,
    CASE WHEN vismaj * 100 + viamaj BETWEEN 1 AND 9999 AND vimmaj BETWEEN 1 AND 12 AND vijmaj BETWEEN 1 AND 31
          AND vihmaj BETWEEN 0 AND 235959 AND (vihmaj // 100) % 100 <= 59 AND vihmaj % 100 <= 59
          AND try_cast(format('{:04d}-{:02d}-{:02d}', vismaj * 100 + viamaj, vimmaj, vijmaj) AS DATE) IS NOT NULL
         THEN make_timestamp(vismaj * 100 + viamaj, vimmaj, vijmaj, vihmaj // 10000, (vihmaj // 100) % 100, vihmaj % 100)
    END AS changed
  FROM e
)
SELECT upper(md5('B-' || a.caskuc)) AS pk, a.cacact AS activity, a.caskuc AS sku, ec.vicivl AS ean,
  a.cabrdc AS brand, a.cadesc AS description, a.capvol AS piece_volume,
  CAST(a.caphgh * a.capwid * a.capdpt / 1000 AS DECIMAL(38,6)) AS calculated_volume,
  CASE WHEN a.catrcu = '1' THEN 'Cubiscan' WHEN a.capvol = 0 THEN 'Not Measured' ELSE 'Manual' END AS measurement_mode,
  greatest(coalesce(a.cadmaj, TIMESTAMP '1900-01-01 00:00:00'), coalesce(ec.changed, TIMESTAMP '1900-01-01 00:00:00')) AS updated_date,
  '0' AS isdeleted
FROM articles a LEFT JOIN ec ON ec.vicart = a.caskuc AND ec.vicact = a.cacact
"""


def items_without_barcode(articles: DataFrame, barcodes: DataFrame) -> DataFrame:
    """Items with no EAN13 barcode under their activity, counted per activity and brand."""
    eans = barcodes.filter(F.col("victyi") == "EAN13").select(
        F.col("vicact").alias("cacact"), F.col("vicart").alias("caskuc"))
    missing = articles.join(eans, ["cacact", "caskuc"], "left_anti")
    return missing.groupBy("cacact", "cabrdc").agg(F.count(F.lit(1)).alias("items"))


ITEMS_WITHOUT_BARCODE_SQL = """
SELECT cacact, cabrdc, count(*) AS items FROM articles a
WHERE NOT EXISTS (SELECT 1 FROM barcodes b WHERE b.victyi = 'EAN13' AND b.vicart = a.caskuc AND b.vicact = a.cacact)
GROUP BY cacact, cabrdc
"""


def shared_barcodes(barcodes: DataFrame) -> DataFrame:
    """Barcode values carried by two or more distinct items."""
    g = (barcodes.filter(F.col("vicivl").isNotNull())
         .groupBy("vicivl")
         .agg(F.count_distinct("vicart").alias("items"), F.count(F.lit(1)).alias("rows")))
    return g.filter(F.col("items") >= 2)


SHARED_BARCODES_SQL = """
SELECT vicivl, count(DISTINCT vicart) AS items, count(*) AS rows FROM barcodes
WHERE vicivl IS NOT NULL GROUP BY vicivl HAVING count(DISTINCT vicart) >= 2
"""


def item_change_extract(articles: DataFrame, watermark: datetime | str | None = None,
                        overlap_hours: int = 4) -> DataFrame:
    """Items changed since ``watermark`` less the overlap: the increment of the item load."""
    return changed_since(articles, "cadmaj", watermark, overlap_hours).select("cacact", "caskuc", "cadmaj")


ITEM_CHANGE_EXTRACT_SQL = """
SELECT cacact, caskuc, cadmaj FROM articles
WHERE cadmaj >= TIMESTAMP '1900-01-01 00:00:00' - INTERVAL 4 HOUR
"""
