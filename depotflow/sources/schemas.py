"""Declared schemas of the replicated warehouse source tables.

Column names are the warehouse system's own, lower-cased.  Times are
timestamps without zone; dates also arrive split into integer parts
(century, two-digit year, month, day, HHMMSS).  Every column is nullable.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

_SLOTS = ", ".join(f"clva{i:02d} string" for i in range(1, 26))

DDL = {
    "articles": (
        "cacact string, caskuc string, castno string, calmod string, capart string, "
        "cacolc string, casizc string, caprca string, cadesc string, cabrdc string, "
        "cahffg string, catcit string, caiham string, caical string, capwgh decimal(9,3), "
        "cawtum string, caphgh decimal(9,3), capwid decimal(9,3), capdpt decimal(9,3), "
        "capvol decimal(9,3), cavuom string, cadcub timestamp_ntz, catrcu string, "
        "cafrag string, castac string, camdin string, cadmaj timestamp_ntz, "
        "ggs_deleted timestamp_ntz"),
    "barcodes": (
        "vicact string, vicart string, victyi string, vicivl string, viacre int, "
        "vimcre int, vijcre int, vihcre int, vismaj int, viamaj int, vimmaj int, "
        "vijmaj int, vihmaj int"),
    "preparations": (
        "pecdpo string, pecact string, penann int, penpre bigint, perodp string, "
        "pecdes string, pecmop string, pencom bigint, pessca int, peanca int, pemoca int, "
        "pejoca int, peccha string, pet1pp bigint, petbpv bigint, petsol string, "
        "petsop string, petopd string, hvr_change_time timestamp_ntz, "
        "ggs_deleted timestamp_ntz"),
    "prep_lines": (
        "p1cdpo string, p1cact string, p1nanp int, p1npre bigint, p1nann int, "
        "p1nlpr bigint, p1nano int, p1nodp bigint, pecdod string, p1cart string, "
        "p1cprp string, p1cqal string, p1qpre bigint, p1qodp bigint, p1ssca int, "
        "p1anca int, p1moca int, p1joca int, p1cdla string, hvr_change_time timestamp_ntz, "
        "ggs_deleted timestamp_ntz"),
    "shipments": (
        "shcdep string, shcact string, shnann int, shnprp bigint, shcdor string, "
        "shrdor string, shpayd string, shctrp string, shcinv string, shttkp int, "
        "shttks int, shthmk int, shnpri int, shdcor timestamp_ntz, shddel timestamp_ntz, "
        "shdtkp timestamp_ntz, shdtks timestamp_ntz, shdinv timestamp_ntz, "
        "shdipa timestamp_ntz, shdipu timestamp_ntz, shtcee string, shturg string, "
        "shtcut string, hvr_change_time timestamp_ntz, ggs_deleted timestamp_ntz"),
    "prep_splits": (
        "kpcdep string, kpcact string, kprodp string, kpnaor int, kpnpor bigint, "
        "kpnacr int, kpnpcr bigint"),
    "service_requests": (
        "clcdpo string, clcact string, clrcde string, clnanp int, clnpre bigint, "
        "clnlpr bigint, clcart string, clqppp bigint, clslan string, " + _SLOTS +
        ", hvr_change_time timestamp_ntz, ggs_deleted timestamp_ntz"),
    "service_catalog": "vtctva string, vtdvas string",
    "stock_rows": (
        "gecdpo string, gecact string, gengei bigint, gecart string, gecqal string, "
        "gecprp string, gectst string, gecmbg string, geqgei bigint, gensup string, "
        "gencol string, genann int, genrec bigint, genprl bigint, geacre int, gemcre int, "
        "gejcre int, hvr_change_time timestamp_ntz"),
    "supports": (
        "sucdpo string, sunsup string, sunemp bigint, sutscg string, "
        "hvr_change_time timestamp_ntz"),
    "locations": (
        "emcdpo string, emnemp bigint, emc1em string, emc2em string, emc3em string, "
        "emc4em string, emc5em string, emctye string, hvr_change_time timestamp_ntz"),
    "stock_moves": (
        "vgcdpo string, vgcact string, vgnann int, vgnrec bigint, vgnsup string, "
        "vgncol string, vgngei bigint, vgcart string, vgcqal string, vgqmvg bigint, "
        "vgsmvg string, vgctvg string, vgctms string, vgctst string, vgscre int, "
        "vgacre int, vgmcre int, vgjcre int, hvr_change_time timestamp_ntz"),
}

SOURCE_TABLES = tuple(DDL)

# Natural keys of the source tables, as the warehouse system defines them.
NATURAL_KEYS = {
    "articles": ["cacact", "caskuc"],
    "preparations": ["pecdpo", "pecact", "penann", "penpre"],
    "prep_lines": ["p1cdpo", "p1cact", "p1nanp", "p1npre", "p1nann", "p1nlpr"],
    "shipments": ["shcdep", "shcact", "shnann", "shnprp"],
    "prep_splits": ["kpcdep", "kpcact", "kpnacr", "kpnpcr"],
    "service_requests": ["clcdpo", "clcact", "clrcde", "clnanp", "clnpre", "clnlpr"],
    "stock_rows": ["gengei"],
}

# Tables replicated with a soft-delete stamp.
SOFT_DELETE_TABLES = ("articles", "preparations", "prep_lines", "shipments", "service_requests")

# Replicated tables in which the replication can replay a row exactly.
REPLAYED_TABLES = ("prep_lines", "service_requests", "prep_splits", "stock_moves")

SLOT_COLUMNS = [f"clva{i:02d}" for i in range(1, 26)]


def schema_of(name: str) -> StructType:
    """The declared schema of source table ``name``."""
    return StructType.fromDDL(DDL[name])
