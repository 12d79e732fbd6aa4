"""Parse an order's delivery terms into Incoterm code, seller responsibilities and location."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    concat,
    length,
    lit,
    position,
    regexp_replace,
    split,
    substr,
    substring,
    substring_index,
    trim,
    upper,
    when,
)

from cashcycle.functions.text import (
    first_match,
    null_if_empty,
    trimmed,
    null_if_placeholder,
    without_accents,
)
from cashcycle.sources.book import read_orders
from cashcycle.sources.schemas import ORDER_ID

# Standard Incoterms 2020 codes.
INCOTERMS = (
    "EXW",
    "FCA",
    "FAS",
    "FOB",
    "CFR",
    "CIF",
    "CPT",
    "CIP",
    "DAP",
    "DPU",
    "DDP",
)

# Maps Spanish, Catalan and OCR-corrupted location tokens to their English form.
LOCATION_ALIASES = {
    "ESPANA": "SPAIN",
    "ESPANYA": "SPAIN",
    "ESPAFA": "SPAIN",
    "DESTINO": "DESTINATION",
}

DOMESTIC_REGION = "SPAIN"

# Tokens that identify a delivery within Spain, including some truncated on the source screen.
DOMESTIC_LOCATIONS = (
    "SPAIN",
    "MADRID",
    "VALENCIA",
    "NAVARRA",
    "CUENCA",
    "ALBACETE",
    "VALLADOLID",
    "LEON",
    "GALICIA",
    "SORIA",
    "GUADALAJARA",
    "MIAJADAS",
    "TABERNAS",
    "JUMILLA",
    "MURCIA",
    "BARAJAS",
    "TORDESILLAS",
    "CABRERIZA",
    "NIJAR",
    "CARRION",
    "MARCHAMALO",
    "HUERTA",
    "CARMONA",
    "CARMON",
    "PENARR",
)

_NAME_COLUMNS = ["incoterm_clean", "incoterm_code", "incoterm_group"]
_RESPONSIBILITY_COLUMNS = [
    "incoterm_unknown_prefix",
    "incoterm_is_standard",
    "incoterm_seller_pays_transport",
    "incoterm_seller_delivers",
    "incoterm_seller_pays_duties",
]
_LOCATION_COLUMNS = [
    "incoterm_location_raw",
    "incoterm_location_normalized",
    "incoterm_region",
    "incoterm_is_domestic",
    "incoterm_has_location",
]
INCOTERM_COLUMNS = [*_NAME_COLUMNS, *_RESPONSIBILITY_COLUMNS, *_LOCATION_COLUMNS]


def with_incoterms(
    orders: DataFrame, home_places: Sequence[str] = DOMESTIC_LOCATIONS
) -> DataFrame:
    """Add the :data:`INCOTERM_COLUMNS`, parsed from the free-text ``incoterms`` column."""
    return _with_incoterm_location(_with_incoterm_code(orders), home_places)


def incoterm_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's standard Incoterm code, group and seller responsibilities."""
    orders = with_incoterms(read_orders(spark, data_dir))
    return orders.select(
        ORDER_ID, *_NAME_COLUMNS, *map(_strip_incoterm_prefix, _RESPONSIBILITY_COLUMNS)
    )


def incoterm_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's Incoterm location and whether the delivery is domestic."""
    orders = with_incoterms(read_orders(spark, data_dir))
    return orders.select(ORDER_ID, *map(_strip_incoterm_prefix, _LOCATION_COLUMNS))


def _with_incoterm_code(orders: DataFrame) -> DataFrame:
    text = col("incoterm_clean")
    code = col("incoterm_code")
    normalized = trim(regexp_replace(without_accents(text), "[^0-9A-Z]+", " "))
    code_pattern = f"(?:{'|'.join(INCOTERMS)})"
    group = substring(code, 1, 1)
    return (
        orders.withColumn(
            "incoterm_clean", null_if_placeholder(upper(trimmed("incoterms")))
        )
        .withColumn("incoterm_clean", null_if_empty(normalized))
        .withColumn(
            "incoterm_code", first_match(text, rf"^{code_pattern}|\b{code_pattern}\b")
        )
        .withColumns(
            {
                "incoterm_group": group,
                "incoterm_unknown_prefix": when(
                    code.isNull(), substring_index(text, " ", 1)
                ),
                "incoterm_is_standard": code.isNotNull(),
                "incoterm_seller_pays_transport": group.isin("C", "D").eqNullSafe(True),
                "incoterm_seller_delivers": group.eqNullSafe("D"),
                "incoterm_seller_pays_duties": code.eqNullSafe("DDP"),
            }
        )
    )


def _with_incoterm_location(orders: DataFrame, home_places: Sequence[str]) -> DataFrame:
    # The location follows the code, or the first token if there is no code. A code with no space
    # before the location does not match as a token, so the whole string is used.
    padded = concat(lit(" "), "incoterm_clean", lit(" "))
    prefix = concat(
        lit(" "), coalesce("incoterm_code", "incoterm_unknown_prefix"), lit(" ")
    )
    prefix_pos = position(prefix, padded)
    remainder = when(
        prefix_pos > 0, substr(padded, prefix_pos + length(prefix))
    ).otherwise(padded)

    normalized = null_if_placeholder(col("incoterm_location_raw"))
    for alias, canonical in LOCATION_ALIASES.items():
        normalized = regexp_replace(normalized, rf"\b{alias}\b", canonical)

    location = col("incoterm_location_normalized")
    is_domestic = arrays_overlap(
        split(location, " "), lit(list(home_places)).cast("array<string>")
    )
    return (
        orders.withColumn("incoterm_location_raw", null_if_empty(trim(remainder)))
        .withColumn("incoterm_location_normalized", normalized)
        .withColumns(
            {
                "incoterm_region": when(is_domestic, DOMESTIC_REGION).when(
                    ~is_domestic, "OTHER_OR_UNKNOWN"
                ),
                "incoterm_is_domestic": is_domestic,
                "incoterm_has_location": location.isNotNull(),
            }
        )
    )


def _strip_incoterm_prefix(name: str) -> Column:
    return col(name).alias(name.removeprefix("incoterm_"))
