"""Zone lookup: load it, and replace zone ids by names with broadcast left joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.functions.keys import integer_or_null
from fareline.operators.broadcast import MAX_BROADCAST_BYTES, bounded_broadcast

ZONE_KEY = "LocationID"
ZONE_NAME = "Zone"


def load_zones(zones: DataFrame) -> DataFrame:
    """The lookup's id and zone name, both text, values unchanged."""
    return zones.select(ZONE_KEY, ZONE_NAME)


def zone_dimension(zones: DataFrame, columns: list[str],
                   max_bytes: int = MAX_BROADCAST_BYTES) -> tuple[DataFrame, bool]:
    """Lookup rows keyed by their integer id (column ``_zone_id``), and whether they are
    small enough to broadcast (checked once, by their size).

    Rows whose id is not an integer can never match and are dropped. Duplicate ids are
    kept, so a join multiplies rows exactly as a plain left join would.
    """
    dim = (zones.select(integer_or_null(F.col(ZONE_KEY)).alias("_zone_id"), *columns)
           .where(F.col("_zone_id").isNotNull()))
    checked = bounded_broadcast(dim, max_bytes, store=False)
    return dim, checked is not dim


def _role(dim: DataFrame, small: bool, fact_key: str, attributes: dict[str, str]) -> DataFrame:
    side = dim.select(F.col("_zone_id").alias(fact_key),
                      *[F.col(src).alias(dst) for src, dst in attributes.items()])
    return F.broadcast(side) if small else side


def attach_zones(trips: DataFrame, zones: DataFrame,
                 roles: list[tuple[str, dict[str, str]]], drop_keys: bool) -> DataFrame:
    """Left-join lookup attributes onto trips once per role (fact key, attributes).

    Unmatched and null keys get nulls. The lookup's size is checked once for all roles.
    """
    needed = sorted({src for _, attrs in roles for src in attrs})
    dim, small = zone_dimension(zones, needed)
    out = trips
    for fact_key, attrs in roles:
        out = out.join(_role(dim, small, fact_key, attrs), on=fact_key, how="left")
        if drop_keys:
            out = out.drop(fact_key)
    return out


def attach_zone(trips: DataFrame, zones: DataFrame, fact_key: str,
                attributes: dict[str, str], drop_key: bool = True) -> DataFrame:
    """Left-join lookup attributes onto trips by ``fact_key``; unmatched trips get nulls."""
    return attach_zones(trips, zones, [(fact_key, attributes)], drop_key)


def enrich_locations(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Replace PULocationID and DOLocationID by pickup_location and dropoff_location.

    Column order is kept: the remaining trip columns, then the two names.
    """
    keep = [c for c in trips.columns if c not in ("PULocationID", "DOLocationID")]
    out = attach_zones(trips, zones, [("PULocationID", {ZONE_NAME: "pickup_location"}),
                                      ("DOLocationID", {ZONE_NAME: "dropoff_location"})],
                       drop_keys=True)
    return out.select(*keep, "pickup_location", "dropoff_location")


def attach_boroughs(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add pickup_borough and dropoff_borough, keeping the zone ids."""
    return attach_zones(trips, zones, [("PULocationID", {"Borough": "pickup_borough"}),
                                       ("DOLocationID", {"Borough": "dropoff_borough"})],
                        drop_keys=False)
