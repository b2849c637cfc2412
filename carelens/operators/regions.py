"""Region cleaning: canonical states, postcode recovery, the region picker.

The postcode directory is a small dimension (one row per post office); it is
reduced to one row per postcode before it is joined, so the join never
multiplies facility rows.  Spark broadcasts it when its size allows; the
facility side is never shuffled for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.regions import (CANONICAL_STATES, is_garbage_place, is_loose_garbage,
                                 normalize_state, state_aliases, title_case_place)
from ..functions.text import strip_ws


def state_normalization(facilities: DataFrame) -> DataFrame:
    """Every distinct raw state value with its canonical name (or NULL) and row count."""
    return (facilities.groupBy(F.col("address_stateOrRegion").alias("raw_state"))
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select("raw_state", normalize_state(F.col("raw_state")).alias("canonical_state"),
                    "n_rows"))


def place_garbage_flags(facilities: DataFrame) -> DataFrame:
    """Every distinct raw state and district value, flagged by the strict and loose tests."""
    values = facilities.select(F.inline(F.array(
        F.struct(F.lit("state").alias("field"), F.col("address_stateOrRegion").alias("value")),
        F.struct(F.lit("district").alias("field"), F.col("address_city").alias("value")))))
    return (values.groupBy("field", "value").agg(F.count(F.lit(1)).alias("n_rows"))
            .select("field", "value", "n_rows",
                    is_garbage_place(F.col("value")).alias("strict_garbage"),
                    is_loose_garbage(F.col("value")).alias("loose_garbage")))


def state_variant_match(facilities: DataFrame) -> DataFrame:
    """Per canonical state (all 36): rows and distinct ids whose raw state is one of its spellings.

    The spelling lookup is a map literal on ``upper(raw)``; spellings of
    different states never collide, so each row counts for at most one state.
    """
    by_upper = {}
    for alias, canonical in state_aliases().items():
        by_upper[alias.upper()] = canonical
    for s in CANONICAL_STATES:
        by_upper[s.upper()] = s
    lookup = F.create_map(*[F.lit(x) for kv in by_upper.items() for x in kv])
    counted = (facilities
               .select(F.try_element_at(lookup, F.upper("address_stateOrRegion")).alias("state"),
                       "unique_id")
               .where(F.col("state").isNotNull())
               .groupBy("state")
               .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("unique_id").alias("n_ids")))
    states = facilities.sparkSession.createDataFrame([(s,) for s in CANONICAL_STATES], "state string")
    return (F.broadcast(states).join(counted, "state", "left")
            .select("state", F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
                    F.coalesce("n_ids", F.lit(0)).alias("n_ids")))


def place_title_case(directory: DataFrame) -> DataFrame:
    """Display title case of every distinct state and district name of the directory."""
    values = directory.select(F.inline(F.array(
        F.struct(F.lit("statename").alias("field"), F.col("statename").alias("value")),
        F.struct(F.lit("district").alias("field"), F.col("district").alias("value")))))
    return (values.where(F.col("value").isNotNull()).distinct()
            .select("field", "value", title_case_place(F.col("value")).alias("title")))


def dedupe_postcodes(directory: DataFrame) -> DataFrame:
    """One (statename, district) per postcode, preferring names that pass the strict test.

    The whole row is the minimum of (is_garbage, statename, district), NULLs first.
    """
    garbage = is_garbage_place(F.col("statename")) | is_garbage_place(F.col("district"))
    return (directory
            .groupBy("pincode")
            .agg(F.min(F.struct(garbage.alias("g"), F.col("statename").alias("s"),
                                F.col("district").alias("d"))).alias("best"),
                 F.count(F.lit(1)).alias("n_rows"),
                 F.size(F.collect_set(F.struct("statename", "district"))).cast("bigint").alias("n_variants"))
            .select("pincode", F.col("best.s").alias("statename"), F.col("best.d").alias("district"),
                    "n_rows", "n_variants"))


def attach_postcode_region(facilities: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Add ``pin_state`` and ``pin_district`` from the deduplicated directory; keeps every row.

    The postcode text is read as a SQL integer cast; anything else gives NULL.
    """
    pins = postcodes.select(F.col("pincode").alias("_pin"), F.col("statename").alias("pin_state"),
                            F.col("district").alias("pin_district"))
    keyed = facilities.withColumn("_pin", F.col("address_zipOrPostcode").try_cast("bigint"))
    return keyed.join(pins, "_pin", "left").drop("_pin")


def resolve_regions(enriched: DataFrame) -> DataFrame:
    """Add ``source``, ``state`` and ``district``: from the address, else the postcode, else none."""
    canonical = normalize_state(F.col("address_stateOrRegion"))
    raw_ok = canonical.isNotNull() & ~is_garbage_place(F.col("address_city"))
    pin_ok = ~is_garbage_place(F.col("pin_state")) & ~is_garbage_place(F.col("pin_district"))
    source = F.when(raw_ok, F.lit("raw")).when(pin_ok, F.lit("postcode")).otherwise(F.lit("none"))
    state = (F.when(raw_ok, canonical)
             .when(pin_ok, F.coalesce(normalize_state(F.col("pin_state")),
                                      title_case_place(F.col("pin_state")))))
    district = (F.when(raw_ok, strip_ws(F.col("address_city")))
                .when(pin_ok, title_case_place(F.col("pin_district"))))
    return enriched.withColumns({"source": source, "resolved_state": state,
                                 "resolved_district": district})


def facility_regions(facilities: DataFrame, directory: DataFrame) -> DataFrame:
    """Each facilities row resolved to a canonical state and district, copies kept."""
    resolved = resolve_regions(attach_postcode_region(facilities, dedupe_postcodes(directory)))
    return resolved.select(
        "unique_id", F.col("address_stateOrRegion").alias("raw_state"),
        F.col("address_city").alias("raw_district"), F.col("address_zipOrPostcode").alias("postcode"),
        "pin_state", "pin_district", "source", F.col("resolved_state").alias("state"),
        F.col("resolved_district").alias("district"))


def list_regions(regions: DataFrame) -> DataFrame:
    """Distinct resolved (state, district) pairs, sorted; rows resolved from nothing are left out."""
    return (regions.where(F.col("source") != "none").select("state", "district").distinct()
            .orderBy("state", "district"))


def districts_by_state(region_list: DataFrame) -> DataFrame:
    """One row per state with its sorted distinct districts and their number."""
    return (region_list.groupBy("state")
            .agg(F.sort_array(F.collect_set("district")).alias("districts"))
            .select("state", "districts", F.size("districts").alias("n_districts"))
            .orderBy("state"))


def postcode_recovery(regions: DataFrame) -> DataFrame:
    """Per unrecognised raw state: rows, rows recovered by postcode, rows left unplaced."""
    return (regions.where(normalize_state(F.col("raw_state")).isNull())
            .groupBy("raw_state")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(F.col("source") == "postcode").alias("n_recovered"),
                 F.count_if(F.col("source") == "none").alias("n_unplaced")))


def approx_distinct_raw_places(facilities: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog estimates of distinct raw state and district spellings.

    With a relative standard deviation of 2%, 5% is about three standard
    deviations, so an estimate stays within 5% of the exact count in well over
    95% of runs; one pass, constant memory, sketches merged map-side.
    """
    raw = F.col("address_stateOrRegion")
    unrecognized = F.when(raw.isNotNull() & normalize_state(raw).isNull(), raw)
    agg = facilities.agg(
        F.approx_count_distinct(raw, rsd).alias("s"),
        F.approx_count_distinct(unrecognized, rsd).alias("u"),
        F.approx_count_distinct(F.col("address_city"), rsd).alias("d"))
    return agg.select(F.inline(F.array(
        F.struct(F.lit("state").alias("field"), F.col("s").cast("double").alias("approx_distinct"),
                 F.col("u").cast("double").alias("approx_unrecognized")),
        F.struct(F.lit("district").alias("field"), F.col("d").cast("double").alias("approx_distinct"),
                 F.lit(None).cast("double").alias("approx_unrecognized")))))
