"""Coverage and deserts: which districts have a critical capability, lack it, or are unknown.

A region is ``covered`` when some record claims the capability; a
``medical_desert`` when no record claims it but at least ``threshold`` of the
records explicitly say it is absent; otherwise a ``data_desert`` (we do not
know).  Counting is one grouped aggregation with map-side partial counts, so a
hot district costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.lexicon import CRITICAL_CAPABILITIES
from ..functions.regions import matches_state, valid_region

DESERT_THRESHOLD = 0.30
DESERT_COLUMNS = ["state", "district", "capability", "status", "n_facilities", "n_present",
                  "n_absent", "n_unknown", "coverage_ratio"]
STATUSES = ("covered", "medical_desert", "data_desert")


def coverage_counts(trust: DataFrame, capabilities: Sequence[str] = CRITICAL_CAPABILITIES,
                    keys: Sequence[str] = ("state", "district")) -> DataFrame:
    """Per region and capability: records, present, absent and unknown counts."""
    caps = list(capabilities)
    entries = trust.select(*keys, F.inline(F.filter("caps", lambda c: c["capability"].isin(caps))))
    return (entries.groupBy(*keys, "capability")
            .agg(F.count(F.lit(1)).alias("n_facilities"),
                 F.count_if((F.col("status") == "present") & (F.col("confidence") > 0.5)).alias("n_present"),
                 F.count_if(F.col("status") == "absent").alias("n_absent"),
                 F.count_if(F.col("status") == "uncertain").alias("n_unknown")))


def _ratio():
    return ((F.col("n_present") + F.col("n_absent"))
            / F.greatest(F.col("n_facilities"), F.lit(1)).cast("double"))


def _status(threshold):
    return (F.when(F.col("n_present") > 0, F.lit("covered"))
            .when(_ratio() >= F.lit(threshold), F.lit("medical_desert"))
            .otherwise(F.lit("data_desert")))


def classify_deserts(counts: DataFrame, threshold: float = DESERT_THRESHOLD) -> DataFrame:
    """Add ``status`` (from the unrounded ratio) and ``coverage_ratio`` rounded half up to 3 places."""
    return counts.select(
        *[c for c in counts.columns if c not in ("n_facilities", "n_present", "n_absent", "n_unknown")],
        _status(threshold).alias("status"), "n_facilities", "n_present", "n_absent", "n_unknown",
        F.round(_ratio(), 3).alias("coverage_ratio"))


def district_deserts(trust: DataFrame, threshold: float = DESERT_THRESHOLD,
                     capabilities: Sequence[str] = CRITICAL_CAPABILITIES,
                     keys: Sequence[str] = ("state", "district")) -> DataFrame:
    """The district_desert table: counts and status per region and critical capability."""
    out = classify_deserts(coverage_counts(trust, capabilities, keys), threshold)
    if tuple(keys) != ("state", "district"):
        out = out.withColumnsRenamed(dict(zip(keys, ("state", "district"))))
    return out.select(*DESERT_COLUMNS)


def desert_distribution(deserts: DataFrame) -> DataFrame:
    """Row count per capability and status, ordered."""
    return (deserts.groupBy("capability", "status").agg(F.count(F.lit(1)).alias("n_rows"))
            .orderBy("capability", "status"))


def filter_deserts(deserts: DataFrame, status: str, district: str | None = None,
                   limit: int | None = None) -> DataFrame:
    """Rows of one status (and optionally one exact district), ordered, NULLs first."""
    out = deserts.where(F.col("status") == status)
    if district is not None:
        out = out.where(F.col("district") == district)
    out = out.orderBy(F.asc_nulls_first("state"), F.asc_nulls_first("district"),
                      F.asc_nulls_first("capability"))
    return out.limit(limit) if limit is not None else out


def district_centroids(trust: DataFrame, state: str | None = None) -> DataFrame:
    """Mean coordinates and count of geolocated records per raw region."""
    placed = trust.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                         & valid_region(F.col("state"), F.col("district")))
    if state is not None:
        placed = placed.where(matches_state(F.col("state"), state))
    return (placed.groupBy("state", "district")
            .agg(F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude"),
                 F.count(F.lit(1)).alias("n_geolocated_facilities")))


def _placed(deserts: DataFrame, trust: DataFrame, state: str | None) -> DataFrame:
    rows = deserts.where(F.col("state").isNotNull() & F.col("district").isNotNull())
    if state is not None:
        rows = rows.where(matches_state(F.col("state"), state))
    centroids = district_centroids(trust, state)
    return (rows.join(centroids, ["state", "district"], "left")
            .select(*DESERT_COLUMNS, "latitude", "longitude",
                    F.coalesce("n_geolocated_facilities", F.lit(0)).alias("n_geolocated_facilities")))


def desert_map(deserts: DataFrame, trust: DataFrame, capability: str,
               state: str | None = None) -> DataFrame:
    """One critical capability's desert rows with their region's centroid, sorted by region."""
    if capability not in CRITICAL_CAPABILITIES:
        raise ValueError(f"{capability!r} is not a critical capability: {CRITICAL_CAPABILITIES}")
    rows = deserts.where(F.col("capability") == capability)
    return _placed(rows, trust, state).orderBy("state", "district")


def desert_map_all(deserts: DataFrame, trust: DataFrame) -> DataFrame:
    """The desert map of all critical capabilities over all states, centroids computed once."""
    rows = deserts.where(F.col("capability").isin(list(CRITICAL_CAPABILITIES)))
    return _placed(rows, trust, None)


def map_summary(rows: DataFrame) -> DataFrame:
    """Row count, placed-row count and bounding box of a map result."""
    placed = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    return rows.agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(placed).alias("n_placed"),
        F.min(F.when(placed, F.col("latitude"))).alias("min_latitude"),
        F.max(F.when(placed, F.col("latitude"))).alias("max_latitude"),
        F.min(F.when(placed, F.col("longitude"))).alias("min_longitude"),
        F.max(F.when(placed, F.col("longitude"))).alias("max_longitude"))


def desert_capabilities(deserts: DataFrame) -> DataFrame:
    return deserts.select("capability").distinct().orderBy("capability")


def desert_threshold_sweep(deserts: DataFrame,
                           thresholds: Iterable[float] = (0.10, 0.20, 0.30, 0.40, 0.50)) -> DataFrame:
    """Status counts at each threshold, zeros included, from one aggregation pass."""
    ts = [float(t) for t in thresholds]
    unclaimed = F.col("n_present") == 0
    aggs = [F.count_if(~unclaimed).alias("covered")]
    for i, t in enumerate(ts):
        aggs += [F.count_if(unclaimed & (_ratio() >= F.lit(t))).alias(f"m{i}"),
                 F.count_if(unclaimed & (_ratio() < F.lit(t))).alias(f"d{i}")]
    one = deserts.agg(*aggs)
    rows = []
    for i, t in enumerate(ts):
        for status, col in (("covered", "covered"), ("medical_desert", f"m{i}"), ("data_desert", f"d{i}")):
            rows.append(F.struct(F.lit(t).alias("threshold"), F.lit(status).alias("status"),
                                 F.col(col).alias("n_rows")))
    return one.select(F.inline(F.array(*rows)))


def state_capability_report(records: DataFrame) -> DataFrame:
    """Per state and critical capability: districts by status, and the facilities behind the coverage.

    ``records`` are trust records with their resolved ``region_state`` and ``region_district``; those
    resolved from nothing are left out.  A district of which nothing is known is a data desert.
    """
    records = records.where("region_source <> 'none'")
    keys = ["region_state", "capability"]
    critical = F.array(*map(F.lit, CRITICAL_CAPABILITIES))
    states = (records.select("region_state", "region_district").distinct().groupBy("region_state")
              .agg(F.count(F.lit(1)).alias("n_districts")).select("*", F.explode(critical).alias("capability")))
    statuses = classify_deserts(coverage_counts(records, keys=("region_state", "region_district"))).groupBy(*keys).agg(
        F.count_if(F.col("status") == "covered").alias("n_covered"),
        F.count_if(F.col("status") == "medical_desert").alias("n_medical_desert"))
    claims = records.select("region_state", "trust_level", "trust_score", (F.size("contradictions") > 0).alias("contradicted"),
                            F.explode(F.array_intersect("matched_capabilities", critical)).alias("capability"))
    behind = claims.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_facilities"), F.count_if(F.col("trust_level") == "High").alias("n_high_trust"),
        F.count_if("contradicted").alias("n_contradicted"), F.avg("trust_score").alias("mean_trust_score"))

    def number(name):
        return F.coalesce(name, F.lit(0)).alias(name)

    return states.join(statuses, keys, "left").join(behind, keys, "left").select(
        F.col("region_state").alias("state"), "capability", "n_districts", number("n_covered"), number("n_medical_desert"),
        (F.col("n_districts") - number("n_covered") - number("n_medical_desert")).alias("n_data_desert"),
        number("n_facilities"), number("n_high_trust"), number("n_contradicted"), "mean_trust_score")


def coverage_cube(records: DataFrame) -> DataFrame:
    """Critical care for the country, each state and each district, every facility counted once per level.

    ``records`` are trust records with their resolved ``region_state`` and ``region_district``; those
    resolved from nothing are left out.  Every place has a row per critical capability and one for
    ``any`` of them, zeros included.  ``n_high_trust`` counts facilities with a record that has the
    capability and a high trust level.

    One pass reduces each facility to its flags in a place, so counting distinct ids is a plain sum
    and a place that holds most facilities is counted in parts.
    """
    names = [*CRITICAL_CAPABILITIES, "any"]
    claims = [F.coalesce(F.array_contains("matched_capabilities", c), F.lit(False)) for c in CRITICAL_CAPABILITIES]
    claims.append(F.coalesce(F.arrays_overlap("matched_capabilities", F.array(*map(F.lit, CRITICAL_CAPABILITIES))), F.lit(False)))
    high = F.col("trust_level") == "High"
    placed = records.where("region_source <> 'none'").select(
        "unique_id", F.col("region_state").alias("state"), F.col("region_district").alias("district"),
        *[c.alias(f"p{i}") for i, c in enumerate(claims)], *[(c & high).alias(f"h{i}") for i, c in enumerate(claims)])
    flags = [f"{kind}{i}" for kind in "ph" for i in range(len(names))]
    # By district first: the other levels start from one row per facility and district.
    once = placed.groupBy("unique_id", "state", "district").agg(*[F.bool_or(f).alias(f) for f in flags])
    level = F.col("level")
    levels = once.select("*", F.explode(F.array(*map(F.lit, ("country", "state", "district")))).alias("level")).select(
        "unique_id", "level", F.when(level != "country", F.col("state")).alias("state"),
        F.when(level == "district", F.col("district")).alias("district"), *flags)
    place = ["level", "state", "district"]
    counted = (levels.groupBy("unique_id", *place).agg(*[F.bool_or(f).alias(f) for f in flags])
               .groupBy(*place).agg(F.count(F.lit(1)).alias("n_facilities"), *[F.count_if(f).alias(f) for f in flags]))
    rows = F.inline(F.array(*[F.struct(F.lit(name).alias("capability"), F.col(f"p{i}").alias("n_present"),
                                       F.col(f"h{i}").alias("n_high_trust")) for i, name in enumerate(names)]))
    return counted.select(*place, "n_facilities", rows).select(
        *place, "capability", "n_facilities", "n_present", "n_high_trust",
        (F.col("n_present") / F.col("n_facilities")).alias("present_share"))
