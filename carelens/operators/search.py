"""Facility search: capability pickers, ranked top-k search, detail lookups, tiers, labels.

Search runs over trust records that carry their postcode region
(``pin_state``, ``pin_district``).  A record matches a state through any raw
spelling of it or through its postcode state, and a district exactly or
through its postcode district, so one record can be found under two states.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.lexicon import CAPABILITY_LABELS
from ..functions.regions import CANONICAL_STATES, matches_state, state_aliases

SEARCH_COLUMNS = ["unique_id", "name", "state", "district", "latitude", "longitude",
                  "trust_score", "trust_level", "matched_capabilities", "explanation"]
TRUST_LEVELS = ("High", "Medium", "Low")
# Tie-breakers after the documented order, so that equal keys still sort the same way.
_TAIL = ["name", "explanation", "state", "district", "latitude", "longitude"]


def list_capabilities(trust: DataFrame) -> DataFrame:
    """Distinct capability names over all caps entries, sorted."""
    return (trust.select(F.explode(F.transform("caps", lambda c: c["capability"])).alias("capability"))
            .distinct().orderBy("capability"))


def capability_label(col: Column, labels: dict[str, str] | None = None) -> Column:
    """Display label: the label map, else ``_`` as a space and each word's first ASCII letter upper."""
    labels = CAPABILITY_LABELS if labels is None else labels
    mapped = F.try_element_at(F.create_map(*[F.lit(x) for kv in labels.items() for x in kv]), col)
    chars = F.split(F.regexp_replace(col, "_", " "), "")
    word = "^[A-Za-z0-9_]$"
    capped = F.array_join(F.transform(chars, lambda c, i: F.when(
        c.rlike("^[a-z]$") & ((i == 0) | ~F.element_at(chars, i).rlike(word)), F.upper(c)).otherwise(c)), "")
    return F.coalesce(mapped, capped)


def capability_labels(trust: DataFrame) -> DataFrame:
    caps = list_capabilities(trust)
    return caps.select("capability", capability_label(F.col("capability")).alias("label"))


def _check_range(name, value, lo, hi):
    if value is not None and not lo <= value <= hi:
        raise ValueError(f"{name} must be within {lo}-{hi}, got {value}")


def ranked_facilities(records: DataFrame, capability: str, state: str, district: str | None = None,
                      limit: int = 20, min_trust_score: int | None = None,
                      trust_level: str | None = None) -> DataFrame:
    """Records claiming ``capability`` in ``state`` (and ``district``), best trust first.

    ``records`` are trust records with ``pin_state`` and ``pin_district``.
    """
    _check_range("limit", limit, 1, 100)
    _check_range("min_trust_score", min_trust_score, 0, 100)
    cond = (F.array_contains("matched_capabilities", capability)
            & (matches_state(F.col("state"), state) | (F.upper("pin_state") == state.upper())))
    if district is not None:
        cond = cond & ((F.col("district") == district) | (F.upper("pin_district") == district.upper()))
    if min_trust_score is not None:
        cond = cond & (F.col("trust_score") >= min_trust_score)
    if trust_level is not None:
        cond = cond & (F.col("trust_level") == trust_level)
    return (records.where(F.coalesce(cond, F.lit(False)))
            .orderBy(F.desc("trust_score"), "unique_id", *_TAIL).limit(limit)
            .select(*SEARCH_COLUMNS))


def _spelling_lookup() -> Column:
    """upper(spelling) -> canonical state, for every canonical name and variant."""
    by_upper = {alias.upper(): canonical for alias, canonical in state_aliases().items()}
    by_upper.update({s.upper(): s for s in CANONICAL_STATES})
    return F.create_map(*[F.lit(x) for kv in by_upper.items() for x in kv])


def record_state_keys(state: Column, pin_state: Column | None = None) -> Column:
    """Keys under which a row can match a state filter; each names a different filter state.

    ``c``: canonical state of the raw spelling (matches a canonical filter);
    ``n``: upper raw state (matches a non-canonical filter, which only matches itself);
    ``u``: upper postcode state (matches any filter by upper case), left out when it
    would name the same filter as ``c`` or ``n``, so no (row, filter) pair repeats.
    """
    canon = F.try_element_at(_spelling_lookup(), F.upper(state))
    items = [F.when(canon.isNotNull(), F.struct(F.lit("c").alias("t"), canon.alias("k"))),
             F.when(state.isNotNull(), F.struct(F.lit("n").alias("t"), F.upper(state).alias("k")))]
    if pin_state is not None:
        pu = F.upper(pin_state)
        same = F.coalesce(pu == F.upper(canon), F.lit(False)) | F.coalesce(pu == F.upper(state), F.lit(False))
        items.append(F.when(pin_state.isNotNull() & ~same, F.struct(F.lit("u").alias("t"), pu.alias("k"))))
    return F.array_compact(F.array(*items))


def filter_state_keys(state: Column, with_pin: bool = True) -> Column:
    """Keys of a state filter, matching ``record_state_keys``."""
    canonical = state.isin(list(CANONICAL_STATES))
    items = [F.when(canonical, F.struct(F.lit("c").alias("t"), state.alias("k"))),
             F.when(~canonical, F.struct(F.lit("n").alias("t"), F.upper(state).alias("k")))]
    if with_pin:
        items.append(F.struct(F.lit("u").alias("t"), F.upper(state).alias("k")))
    return F.array_compact(F.array(*items))


def _key(kind: str, value: Column) -> Column:
    return F.struct(F.lit(kind).alias("t"), value.alias("k"))


def record_district_keys(district: Column, pin_district: Column) -> Column:
    """Keys under which a row can match a district filter; each names a different filter.

    ``p``: upper postcode district (case-insensitive match); ``r``: the raw district
    (exact match), left out when it equals the postcode district ignoring case,
    since ``p`` then covers every filter ``r`` would match; ``*``: no district asked for.
    """
    pu = F.upper(pin_district)
    return F.array_compact(F.array(
        _key("*", F.lit("*")), F.when(pin_district.isNotNull(), _key("p", pu)),
        F.when(district.isNotNull() & ~F.coalesce(F.upper(district) == pu, F.lit(False)), _key("r", district))))


def filter_district_keys(district: Column) -> Column:
    """Keys of a district filter, matching ``record_district_keys``; null or empty asks for any district."""
    return F.when(district != "", F.array(_key("p", F.upper(district)), _key("r", district))).otherwise(
        F.array(_key("*", F.lit("*"))))


def best_of_each_place(records: DataFrame, k: int) -> DataFrame:
    """One row per record and claimed capability, for the ``k`` best records of every raw and postcode place.

    Records of one place and trust level match the same filters, so no search for ``k`` records or fewer
    can return another one.  Spark drops the rest before the shuffle, and what later steps multiply
    grows with the number of places, not of records.
    """
    claims = records.select("unique_id", "name", "trust_score", "trust_level", "explanation", "state", "district",
                            "latitude", "longitude", "pin_state", "pin_district",
                            F.explode("matched_capabilities").alias("capability"))
    place = Window.partitionBy("capability", "state", "district", "pin_state", "pin_district", "trust_level").orderBy(
        F.desc("trust_score"), "unique_id", *_TAIL)
    return claims.withColumn("place_rank", F.row_number().over(place)).where(F.col("place_rank") <= k).drop("place_rank")


def best_of_asked_keys(records: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """The ``k`` best records per trust level of every asked capability, state key ``sk`` and district key ``dk``.

    A filter for ``k`` records or fewer finds its own among those of its keys.  Filters name capabilities
    and places, so ``asked`` stays small however many there are; claims that none asks for go before the ranking.
    """
    keyed = records.select("unique_id", "name", "trust_score", "trust_level", "explanation", "state", "district",
                           "latitude", "longitude", "matched_capabilities",
                           record_state_keys(F.col("state"), F.col("pin_state")).alias("sks"),
                           record_district_keys(F.col("district"), F.col("pin_district")).alias("dks"))
    for keys, key in (("sks", "sk"), ("dks", "dk"), ("matched_capabilities", "capability")):
        keyed = keyed.select("*", F.explode(keys).alias(key)).drop(keys)
    wanted = keyed.join(F.broadcast(asked.select("capability", "sk", "dk").distinct()), ["capability", "sk", "dk"], "left_semi")
    best = Window.partitionBy("capability", "sk", "dk", "trust_level").orderBy(F.desc("trust_score"), "unique_id", *_TAIL)
    return wanted.withColumn("key_rank", F.row_number().over(best)).where(F.col("key_rank") <= k).drop("key_rank")


def ranked_search_all_regions(records: DataFrame, capabilities: DataFrame, regions: DataFrame,
                              k: int = 20) -> DataFrame:
    """Top-k search for every capability x (state, district) and every capability x state.

    The best records of every place and the filters emit match keys; the record keys are
    mutually exclusive, so an equi-join on them (never a cross or theta join) yields
    each (record, filter) pair once, with no deduplication and no join back to the records.
    """
    filters = (regions.select("state", "district").union(regions.select("state", F.lit(None).cast("string"))).distinct()
               .select(F.col("state").alias("state_filter"), F.col("district").alias("district_filter"),
                       F.explode(filter_state_keys(F.col("state"))).alias("sk")))
    filters = filters.select("*", F.explode(filter_district_keys(F.col("district_filter"))).alias("dk"))
    best = best_of_each_place(records, k).join(F.broadcast(capabilities.select("capability")), "capability", "left_semi")
    keyed = best.select("*", F.explode(record_state_keys(F.col("state"), F.col("pin_state"))).alias("sk"))
    keyed = keyed.select("*", F.explode(record_district_keys(F.col("district"), F.col("pin_district"))).alias("dk"))
    w = Window.partitionBy("capability", "state_filter", "district_filter").orderBy(
        F.desc("trust_score"), "unique_id", *_TAIL)
    return (keyed.join(filters, ["sk", "dk"]).withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("capability", "state_filter", "district_filter", "rank", "unique_id", "name",
                    "trust_score", "trust_level"))


def facility_detail(trust: DataFrame, ids: DataFrame) -> DataFrame:
    """For each requested id with trust records, exactly one of its records (all 14 columns)."""
    wanted = ids.select("unique_id").distinct()
    candidates = trust.join(wanted, "unique_id", "left_semi")
    w = Window.partitionBy("unique_id").orderBy(F.desc("trust_score"), "explanation", "name",
                                                "state", "district")
    return (candidates.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1)
            .drop("_n"))


def tier_breakdown(results: DataFrame) -> DataFrame:
    """Counts per trust level of an already limited result, and the first non-empty tier."""
    counts = results.agg(
        F.count(F.lit(1)).alias("n_total"),
        F.count_if(F.col("trust_level") == "High").alias("n_high"),
        F.count_if(F.col("trust_level") == "Medium").alias("n_medium"),
        F.count_if(F.col("trust_level") == "Low").alias("n_low"))
    first = (F.when(F.col("n_high") > 0, F.lit("High")).when(F.col("n_medium") > 0, F.lit("Medium"))
             .when(F.col("n_low") > 0, F.lit("Low")).otherwise(F.lit("High")))
    return counts.select("*", first.alias("first_tier"))
