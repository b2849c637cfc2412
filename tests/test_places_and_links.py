"""Linked ids, spelling suggestions, distances and coverage levels against plain versions that compare everything."""

import datetime
import math
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from carelens.functions.lexicon import CRITICAL_CAPABILITIES
from carelens.functions.regions import CANONICAL_STATES
from carelens.operators import linkage, nearest, review, seen, spelling
from carelens.plans import jobs
from carelens.sources.tables import ACTION_LOG_SCHEMA, REVIEW_LOG_SCHEMA

FIELDS = linkage.LINK_FIELDS


def rows(df):
    return [tuple(row) for row in df.collect()]


def kilometres(lat, lon, to_lat, to_lon):
    """Distances of one place to many, by vectors from the centre of the Earth."""
    def point(a, b):
        a, b = np.radians(a), np.radians(b)
        return np.stack([np.cos(a) * np.cos(b), np.cos(a) * np.sin(b), np.sin(a)], -1)

    x, y = point(lat, lon), point(to_lat, to_lon)
    return 6371 * np.arctan2(np.linalg.norm(np.cross(x, y), axis=-1), y @ x)


# Linked ids --------------------------------------------------------------------------------
def plain_links(facilities, delivery, least):
    def records(table):
        found = defaultdict(lambda: defaultdict(list))
        for uid, *values in table:
            for field, value in zip(FIELDS, values):
                if value and value.strip():
                    found[uid][field].append(value.strip().lower())
            found[uid]
        return {uid: {f: min(v) for f, v in fields.items()} for uid, fields in found.items()}

    before, after = records(facilities), records(delivery)
    everything = {**after, **before}
    weights = {}
    for f in FIELDS:
        both = [(before[i][f], after[i][f]) for i in before.keys() & after.keys() if f in before[i] and f in after[i]]
        m = (sum(a == b for a, b in both) + 0.5) / (len(both) + 1)
        sizes = Counter(r[f] for r in everything.values() if f in r)
        n = sizes.total()
        u = (sum(c * (c - 1) // 2 for c in sizes.values()) + 0.5) / (n * (n - 1) // 2 + 1)
        weights[f] = math.log2(m / u), math.log2((1 - m) / (1 - u))
    links, group = {}, {i: i for i in everything}
    for a, b in combinations(sorted(everything), 2):
        x, y = everything[a], everything[b]
        weight = sum(weights[f][x[f] != y[f]] for f in x.keys() & y.keys())
        if weight >= least:
            links[a, b] = weight
            low, high = sorted((group[a], group[b]))
            if low != high:
                group = {i: low if g == high else g for i, g in group.items()}
    return {pair: (weight, group[pair[0]]) for pair, weight in links.items()}


@pytest.mark.parametrize("least", [20.0, 9.0])
def test_links_equal_comparing_all_pairs(spark, sf0001, least):
    ws = jobs._ws(spark, sf0001)
    facilities, delivery = ws.table("facilities"), ws.table("facility_reload")
    # Copies of real records under new ids, some with a field changed or blanked, so that there is something to link.
    copies = facilities.limit(60).selectExpr("concat('copy-', unique_id) as unique_id", "upper(name) as name", "address_line1",
                                             "if(length(name) % 2 = 0, ' ', address_zipOrPostcode) as address_zipOrPostcode",
                                             "if(length(name) % 3 = 0, 'none', phone_numbers) as phone_numbers")
    facilities = facilities.select("unique_id", *FIELDS).unionByName(copies)
    want = plain_links(rows(facilities), rows(delivery.where("not removed").select("unique_id", *FIELDS)), least)
    got = {r[:2]: r[2:] for r in rows(linkage.duplicate_links(facilities, delivery, least))}
    assert got.keys() == want.keys() and len(got) > 20
    assert all(got[p] == (pytest.approx(want[p][0]), want[p][1]) for p in want)


def test_links_without_rows_or_evidence(spark):
    schema = "unique_id string, name string, address_line1 string, address_zipOrPostcode string, phone_numbers string"
    none = spark.createDataFrame([], schema + ", removed boolean")
    one = spark.createDataFrame([("a", None, "", " ", None), ("b", None, None, None, None)], schema)
    assert rows(linkage.duplicate_links(none, none)) == rows(linkage.duplicate_links(one, none)) == []


# Spellings ---------------------------------------------------------------------------------
def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_suggestions_equal_comparing_all_names(spark, folder, request):
    folder = request.getfixturevalue(folder)

    def folded(text):
        return " ".join(text.split()).lower()

    flags = {r[:2]: r[3] for r in rows(jobs.place_garbage_flags(spark, folder))}
    directory = {r[0] for r in rows(jobs._ws(spark, folder).table("pincode_directory").select("district"))}
    junk = {r.v for r in jobs.regions.place_garbage_flags(spark.createDataFrame([(None, d) for d in directory],
            "address_stateOrRegion string, address_city string")).where("strict_garbage").selectExpr("value as v").collect()}
    names = {"state": {folded(s): s for s in CANONICAL_STATES}, "district": {folded(d): folded(d) for d in directory - junk}}
    known = {r[0] for r in rows(jobs.state_normalization(spark, folder).where("canonical_state is not null"))}
    wanted = set()
    for (field, value), garbage in flags.items():
        if garbage or value in known and field == "state" or field == "district" and folded(value) in names["district"]:
            continue
        near = [(edits(folded(value), n), s) for n, s in names[field].items() if abs(len(n) - len(folded(value))) <= 2]
        near = [(e, s) for e, s in near if e <= 2 and 3 * e <= len(folded(s))]
        wanted |= {(field, value, s, e) for e, s in near if e == min(near)[0]} or {(field, value, None, None)}
    found = rows(jobs.place_spelling_suggestions(spark, folder))
    assert Counter(r[:4] for r in found) == Counter(wanted) and any(r[2] for r in found)
    counts = {r[:2]: r[2] for r in rows(jobs.place_garbage_flags(spark, folder))}
    assert all(r[4] == counts[r[:2]] for r in found)


def test_ties_and_edits_across_white_space(spark):
    values = spark.createDataFrame([("d", "abcdeg"), ("d", "ab"), ("d", ""), ("d", "xbcdefghi"), ("s", "abcdef")], "field string, folded string")
    names = spark.createDataFrame([("d", n, n.upper()) for n in ("abcdef", "abcdeh", "abcdefghi", "bcdefghij")],
                                  "field string, folded string, suggestion string")
    assert Counter(rows(spelling.nearest_names(values, names))) == Counter([
        ("d", "abcdeg", "ABCDEF", 1), ("d", "abcdeg", "ABCDEH", 1), ("d", "ab", None, None), ("d", "", None, None),
        ("d", "xbcdefghi", "ABCDEFGHI", 1), ("s", "abcdef", None, None)])


# Distances ---------------------------------------------------------------------------------
def test_access_shares_every_supplier(spark, odd_dir):
    trust = jobs._ws(spark, odd_dir).trust()
    on_earth = "latitude between -90 and 90 and longitude between -180 and 180"
    centres = rows(jobs.district_centroids(spark, odd_dir).where(on_earth))
    lat, lon, weight = (np.array([c[i] for c in centres], float) for i in (2, 3, 4))
    count, access = defaultdict(int), defaultdict(float)
    for y, x, caps in rows(trust.where(on_earth).select("latitude", "longitude", "matched_capabilities")):
        near = np.flatnonzero(kilometres(y, x, lat, lon) <= 50)
        for cap in set(caps) & set(CRITICAL_CAPABILITIES):
            for i in near:
                count[i, cap] += 1
                access[i, cap] += 1 / weight[near].sum()
    want = {(*centres[i][:2], cap): (count[i, cap], pytest.approx(access[i, cap]))
            for i in range(len(centres)) for cap in CRITICAL_CAPABILITIES}
    got = rows(jobs.care_access_by_district(spark, odd_dir))
    assert {r[:3]: r[3:] for r in got} == want and len(got) == len(want) and sum(count.values()) > 0


def plain_misplaced(points, radius, least):
    groups = defaultdict(list)
    for uid, pin, lat, lon in set(points):
        groups[pin].append((uid, lat, lon))
    found = {}
    for pin, group in groups.items():
        ids, lat, lon = (np.array(column) for column in zip(*group))
        central = np.zeros(len(group), bool)
        for i in range(len(group)):
            near = kilometres(lat[i], lon[i], lat, lon) <= radius
            central[i] = len(set(ids[near]) - {ids[i]}) >= least
        for i in np.flatnonzero(~central) if central.any() else []:
            nearest_km = kilometres(lat[i], lon[i], lat[central], lon[central]).min()
            if nearest_km > radius:
                found[ids[i], pin, lat[i], lon[i]] = nearest_km
    return found


@pytest.mark.parametrize("radius, least", [(50, 3), (4, 1), (900, 2)])
def test_misplaced_equal_comparing_all_places(spark, radius, least):
    rng = np.random.default_rng(4)
    # Two crowds per postcode and places strewn over the Earth; one postcode holds most of them.
    places = [(f"f{i % 260}", int(rng.choice([1, 1, 1, 2, 3])), *(rng.normal((20, 78), 0.4) if i % 4 else rng.uniform((-89, -179), (89, 179))))
              for i in range(700)]
    places = [(uid, pin, round(float(lat), 3), round(float(lon), 3)) for uid, pin, lat, lon in places]
    table = spark.createDataFrame(places + places[:40] + [("x", None, 1.0, 1.0), ("y", 1, None, 1.0), ("z", 1, 99.0, 1.0)],
                                  "unique_id string, pincode bigint, latitude double, longitude double")
    got = {r[:4]: r[4] for r in rows(nearest.misplaced_facilities(table, radius, least))}
    want = plain_misplaced(places, radius, least)
    assert got == {p: pytest.approx(km, abs=1e-3) for p, km in want.items()} and want


def test_misplaced_of_the_tables(spark, odd_dir):
    ws = jobs._ws(spark, odd_dir)
    pins = {r[0] for r in rows(ws.table("pincode_directory").select("pincode"))}
    points = [r for r in rows(jobs.trust.located_records(ws.table("facilities"), ["address_zipOrPostcode"]).selectExpr(
        "unique_id", "try_cast(address_zipOrPostcode as bigint)", "latitude", "longitude"))
        if r[1] in pins and None not in r and abs(r[2]) <= 90 and abs(r[3]) <= 180]
    got = {r[:4]: r[4] for r in rows(jobs.misplaced_facilities(spark, odd_dir))}
    assert got == {p: pytest.approx(km, abs=1e-3) for p, km in plain_misplaced(points, 50, 3).items()}


# Levels and sketches -------------------------------------------------------------------------
def test_cube_counts_each_facility_once_per_level(spark, odd_dir):
    sets = defaultdict(lambda: defaultdict(set))
    for uid, state, district, caps, level in rows(jobs._ws(spark, odd_dir).trust_records().where("region_source <> 'none'").select(
            "unique_id", "region_state", "region_district", "matched_capabilities", "trust_level")):
        has = set(caps) & set(CRITICAL_CAPABILITIES)
        for place in (("country", None, None), ("state", state, None), ("district", state, district)):
            sets[place]["all"].add(uid)
            for cap in has | ({"any"} if has else set()):
                sets[place][cap].add(uid)
                if level == "High":
                    sets[place][cap, "High"].add(uid)
    want = {(*place, cap): (len(found["all"]), len(found[cap]), len(found[cap, "High"]), len(found[cap]) / len(found["all"]))
            for place, found in sets.items() for cap in (*CRITICAL_CAPABILITIES, "any")}
    got = rows(jobs.coverage_cube(spark, odd_dir))
    assert {r[:4]: r[4:] for r in got} == want and len(got) == len(want)


def test_estimates_are_near_the_exact_counts(spark, sf001):
    ws = jobs._ws(spark, sf001)
    states = {r[0]: r[1] for r in rows(jobs.state_normalization(spark, sf001))}
    columns = ("unique_id", "address_stateOrRegion", "address_city")
    delivered = ws.table("facility_reload").where("not removed")
    states |= {r[0]: r[1] for r in rows(jobs.regions.state_normalization(delivered))}
    exact = defaultdict(lambda: (set(), set()))
    for uid, state, city in rows(ws.table("facilities").select(*columns)) + rows(delivered.select(*columns)):
        exact[states[state]][0].add(uid)
        exact[states[state]][1].update([city] if city is not None else [])
    got = rows(jobs.places_seen_by_state(spark, sf001))
    assert {r[0]: r[1:] for r in got} == {s: tuple(pytest.approx(len(x), rel=0.05) for x in both) for s, both in exact.items()}
    sketches = seen.place_sketches(delivered)
    assert sorted(map(str, rows(seen.place_estimates(seen.united(sketches, sketches))))) == sorted(map(str, rows(seen.place_estimates(sketches))))


# Overrides -----------------------------------------------------------------------------------
def test_override_in_force_at_a_moment(spark):
    # Decisions and overrides made up for the test; several share a moment.
    def at(day, hour=0):
        return datetime.datetime(2025, 3, day, hour)

    decisions = [("d1", "A", at(2, 5)), ("d2", "A", at(2, 6)), ("d3", "A", at(9)), ("d4", "B", at(9)), ("d5", "A", at(1))]
    overrides = [("o2", "A", "Low", at(2, 6)), ("o1", "A", None, at(2, 6)), ("o0", "A", "High", at(2, 1)), ("o9", "A", "High", at(20))]
    log = spark.createDataFrame([(i, uid, "r", "corrected", "", 1, t) for i, uid, t in decisions * 2], REVIEW_LOG_SCHEMA)
    made = spark.createDataFrame([(i, uid, "override", "", level, "p", t) for i, uid, level, t in overrides * 2]
                                 + [("n", "A", "note", "seen", None, "p", at(8))], ACTION_LOG_SCHEMA)
    found = review.decision_override_context(log, made)
    assert sorted(rows(found.select("action_id", "override_action_id", "override_trust_level", "n_overrides"))) == [
        ("d1", "o0", "High", 1), ("d2", "o1", None, 3), ("d3", "o1", None, 3), ("d4", None, None, 0), ("d5", None, None, 0)]
