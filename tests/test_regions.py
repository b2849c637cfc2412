"""Region rules: worked resolution cases, garbage tests, title case, required literals."""

from pyspark.sql import functions as F

from carelens.functions.regions import is_garbage_place, is_loose_garbage, normalize_state
from carelens.functions.text import matches, required_literal, title_case
from carelens.operators.regions import facility_regions

from .conftest import facility_rows


def test_worked_resolutions(spark):
    facilities = facility_rows(spark, [
        {"unique_id": "1", "address_stateOrRegion": "Orissa", "address_city": "Cuttack"},
        {"unique_id": "2", "address_stateOrRegion": "Ahmedabad", "address_city": "Ahmedabad",
         "address_zipOrPostcode": "380001"},
        {"unique_id": "3", "address_stateOrRegion": "Bihar", "address_city": "N/A", "address_zipOrPostcode": "800001"},
        {"unique_id": "4", "address_stateOrRegion": "Bihar", "address_city": "Patna",
         "address_zipOrPostcode": "834001"},
        {"unique_id": "5", "address_city": "Jammu", "address_zipOrPostcode": " 180001 "},
        {"unique_id": "6", "address_stateOrRegion": "Ahmedabad", "address_city": "Ahmedabad",
         "address_zipOrPostcode": "999001"},
    ])
    directory = spark.createDataFrame(
        [(380001, "GUJARAT", "AHMADABAD"), (800001, "BIHAR", "PATNA"), (834001, "JHARKHAND", "RANCHI"),
         (180001, "JAMMU AND KASHMIR", "JAMMU"), (999001, "NA", "NA"), (999001, "NA", "NA")],
        "pincode long, statename string, district string")
    got = {r.unique_id: (r.source, r.state, r.district) for r in facility_regions(facilities, directory).collect()}
    assert got == {"1": ("raw", "Odisha", "Cuttack"), "2": ("postcode", "Gujarat", "Ahmadabad"),
                   "3": ("postcode", "Bihar", "Patna"), "4": ("raw", "Bihar", "Patna"),
                   "5": ("postcode", "Jammu and Kashmir", "Jammu"), "6": ("none", None, None)}


def test_garbage_tests_and_normalization(spark):
    values = [None, "", "  ", "null", " NULL ", "N/A", "na", "-", "12-34", "12345", "2024-01-05",
              '{"type":"Point"}', "[x]", "Pune", " Bihar", "U.P.", "tamil nadu.", "Maharastra"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = {r.v: (r.s, r.l, r.c) for r in df.select(
        "v", is_garbage_place(F.col("v")).alias("s"), is_loose_garbage(F.col("v")).alias("l"),
        normalize_state(F.col("v")).alias("c")).collect()}
    assert got["N/A"][:2] == (True, False)
    assert got["12-34"][:2] == (True, False)
    assert got["  "][:2] == (True, False)
    assert got[" NULL "][:2] == (True, False)
    assert got["2024-01-05"][:2] == (True, True)
    assert got["12345"][:2] == (True, True)
    assert got[None][:2] == (True, True)
    assert got["Pune"] == (False, False, None)
    assert got[" Bihar"][2] == "Bihar"
    assert got["U.P."][2] == "Uttar Pradesh"
    assert got["tamil nadu."][2] == "Tamil Nadu"
    assert got["Maharastra"][2] is None


def test_title_case(spark):
    df = spark.createDataFrame([("MUMBAI  SUBURBAN",), ("J&K",), ("  ",), ("north-east delhi",)], "v string")
    got = [r.t for r in df.select(title_case(F.col("v")).alias("t")).collect()]
    assert got == ["Mumbai Suburban", "J&k", "", "North-east Delhi"]


def test_required_literal_is_a_substring_of_every_match():
    import re
    samples = {r"\bicu\b": "the icu.", r"24/?7": "open 247", r"tumou?r": "tumor", r"\bo\.?t\.?\b": "o.t.",
               r"no p[a]?ediatrician": "no pediatrician", r"icu[^.]{0,20}not available": "icu is not available"}
    for pattern, text in samples.items():
        m = re.search(pattern, text)
        assert m and required_literal(pattern) in m.group(0)
    assert required_literal(r"a|b") == ""


def test_screened_patterns_match_like_the_plain_regular_expression(spark):
    import re
    patterns = [r"no +icu", r"ab+c", r"\x41bc", r"icu\s+ward", r"[ab]+c", r"x{2}y", r"o\.t\.", r"\u0061b", r"a+b+c+"]
    texts = ["no icu", "no   icu", "noicu", "abbc", "ac", "Abc", "41bc", "icu \t ward", "abac", "xxy", "xy", "o.t.", "oot.", "aabbcc"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", *[matches(F.col("t"), p).alias(f"p{i}") for i, p in enumerate(patterns)]).collect()
    for row in rows:
        assert [row[f"p{i}"] for i in range(len(patterns))] == [bool(re.search(p, row.t)) for p in patterns], row.t
