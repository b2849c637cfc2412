"""Question tables: keyword tagging, stored model responses, validation and answers.

A table of plain-English questions is answered in bulk.  Each question gets a
six-field filter, either read from its stored model response (when usable and
then checked against the allowlists) or found by substring matching against
the allowlists.  Filters are then answered with joins: facility searches as a
per-filter top 20, desert questions from the desert map.

Substring matching never pairs every question with every allowlist term: each
term is keyed by its first ``GRAM`` characters, each question emits its short
character grams, an equi-join yields the few candidate terms that could occur,
and ``contains`` confirms them exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import strip_ws
from ..sources.tables import materialize
from .coverage import DESERT_COLUMNS
from .search import _TAIL, best_of_asked_keys, filter_district_keys, filter_state_keys, record_state_keys

GRAM = 3
MIN_QUESTION, MAX_QUESTION = 3, 500
FILTER_FIELDS = ["capability", "state", "district", "min_trust_score", "trust_level", "desert_status"]
FILTER_SCHEMA = ("capability string, state string, district string, min_trust_score int, "
                 "trust_level string, desert_status string")
TRUST_LEVELS = ("High", "Medium", "Low")
DESERT_STATUSES = ("covered", "medical_desert", "data_desert")
# Words that make a keyword-tagged question a coverage (data desert) question.
DESERT_KEYWORDS = ("desert", "coverage", "don't know", "do we know", "unknown", "no data")
ANSWER_COLUMNS = ["question_id", "path", "warnings", "kind", "rank", "unique_id", "name",
                  "trust_score", "trust_level", "state", "district", "capability", "status"]


def answerable(questions: DataFrame) -> DataFrame:
    """Questions of 3 to 500 characters, white space included."""
    n = F.char_length("question")
    return questions.where((n >= MIN_QUESTION) & (n <= MAX_QUESTION))


def _question_grams(q: Column) -> Column:
    """Distinct substrings of length 1..GRAM of ``q`` at every position."""
    positions = F.sequence(F.lit(1), F.greatest(F.char_length(q), F.lit(1)))

    def of_length(n):
        return F.transform(positions, lambda i: q.substr(i, F.lit(n)))

    grams = [of_length(n) for n in range(1, GRAM + 1)]
    return F.array_distinct(F.filter(F.concat(*grams), lambda g: F.char_length(g) > 0))


def _allowlist_terms(capabilities: DataFrame, regions: DataFrame) -> DataFrame:
    """Every name to look for: its kind, the state it lies in, its lowercase ``term`` and the term's first characters."""
    no_state = F.lit(None).cast("string").alias("within")
    names = (capabilities.select(F.lit("capability").alias("kind"), no_state, F.col("capability").alias("name"),
                                 F.regexp_replace("capability", "_", " ").alias("term"))
             .union(regions.select(F.lit("state"), no_state, "state", F.lower("state")))
             .union(regions.select(F.lit("district"), "state", "district", F.lower("district"))))
    return names.where(F.col("term") != "").distinct().withColumn("key", F.substring("term", 1, GRAM))


def question_tags(questions: DataFrame, capabilities: DataFrame, regions: DataFrame) -> DataFrame:
    """Keyword filter of every answerable question, from the capability and region allowlists.

    Only ids and short grams meet the allowlists.  The few names that share a gram with a question
    then come to its text, which is read in place.
    """
    qs = answerable(questions).select("question_id", F.lower("question").alias("q"))
    grams = qs.select("question_id", F.explode(_question_grams(F.col("q"))).alias("key"))
    possible = (grams.join(_allowlist_terms(capabilities, regions), "key").groupBy("question_id")
                .agg(F.collect_set(F.struct("kind", "within", "name", "term")).alias("possible")))
    q = F.col("q")
    read = qs.join(possible, "question_id", "left").select(
        "question_id", "q", F.filter("possible", lambda t: q.contains(t["term"])).alias("found"))

    def found(kind):
        return F.filter("found", lambda t: t["kind"] == kind)

    longest = F.array_min(F.transform(found("capability"), lambda t: F.struct(
        (-F.char_length(t["name"])).alias("l"), t["name"].alias("name"))))
    placed = read.select("question_id", "q", "found", longest["name"].alias("capability"),
                         F.array_min(F.transform(found("state"), lambda t: t["name"])).alias("state"))
    here = F.filter(found("district"), lambda t: t["within"] == F.col("state"))
    level = F.coalesce(*[F.when(q.contains(lv.lower()), F.lit(lv)) for lv in TRUST_LEVELS])
    desert = F.when(F.exists(F.array(*[F.lit(k) for k in DESERT_KEYWORDS]), lambda k: q.contains(k)),
                    F.lit("data_desert"))
    return placed.select("question_id", "capability", "state",
                         F.array_min(F.transform(here, lambda t: t["name"])).alias("district"),
                         F.lit(None).cast("int").alias("min_trust_score"),
                         level.alias("trust_level"), desert.alias("desert_status"))


def response_text(response: Column) -> Column:
    """The answer text of a stored response: text parts joined, stripped, code fences removed."""
    parts = F.filter(response, lambda p: p["type"] == "text")
    text = strip_ws(F.array_join(F.transform(parts, lambda p: F.coalesce(p["text"], F.lit(""))), ""))
    unfenced = F.regexp_replace(text, "^`+|`+$", "")
    unfenced = F.when(F.lower(unfenced).startswith("json"), F.substring(unfenced, 5, 1 << 30)).otherwise(unfenced)
    return F.when(text.startswith("```"), strip_ws(unfenced)).otherwise(text)


def _field(v: Column, key: str) -> Column:
    return F.call_function("variant_get", v, F.lit(f"$.{key}"), F.lit("variant"))


def _kind(x: Column) -> Column:
    """'missing', 'null' or the variant's type name."""
    return (F.when(x.isNull(), F.lit("missing"))
            .when(F.call_function("is_variant_null", x), F.lit("null"))
            .otherwise(F.call_function("schema_of_variant", x)))


def _string_field(v, key):
    x = _field(v, key)
    k = _kind(x)
    ok = k.isin("missing", "null", "STRING")
    val = F.when(k == "STRING", F.call_function("variant_get", x, F.lit("$"), F.lit("string")))
    return ok, val


def _score_field(v):
    x = _field(v, "min_trust_score")
    k = _kind(x)
    as_text = F.when(k == "STRING", F.call_function("variant_get", x, F.lit("$"), F.lit("string")))
    as_num = F.when(k.startswith("DECIMAL") | k.isin("DOUBLE", "FLOAT", "BIGINT", "INT", "SMALLINT", "TINYINT"),
                    F.call_function("variant_get", x, F.lit("$"), F.lit("double")))
    whole = as_num.isNotNull() & (F.floor(as_num) == as_num)
    digits = as_text.rlike(r"^[0-9]+\z")
    ok = k.isin("missing", "null") | whole | F.coalesce(digits, F.lit(False))
    # Scores beyond the column's range are out of any valid range too; they stay so at its edge.
    number = F.when(whole, as_num).when(digits, as_text.cast("double"))
    val = F.when(number.isNotNull(), F.greatest(F.least(number, F.lit(2.0**31 - 1)), F.lit(-2.0**31)).cast("int"))
    return ok, val


def _enum_field(v, key, allowed):
    ok, val = _string_field(v, key)
    return ok & (val.isNull() | val.isin(list(allowed))), val


def response_filters(questions: DataFrame) -> DataFrame:
    """Typed six-field filter read from each question's stored response, or ``usable`` false.

    The response must be one JSON object; one that repeats a key is not usable.
    """
    text = response_text(F.col("response"))
    # The parser stops after the first value; a closing mark behind it shows that nothing else followed.
    # The mark is the text's own digest, which the text cannot hold.
    mark = F.sha2(text, 256)
    both = F.call_function("try_parse_json", F.concat(F.lit("["), text, F.lit(', "'), mark, F.lit('"]')))
    closed = F.call_function("try_variant_get", both, F.lit("$[1]"), F.lit("string")) == mark
    v = F.when(closed, F.call_function("variant_get", both, F.lit("$[0]"), F.lit("variant")))
    parsed = questions.select("question_id", F.col("response").isNull().alias("_none"),
                              text.alias("_text"), v.alias("_v"))
    is_object = F.coalesce(F.call_function("schema_of_variant", F.col("_v")).startswith("OBJECT"), F.lit(False))
    v = F.col("_v")
    fields = {k: (ok, val) for k, (ok, val) in {
        "capability": _string_field(v, "capability"),
        "state": _string_field(v, "state"),
        "district": _string_field(v, "district"),
        "min_trust_score": _score_field(v),
        "trust_level": _enum_field(v, "trust_level", TRUST_LEVELS),
        "desert_status": _enum_field(v, "desert_status", DESERT_STATUSES),
    }.items()}
    usable = ~F.col("_none") & (F.coalesce(F.col("_text"), F.lit("")) != "") & is_object
    for ok, _ in fields.values():
        usable = usable & F.coalesce(ok, F.lit(False))
    checked = parsed.select("question_id", usable.alias("usable"),
                            *[val.alias(k) for k, (_, val) in fields.items()])
    return checked.select("question_id", "usable",
                          *[F.when(F.col("usable"), F.col(k)).alias(k) for k in FILTER_FIELDS])


def _set(col: str) -> Column:
    return F.col(col).isNotNull() & (F.col(col) != "")


def filter_validation(filters: DataFrame, capabilities: DataFrame, regions: DataFrame) -> DataFrame:
    """Usable model filters checked against the allowlists, unknown values nulled, with warnings."""
    usable = filters.where("usable")
    known_caps = capabilities.select(F.col("capability").alias("_c")).distinct().withColumn("_cap_ok", F.lit(True))
    known_states = regions.select(F.col("state").alias("_s")).distinct().withColumn("_state_ok", F.lit(True))
    known_pairs = (regions.select(F.col("state").alias("_ps"), F.col("district").alias("_pd")).distinct()
                   .withColumn("_pair_ok", F.lit(True)))
    j = (usable.join(known_caps, usable.capability == known_caps._c, "left")
         .join(known_states, usable.state == known_states._s, "left")
         .join(known_pairs, (usable.state == known_pairs._ps) & (usable.district == known_pairs._pd), "left"))
    bad_cap = _set("capability") & F.col("_cap_ok").isNull()
    bad_score = F.col("min_trust_score").isNotNull() & ((F.col("min_trust_score") < 0) | (F.col("min_trust_score") > 100))
    bad_state = _set("state") & F.col("_state_ok").isNull()
    bad_district = ~bad_state & _set("state") & _set("district") & F.col("_pair_ok").isNull()
    warnings = F.array_compact(F.array(
        F.when(bad_cap, F.lit("unknown_capability")), F.when(bad_score, F.lit("score_out_of_range")),
        F.when(bad_state, F.lit("unknown_state")), F.when(bad_district, F.lit("unknown_district"))))
    return j.select(
        "question_id",
        F.when(bad_cap, F.lit(None)).otherwise(F.col("capability")).alias("capability"),
        F.when(bad_state, F.lit(None)).otherwise(F.col("state")).alias("state"),
        F.when(bad_state | bad_district, F.lit(None)).otherwise(F.col("district")).alias("district"),
        F.when(bad_score, F.lit(None)).otherwise(F.col("min_trust_score")).cast("int").alias("min_trust_score"),
        "trust_level", "desert_status", warnings.alias("warnings"))


def chosen_filters(questions: DataFrame, capabilities: DataFrame, regions: DataFrame) -> DataFrame:
    """Per answerable question: the filter used, its ``path`` and the warnings so far."""
    qs = answerable(questions)
    model = filter_validation(response_filters(qs), capabilities, regions)
    keyword = question_tags(qs, capabilities, regions)
    usable = response_filters(qs).select("question_id", "usable")
    m = model.select("question_id", *[F.col(c).alias("m_" + c) for c in FILTER_FIELDS],
                     F.col("warnings").alias("m_warnings"))
    k = keyword.select("question_id", *[F.col(c).alias("k_" + c) for c in FILTER_FIELDS])
    j = qs.select("question_id").join(usable, "question_id").join(m, "question_id", "left").join(k, "question_id", "left")
    use_model = F.col("usable")
    return j.select(
        "question_id",
        *[F.when(use_model, F.col("m_" + c)).otherwise(F.col("k_" + c)).alias(c) for c in FILTER_FIELDS],
        F.when(use_model, F.lit("model")).otherwise(F.lit("keyword")).alias("path"),
        F.when(use_model, F.col("m_warnings")).otherwise(F.array(F.lit("keyword_fallback"))).alias("warnings"))


def called_filters(questions: DataFrame, calls: DataFrame, capabilities: DataFrame, regions: DataFrame) -> DataFrame:
    """Per answerable question: the filter read from the recorded model call, and the call's ``status``.

    Where a call failed, is absent (``not_called``) or gave no valid filter, the keywords of the
    question give the filter, as ``path`` tells.
    """
    text = F.array(F.struct(F.lit("text").alias("type"), F.col("content").alias("text")))
    answered = calls.select("question_id", "status", F.when(F.col("status") == "ok", F.coalesce("parts", text)).alias("response"))
    asked = questions.drop("response").join(answered, "question_id", "left")
    return chosen_filters(asked, capabilities, regions).join(calls.select("question_id", "status"), "question_id", "left").select(
        "question_id", *FILTER_FIELDS, "path", "warnings", F.coalesce("status", F.lit("not_called")).alias("status"))


def filter_path_agreement(questions: DataFrame, capabilities: DataFrame, regions: DataFrame) -> DataFrame:
    """Per answerable question with a usable response: fields where model and keyword filters differ."""
    qs = answerable(questions)
    model = filter_validation(response_filters(qs), capabilities, regions)
    keyword = question_tags(qs, capabilities, regions)
    k = keyword.select("question_id", *[F.col(c).alias("k_" + c) for c in FILTER_FIELDS])
    j = model.join(k, "question_id")
    differing = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col("k_" + c)), F.lit(c)) for c in FILTER_FIELDS]))
    return j.select("question_id", differing.alias("differing"), (F.size(differing) == 0).alias("agree"))


def answer_questions(questions: DataFrame, capabilities: DataFrame, regions: DataFrame,
                     records: DataFrame, desert_map_rows: DataFrame, k: int = 20) -> DataFrame:
    """Answer every answerable question: ranked facilities or desert rows, one row per result.

    ``records`` are trust records with ``pin_state``/``pin_district``;
    ``desert_map_rows`` the desert map of all critical capabilities.  Each
    distinct filter is answered once, by equi-joins on match keys, and the
    answers are joined back to the questions.
    """
    chosen = chosen_filters(questions, capabilities, regions)
    has = {c: _set(c) for c in ("capability", "state", "district", "trust_level", "desert_status")}
    route = (F.when(has["desert_status"] & has["capability"], F.lit("desert"))
             .when(has["desert_status"], F.lit("needs_capability"))
             .when(has["capability"] & has["state"], F.lit("facility"))
             .otherwise(F.lit("needs_capability_and_state")))
    chosen = chosen.withColumn("_route", route)
    chosen = chosen.withColumn("warnings", F.when(F.col("_route").startswith("needs"),
                                                  F.concat("warnings", F.array("_route"))).otherwise(F.col("warnings")))
    # The chosen filters feed every branch below; compute them once.
    chosen = materialize(chosen)
    key_cols = FILTER_FIELDS
    filters = chosen.where(F.col("_route").isin("desert", "facility")).select("_route", *key_cols).distinct()
    fid = F.sha2(F.to_json(F.struct("_route", *key_cols)), 256)
    filters = filters.withColumn("_fid", fid)

    # Facility filters: equi-join of the best records per key on capability, state and district keys
    # (each record/filter pair once), then the optional conditions and the per-filter top k.
    ff = filters.where(F.col("_route") == "facility")
    f_keys = ff.select("_fid", "capability", F.col("min_trust_score").alias("_fmin"), F.col("trust_level").alias("_flevel"),
                       filter_district_keys(F.col("district")).alias("dks"),
                       F.explode(filter_state_keys(F.col("state"), True)).alias("sk"))
    f_keys = f_keys.select("*", F.explode("dks").alias("dk")).drop("dks")
    hits = best_of_asked_keys(records, f_keys, k).join(f_keys, ["capability", "sk", "dk"])
    cond = ((F.col("_fmin").isNull() | (F.col("trust_score") >= F.col("_fmin")))
            & (F.col("_flevel").isNull() | (F.col("_flevel") == "") | (F.col("trust_level") == F.col("_flevel"))))
    w = Window.partitionBy("_fid").orderBy(F.desc("trust_score"), "unique_id", *_TAIL)
    fac = (hits.where(F.coalesce(cond, F.lit(False))).withColumn("rank", F.row_number().over(w))
           .where(F.col("rank") <= k)
           .select("_fid", F.lit("facility").alias("kind"), "rank", "unique_id", "name", "trust_score",
                   "trust_level", "state", "district", F.lit(None).cast("string").alias("capability"),
                   F.lit(None).cast("string").alias("status")))

    # Desert filters: capability and status equal, state by spelling keys (or any state), exact district.
    dfs = filters.where(F.col("_route") == "desert")
    d_keys = dfs.select("_fid", "capability", "desert_status", F.col("district").alias("_fd"),
                        F.when(has["state"], filter_state_keys(F.col("state"), False))
                        .otherwise(F.array(F.struct(F.lit("*").alias("t"), F.lit("*").alias("k")))).alias("sks"))
    d_keys = d_keys.select("*", F.explode("sks").alias("sk")).drop("sks")
    rows = desert_map_rows.select(*DESERT_COLUMNS)
    row_keys = rows.select("*", F.col("status").alias("desert_status"), F.explode(F.concat(
        record_state_keys(F.col("state")),
        F.array(F.struct(F.lit("*").alias("t"), F.lit("*").alias("k"))))).alias("sk"))
    d_hits = row_keys.join(d_keys, ["capability", "desert_status", "sk"])
    d_hits = d_hits.where(F.col("_fd").isNull() | (F.col("_fd") == "") | (F.col("district") == F.col("_fd")))
    wd = Window.partitionBy("_fid").orderBy("state", "district")
    des = (d_hits.withColumn("rank", F.row_number().over(wd))
           .select("_fid", F.lit("desert").alias("kind"), "rank",
                   F.lit(None).cast("string").alias("unique_id"), F.lit(None).cast("string").alias("name"),
                   F.lit(None).cast("int").alias("trust_score"), F.lit(None).cast("string").alias("trust_level"),
                   "state", "district", "capability", "status"))

    results = fac.unionByName(des)
    asked = chosen.withColumn("_fid", F.when(F.col("_route").isin("desert", "facility"), fid)).select(
        "question_id", "path", "warnings", "_fid", *[F.col(c).alias("filter_" + c) for c in FILTER_FIELDS])
    answered = asked.join(results, "_fid", "left")
    return answered.select(*ANSWER_COLUMNS, *["filter_" + c for c in FILTER_FIELDS])


def question_answers(answers: DataFrame) -> DataFrame:
    return answers.select(*ANSWER_COLUMNS)


def answer_digest(answers: DataFrame, sample: int = 10) -> DataFrame:
    """Per question: filter, path, warnings, result counts and the first ``sample`` results as JSON."""
    fac_item = F.struct("name", "trust_level", "trust_score")
    des_item = F.struct("district", "capability", "status")
    item = F.when(F.col("kind") == "facility", F.to_json(fac_item, {"ignoreNullFields": "false"})).when(
        F.col("kind") == "desert", F.to_json(des_item, {"ignoreNullFields": "false"}))
    first = F.when(F.col("rank") <= sample, F.struct("rank", item.alias("j")))
    agg = answers.groupBy("question_id").agg(
        F.first(F.struct(*[F.col("filter_" + c).alias(c) for c in FILTER_FIELDS], "path", "warnings")).alias("f"),
        F.count_if(F.col("kind") == "facility").alias("n_facilities"),
        F.count_if(F.col("kind") == "desert").alias("n_deserts"),
        F.sort_array(F.collect_list(first)).alias("s"))
    sample_json = F.concat(F.lit("["), F.array_join(F.transform("s", lambda x: x["j"]), ","), F.lit("]"))
    return agg.select("question_id", *[F.col("f." + c).alias(c) for c in FILTER_FIELDS], "f.path", "f.warnings",
                      "n_facilities", "n_deserts", sample_json.alias("sample"))
