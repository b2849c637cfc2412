"""Evidence extraction and trust scoring of facility records.

The work is one narrow, map-only pipeline of built-in expressions (no shuffle,
no Python worker), built in layers so that every regular expression runs once
per record:

1. ``_blob``: the lowercased text of the record.
2. one boolean hit flag per lexicon pattern (``rlike``).
3. per capability: status, confidence, and the evidence snippet of the deciding
   pattern only (a ``CASE`` picks the first matching negation, else the first
   matching positive pattern).
4. one boolean flag per rule.
5. score, level, cited arrays and the explanation sentence.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.lexicon import (ABSENT_CONFIDENCE, DEFAULT_LEXICON, PRESENT_BASE, PRESENT_CAP,
                                 PRESENT_STEP, TEXT_FIELDS, UNCERTAIN_CONFIDENCE, Lexicon)
from ..functions.rules import (BASE_SCORE, DEFAULT_RULES, EXPLANATIONS, HIGH_BAND, MEDIUM_BAND,
                               CapabilityView)
from ..functions.text import around_match, java_regex, matches, parse_double, snippet, text_blob

TRUST_COLUMNS = ["unique_id", "name", "state", "district", "latitude", "longitude",
                 "trust_score", "trust_level", "matched_capabilities", "contradictions",
                 "positive_evidence", "missing_supports", "explanation", "caps"]

TRUST_SCHEMA = (
    "unique_id string, name string, state string, district string, latitude double, "
    "longitude double, trust_score int, trust_level string, matched_capabilities array<string>, "
    "contradictions array<struct<reason:string,evidence:string>>, positive_evidence array<string>, "
    "missing_supports array<string>, explanation string, "
    "caps array<struct<capability:string,status:string,confidence:double,evidence:string>>")

CAP_STRUCT = "struct<capability:string,status:string,confidence:double,evidence:string>"


def hit_flag(ci: int, kind: str, position: int) -> str:
    """Column name of the hit flag of one lexicon pattern."""
    return f"_h{ci}{kind[0]}{position}"


def rule_flag(rule_id: str) -> str:
    return f"_r_{rule_id}"


def _any(cols: list[Column]) -> Column:
    if not cols:
        return F.lit(False)
    out = cols[0]
    for c in cols[1:]:
        out = out | c
    return out


def _source_col(df: DataFrame, name: str) -> Column:
    return F.col(name) if name in df.columns else F.lit(None).cast("string")


ID_COLUMNS = ["unique_id", "name", "state", "district", "latitude", "longitude"]


def located_records(facilities: DataFrame, carry=()) -> DataFrame:
    """The columns of trust records that come from the source as they are, after ``carry``."""
    return facilities.select(*carry, *_id_columns(facilities))


def _id_columns(facilities: DataFrame) -> list[Column]:
    return [
        _source_col(facilities, "unique_id").alias("unique_id"),
        _source_col(facilities, "name").alias("name"),
        _source_col(facilities, "address_stateOrRegion").alias("state"),
        _source_col(facilities, "address_city").alias("district"),
        parse_double(_source_col(facilities, "latitude")).alias("latitude"),
        parse_double(_source_col(facilities, "longitude")).alias("longitude"),
    ]


def _with_blob(facilities: DataFrame, text_fields, carry=()) -> DataFrame:
    return facilities.select(*carry, *_id_columns(facilities), text_blob(facilities, text_fields).alias("_blob"))


def _pattern_flags(lexicon: Lexicon) -> list[Column]:
    blob = F.col("_blob")
    return [matches(blob, p).alias(hit_flag(ci, kind, pos))
            for ci, cap in enumerate(lexicon.capabilities)
            for kind, plist in (("positive", cap.positive), ("negation", cap.negation))
            for pos, p in enumerate(plist, start=1)]


def pattern_hits(facilities: DataFrame, lexicon: Lexicon = DEFAULT_LEXICON,
                 text_fields=TEXT_FIELDS) -> DataFrame:
    """Per record: ``pattern_hits`` (one boolean per pattern, ``Lexicon.patterns()`` order) and
    ``deciding_patterns`` (per capability, the index of the pattern that decides it, or NULL)."""
    hits = _with_blob(facilities, text_fields).select("_blob", *_pattern_flags(lexicon))
    return hits.select(*_pattern_arrays(lexicon))


def _pattern_arrays(lexicon: Lexicon) -> list[Column]:
    """The ``pattern_hits`` and ``deciding_patterns`` columns, from the hit flag columns."""
    caps = lexicon.capabilities
    index = {(cap, kind, pos): j for j, (cap, kind, pos, _) in enumerate(lexicon.patterns())}
    names = {c.name: ci for ci, c in enumerate(caps)}
    flags = [F.col(hit_flag(names[cap], kind, pos)) for cap, kind, pos, _ in lexicon.patterns()]
    deciding = []
    for ci, cap in enumerate(caps):
        j = None
        for kind, plist in (("negation", cap.negation), ("positive", cap.positive)):
            for pos in range(1, len(plist) + 1):
                c = F.col(hit_flag(ci, kind, pos))
                j = F.when(c, F.lit(index[(cap.name, kind, pos)])) if j is None else j.when(
                    c, F.lit(index[(cap.name, kind, pos)]))
        deciding.append(F.lit(None).cast("int") if j is None else j)
    empty_flags = F.array().cast("array<boolean>")
    empty_ints = F.array().cast("array<int>")
    return [(F.array(*flags) if flags else empty_flags).alias("pattern_hits"),
            (F.array(*deciding) if deciding else empty_ints).alias("deciding_patterns")]


def _deciding(ci: int, cap) -> tuple[Column, Column, Column]:
    """Kind, position and Java pattern of the first matching negation, else positive."""
    dk = dp = pat = None
    for kind, plist in (("negation", cap.negation), ("positive", cap.positive)):
        for pos, p in enumerate(plist, start=1):
            c = F.col(hit_flag(ci, kind, pos))
            if dk is None:
                dk, dp, pat = F.when(c, F.lit(kind)), F.when(c, F.lit(pos)), F.when(c, F.lit(java_regex(p)))
            else:
                dk, dp, pat = dk.when(c, F.lit(kind)), dp.when(c, F.lit(pos)), pat.when(c, F.lit(java_regex(p)))
    if dk is None:
        return (F.lit(None).cast("string"), F.lit(None).cast("int"), F.lit(None).cast("string"))
    return dk, dp, pat


def score_records(facilities: DataFrame, lexicon: Lexicon = DEFAULT_LEXICON,
                  rules=DEFAULT_RULES, text_fields=TEXT_FIELDS,
                  keep_rule_flags: bool = False, carry: tuple[str, ...] = (),
                  keep_pattern_hits: bool = False) -> DataFrame:
    """Score every facilities row: the 14 trust columns, one row per input row.

    With ``keep_rule_flags`` the boolean rule flags (``rule_flag``) and the
    message columns ``_m_<rule>`` of counted messages are kept for audits.
    Columns named in ``carry`` are passed through unchanged, after the trust columns.
    With ``keep_pattern_hits`` two more columns follow: ``pattern_hits``, one
    boolean per lexicon pattern in ``Lexicon.patterns()`` order, and
    ``deciding_patterns``, per capability the index of the pattern that
    supplied its evidence (NULL when uncertain); the lexicon audit then needs
    no second pass over the text.
    Helper columns are pruned between layers so that every layer stays a
    narrow, code-generated projection.
    """
    df = _with_blob(facilities, text_fields, carry)
    layers = _scoring_layers(lexicon, tuple(rules), tuple(carry), keep_rule_flags, keep_pattern_hits,
                             facilities.sparkSession.sparkContext.applicationId)
    for columns in layers:
        df = df.select(*columns)
    return df


@functools.lru_cache(maxsize=16)
def _scoring_layers(lexicon: Lexicon, rules: tuple, carry: tuple[str, ...], keep_rule_flags: bool,
                    keep_pattern_hits: bool, _application: str) -> list[list]:
    """The column lists of the scoring layers, built once per lexicon and rule set.

    They depend only on the lexicon and rules (and the running application), so
    every scoring job reuses the same few thousand Column objects.
    """
    caps = lexicon.capabilities
    blob = F.col("_blob")
    layers = []
    # Layer 2: one rlike per pattern.
    keep = ID_COLUMNS + list(carry)
    layers.append([*keep, "_blob", *_pattern_flags(lexicon)])
    # Layer 3: status, confidence, evidence and deciding pattern per capability.
    cap_cols = []
    for ci, cap in enumerate(caps):
        neg = [(pos, p, F.col(hit_flag(ci, "negation", pos))) for pos, p in enumerate(cap.negation, 1)]
        pos_ = [(pos, p, F.col(hit_flag(ci, "positive", pos))) for pos, p in enumerate(cap.positive, 1)]
        any_neg = _any([c for _, _, c in neg])
        any_pos = _any([c for _, _, c in pos_])
        n_hits = sum((c.cast("int") for _, _, c in pos_), F.lit(0))
        status = (F.when(any_neg, F.lit("absent")).when(any_pos, F.lit("present"))
                  .otherwise(F.lit("uncertain")))
        conf = (F.when(any_neg, F.lit(ABSENT_CONFIDENCE))
                .when(any_pos, F.least(F.lit(PRESENT_CAP),
                                       F.lit(PRESENT_BASE) + F.lit(PRESENT_STEP) * n_hits))
                .otherwise(F.lit(UNCERTAIN_CONFIDENCE)))
        _, _, pat = _deciding(ci, cap)
        cap_cols += [status.alias(f"_st{ci}"), conf.alias(f"_cf{ci}"), pat.alias(f"_pt{ci}")]
    hit_cols = []
    if keep_pattern_hits:
        hit_cols = _pattern_arrays(lexicon)
        keep = keep + ["pattern_hits", "deciding_patterns"]
    layers.append([*keep[:len(keep) - len(hit_cols)], "_blob", *cap_cols, *hit_cols])
    # Evidence: one snippet per capability, cut with its deciding pattern only.  Each text is
    # searched once per claim: the second transform reads both sides of the match from the first.
    per_cap = [f"_{k}{ci}" for ci in range(len(caps)) for k in ("st", "cf")]
    deciding = F.array(*[F.col(f"_pt{ci}") for ci in range(len(caps))]) if caps else F.array()
    around = F.transform(deciding, lambda pattern: F.when(pattern.isNotNull(), around_match(blob, pattern)))
    snippets = F.transform(around, lambda sides: F.when(sides.isNotNull(), snippet(blob, sides)).otherwise(F.lit("")))
    layers.append([*keep, "_blob", *per_cap, snippets.alias("_evs")])
    layers.append([*keep, "_blob", *per_cap,
                   *[F.col("_evs")[ci].alias(f"_ev{ci}") for ci in range(len(caps))]])

    # Layer 4: rule flags.
    nonempty = blob != ""
    status = {cap.name: F.when(nonempty, F.col(f"_st{ci}")) for ci, cap in enumerate(caps)}
    confidence = {cap.name: F.col(f"_cf{ci}") for ci, cap in enumerate(caps)}
    evidence = {cap.name: F.col(f"_ev{ci}") for ci, cap in enumerate(caps)}
    n_strong = sum(((F.col(f"_st{ci}") == "present") & (F.col(f"_cf{ci}") > 0.8)).cast("int")
                   for ci in range(len(caps))) if caps else F.lit(0)
    n_uncertain = sum((F.col(f"_st{ci}") == "uncertain").cast("int")
                      for ci in range(len(caps))) if caps else F.lit(0)
    n_strong = F.when(nonempty, n_strong).otherwise(F.lit(0))
    n_uncertain = F.when(nonempty, n_uncertain).otherwise(F.lit(0))
    view = CapabilityView(status, confidence, evidence, blob, n_strong, n_uncertain)
    rule_cols = [F.coalesce(r.condition(view), F.lit(False)).alias(rule_flag(r.rule_id)) for r in rules]
    msg_cols = [r.message_col(view).alias(f"_m_{r.rule_id}") for r in rules if r.count is not None]
    ev_cols = [f"_ev{ci}" for ci in range(len(caps))]
    layers.append([*keep, (blob != "").alias("_nonempty"), *per_cap, *ev_cols, *rule_cols, *msg_cols])

    # Layer 5: outputs.
    def msg(r):
        return F.col(f"_m_{r.rule_id}") if r.count is not None else F.lit(r.message)

    fired = {r.rule_id: F.col(rule_flag(r.rule_id)) for r in rules}
    points = sum((F.when(fired[r.rule_id], F.lit(r.points)).otherwise(F.lit(0)) for r in rules),
                 F.lit(BASE_SCORE))
    score = F.greatest(F.lit(0), F.least(F.lit(100), points)).cast("int")
    cap_array = F.array(*[
        F.struct(F.lit(cap.name).alias("capability"), F.col(f"_st{ci}").alias("status"),
                 F.col(f"_cf{ci}").alias("confidence"), F.col(f"_ev{ci}").alias("evidence"))
        for ci, cap in enumerate(caps)]) if caps else F.array().cast(f"array<{CAP_STRUCT}>")
    cap_array = F.when(F.col("_nonempty"), cap_array).otherwise(F.array().cast(f"array<{CAP_STRUCT}>"))
    bonus = [r for r in rules if r.kind == "bonus"]
    findings = [r for r in rules if r.kind != "bonus"]
    positive = _compact([(fired[r.rule_id], msg(r)) for r in bonus], "string")
    contradictions = _compact(
        [(fired[r.rule_id], F.struct(msg(r).alias("reason"), view.evidence(r.cites).alias("evidence")))
         for r in findings], "struct<reason:string,evidence:string>")
    missing = _compact([(fired[r.rule_id], F.lit(r.missing)) for r in rules if r.missing], "string")
    matched = _compact([(F.col("_nonempty") & (F.col(f"_st{ci}") == "present") & (F.col(f"_cf{ci}") > 0.5),
                         F.lit(cap.name)) for ci, cap in enumerate(caps)], "string")
    audit = ([rule_flag(r.rule_id) for r in rules] + [f"_m_{r.rule_id}" for r in rules if r.count is not None]
             if keep_rule_flags else [])
    layers.append([
        *keep, *audit, score.alias("trust_score"), cap_array.alias("caps"),
        positive.alias("positive_evidence"), contradictions.alias("contradictions"),
        missing.alias("missing_supports"), matched.alias("matched_capabilities")])
    level = (F.when(F.col("trust_score") >= HIGH_BAND, F.lit("High"))
             .when(F.col("trust_score") >= MEDIUM_BAND, F.lit("Medium")).otherwise(F.lit("Low")))
    first_positive = F.try_element_at("positive_evidence", F.lit(1))
    first_reason = F.try_element_at("contradictions", F.lit(1))["reason"]
    explanation = F.when(level == "High", _sentence("High", F.coalesce(first_positive, F.lit(EXPLANATIONS["High"][1]))))
    for lv in ("Medium", "Low"):
        explanation = explanation.when(level == lv, _sentence(lv, F.coalesce(first_reason, F.lit(EXPLANATIONS[lv][1]))))
    layers.append(["*", level.alias("trust_level"), explanation.alias("explanation")])
    layers.append([*TRUST_COLUMNS, *audit, *carry, *(["pattern_hits", "deciding_patterns"] if keep_pattern_hits else [])])
    return layers


def _sentence(level: str, finding: Column) -> Column:
    template = EXPLANATIONS[level][0]
    head, rest = template.split("{score}")
    mid, tail = rest.split("{x}")
    return F.concat(F.lit(head), F.col("trust_score").cast("string"), F.lit(mid), finding, F.lit(tail))


def _compact(items: list[tuple[Column, Column]], element_type: str) -> Column:
    """Array of the values whose condition holds, in order.

    ``array_compact`` keeps this final projection out of the whole-stage
    function of the scoring layers, whose generated code would otherwise pass
    the JVM's 64 KB method limit; Spark then generates and splits it on its own.
    """
    if not items:
        return F.array().cast(f"array<{element_type}>")
    return F.array_compact(F.array(*[F.when(cond, value) for cond, value in items]))


def facility_trust(facilities: DataFrame, lexicon: Lexicon = DEFAULT_LEXICON,
                   rules=DEFAULT_RULES) -> DataFrame:
    """The facility_trust table: one scored row per facilities row, 14 columns.

    Write the result (or read the stored table) before filtering it: Catalyst
    pushes a filter through these projections and would inline the scoring
    expressions into it once per reference.
    """
    return score_records(facilities, lexicon, rules).select(*TRUST_COLUMNS)


def capability_evidence(trust: DataFrame, capabilities=None) -> DataFrame:
    """One row per trust record and capability entry, optionally for a set of names."""
    entries = trust.select("unique_id", "state", "district", F.inline("caps"))
    if capabilities is not None:
        entries = entries.filter(F.col("capability").isin(list(capabilities)))
    return entries.select("unique_id", "state", "district", "capability", "status",
                          "confidence", "evidence")


def lowest_trust(trust: DataFrame, k: int = 20) -> DataFrame:
    """The k lowest-scored records, ties by unique_id then explanation."""
    return (trust.select("unique_id", "name", "state", "district", "trust_score",
                         "trust_level", "explanation")
            .orderBy("trust_score", "unique_id", "explanation").limit(k))
