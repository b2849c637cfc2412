"""Bringing stored trust records up to date with the source's next delivery.

A delivery replaces all rows of every facility id it holds; rows marked ``removed`` add
nothing.  A record's score depends on its text alone, so only records with a new text are
scored; the others take the stored scores of the same id and text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.rules import DEFAULT_RULES
from ..functions.text import text_blob
from .audit import fired_rules
from .review import latest_decisions
from .trust import ID_COLUMNS, TRUST_COLUMNS, located_records, score_records

REGION_KEYS = ("state", "district", "capability")


def text_digest(facilities: DataFrame) -> Column:
    """Digest of the text that a record is scored on."""
    return F.sha2(text_blob(facilities), 256)


def apply_delivery(records: DataFrame, delivery: DataFrame, tasks: int | None = None) -> DataFrame:
    """The trust records as they are after ``delivery``; new texts are dealt evenly over ``tasks`` for scoring.

    ``records`` has the trust columns and ``text_digest``; so does the result, which can take
    the next delivery, with ``rescored``: whether the record was scored now.  Copies are kept.
    """
    stays = records.join(delivery.select("unique_id").distinct(), "unique_id", "left_anti")
    sent = delivery.where(~F.col("removed"))
    sent = sent.withColumn("text_digest", text_digest(sent))
    text = ["unique_id", "text_digest"]
    scores = [c for c in TRUST_COLUMNS if c not in ID_COLUMNS]
    known = (records.join(delivery.select("unique_id").distinct(), "unique_id", "left_semi")
             .select(*text, *scores).dropDuplicates(text))
    kept = located_records(sent, ["text_digest"]).join(known, text)
    fresh = sent.join(known.select(*text), text, "left_anti")
    scored = score_records(fresh.repartition(tasks) if tasks else fresh, carry=("text_digest",))
    shown = [*TRUST_COLUMNS, "text_digest"]
    return (stays.select(*shown, F.lit(False).alias("rescored"))
            .unionByName(kept.select(*shown, F.lit(False).alias("rescored")))
            .unionByName(scored.select(*shown, F.lit(True).alias("rescored"))))


def status_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Regions and capabilities whose desert status differs, or that only one of two desert tables has.

    Null region names are equal to each other.  A missing region has a null status and no facilities.
    """
    def side(deserts, age):
        return deserts.select(*REGION_KEYS, F.lit(age).alias("age"), "status", "n_facilities")

    def of(age, column):
        return F.max(F.when(F.col("age") == age, F.col(column)))

    both = side(before, "old").unionByName(side(after, "new")).groupBy(*REGION_KEYS).agg(
        of("old", "status").alias("old_status"), of("new", "status").alias("new_status"),
        F.coalesce(of("old", "n_facilities"), F.lit(0)).alias("old_n_facilities"),
        F.coalesce(of("new", "n_facilities"), F.lit(0)).alias("new_n_facilities"))
    return both.where(~F.col("old_status").eqNullSafe(F.col("new_status")))


def reviews_to_reopen(before: DataFrame, after: DataFrame, decisions: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """Reviewed facilities that a delivery removed or whose findings it changed, with their latest decision.

    ``before`` and ``after`` are the trust records of both states.  A facility's findings are the rules
    that fire on any of its records; their messages and evidence do not count.  ``new_rules`` and
    ``gone_rules`` keep the order of ``rules``.  Facilities that ``before`` lacks give no row.
    """
    reviewed = latest_decisions(decisions).select("unique_id", "decision", "reviewer", "reviewed_at")

    def side(trust, is_new):
        return (trust.join(reviewed.select("unique_id"), "unique_id", "left_semi")
                .select("unique_id", F.lit(is_new).alias("is_new"), F.explode_outer(fired_rules(rules)).alias("rule")))

    # A facility has at most one entry per rule and state, however many records it has.
    found = side(before, False).unionByName(side(after, True)).groupBy("unique_id").agg(
        F.min("is_new").alias("only_new"), (~F.max("is_new")).alias("removed"),
        F.collect_set(F.when(F.col("is_new"), F.col("rule"))).alias("now"),
        F.collect_set(F.when(~F.col("is_new"), F.col("rule"))).alias("then"))

    def only_in(one, other):
        return F.filter(F.array(*[F.lit(r.rule_id) for r in rules]),
                        lambda rule: F.array_contains(one, rule) & ~F.array_contains(other, rule))

    changed = found.where(~F.col("only_new")).select(
        "unique_id", "removed", only_in("now", "then").alias("new_rules"), only_in("then", "now").alias("gone_rules"))
    return (changed.where(F.col("removed") | (F.size("new_rules") + F.size("gone_rules") > 0)).join(reviewed, "unique_id")
            .select("unique_id", "decision", "reviewer", "reviewed_at", "removed", "new_rules", "gone_rules"))
