"""Facilities that the source lists under several ids.

Two records are compared field by field.  A field that both have adds the evidence of its
agreement or difference: how much likelier that is for one facility than for two.  How often one
facility keeps a value is seen in ids delivered twice, how often two share one by chance in all
pairs of records.

Only pairs that agree in enough fields to reach the least weight are ever made: for every smallest
such set of fields, records are joined on its values.  A value that many records share is weak
evidence, so it never joins them on its own, and no pair that counts is missed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from math import log2
from operator import add, and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import strip_ws
from ..sources.tables import materialize
from .components import connected_components

LINK_FIELDS = ("name", "address_line1", "address_zipOrPostcode", "phone_numbers")
LEAST_WEIGHT = 20.0


@dataclass(frozen=True)
class FieldEvidence:
    """What an equal and a different value of a field add to a pair's weight."""

    name: str
    equal: float
    different: float


def comparable_records(facilities: DataFrame, fields: Sequence[str] = LINK_FIELDS) -> DataFrame:
    """One row per id with its stripped, lowercased fields; of several values the smallest, blank ones NULL."""
    def value(field):
        text = F.lower(strip_ws(F.col(field)))
        return F.min(F.when(text != "", text)).alias(field)

    return facilities.groupBy("unique_id").agg(*map(value, fields))


def field_evidence(records: DataFrame, before: DataFrame, after: DataFrame,
                   fields: Sequence[str] = LINK_FIELDS) -> list[FieldEvidence]:
    """Weights of every field, from ids that two deliveries share and from all pairs of ``records``."""
    both = before.alias("x").join(after.alias("y"), "unique_id")
    shared = both.agg(*[c for f in fields for c in (
        F.count_if(F.col(f"x.{f}") == F.col(f"y.{f}")).alias(f"{f}_equal"),
        F.count_if(F.col(f"x.{f}").isNotNull() & F.col(f"y.{f}").isNotNull()).alias(f"{f}_all"))]).first()
    values = records.select(F.inline(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in fields])))
    sizes = values.where("value is not null").groupBy("field", "value").agg(F.count("*").cast("double").alias("n"))
    chance = {r.field: r for r in sizes.groupBy("field").agg(
        F.sum(F.col("n") * (F.col("n") - 1) / 2).alias("equal"), F.sum("n").alias("n")).collect()}
    evidence = []
    for f in fields:
        equal, total = (chance[f].equal, chance[f].n * (chance[f].n - 1) / 2) if f in chance else (0.0, 0.0)
        m, u = (shared[f"{f}_equal"] + 0.5) / (shared[f"{f}_all"] + 1), (equal + 0.5) / (total + 1)
        # Without any pair, or where all are equal, a share can reach 1; nothing can differ then.
        evidence.append(FieldEvidence(f, log2(m / u), log2((1 - m) / (1 - u)) if m < 1 and u < 1 else 0.0))
    return evidence


def sufficient_fields(evidence: Sequence[FieldEvidence], least: float) -> list[tuple[int, ...]]:
    """Smallest sets of fields whose agreement can give a pair the weight ``least``, as positions."""
    found: list[tuple[int, ...]] = []
    for size in range(len(evidence) + 1):
        for chosen in combinations(range(len(evidence)), size):
            reach = sum(e.equal if i in chosen else max(e.different, 0.0) for i, e in enumerate(evidence))
            if reach >= least - 1e-9 and not any(set(smaller) <= set(chosen) for smaller in found):
                found.append(chosen)
    return found


def _agree(evidence: Sequence[FieldEvidence], chosen: Sequence[int]) -> Column:
    return reduce(and_, [F.coalesce(F.col(f"x.{evidence[i].name}") == F.col(f"y.{evidence[i].name}"), F.lit(False))
                         for i in chosen], F.lit(True))


def weighted_pairs(records: DataFrame, evidence: Sequence[FieldEvidence], least: float = LEAST_WEIGHT) -> DataFrame:
    """Pairs of records with a weight of ``least`` or more: ``id_a`` (the smaller), ``id_b``, ``weight``."""
    sets = sufficient_fields(evidence, least)
    if () in sets:
        raise ValueError(f"a weight of {least} is reached without any equal field; choose a higher one")
    keys = [F.when(reduce(and_, [F.col(evidence[i].name).isNotNull() for i in chosen]),
                   F.struct(F.lit(n).alias("fields"), F.xxhash64(*[evidence[i].name for i in chosen]).alias("key")))
            for n, chosen in enumerate(sets)]
    if not keys:
        return records.select(F.col("unique_id").alias("id_a"), F.col("unique_id").alias("id_b"),
                              F.lit(0.0).alias("weight")).where("false")
    keyed = records.select("*", F.inline(F.array_compact(F.array(*keys))))
    pairs = keyed.alias("x").join(keyed.alias("y"), (F.col("x.fields") == F.col("y.fields")) & (F.col("x.key") == F.col("y.key"))
                                  & (F.col("x.unique_id") < F.col("y.unique_id")))
    # A pair that agrees in several sets is taken from the first of them.
    first = F.coalesce(*[F.when(_agree(evidence, chosen), F.lit(n)) for n, chosen in enumerate(sets)])
    weight = reduce(add, [F.coalesce(F.when(F.col(f"x.{e.name}") == F.col(f"y.{e.name}"), F.lit(e.equal))
                                     .when(F.col(f"x.{e.name}") != F.col(f"y.{e.name}"), F.lit(e.different)), F.lit(0.0))
                          for e in evidence])
    return pairs.where(first == F.col("x.fields")).select(
        F.col("x.unique_id").alias("id_a"), F.col("y.unique_id").alias("id_b"), weight.alias("weight")).where(F.col("weight") >= least)


def duplicate_links(facilities: DataFrame, delivery: DataFrame, least: float = LEAST_WEIGHT,
                    fields: Sequence[str] = LINK_FIELDS) -> DataFrame:
    """Pairs of ids that are probably one facility, with their weight and ``cluster_id``.

    ``delivery`` is the source's next delivery: its ids that ``facilities`` has too show how often a
    facility keeps its values, and its new ids are compared as well.  Rows marked ``removed`` take no
    part.  A cluster is named by its smallest id.  Repeated rows change nothing.
    """
    before = materialize(comparable_records(facilities, fields))
    after = materialize(comparable_records(delivery.where(~F.col("removed")), fields))
    records = before.unionByName(after.join(before.select("unique_id"), "unique_id", "left_anti"))
    pairs = materialize(weighted_pairs(records, field_evidence(records, before, after, fields), least))
    clusters = connected_components(pairs, "id_a", "id_b")
    return pairs.join(clusters, F.col("id_a") == F.col("node")).select(
        "id_a", "id_b", "weight", F.col("component").alias("cluster_id"))
