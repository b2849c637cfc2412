"""Bringing each row together with the next one in id order, without one task that sees all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _first_not_below(bounds: list[int], value: Column) -> Column:
    """Position (from 0) of the first of the ascending ``bounds`` that is not below ``value``."""
    known = F.array(*[F.lit(b).cast("bigint") for b in bounds])
    steps = F.array(*[F.lit(2**i) for i in reversed(range(len(bounds).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        (at + step <= len(bounds)) & (F.get(known, at + step - 1) < value), at + step).otherwise(at))


def in_descending_slices(rows: DataFrame, id_col: str, slices: int) -> DataFrame:
    """Cut ``rows`` into slices of consecutive ids and lend each slice the row that follows it.

    Adds ``slice`` and ``lent``.  In descending order of id with lent rows last, the row after
    any own row is the next one of the whole table; after the smallest id comes the largest.
    Slices end at ids found as quantiles, so they hold similar numbers of rows however the
    ids are spread.  Null ids come last of all.
    """
    bounds = rows.agg(F.percentile_approx(id_col, [(i + 1) / slices for i in range(slices)], 100 * slices)).first()[0]
    bounds = sorted(set(bounds or [0]))
    own = F.coalesce(_first_not_below(bounds, F.col(id_col)), F.lit(0))
    own = F.least(own, F.lit(len(bounds) - 1))
    ends_slice = F.get(F.array(*[F.lit(b).cast("bigint") for b in bounds]), own) == F.col(id_col)
    places = F.array(F.struct(own.alias("slice"), F.lit(False).alias("lent")))
    lent = F.array(F.struct(F.pmod(own + 1, F.lit(len(bounds))).alias("slice"), F.lit(True).alias("lent")))
    return (rows.withColumn("_place", F.explode(F.when(ends_slice, F.concat(places, lent)).otherwise(places)))
            .select(*rows.columns, "_place.*"))
