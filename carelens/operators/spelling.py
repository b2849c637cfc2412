"""Suggested names for place spellings that are not recognised.

Two texts within two edits become equal when at most two characters are deleted from each.  So
every name and every spelling is filed under all its texts with up to two deletions, and an
equi-join finds the few names to measure, instead of comparing each spelling with every name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.regions import CANONICAL_STATES, fold_place, is_garbage_place, normalize_state

MOST_EDITS = 2
# A name may differ in at most one of this many characters.
LETTERS_PER_EDIT = 3


def _shortened(text: Column) -> Column:
    """``text`` without one of its characters, for each of them."""
    places = F.when(F.char_length(text) > 0, F.sequence(F.lit(1), F.char_length(text))).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.char_length(text))))


def _filed(rows: DataFrame, text: str) -> DataFrame:
    once = _shortened(F.col(text))
    twice = F.flatten(F.transform(once, _shortened))
    return rows.select("*", F.explode(F.array_distinct(F.concat(F.array(F.col(text)), once, twice))).alias("short"))


def nearest_names(values: DataFrame, names: DataFrame) -> DataFrame:
    """The nearest of ``names`` for every row of ``values``: all that tie, or one row of NULLs.

    Both have ``field`` and ``folded``, ``names`` also ``suggestion``.  A name is near if at most two
    insertions, deletions or replacements of a character lead to it, and at most a third of its
    letters.  Returns the columns of ``values`` with ``suggestion`` and ``edits``.
    """
    names = names.select("field", F.col("folded").alias("name"), "suggestion").distinct()
    longest = F.broadcast(names.groupBy("field").agg((F.max(F.char_length("name")) + MOST_EDITS).alias("longest")))
    short = values.select("field", "folded").distinct().join(longest, "field").where(F.char_length("folded") <= F.col("longest"))
    edits = F.levenshtein("folded", "name")
    near = (_filed(short.drop("longest"), "folded").join(_filed(names, "name"), ["field", "short"])
            .select("field", "folded", "name", "suggestion").distinct().withColumn("edits", edits)
            .where((F.col("edits") <= MOST_EDITS) & (F.col("edits") * LETTERS_PER_EDIT <= F.char_length("name"))))
    best = near.groupBy("field", "folded").agg(F.min("edits").alias("edits"))
    chosen = near.join(best, ["field", "folded", "edits"]).select("field", "folded", "suggestion", "edits")
    return values.join(chosen, ["field", "folded"], "left")


def place_spelling_suggestions(facilities: DataFrame, directory: DataFrame) -> DataFrame:
    """The state or district that each unrecognised spelling of the facilities probably means.

    States are compared with the canonical names, districts with those of the postcode directory.
    Junk values are left out.  ``n_rows`` counts the facility records with exactly that spelling.
    """
    states = facilities.sparkSession.createDataFrame([(s,) for s in CANONICAL_STATES], "suggestion string")
    states = states.select(F.lit("state").alias("field"), fold_place(F.col("suggestion")).alias("folded"), "suggestion")
    district = fold_place(F.col("district"))
    districts = directory.where(~is_garbage_place(F.col("district"))).select(
        F.lit("district").alias("field"), district.alias("folded"), district.alias("suggestion")).distinct()
    counted = facilities.select(F.inline(F.array(
        F.struct(F.lit("state").alias("field"), F.col("address_stateOrRegion").alias("value")),
        F.struct(F.lit("district").alias("field"), F.col("address_city").alias("value"))))).groupBy("field", "value").agg(
        F.count(F.lit(1)).alias("n_rows"))
    values = counted.where(~is_garbage_place(F.col("value"))
                           & ((F.col("field") == "district") | normalize_state(F.col("value")).isNull())).select(
        "field", "value", "n_rows", fold_place(F.col("value")).alias("folded"))
    unknown = values.join(districts.select("field", "folded"), ["field", "folded"], "left_anti")
    return nearest_names(unknown, states.unionByName(districts)).select("field", "value", "suggestion", "edits", "n_rows")
