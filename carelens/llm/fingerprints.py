"""I-Match fingerprints: hashes of a document's telling terms.

Terms that are neither rare nor common across the collection, judged by their inverse
document frequency, form a lexicon.  A document's fingerprint hashes its distinct lexicon
terms once whole and once for each of several random subsets of the lexicon, from an
eighth down to a 1024th of it.  An edit changes only the hashes of the subsets it touches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Shares of documents that bound the band: inverse document frequencies of about 1.4 to 6.9.
RAREST, COMMONEST = 0.001, 0.25
LARGEST_SHARE, SCALES, SUBSETS_PER_SCALE = 8, 8, 4
# Stands for no term; keeps documents without lexicon terms.
_NO_TERM = -1


def document_terms(text: Column) -> Column:
    """Hashes (63 bits) of the distinct lower-case letter runs of a text; null has none."""
    runs = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}]+")
    return F.transform(F.array_distinct(runs), lambda term: F.shiftrightunsigned(F.xxhash64(term), 1))


def lexicon(docs: DataFrame, text_col: str = "text", rarest: float = RAREST, commonest: float = COMMONEST) -> DataFrame:
    """Terms (column ``term``) that occur in a share of the documents between the two bounds.

    All documents are counted.  The lexicon cannot outgrow a broadcast: with t distinct terms
    per document on average, at most t / ``rarest`` terms reach the lower bound.
    """
    found = docs.select(F.explode(F.concat(document_terms(F.col(text_col)), F.array(F.lit(_NO_TERM).cast("bigint"))))
                        .alias("term")).groupBy("term").count()
    total = found.where(F.col("term") == _NO_TERM).select(F.col("count").alias("total"))
    total = (total.first() or [0])[0]
    return found.where((F.col("term") == _NO_TERM) | F.col("count").between(rarest * total, commonest * total)).select("term")


def fingerprints(rows: DataFrame, terms: DataFrame, keys: list[str], texts: list[str], carried: list[str]) -> DataFrame:
    """Replace the text columns ``texts`` (at most two) of ``rows`` by fingerprints.

    ``keys`` name a row; rows already partitioned by some of them are not shuffled.  ``carried``
    columns stay.  A fingerprint is an array with the hash of all lexicon terms, then one hash
    per subset, null where no term falls in it.  A text without lexicon terms (an empty one, for
    instance) has the hash of the whole text in the first place, so equal texts, and as a rule
    only those, agree in it.
    """
    def marked(n, name):
        return F.transform(document_terms(F.col(name)), lambda t: F.shiftleft(t, 1).bitwiseOR(F.lit(n).cast("bigint")))

    def own_terms(n):
        return F.transform(F.filter("marks", lambda m: (m >= 0) & (m.bitwiseAND(F.lit(1)) == n)),
                           lambda m: F.shiftright(m, 1))

    def subset(own, s):
        share = F.lit(LARGEST_SHARE * 2 ** (s // SUBSETS_PER_SCALE) - 1)
        return F.filter(own, lambda t: F.xxhash64(t, F.lit(s)).bitwiseAND(share) == 0)

    def fingerprint(own, whole):
        subsets = [subset(own, s) for s in range(SCALES * SUBSETS_PER_SCALE)]
        return F.array(F.when(F.size(own) > 0, F.xxhash64(own)).otherwise(whole),
                       *[F.when(F.size(s) > 0, F.xxhash64(s)) for s in subsets])

    # The last bit of a mark tells which text has the term.
    marks = F.concat(F.array(F.lit(2 * _NO_TERM).cast("bigint")), *[marked(n, c) for n, c in enumerate(texts)])
    wholes = [f"_whole_{c}" for c in texts]
    spread = rows.select(*keys, *carried, *[F.xxhash64(c).alias(w) for c, w in zip(texts, wholes)],
                         F.explode(marks).alias("mark"))
    found = (spread.join(F.broadcast(terms), F.shiftright("mark", 1) == F.col("term")).groupBy(*keys)
             .agg(*[F.first(c).alias(c) for c in [*carried, *wholes]], F.sort_array(F.collect_list("mark")).alias("marks")))
    owned = found.select("*", *[own_terms(n).alias(f"_own_{c}") for n, c in enumerate(texts)])
    return owned.select(*keys, *carried, *[fingerprint(F.col(f"_own_{c}"), F.col(w)).alias(c) for c, w in zip(texts, wholes)])


def likeness(left: Column, right: Column) -> Column:
    """Share of equal hashes, 0 to 1, among the places that are filled in either fingerprint."""
    pairs = F.arrays_zip(left.alias("a"), right.alias("b"))
    filled = F.filter(pairs, lambda p: p["a"].isNotNull() | p["b"].isNotNull())
    return F.size(F.filter(filled, lambda p: p["a"] == p["b"])) / F.size(filled)


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as hexadecimal hashes joined by ``-``; an empty place is empty."""
    return F.concat_ws("-", F.transform(fingerprint, lambda h: F.coalesce(F.lower(F.hex(h)), F.lit(""))))
