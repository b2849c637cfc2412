"""Column builders for place names: canonical states, spelling matches, garbage tests.

Raw addresses carry old or short state spellings, district names in the state
field and junk.  These functions turn such values into canonical names or
flags with built-in expressions only (map literals and ``isin`` lists, no joins).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import collapse_ws, strip_ws, title_case

# India's 28 states and 8 union territories, as canonical names.
CANONICAL_STATES = (
    "Andhra Pradesh", "Arunachal Pradesh", "Assam", "Bihar", "Chhattisgarh", "Goa", "Gujarat",
    "Haryana", "Himachal Pradesh", "Jharkhand", "Karnataka", "Kerala", "Madhya Pradesh",
    "Maharashtra", "Manipur", "Meghalaya", "Mizoram", "Nagaland", "Odisha", "Punjab",
    "Rajasthan", "Sikkim", "Tamil Nadu", "Telangana", "Tripura", "Uttar Pradesh",
    "Uttarakhand", "West Bengal",
    "Andaman and Nicobar Islands", "Chandigarh", "Dadra and Nagar Haveli and Daman and Diu",
    "Delhi", "Jammu and Kashmir", "Ladakh", "Lakshadweep", "Puducherry",
)

# Known lowercase variant spellings and the canonical name each stands for.
STATE_VARIANTS = {
    "orissa": "Odisha",
    "tamilnadu": "Tamil Nadu",
    "tamil nadu.": "Tamil Nadu",
    "up": "Uttar Pradesh",
    "u.p.": "Uttar Pradesh",
    "uttaranchal": "Uttarakhand",
    "pondicherry": "Puducherry",
    "new delhi": "Delhi",
    "nct of delhi": "Delhi",
    "delhi ncr": "Delhi",
    "j&k": "Jammu and Kashmir",
    "jammu & kashmir": "Jammu and Kashmir",
    "andaman & nicobar islands": "Andaman and Nicobar Islands",
    "andaman and nicobar": "Andaman and Nicobar Islands",
    "punjab region": "Punjab",
    "the dadra and nagar haveli and daman and diu": "Dadra and Nagar Haveli and Daman and Diu",
    "dadra and nagar haveli": "Dadra and Nagar Haveli and Daman and Diu",
    "daman and diu": "Dadra and Nagar Haveli and Daman and Diu",
}

# Values that stand for a missing place in postal data.
MISSING_PLACE_WORDS = ("na", "n.a.", "n/a", "none", "nil", "-")


def state_aliases() -> dict[str, str]:
    """Lowercase spelling -> canonical name: every canonical name and every variant."""
    aliases = {s.lower(): s for s in CANONICAL_STATES}
    aliases.update(STATE_VARIANTS)
    return aliases


def state_spellings(state: str) -> list[str]:
    """Every spelling of a canonical state (itself first); any other value: only itself."""
    if state not in CANONICAL_STATES:
        return [state]
    return [state] + [k for k, v in state_aliases().items() if v == state]


def _alias_map(aliases: dict[str, str] | None = None) -> Column:
    aliases = aliases or state_aliases()
    return F.create_map(*[F.lit(x) for kv in aliases.items() for x in kv])


def normalize_state(col: Column, aliases: dict[str, str] | None = None) -> Column:
    """Canonical state of a raw value: strip, lowercase, look up; unknown gives NULL."""
    key = F.lower(strip_ws(col))
    return F.when(key != "", F.try_element_at(_alias_map(aliases), key))


def matches_state(col: Column, state: str) -> Column:
    """Case-insensitive, untrimmed match of a raw value against every spelling of ``state``."""
    return F.upper(col).isin([s.upper() for s in state_spellings(state)])


def is_garbage_place(col: Column) -> Column:
    """Strict test: blank, JSON-ish, a missing-value word, or only digits and hyphens."""
    v = strip_ws(col)
    return (col.isNull() | (v == "")
            | v.startswith("{") | v.contains("[") | v.contains("]") | v.contains('"')
            | F.lower(v).isin(*MISSING_PLACE_WORDS, "null")
            | F.regexp_replace(v, "-", "").rlike(r"^\p{Nd}+\z"))


def is_loose_garbage(col: Column) -> Column:
    """Loose test on the unstripped value: NULL, '', null, JSON-ish, ASCII digits, a date."""
    return F.coalesce(
        (col == "") | (F.lower(col) == "null") | col.startswith("{")
        | col.contains('"') | col.contains("[") | col.contains("]")
        | col.rlike(r"^[0-9]+\z") | col.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
        F.lit(True))


def valid_region(state: Column, district: Column) -> Column:
    """Both values pass the loose test."""
    return ~is_loose_garbage(state) & ~is_loose_garbage(district)


def fold_place(col: Column) -> Column:
    """A place name for comparison: single spaces, lowercase."""
    return F.lower(collapse_ws(col))


def title_case_place(col: Column) -> Column:
    """Display form of an upper-case directory name: words capitalised, single spaces."""
    return title_case(col)


__all__ = ["CANONICAL_STATES", "STATE_VARIANTS", "MISSING_PLACE_WORDS",
           "state_aliases", "state_spellings", "normalize_state", "matches_state",
           "is_garbage_place", "is_loose_garbage", "valid_region", "fold_place", "title_case_place"]
