"""Column builders for text: the search blob, regex dialect, evidence snippets, casing.

Everything here returns a ``Column`` made of Spark built-ins, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .lexicon import SNIPPET_RADIUS, TEXT_FIELDS

# A word character as Python's ``re`` sees one in text: letters, numbers, underscore.
_WORD = r"[\p{L}\p{N}_]"
_BOUNDARY = rf"(?:(?<={_WORD})(?!{_WORD})|(?<!{_WORD})(?={_WORD}))"
_PY_BOUNDARY = re.compile(r"(?<!\\)((?:\\\\)*)\\b")
# Patterns without groups, classes, or escapes other than \\b and punctuation.
_PLAIN = re.compile(r"(?:\\b|\\[^\w\s\\]|[^\\\[(])*")
_BEFORE_LETTER = re.compile(r"\\b([a-z0-9_])(?![?*+{])")
_AFTER_LETTER = re.compile(r"(?<!\\)([a-z0-9_])\\b(?![?*+{])")

# White space as Python's str.strip() sees it.
WHITESPACE_CLASS = r"[\s\x1c-\x1f]"
_WHITESPACE = "".join(map(chr, [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                                0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
_RUNS = rf"(?U){WHITESPACE_CLASS}+"

# Plain decimal number text, as Python's float() reads it (no hex, no suffixes).
_DECIMAL = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def java_regex(pattern: str) -> str:
    """Translate a Python ``re`` pattern to Java with the same meaning on text.

    ``\\b`` becomes an explicit Unicode word boundary (Java's own ``\\b`` treats
    combining marks differently and changes between JDK releases), and ``(?d)``
    makes ``.`` stop only at ``\\n``, as in Python.

    Beside a plain letter only the other side is open.  It is looked at after the letter
    matched, so that most positions of a text are passed by comparing one character.
    """
    if _PLAIN.fullmatch(pattern):
        pattern = _BEFORE_LETTER.sub(lambda m: f"{m[1]}(?<!{_WORD}{m[1]})", pattern)
        pattern = _AFTER_LETTER.sub(lambda m: f"{m[1]}(?!{_WORD})", pattern)
    return "(?d)" + _PY_BOUNDARY.sub(lambda m: m.group(1) + _BOUNDARY, pattern)


def required_literal(pattern: str) -> str:
    """A substring every match of ``pattern`` contains ('' when none is evident).

    Only simple patterns are read: any group or alternation gives ''.  Escaped
    punctuation counts as literal; classes, ``.``, anchors and escapes such as
    ``\\b`` end a run; a ``?``, ``*`` or ``{`` quantifier removes the character it
    applies to, and every quantifier ends the run.  Other escapes with letters or digits
    may stand for any character, so they give ''.  The longest remaining run is returned.
    """
    if "|" in pattern or "(" in pattern:
        return ""
    runs, cur, i = [], "", 0
    while i < len(pattern):
        c = pattern[i]
        lit = None
        if c == "\\" and i + 1 < len(pattern):
            nxt = pattern[i + 1]
            if nxt.isalnum() and nxt not in "AbBdDsSwWZ":
                return ""
            lit = nxt if not nxt.isalnum() else None
            i += 2
        elif c == "[":
            i = pattern.index("]", i + 1) + 1
        elif c in ".^$":
            i += 1
        elif c in "?*{":
            cur = cur[:-1]
            i = pattern.index("}", i) + 1 if c == "{" else i + 1
            runs.append(cur)
            cur = ""
            continue
        elif c == "+":
            # The character is there at least once; how often is open, so what follows starts a new run.
            i += 1
            runs.append(cur)
            cur = ""
            continue
        else:
            lit = c
            i += 1
        if lit is None:
            runs.append(cur)
            cur = ""
        else:
            cur += lit
    runs.append(cur)
    return max(runs, key=len)


def matches(text: Column, pattern: str) -> Column:
    """``text`` matches the Python ``re`` pattern somewhere.

    The text is first screened with a plain substring test on a literal that
    every match contains.  Most patterns are absent from most texts, and the
    substring test is a byte search on Spark's string, whereas each regular
    expression call decodes the whole text first.
    """
    test = text.rlike(java_regex(pattern))
    literal = required_literal(pattern)
    if literal:
        return F.when(text.contains(literal), test).otherwise(F.lit(False))
    return test


def text_blob(df: DataFrame, fields: Iterable[str] = TEXT_FIELDS) -> Column:
    """Lowercased join of the text fields with one space; NULL reads as ''.

    Fields missing from ``df`` are skipped.
    """
    present = [f for f in fields if f in df.columns]
    if not present:
        return F.lit("")
    parts = [F.coalesce(F.col(f).cast("string"), F.lit("")) for f in present]
    return F.lower(F.concat_ws(" ", *parts))


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space (Unicode), like Python's str.strip()."""
    return F.btrim(col, F.lit(_WHITESPACE))


def collapse_ws(col: Column) -> Column:
    """Strip, then replace every inner run of white space with one space."""
    return F.regexp_replace(strip_ws(col), _RUNS, " ")


def title_case(col: Column) -> Column:
    """Split on white space runs, capitalise each word, join with one space."""
    return F.initcap(collapse_ws(col))


def parse_double(col: Column) -> Column:
    """Decimal text read as a double; anything else, NaN or infinity gives NULL."""
    d = F.when(col.rlike(_DECIMAL), F.trim(col).try_cast("double"))
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def around_match(blob: Column, pattern: str | Column) -> Column:
    """The text before and after the leftmost match of ``pattern``, as an array of two.

    ``pattern`` is Python ``re`` text, or a Column holding the Java form made by
    ``java_regex``.  It has to match somewhere, and at least one character.
    """
    if isinstance(pattern, str):
        pattern = F.lit(java_regex(pattern))
    return F.split(blob, pattern, 2)


def window(blob: Column, start: Column, end: Column, radius: int = SNIPPET_RADIUS) -> Column:
    """``blob[max(0, start - radius) : min(len, end + radius)]``, stripped of white space."""
    lo = F.greatest(start - radius, F.lit(0))
    hi = F.least(end + radius, F.char_length(blob))
    return strip_ws(blob.substr(lo + 1, hi - lo))


def snippet(blob: Column, around: Column, radius: int = SNIPPET_RADIUS) -> Column:
    """The match that ``around_match`` found, with ``radius`` characters each side, stripped."""
    return window(blob, F.char_length(around[0]), F.char_length(blob) - F.char_length(around[1]), radius)
