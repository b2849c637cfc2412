"""Allow and block rules for urls, looked up by their rarest word.

A rule is ``host/path``: it fits that host and its subdomains where the url's path starts
with the rule's; ``*`` stands for any characters.  Each rule is filed under the rarest of
the literal words it requires, as counted over all urls; a url's words then fetch the few
rules that can fit, and only their regular expressions run.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile("[A-Za-z0-9]+")
ADDRESS = re.compile(r"://([^/?#]*)([^?#]*)", re.ASCII)
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path of a url; both empty for null or without ``://``."""
    found = ADDRESS.search(url or "")
    return (found[1].translate(LOWER), found[2]) if found else ("", "")


def required_words(rule: str) -> list[str]:
    """Words that stand whole in every address the rule fits: those not cut by ``*`` or the rule's end."""
    return [m[0] for m in WORD.finditer(rule)
            if m.end() < len(rule) and rule[m.end()] != "*" and (not m.start() or rule[m.start() - 1] != "*")]


def _pattern(rule: str) -> re.Pattern:
    return re.compile(r"(?:[^/]*\.)?" + ".*".join(map(re.escape, rule.split("*"))), re.DOTALL)


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], default: str = "allow", id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """Judge every url by the longest rule that fits it.

    ``rules`` are pairs of rule and verdict; of equally long rules that fit, the first given
    wins.  Returns, per row: the id, ``host``, ``path``, ``rule`` (null if none fits) and
    ``verdict`` (``default`` if none fits).  A null url or one without ``://`` has an empty
    host and path and fits no rule.  Repeated rows stay; other columns are left out.
    """
    # Host words match in any case, as hosts are lower-cased.
    rules = [("/".join([rule.split("/", 1)[0].translate(LOWER), *rule.split("/", 1)[1:]]), verdict, rule)
             for rule, verdict in rules]
    wanted = sorted({word for address, *_ in rules for word in required_words(address)})
    urls = pages.select(F.col(id_col), F.col(url_col).alias("url"))
    uses = {}
    if wanted:
        words = F.array_distinct(F.split(F.lower("url"), "[^a-z0-9]+"))
        known = F.array(*[F.lit(w) for w in sorted({w.lower() for w in wanted})])
        uses = dict(urls.select(F.explode(F.array_intersect(words, known)).alias("word")).groupBy("word").count().collect())

    filed = defaultdict(list)
    for order, (address, verdict, rule) in enumerate(rules):
        key = min(required_words(address), key=lambda w: (uses.get(w.lower(), 0), w), default=None)
        filed[key].append((-len(address), order, address, verdict, rule))

    def judged(batches):
        patterns = {address: _pattern(address) for address, *_ in rules}
        for batch in batches:
            rows = []
            for url in batch.column(1).to_pylist():
                host, path = split_url(url)
                address = host + path
                fetched = [*filed.get(None, ()), *(r for w in set(WORD.findall(address)) for r in filed.get(w, ()))]
                fit = next((r for r in sorted(fetched) if host and patterns[r[2]].match(address)), None)
                rows.append((host, path, fit and fit[4], fit[3] if fit else default))
            columns = zip(*rows) if rows else [()] * 4
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.string()) for c in columns)],
                                             names=[id_col, "host", "path", "rule", "verdict"])

    return urls.mapInArrow(judged, f"`{id_col}` {urls.schema[0].dataType.simpleString()}, host string, path string, "
                                   "rule string, verdict string")
