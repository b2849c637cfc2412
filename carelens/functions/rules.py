"""Trust scoring rules: corroboration bonuses, clinical contradictions, quality penalties.

A rule is data (id, points, message, cited capability, missing support) plus a
condition that builds a boolean ``Column`` from a ``CapabilityView`` of one
record.  Rules are independent and additive; the order of ``DEFAULT_RULES`` is
the order of the output arrays.  A score starts at ``BASE_SCORE``, adds the
points of every rule that fires and is clamped to 0-100.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import matches

BASE_SCORE = 70
# Scores at or above HIGH_BAND are High, at or above MEDIUM_BAND Medium, else Low.
HIGH_BAND = 70
MEDIUM_BAND = 45


class CapabilityView:
    """Per-record view of detected capabilities, used by rule conditions.

    ``present(c)`` is a present status with confidence above 0.5; ``absent(c)``
    an explicit negation; ``not present`` covers both absent and uncertain.
    """

    def __init__(self, status: dict[str, Column], confidence: dict[str, Column],
                 evidence: dict[str, Column], blob: Column, n_strong: Column,
                 n_uncertain: Column):
        self._status = status
        self._confidence = confidence
        self._evidence = evidence
        self.blob = blob
        self.n_strong = n_strong
        self.n_uncertain = n_uncertain

    def present(self, cap: str) -> Column:
        if cap not in self._status:
            return F.lit(False)
        return (self._status[cap] == "present") & (self._confidence[cap] > 0.5)

    def absent(self, cap: str) -> Column:
        if cap not in self._status:
            return F.lit(False)
        return self._status[cap] == "absent"

    def evidence(self, cap: str | None) -> Column:
        if cap is None or cap not in self._evidence:
            return F.lit("")
        return F.coalesce(self._evidence[cap], F.lit(""))

    def matches(self, pattern: str) -> Column:
        return matches(self.blob, pattern)


@dataclass(frozen=True)
class Rule:
    rule_id: str
    points: int
    message: str
    condition: Callable[[CapabilityView], Column]
    cites: str | None = None
    missing: str | None = None
    # Column giving the value of "{n}" in the message, if it has one.
    count: Callable[[CapabilityView], Column] | None = None

    @property
    def kind(self) -> str:
        return {"B": "bonus", "K": "contradiction", "P": "penalty"}[self.rule_id[0]]

    def message_col(self, v: CapabilityView) -> Column:
        if self.count is None:
            return F.lit(self.message)
        head, tail = self.message.split("{n}")
        return F.concat(F.lit(head), self.count(v).cast("string"), F.lit(tail))


def _all_present(*caps):
    return lambda v: _and(v.present(c) for c in caps)


def _and(cols):
    cols = list(cols)
    out = cols[0]
    for c in cols[1:]:
        out = out & c
    return out


# The default rules, in output order: B adds to positive_evidence, K and P to
# contradictions (K with the cited capability's snippet, P with '').
DEFAULT_RULES = (
    Rule("B1", 10, "{n} capabilities verified with strong evidence",
         lambda v: v.n_strong >= 3, count=lambda v: v.n_strong),
    Rule("B2", 5, "ICU supported by confirmed oxygen supply",
         _all_present("oxygen", "icu")),
    Rule("B3", 5, "Complete surgical team: surgeon + anesthesiologist + OT",
         _all_present("surgeon", "anesthesiologist", "operation_theatre")),
    Rule("B4", 3, "Core medical staff (physician + nursing) confirmed",
         _all_present("nurse", "physician")),
    Rule("K1", -25, "CRITICAL: surgery claimed but no anesthesiologist evidence",
         lambda v: v.present("emergency_surgery") & ~v.present("anesthesiologist"),
         cites="emergency_surgery", missing="anesthesiologist"),
    Rule("K2", -15, "Surgery claimed but no operation theatre confirmed",
         lambda v: v.present("emergency_surgery") & ~v.present("operation_theatre"),
         cites="emergency_surgery", missing="operation_theatre"),
    Rule("K3", -15, "Operation theatre listed but no anesthesiologist — surgical safety concern",
         lambda v: (v.present("operation_theatre") & v.absent("anesthesiologist")
                    & ~v.present("emergency_surgery")),
         cites="operation_theatre"),
    Rule("K4", -20, "ICU listed but no oxygen or ventilator support — ICU claim unreliable",
         lambda v: v.present("icu") & ~v.present("oxygen") & ~v.present("ventilator"),
         cites="icu", missing="oxygen/ventilator"),
    Rule("K5", -8, "ICU listed but nursing staff availability unconfirmed",
         lambda v: v.present("icu") & ~v.present("nurse"),
         cites="icu"),
    Rule("K6", -15, "Neonatal care claimed but no pediatric specialist or oxygen evidence",
         lambda v: v.present("neonatal") & ~v.present("pediatric") & ~v.present("oxygen"),
         cites="neonatal", missing="pediatric/oxygen"),
    Rule("K7", -10, "Dialysis listed but supporting medical staff unclear",
         lambda v: v.present("dialysis") & ~v.present("physician"),
         cites="dialysis"),
    Rule("K8", -15, "Dialysis appears to be monthly camp only, not permanent",
         lambda v: v.present("dialysis") & (F.lower(v.evidence("dialysis")).contains("monthly")
                                            | F.lower(v.evidence("dialysis")).contains("camp")),
         cites="dialysis"),
    Rule("K9", -8, "24/7 availability claimed but doctors documented as part-time",
         lambda v: v.present("24x7") & v.matches(r"part.?time"),
         cites="24x7"),
    Rule("P1", -10, "Vague blanket claim without specific evidence",
         lambda v: v.matches(r"all facilities available|all services available|complete healthcare")),
    Rule("P2", -5, "Equipment listed as non-functional / under repair",
         lambda v: v.matches(r"non.?functional|under repair|broken")),
    Rule("P3", -10, "Record references 2017-2019 data — potentially stale",
         lambda v: v.matches(r"\b201[789]\b")),
    Rule("P4", -5, "{n} capabilities uncertain — data completeness is low",
         lambda v: v.n_uncertain > 8, count=lambda v: v.n_uncertain),
)

# Explanation sentences per level: (template, default finding).  The finding is
# the first positive evidence for High and the first contradiction otherwise.
EXPLANATIONS = {
    "High": ("Trust {score}/100 — strong evidence. {x}", "Multiple capabilities verified."),
    "Medium": ("Trust {score}/100 — moderate. {x}. Verify before critical referral.",
               "some data gaps"),
    "Low": ("Trust {score}/100 — low. {x}. Do not rely without direct verification.",
            "significant data quality issues"),
}
