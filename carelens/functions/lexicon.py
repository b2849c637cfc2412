"""Capability lexicon, capability sets and display labels.

The lexicon is data: each capability has an ordered list of positive patterns
and an ordered list of negation patterns, written in Python ``re`` syntax
against the lowercased text blob.  Order matters twice: the first matching
pattern supplies the cited evidence, and the lexicon order fixes the order of
``caps`` and ``matched_capabilities``.  Pass another ``Lexicon`` to score other
text tables with the same operators.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Capability:
    name: str
    positive: tuple[str, ...]
    negation: tuple[str, ...] = ()


@dataclass(frozen=True)
class Lexicon:
    capabilities: tuple[Capability, ...]

    @property
    def names(self) -> tuple[str, ...]:
        return tuple(c.name for c in self.capabilities)

    def patterns(self):
        """Yield (capability, kind, position, pattern) for every pattern, in lexicon order.

        ``position`` is 1-based within the capability's positive or negation list.
        """
        for cap in self.capabilities:
            for i, p in enumerate(cap.positive, start=1):
                yield cap.name, "positive", i, p
            for i, p in enumerate(cap.negation, start=1):
                yield cap.name, "negation", i, p


# The default detection lexicon: 16 capabilities, 65 positive and 24 negation
# patterns, in the order that decides evidence and output order.
DEFAULT_LEXICON = Lexicon((
    Capability("icu",
               (r"\bicu\b", r"intensive care", r"critical care"),
               (r"no icu", r"icu[^.]{0,20}not available", r"without icu")),
    Capability("oxygen",
               (r"\boxygen\b", r"o2 support", r"oxygen cylinder", r"oxygen pipeline",
                r"oxygen concentrator", r"oxygen supply"),
               (r"no oxygen", r"oxygen[^.]{0,20}unavailable")),
    Capability("ventilator",
               (r"ventilator", r"mechanical ventilation", r"life support"),
               (r"no[^.]{0,15}ventilator", r"ventilator[^.]{0,20}non.?functional",
                r"ventilator[^.]{0,20}broken")),
    Capability("neonatal",
               (r"\bnicu\b", r"neonatal", r"newborn care", r"incubator", r"neonate"),
               (r"no nicu", r"neonatal[^.]{0,20}not available", r"no incubator")),
    Capability("pediatric",
               (r"paediatric", r"pediatric", r"child specialist", r"paediatrician", r"pediatrician"),
               (r"no p[a]?ediatrician",)),
    Capability("dialysis",
               (r"dialysis", r"hemodialysis", r"haemodialysis", r"renal replacement", r"\bcapd\b"),
               (r"no dialysis", r"dialysis[^.]{0,20}unavailable")),
    Capability("oncology",
               (r"oncology", r"cancer care", r"chemotherapy", r"radiotherapy", r"tumou?r"),
               (r"no oncology",)),
    Capability("trauma",
               (r"trauma", r"accident[^.]{0,15}emergency", r"casualty")),
    Capability("emergency_surgery",
               (r"emergency surgery", r"emergency operation", r"appendectomy", r"laparotomy",
                r"emergency c.?section"),
               (r"no emergency surgery",)),
    Capability("operation_theatre",
               (r"operation theatre", r"operation theater", r"surgical suite", r"modular ot",
                r"\bo\.?t\.?\b"),
               (r"no operation theatre", r"ot[^.]{0,20}non.?functional")),
    Capability("surgeon",
               (r"surgeon", r"surgical team", r"general surgery"),
               (r"no surgeon",)),
    Capability("anesthesiologist",
               (r"an[a]?esthesiolog", r"an[a]?esthetist", r"an[a]?esthesia"),
               (r"no an[a]?esth",)),
    Capability("blood_bank",
               (r"blood bank", r"blood storage", r"blood transfusion"),
               (r"no blood bank",)),
    Capability("nurse",
               (r"\bnurse", r"nursing staff", r"nursing care"),
               (r"no nurs",)),
    Capability("physician",
               (r"physician", r"\bmbbs\b", r"medical officer", r"\bdoctor")),
    Capability("24x7",
               (r"24/?7", r"24 ?hours", r"round.the.clock", r"all day"),
               (r"part.?time", r"day.?time only")),
))

# Capabilities whose absence makes a district a desert, in reporting order.
CRITICAL_CAPABILITIES = ("icu", "oxygen", "emergency_surgery", "dialysis", "oncology",
                         "trauma", "neonatal", "blood_bank", "ventilator")

# Capabilities whose claim raises a record's review leverage.
HIGH_STAKES_CAPABILITIES = ("icu", "emergency_surgery", "oncology", "trauma", "neonatal")

# Display labels of the default capabilities.
CAPABILITY_LABELS = {
    "icu": "ICU",
    "oxygen": "Oxygen Supply",
    "ventilator": "Ventilator",
    "neonatal": "Neonatal / NICU",
    "pediatric": "Pediatric Specialist",
    "dialysis": "Dialysis",
    "oncology": "Oncology",
    "trauma": "Trauma / Casualty",
    "emergency_surgery": "Emergency Surgery",
    "operation_theatre": "Operation Theatre",
    "surgeon": "Surgeon",
    "anesthesiologist": "Anesthesiologist",
    "blood_bank": "Blood Bank",
    "nurse": "Nursing Staff",
    "physician": "Physician",
    "24x7": "24/7 Availability",
}

# Text columns joined, in this order, into the blob that detection searches.
TEXT_FIELDS = ("description", "specialties", "procedure", "equipment", "capability", "name")

# Confidence given to each status; a present capability earns
# min(PRESENT_CAP, PRESENT_BASE + PRESENT_STEP * matching positive patterns).
ABSENT_CONFIDENCE = 0.9
UNCERTAIN_CONFIDENCE = 0.3
PRESENT_BASE = 0.6
PRESENT_STEP = 0.1
PRESENT_CAP = 0.95
# Evidence quotes this many characters on each side of the deciding match.
SNIPPET_RADIUS = 40
