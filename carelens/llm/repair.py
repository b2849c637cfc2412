"""Re-Pair: a sequence of ids as a grammar of frequent pairs.

Again and again, frequent neighbouring pairs become new symbols.  Of overlapping pairs
the more frequent one is replaced.  Every rule is a pair of older symbols; the length of
its expansion is stored, so a part of the sequence is found and decoded on its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

LEAST_USES = 12
_SLOTS = 20


def compress(ids: np.ndarray, ends: np.ndarray, first_rule: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Symbols, rules (pairs), expansion lengths of the rules, and where each document's symbols end.

    ``ends`` are the documents' ends in ``ids``; no pair reaches over one.  New symbols are
    numbered from ``first_rule``, above all ids.
    """
    symbols = ids.astype(np.int32)
    closing = np.zeros(len(ids), dtype=bool)
    closing[ends - 1] = True
    # Only new symbols make new pairs, so a pair that is rare once is not looked at again.
    places = np.flatnonzero(~closing)
    rules = np.zeros((0, 2), dtype=np.int64)
    while True:
        pairs = symbols[places].astype(np.int64) << 32 | symbols[places + 1]
        # A pair is no more frequent than its hash slot; this leaves few pairs to tell apart.
        slots = (pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _SLOTS)).view(np.int64)
        crowded = np.bincount(slots, minlength=1 << _SLOTS)[slots] >= LEAST_USES
        coded = pa.array(pairs[crowded]).dictionary_encode()
        rule, chosen = coded.indices.to_numpy(), coded.dictionary.to_numpy()
        uses = np.bincount(rule, minlength=len(chosen))[rule]
        frequent = uses >= LEAST_USES
        if not frequent.any():
            break
        places, rule, uses = places[crowded][frequent], rule[frequent], uses[frequent]
        # Of neighbours with equal use, as in a run of one id, every other one is taken.
        beside = np.diff(places) == 1
        order = np.arange(len(places))
        begins = np.maximum.accumulate(np.where(np.r_[True, ~beside | (np.diff(uses) != 0)], order, 0))
        before, after = np.r_[0, uses[:-1] * beside], np.r_[uses[1:] * beside, 0]
        taken = ((order - begins) % 2 == 0) & (uses >= before) & (uses >= after)
        used = np.flatnonzero(np.bincount(rule[taken], minlength=len(chosen)))
        used = used[np.argsort(chosen[used])]
        numbers = np.zeros(len(chosen), dtype=np.int64)
        numbers[used] = np.arange(len(used)) + first_rule + len(rules)
        merged = places[taken]
        symbols[merged] = numbers[rule[taken]]
        closing[merged] = closing[merged + 1]
        active = np.zeros(len(symbols), dtype=bool)
        active[places], active[merged], active[merged - 1] = True, True, True
        stays = np.ones(len(symbols), dtype=bool)
        stays[merged + 1] = False
        stays = np.flatnonzero(stays)
        symbols, closing = symbols[stays], closing[stays]
        places = np.flatnonzero(active[stays] & ~closing)
        new = chosen[used]
        rules = np.r_[rules, np.stack([new >> 32, new & 0xFFFFFFFF], axis=1)]
    lengths: list[int] = []
    for a, b in rules.tolist():
        lengths.append(sum(lengths[s - first_rule] if s >= first_rule else 1 for s in (a, b)))
    return symbols.astype(np.int64), rules, np.array(lengths, dtype=np.int64), np.flatnonzero(closing) + 1


def expand(symbols: np.ndarray, rules: np.ndarray, first_rule: int) -> np.ndarray:
    """The ids that a run of symbols stands for."""
    # Each distinct symbol is opened once, until only ids are left of it.
    kinds = np.flatnonzero(np.bincount(symbols))
    opened, kind = kinds, np.arange(len(kinds))
    while (composed := opened >= first_rule).any():
        pairs = rules[opened[composed] - first_rule]
        places = (np.cumsum(composed + 1) - 1)[composed]
        opened, kind = np.repeat(opened, composed + 1), np.repeat(kind, composed + 1)
        opened[places - 1], opened[places] = pairs[:, 0], pairs[:, 1]
    lengths = np.bincount(kind, minlength=len(kinds))
    number = np.zeros(first_rule + len(rules), dtype=np.int64)
    number[kinds] = np.arange(len(kinds))
    kind = number[symbols]
    sizes = lengths[kind]
    # How far each symbol's ids lie from where they go.
    shifts = (np.cumsum(lengths) - lengths)[kind] - (np.cumsum(sizes) - sizes)
    return opened[np.arange(sizes.sum()) + np.repeat(shifts, sizes)]
