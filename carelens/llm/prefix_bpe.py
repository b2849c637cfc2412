"""Byte-pair encoding by dynamic programming over prefixes.

In a byte-pair encoding the last token of every prefix of a word is unique.  It is the
one vocabulary entry ending there that can stand after the last token of the prefix
before it, without a merge across their border.  Storing that token and the number of
tokens for every prefix gives the encoding (by following the tokens back from the end)
and the exact length of every truncation, and never replays the merges of the word.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from bisect import bisect_right
from functools import lru_cache

import ahocorasick
import regex

NEVER = float("inf")
CACHED_WORDS = 250_000
LONGEST_KEPT = 64

# Unicode white space, as the vocabularies' own patterns take it.
_SPACES = "\\t-\\r \\x85" + "".join(map(chr, (0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))
SPACE, NOT_SPACE = f"[{_SPACES}]", f"[^{_SPACES}]"


def _byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


LETTER_BYTES = {letter: chr(byte) for byte, letter in _byte_letters().items()}


def _as_bytes(token: str) -> str:
    """A vocabulary entry with one character (0-255) for each byte it stands for."""
    return "".join(map(LETTER_BYTES.__getitem__, token))


def _one_char_per_byte(piece: str) -> str:
    return piece if piece.isascii() else piece.encode().decode("latin-1")


class PrefixEncoder:
    """Encodes single pieces, given with one character per byte, by one vocabulary.

    ``end`` is the mark that the vocabulary puts after a piece's last letter, if any.
    """

    def __init__(self, model: dict):
        self.end = end = model["end_of_word_suffix"] or ""
        self.vocab = vocab = {_as_bytes(token): i for token, i in model["vocab"].items()}
        merges = [(_as_bytes(a), _as_bytes(b)) for a, b in model["merges"]]
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.parts = {a + b: (a, b) for a, b in merges}
        self.fits: dict[tuple[str | None, str], bool] = {}
        self.formed: dict[str, bool] = {}
        self.inner, self.final = ahocorasick.Automaton(), ahocorasick.Automaton()
        for token in vocab:
            if end and token.endswith(end) and token != end:
                self.final.add_word(token[:-len(end)], (token, len(token) - len(end)))
            else:
                self.inner.add_word(token, (token, len(token)))
        self.inner.make_automaton()
        if end:
            self.final.make_automaton()

    def _edge(self, token: str, side: int) -> list[tuple[str, float]]:
        """What stands at an edge of ``token`` while it forms, each with the merge that ends it."""
        steps, ends = [], NEVER
        while True:
            steps.append((token, ends))
            if token not in self.parts:
                return steps[::-1]
            ends = self.ranks[self.parts[token]]
            token = self.parts[token][side]

    def _merge_between(self, left: str, right: str) -> tuple[str, str] | None:
        """The two parts that merge across the border of neighbouring tokens, or None.

        Merges run by rank and, within one rank, from left to right.
        """
        lefts, rights = self._edge(left, 1), self._edge(right, 0)
        i = j = 0
        while True:
            (a, a_ends), (b, b_ends) = lefts[i], rights[j]
            rank = self.ranks.get((a, b), NEVER)
            if rank < a_ends and rank <= b_ends and rank != NEVER:
                return a, b
            if a_ends == b_ends == NEVER:
                return None
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1

    def _forms(self, token: str) -> bool:
        """Whether the token's own letters merge into it."""
        if token not in self.formed:
            parts = self.parts.get(token)
            self.formed[token] = parts is None or (
                self._merge_between(*parts) == parts and self._forms(parts[0]) and self._forms(parts[1]))
        return self.formed[token]

    def _follows(self, before: str | None, token: str) -> bool:
        """Whether ``token`` can stand after ``before`` (None: at the start)."""
        if len(self.fits) > 2 * CACHED_WORDS:
            self.fits.clear()
        fits = self.fits[before, token] = self._forms(token) and (
            before is None or self._merge_between(before, token) is None)
        return fits

    def last_tokens(self, piece: str) -> list[str | None]:
        """The last token of every prefix, the empty one first, without an end mark."""
        last: list[str | None] = [None] * (len(piece) + 1)
        known = self.fits.get
        for at, (token, size) in self.inner.iter(piece):
            at += 1
            if last[at] is None:
                before = last[at - size]
                fits = known((before, token))
                if fits or fits is None and self._follows(before, token):
                    last[at] = token
        return last

    def encode(self, piece: str) -> list[int]:
        """Ids of a piece, for vocabularies without an end mark."""
        last, at, tokens = self.last_tokens(piece), len(piece), []
        while at:
            tokens.append(self.vocab[last[at]])
            at -= len(last[at])
        return tokens[::-1]

    def counts(self, piece: str) -> list[int]:
        """The number of tokens of every non-empty prefix, each taken as a whole piece."""
        last = self.last_tokens(piece)
        count = [0] * len(last)
        for at in range(1, len(last)):
            count[at] = count[at - len(last[at])] + 1
        if not self.end:
            return count[1:]
        closed = [0] * len(last)
        for at, (token, size) in self.final.iter(piece):
            at += 1
            if not closed[at]:
                fits = self.fits.get((last[at - size], token))
                if fits or fits is None and self._follows(last[at - size], token):
                    closed[at] = count[at - size] + 1
        return closed[1:]


class _Memo(dict):
    """Results by word.  When full, they become the older half, from which words in use are taken over."""

    def __init__(self, compute):
        super().__init__()
        self.compute = compute
        self.older = {}

    def __missing__(self, word):
        value = self.older.get(word)
        if value is None:
            value = self.compute(word)
        if len(word) <= LONGEST_KEPT:
            if len(self) >= CACHED_WORDS:
                self.older = dict(self)
                self.clear()
            self[word] = value
        return value


class ByteLevelCodec:
    """Texts to ids for a byte-level vocabulary whose words keep the space before them."""

    pieces = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?(?:(?![\p{{L}}\p{{N}}]){NOT_SPACE})+"
                           rf"|{SPACE}+(?!{NOT_SPACE})|{SPACE}+")
    # A space before a visible character always begins a piece.
    borders = re.compile(r" (?=\S)")

    def __init__(self, settings: dict):
        self.encoder = PrefixEncoder(settings["model"])
        self.special = {t["content"]: t["id"] for t in settings["added_tokens"]}
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.piece_ids = _Memo(lambda piece: array("I", self.encoder.encode(_one_char_per_byte(piece))).tobytes())
        self.plain = _Memo(self._word)
        self.spaced = _Memo(lambda word: self._word(" " + word))

    def _word(self, word: str) -> bytes:
        pieces = self.pieces.findall(word)
        if len(pieces) == 1:
            return self.piece_ids.compute(word)
        return b"".join(self.spaced[p[1:]] if p[0] == " " and len(p) > 1 and not p[1].isspace() else self.piece_ids[p]
                        for p in pieces)

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        if self.specials and any(token in text for token in self.special):
            return b"".join(array("I", [self.special[part]]).tobytes() if part in self.special else self._plain(part)
                            for part in self.specials.split(text) if part)
        return self._plain(text)

    def _plain(self, text: str) -> bytes:
        first, *words = self.borders.split(text)
        return self.plain[first] + b"".join(map(self.spaced.__getitem__, words))


class Decoder:
    """Ids of a byte-level vocabulary back to text; it needs none of the encoder's tables."""

    def __init__(self, settings: dict):
        self.bytes_of = {i: _as_bytes(token).encode("latin-1") for token, i in settings["model"]["vocab"].items()}
        self.bytes_of |= {t["id"]: t["content"].encode() for t in settings["added_tokens"]}

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.bytes_of.__getitem__, array("I", ids))).decode("utf-8", "replace")


class WordCounter:
    """Token counts for a lower-case vocabulary that drops white space and marks word ends."""

    pieces = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|(?:(?![\p{{L}}\p{{N}}]){NOT_SPACE})+")
    separators = re.compile(f"{SPACE}+")
    # Python also splits at these, which are no white space to the vocabulary.
    controls = re.compile("[\x1c-\x1f]")

    def __init__(self, settings: dict):
        self.encoder = PrefixEncoder(settings["model"])
        self.special = {t["content"] for t in settings["added_tokens"]}
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.piece_count = _Memo(lambda piece: self.encoder.counts(_one_char_per_byte(piece))[-1])
        self.counts = _Memo(self._word)

    def _word(self, word: str) -> int:
        if self.specials and any(token in word for token in self.special):
            return sum(1 if part in self.special else self._word(part) for part in self.specials.split(word) if part)
        if word.isascii():
            normal = word.lower()
        else:
            normal = "".join(c.lower() for c in unicodedata.normalize("NFC", word))
        return sum(map(self.piece_count.__getitem__, self.pieces.findall(normal)))

    def words(self, text: str) -> list[str]:
        return [w for w in self.separators.split(text) if w] if self.controls.search(text) else text.split()

    def word_counts(self, text: str) -> list[int]:
        """The number of tokens of every white-space-separated word."""
        return list(map(self.counts.__getitem__, self.words(text)))

    def longest_prefix(self, text: str, budget: int, prefix_tokens: list[int]) -> str:
        """The longest prefix of ``text`` that has at most ``budget`` tokens.

        ``prefix_tokens`` are the token counts up to the end of each word; only the word that
        crosses the budget is looked into.
        """
        fitting = bisect_right(prefix_tokens, budget)
        if fitting == len(prefix_tokens):
            return text
        start = 0
        for word in self.words(text)[:fitting + 1]:
            start = text.index(word, start) + len(word)
        start -= len(word)
        left = budget - (prefix_tokens[fitting - 1] if fitting else 0)
        return text[:start + max((n for n in range(len(word)) if self._word(word[:n]) <= left), default=0)]


@lru_cache(maxsize=4)
def load_codec(path: str) -> ByteLevelCodec:
    with open(path, encoding="utf-8") as file:
        return ByteLevelCodec(json.load(file))


@lru_cache(maxsize=4)
def load_decoder(path: str) -> Decoder:
    with open(path, encoding="utf-8") as file:
        return Decoder(json.load(file))


@lru_cache(maxsize=4)
def load_counter(path: str) -> WordCounter:
    with open(path, encoding="utf-8") as file:
        return WordCounter(json.load(file))
