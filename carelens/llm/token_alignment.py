"""Which tokens of two tokenizers stand for the same stretch of text.

The offsets that both libraries report cut the text where tokens of both end.  Offsets count
characters, so for tokens that hold only some bytes of a character the cuts are refined with
the bytes that each token decodes to.  Both vocabularies end a token before a space or line
break that follows a visible character, and between a Latin letter or digit and a punctuation
mark, so texts are aligned word by word, each word once.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from carelens.llm.prefix_bpe import LETTER_BYTES
from carelens.llm.recent import Recent
from carelens.llm.staging import staged
from carelens.llm.tokens import map_values

CACHED_WORDS = 200_000
# New words that are tokenized as one text.  Both libraries take longer per word for much longer texts.
TOGETHER = 500
# A text's last space stays with the word before it: alone, it would be an empty text to the library.
WORD_BORDER = re.compile(r"(?=[ \n](?!\Z)(?<=\S.)|[!-&(-/:-@\[-^`{-~](?<=[a-zA-Z0-9À-ÖØ-öø-ɏ].))", re.DOTALL)
# Words that do not begin with a space are tokenized behind this one.
LETTER_BEFORE = " a"
# At most this many pairs of ids are broadcast.
FREQUENT_PAIRS = 200_000


# Numbers of A tokens, B tokens and groups, the groups written out, and the linked pairs of ids.
AlignedWord = tuple[int, int, int, str, bytes]


class Aligner:
    """Aligns texts by a byte-level ``tokenizers`` vocabulary (A) and a ``sentencepiece`` model (B)."""

    def __init__(self, a_path: str, b_path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a, self.b = Tokenizer.from_file(a_path), SentencePieceProcessor(model_file=b_path)
        self.a.encode_special_tokens = True
        letters = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        self.a_bytes = ["".join(LETTER_BYTES.get(c, "") for c in token).encode("latin-1") for token in letters]
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
                        for i, piece in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.names = list(map(str, range(max(len(self.a_bytes), len(self.b_bytes)))))
        self.words = Recent(self._align, CACHED_WORDS)

    def _align(self, words: list[str]) -> list[AlignedWord | None]:
        """Align new words, those that end visibly as one text: both vocabularies end a token after each."""
        found: dict[str, AlignedWord | None] = {}
        # ASCII words stay among themselves, since their offsets need no refinement.
        whole = sorted((word for word in words if not word[-1].isspace()), key=str.isascii)
        for low in range(0, len(whole), TOGETHER):
            found.update(zip(whole[low:low + TOGETHER], self._together(whole[low:low + TOGETHER])))
        return [found[word] if word in found else self._together([word])[0] for word in words]

    def _together(self, words: list[str]) -> list[AlignedWord | None]:
        """The aligned words of one text; None for a word whose bytes a vocabulary changes."""
        placed = [part for word in words for part in ((word,) if word[0] == " " else (LETTER_BEFORE, word))]
        text = "".join(placed)
        a = self.a.encode(text, add_special_tokens=False)
        b = self.b.encode(text[1:], return_type="offset_mapping") if text.isascii() else {"ids": self.b.encode(text[1:])}
        a_ids, b_ids = a.ids, b["ids"]
        a_bytes, b_bytes = list(map(self.a_bytes.__getitem__, a_ids)), list(map(self.b_bytes.__getitem__, b_ids))
        content = text.encode()
        if not b"".join(a_bytes) == b"".join(b_bytes) == content:
            half = len(words) // 2
            return self._together(words[:half]) + self._together(words[half:]) if half else [None]
        if text.isascii():
            a_ends, b_ends = (np.fromiter(chain.from_iterable(offsets), np.int64)[1::2] for offsets in (a.offsets, b["offsets"]))
            b_ends = b_ends + 1
            sizes = list(map(len, placed))
        else:
            # Offsets give the end of a character even for tokens that hold only its first bytes.
            a_ends, b_ends = (np.cumsum(list(map(len, pieces))) for pieces in (a_bytes, b_bytes))
            sizes = [len(word.encode()) for word in placed]
        aligned = self._grouped(np.array(a_ids), np.array(b_ids), a_ends, b_ends, np.cumsum(sizes))
        return aligned if len(placed) == len(words) else list(map(dict(zip(placed, aligned)).__getitem__, words))

    def _grouped(self, a_ids, b_ids, a_ends, b_ends, word_ends) -> list[AlignedWord]:
        a_cuts, b_cuts = np.zeros((2, word_ends[-1] + 1), bool)
        a_cuts[a_ends] = b_cuts[b_ends] = True
        # The number of cuts before each offset is the group of a token that ends there.
        cuts_before = np.r_[0, np.cumsum(a_cuts & b_cuts)]
        a_group, b_group, last_group = cuts_before[a_ends], cuts_before[b_ends], cuts_before[word_ends]
        n_groups = cuts_before[-1]
        # Every token is written behind the mark that parts it from the one before.
        order = np.argsort(np.r_[2 * a_group, 2 * b_group + 1], kind="stable")
        group, side = np.r_[a_group, b_group][order], np.r_[np.zeros(len(a_ids), int), np.ones(len(b_ids), int)][order]
        marks = np.where(group[1:] == group[:-1], side[1:] - side[:-1], 2)
        marks[np.searchsorted(group, last_group[:-1], side="right") - 1] = 3
        written = [""] * (2 * len(order) - 1)
        written[::2] = map(self.names.__getitem__, np.r_[a_ids, b_ids][order].tolist())
        written[1::2] = map(",|;\n".__getitem__, marks.tolist())
        # Each A token is linked to all B tokens of its group.
        b_first, b_count = np.searchsorted(b_group, np.arange(n_groups)), np.bincount(b_group, minlength=n_groups)
        uses = b_count[a_group]
        links_before = np.r_[0, np.cumsum(uses)]
        b_place = np.arange(links_before[-1]) - np.repeat(links_before[:-1] - b_first[a_group], uses)
        links = (np.repeat(a_ids, uses) << 32 | b_ids[b_place]).astype(np.int64).tobytes()
        a_to, b_to = (np.searchsorted(g, last_group, side="right") for g in (a_group, b_group))
        link_to = 8 * links_before[a_to]
        numbers = [np.diff(to, prepend=0).tolist() for to in (a_to, b_to, last_group + 1)]
        spans = map(slice, [0, *link_to.tolist()], link_to.tolist())
        return list(zip(*numbers, "".join(written).split("\n"), map(links.__getitem__, spans)))

    def align(self, texts: list[str | None]) -> list[pa.Array]:
        """Columns of ``align_tokens`` for a list of texts."""
        texts = [WORD_BORDER.split(" " + text) if text else [] for text in texts]
        known = self.words.results(texts)
        numbers, spelled, ends, pairs, uses = [], [], [0], [], []
        for words in texts:
            parts = list(map(known.__getitem__, words))
            if not parts or None in parts:
                numbers.append((0, 0, 0, 0))
                spelled.append("")
            else:
                n_a, n_b, n_groups, groups, links = zip(*parts)
                links = np.frombuffer(b"".join(links), np.int64)
                numbers.append((sum(n_a), sum(n_b), sum(n_groups), len(links)))
                spelled.append(";".join(groups))
                for column, values in zip((pairs, uses), np.unique(links, return_counts=True)):
                    column.append(values)
            ends.append(ends[-1] + (len(pairs[-1]) if numbers[-1][0] else 0))
        lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.concatenate([np.zeros(0, np.int64), *column]))
                 for column in (pairs, uses)]
        return [*[pa.array(column, pa.int64()) for column in zip(*numbers)], pa.array(spelled, pa.string()), *lists]


@lru_cache(maxsize=2)
def load_aligner(a_path: str, b_path: str) -> Aligner:
    return Aligner(a_path, b_path)


def align_tokens(docs: DataFrame, a_path: str, b_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The groups of tokens that two vocabularies use for the same bytes of each text.

    ``a_path`` is a byte-level BPE file of ``tokenizers``, ``b_path`` a ``sentencepiece`` model that
    puts a space before each text, so A reads the text behind a space too.  Strings of special
    tokens are plain text.  Returns the id, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``
    (pairs of an A and a B token in one group), ``groups`` (ids in order: ``a1,a2|b1;a3|b2,b3``),
    and as two arrays each distinct pair of linked ids (A id times 2**32, plus B id) with its uses.

    Null and empty texts, and texts that a vocabulary does not keep byte for byte, have no tokens.
    Rows that repeat stay repeated; other columns are left out.
    """
    return map_values(docs, id_col, text_col, "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, "
                      "pairs array<bigint>, uses array<bigint>", lambda texts: load_aligner(a_path, b_path).align(texts))


def link_counts(aligned: DataFrame) -> DataFrame:
    """Each linked pair of ids: in how many rows it occurs, and whether its A id has no pair with more."""
    counts = staged(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n_docs")),
                    "linked-pairs")
    a_id = F.shiftright("pair", 32)
    most = counts.groupBy(a_id.alias("a_id")).agg(F.max("n_docs").alias("most"))
    return counts.join(most, a_id == F.col("a_id")).select("pair", "n_docs", (F.col("n_docs") == F.col("most")).alias("best"))


def agreement(aligned: DataFrame, row_col: str) -> DataFrame:
    """How usual the links of each row are, measured over all rows of ``aligned``.

    ``row_col`` tells rows apart.  Returns it with ``n_best``, the links whose pair occurs in as many
    rows as any pair of its A id, and ``count_sum``, the sum of that number over all links.  Rows
    without links are left out.

    Frequent pairs, of which there are at most ``FREQUENT_PAIRS``, are broadcast; only links of rare
    pairs are shuffled, so no pair gathers a large part of the rows in one task.
    """
    counts = staged(link_counts(aligned), "link-counts")
    total = counts.agg(F.sum("n_docs")).first()[0] or 0
    frequent = F.col("n_docs") * FREQUENT_PAIRS >= total
    links = aligned.select(row_col, F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("uses").alias("n"))))
    head = F.broadcast(counts.where(frequent))
    rare = links.join(head.select("pair"), "pair", "left_anti").join(counts.where(~frequent), "pair")
    return links.join(head, "pair").unionByName(rare).groupBy(row_col).agg(
        F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("n_docs")).alias("count_sum"))
