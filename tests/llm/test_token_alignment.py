"""Aligned tokens against a plain version that works on whole texts and their bytes."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from carelens.llm import queries, token_alignment
from carelens.llm.prefix_bpe import LETTER_BYTES
from carelens.llm.recent import Recent

# Scraps put together at random, so that tokens end inside characters, words and runs of white space.
SCRAPS = [" ", "  ", "\n", "\t", "a", "B", "é", "😀", "हि", "'s", "1", "!", "\x1c", "\x85", "\xa0", " the", "ing", " unbelievable",
          "<s>", "<|endoftext|>", "\x00", "　", "中文", "=" * 40, " " * 37]


def expected(texts):
    """Rows of the query for texts by id, with every group and link spelled out."""
    a_model = Tokenizer.from_file(queries.tokenizer("byte_bpe_50k.json"))
    a_model.encode_special_tokens = True
    b_model = SentencePieceProcessor(model_file=queries.tokenizer("piece_bpe_32k.model"))
    links, rows, documents = {}, {}, defaultdict(int)
    for i, text in texts.items():
        a = [(t, "".join(LETTER_BYTES[c] for c in a_model.id_to_token(t)).encode("latin-1"))
             for t in a_model.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(t, bytes([int(p[3:5], 16)]) if b_model.is_byte(t) else p.replace("▁", " ").encode())
             for t in b_model.encode(text or "") for p in [b_model.id_to_piece(t)]]
        whole = (" " + (text or "")).encode()
        if not text or b"".join(x for _, x in a) != whole or b"".join(x for _, x in b) != whole:
            links[i], rows[i] = [], (0, 0, 0, "")
            continue
        groups, pending = [], [[], []]
        sides, read = [list(a), list(b)], [0, 0]
        while sides[0] or sides[1]:
            side = 0 if read[0] <= read[1] else 1
            token, data = sides[side].pop(0)
            pending[side].append(token)
            read[side] += len(data)
            if read[0] == read[1]:
                groups.append(pending)
                pending = [[], []]
        links[i] = [(x, y) for g in groups for x in g[0] for y in g[1]]
        spelled = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        rows[i] = (len(a), len(b), len(groups), hashlib.sha256(spelled.encode()).hexdigest())
        for pair in set(links[i]):
            documents[pair] += 1
    most = defaultdict(int)
    for (x, _), n in documents.items():
        most[x] = max(most[x], n)
    return Counter((i, *rows[i][:3], len(links[i]), sum(documents[p] == most[p[0]] for p in links[i]),
                    sum(documents[p] for p in links[i]), rows[i][3]) for i in texts)


@pytest.mark.parametrize("frequent", [3, 200_000])
def test_alignment_equals_the_plain_version(spark, scratch, monkeypatch, frequent):
    rng = random.Random(5)
    texts = ["".join(rng.choices(SCRAPS, k=rng.randrange(1, 30))) for _ in range(300)]
    texts += [None, "", " ", "a▁b", "the same words", "the same words", "x" * 3000, " ".join(["again and"] * 20_000)]
    texts = dict(enumerate(texts))
    monkeypatch.setattr(token_alignment, "FREQUENT_PAIRS", frequent)
    spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, pairs int").write.parquet(
        os.path.join(scratch, "documents.parquet"))
    assert Counter(map(tuple, queries.token_alignment(spark, scratch).collect())) == expected(texts)


def test_repeated_rows_and_no_rows(spark, scratch):
    for name, rows in (("repeated", [(None, "one two"), (None, "one two"), (7, "one two")]), ("none", [])):
        spark.createDataFrame(rows, "doc_id long, text string").write.parquet(os.path.join(scratch, name, "documents.parquet"))
        found = queries.token_alignment(spark, os.path.join(scratch, name)).collect()
        assert [(r.n_a, r.n_links, r.n_best, r.count_sum) for r in found] == [(2, 2, 2, 6)] * len(rows)


def test_a_word_is_tokenized_once_whatever_mark_follows(monkeypatch):
    aligner = token_alignment.Aligner(queries.tokenizer("byte_bpe_50k.json"), queries.tokenizer("piece_bpe_32k.model"))
    computed, compute = [], aligner.words.compute
    monkeypatch.setattr(aligner.words, "compute", lambda words: computed.extend(words) or compute(words))
    aligner.align(["café, café. café! café\ncafé", "café; café"])
    assert sorted(computed) == sorted([" café", "\ncafé", ",", ".", "!", ";"])


def test_frequent_words_stay_known():
    computed = []
    memory = Recent(lambda words: computed.extend(words) or [w.upper() for w in words], limit=3, longest=5)
    for text in (["a", "b"], ["a", "c", "d"], ["a", "e"], ["a", "f", "g", "h"], ["a", "a long word"], ["a", "a long word"]):
        known = memory.results([text])
        assert all(known[word] == word.upper() for word in text)
    assert Counter(computed)["a"] == 1 and Counter(computed)["a long word"] == 2
    assert memory.results([]) is not None
