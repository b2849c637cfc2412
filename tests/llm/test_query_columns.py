"""Columns of the registered jobs and models against plain Python over whole small tables."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from carelens.llm import fingerprints, queries
from carelens.llm.language import fit_languages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Repeated, shared, empty and null texts, made up for the tests."""
    rng = random.Random(6)
    vocabulary = ["".join(rng.choices("abcdefghé", k=rng.randrange(2, 7))) for _ in range(300)]
    passage = rng.choices(vocabulary, k=60)
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(5, 90))) for _ in range(120)]
    texts += [" ".join(rng.choices(vocabulary, k=9) + passage + rng.choices(vocabulary, k=9)) for _ in range(6)]
    texts += [texts[0], texts[0], None, "", " ", "12 34", " ".join(["many words"] * 1500)]
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    place = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(
        os.path.join(place, "documents.parquet"))
    return place, {row[0]: row[1] or "" for row in rows}


def test_fingerprints_follow_the_telling_terms(spark, folder):
    place, texts = folder
    order = sorted(texts, reverse=True)
    edited = {}
    for i, after in zip(order, order[1:] + order[:1]):
        half = len(texts[i]) // 2
        edited[i] = texts[i][:len(texts[i]) - half] + texts[after][:half]
    terms = {t: frozenset(re.findall(r"[^\W\d_]+", t.lower())) for t in {*texts.values(), *edited.values()}}
    count = Counter(term for t in texts.values() for term in terms[t])
    telling = {t for t, n in count.items() if fingerprints.RAREST * len(texts) <= n <= fingerprints.COMMONEST * len(texts)}
    got = {r.doc_id: r for r in queries.document_fingerprints(spark, place).collect()}
    assert got.keys() == texts.keys()
    known = {}
    for i, row in got.items():
        assert (row.n_chars, row.edited_sha256) == (len(texts[i]), sha(edited[i]))
        for text, print_ in ((texts[i], row.fingerprint), (edited[i], row.edited_fingerprint)):
            # Texts with the same telling terms have one fingerprint; without any, the text itself counts.
            assert known.setdefault(terms[text] & telling or text, print_) == print_
        pairs = [(a, b) for a, b in zip(row.fingerprint.split("-"), row.edited_fingerprint.split("-")) if a or b]
        assert row.near_edited == pytest.approx(sum(a == b for a, b in pairs) / len(pairs))
    assert len({p.split("-")[0] for p in known.values()}) == len(known)


def test_counts_passages_and_shards(spark, folder):
    place, texts = folder
    library = {name: Tokenizer.from_file(queries.tokenizer(name)) for name in ("word_bpe_49k.json", "byte_bpe_50k.json")}
    ids = {i: library["byte_bpe_50k.json"].encode(t, add_special_tokens=False).ids for i, t in texts.items()}
    counts = {i: len(library["word_bpe_49k.json"].encode(t, add_special_tokens=False).ids) for i, t in texts.items()}
    assert {tuple(r) for r in queries.token_counts(spark, place).collect()} == {
        (i, len(t.encode()), counts[i], counts[i] > 2048) for i, t in texts.items()}
    data = {i: np.array(some, "<u4").tobytes() for i, some in ids.items()}
    assert {tuple(r) for r in queries.token_round_trip(spark, place).collect()} == {
        (i, len(ids[i]), sha(data[i]), sha(t)) for i, t in texts.items()}
    start, shards = 0, set()
    for i in sorted(texts):
        shards.add((i, start, len(ids[i]) + 1, zlib.crc32(data[i] + bytes(4))))
        start += len(ids[i]) + 1
    assert {tuple(r) for r in queries.token_shard_digests(spark, place).collect()} == shards

    first, kept = {}, set()
    words = {i: WORD.findall(t) for i, t in texts.items()}
    for i in sorted(texts):
        for at in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][at:at + 50]), i)
    for i, own in words.items():
        gone = {n for at in range(len(own) - 49) if first[tuple(own[at:at + 50])] < i for n in range(at, at + 50)}
        kept.add((i, len(own), len(gone), sha(" ".join(w for n, w in enumerate(own) if n not in gone))))
    assert {tuple(r) for r in queries.passages_removed(spark, place).collect()} == kept


def test_scores_equal_exact_kernel_regression(spark):
    rng = random.Random(9)
    letters = {"x": "abcde", "y": "defgh", "z": "ghijké"}
    rows = [(" ".join("".join(rng.choices(letters[lang], k=5)) for _ in range(12)), lang) for lang in letters for _ in range(25)]
    model = fit_languages(spark.createDataFrame(rows, "text string, lang string"), landmarks=1000)

    def runs(text):
        data = text.lower().encode()
        return {data[i:i + n] for n in range(1, 5) for i in range(len(data) - n + 1)}

    def kernel(some, others):
        return np.array([[len(a & b) / np.sqrt(len(a) * len(b)) for b in others] for a in some])

    known = [runs(text) for text, _ in rows]
    wanted = np.array([[lang == name for name in model.languages] for _, lang in rows], float)
    weights = np.linalg.solve(kernel(known, known) + 0.1 * np.eye(len(rows)), wanted)
    new = [" ".join("".join(rng.choices(letters[lang], k=5)) for _ in range(8)) for lang in "xyz" for _ in range(10)]
    exact = kernel([runs(text) for text in new], known) @ weights
    names, scores = model.predict(pa.array(new))
    assert names == [model.languages[i] for i in exact.argmax(1)]
    assert scores == pytest.approx(exact.max(1).clip(0, 1), abs=0.03)  # byte runs that share a slot


def test_pipeline_stages_and_run(spark, folder):
    place, texts = folder
    docs = spark.read.parquet(os.path.join(place, "documents.parquet"))
    cut = {r.doc_id: r for r in corpus_pipeline.cut_repeated_passages(spark, docs, place).collect()}
    removed = {r.doc_id: (r.n_words, r.n_removed) for r in queries.passages_removed(spark, place).collect()}
    assert cut.keys() == {i for i, (n, gone) in removed.items() if gone == 0 or gone < n}
    assert all(len(WORD.findall(r.text or "")) == removed[i][0] - removed[i][1] and r.n_chars == len(r.text or "") or not texts[i]
               for i, r in cut.items())
    taken = {r.doc_id: r.taken // r.size for r in queries.source_mix(spark, place).collect() if r.size}
    mixed = Counter(r.doc_id for r in corpus_pipeline.mix_sources(spark, docs, place).collect())
    assert all(mixed[i] == n for i, n in taken.items())
    ids = {r.doc_id: r for r in corpus_pipeline.encode_documents(spark, docs, place).collect()}
    assert all(r.text == texts[i] and len(r.token_ids) == 4 * r.n_tokens for i, r in ids.items())
    result = corpus_pipeline.run(spark, place)
    assert result.columns == ["doc_id", "n_tokens", "token_ids", "text"]
    found = {r.doc_id for r in result.collect()}
    assert found and found <= {i for i, t in texts.items() if re.search(r"[^\W\d_]", t)} and len(found & {0, 126, 127}) <= 1
