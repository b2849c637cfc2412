"""Tokens, token shards, url rules and vector search; all inputs are made up for the tests."""

import os
import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from carelens.llm import token_shards, vector_search
from carelens.llm.repair import compress, expand
from carelens.llm.token_shards import read_document, read_token_shards, with_corpus_starts, write_token_shards
from carelens.llm.tokens import count_tokens, decode_ids, encode_and_decode, encode_texts, truncate_texts
from carelens.llm.url_rules import judge_urls
from carelens.llm.vector_search import floored, top_matches

BYTES, WORDS = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "word_bpe_49k.json"))
PIECES = ["a", "the", " the", " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "\u3000", "1", "\u00bd", "e\u0301", "\u00e9", "\u0130",
          "\u0391\u03a3", "\u4e2d\u6587", "\U0001f642", "<|endoftext|>", "<|startoftext|>", "<|", "'re", "'r", "'s", "''", "!", "...",
          "_", "\u200d", "\x00", "aaaa", "IIII", "Hospital", " patients", "unbelievably"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    return [None, "", "x" * 5000, "word " * 20_000, *("".join(rng.choices(PIECES, k=rng.randrange(12))) for _ in range(800))]


def table(spark, texts):
    return spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, token_ids int")


def ids_of(path, text):
    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def expected(texts):
    library = Tokenizer.from_file(BYTES)
    return {i: library.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(texts)}


def test_ids_equal_the_library_and_decode_to_its_text(spark, texts, expected):
    encoded = encode_texts(table(spark, texts), BYTES)
    assert {r.doc_id: np.frombuffer(r.token_ids, "<u4").tolist() for r in encoded.collect()} == expected
    library = Tokenizer.from_file(BYTES)
    decoded = {r.doc_id: r.text for r in decode_ids(encoded, BYTES).collect()}
    assert decoded == {i: library.decode(ids, skip_special_tokens=False) for i, ids in expected.items()}
    assert encode_texts(table(spark, []), BYTES).count() == 0
    both = encode_and_decode(table(spark, texts), BYTES).collect()
    assert {r.doc_id: r.text for r in both} == decoded
    assert {r.doc_id: np.frombuffer(r.token_ids, "<u4").tolist() for r in both} == expected


def test_counts_hold_for_the_text_and_for_its_prefixes(spark, texts):
    library = Tokenizer.from_file(WORDS)
    count = {t: len(library.encode(t or "", add_special_tokens=False).ids) for t in texts}
    got = count_tokens(table(spark, texts), WORDS).collect()
    assert {r.doc_id: r.n_tokens for r in got} == {i: count[t] for i, t in enumerate(texts)}
    plain = "Unbelievably long-winded patients' records aren't 1234 new."
    row = count_tokens(table(spark, [plain]), WORDS).first()
    sizes = [len(library.encode(w, add_special_tokens=False).ids) for w in plain.split()]
    assert row.prefix_tokens == list(accumulate(sizes))
    both = table(spark, [plain, None])
    counted = both.join(count_tokens(both, WORDS), "doc_id").cache()
    for budget in range(row.n_tokens + 2):
        cut = truncate_texts(counted, WORDS, budget).orderBy("doc_id").collect()
        fitting = [n for n in range(len(plain) + 1) if len(library.encode(plain[:n], add_special_tokens=False).ids) <= budget]
        assert len(cut[0].text.rstrip()) == len(plain[:max(fitting)].rstrip()) and cut[1].text is None


def test_shards_return_every_document_in_order(spark, texts, expected, scratch):
    order = list(enumerate(texts))
    random.Random(1).shuffle(order)
    docs = spark.createDataFrame(order, "doc_id bigint, text string").repartition(5)
    write_token_shards(docs, BYTES, f"{scratch}/shards")
    got = with_corpus_starts(read_token_shards(spark, f"{scratch}/shards"), f"{scratch}/shards").orderBy("doc_id").collect()
    assert {r.doc_id: np.frombuffer(r.token_ids, "<u4").tolist() for r in got} == {i: ids + [0] for i, ids in expected.items()}
    assert [r.start for r in got] == [0, *accumulate(r.n_tokens for r in got)][:-1]
    shard = spark.read.parquet(f"{scratch}/shards").first().asDict()
    for n in (0, len(shard["doc_ids"]) // 2, len(shard["doc_ids"]) - 1):
        assert read_document(shard, n).tolist() == expected[shard["doc_ids"][n]] + [0]
    write_token_shards(table(spark, []), BYTES, f"{scratch}/none")
    assert read_token_shards(spark, f"{scratch}/none").count() == 0


def test_a_word_is_encoded_once_whatever_mark_follows(monkeypatch):
    tokenizer = token_shards.WordwiseTokenizer(BYTES)

    def check(texts):
        got = [np.frombuffer(ids, "<u4").tolist() for ids in tokenizer.encode(pa.array(texts))]
        assert got == [ids_of(BYTES, text) for text in texts]

    check(["", "a ward", "a ward.", "a ward, a ward; (a ward) isn't 'a ward'"])
    assert [word for word in tokenizer.known.to_pylist() if word.startswith(b" ward")] == [b" ward", b" ward'"]
    # Forgotten words are encoded again.
    monkeypatch.setattr(token_shards, "CACHED_WORDS", 20)
    rng = random.Random(5)
    for _ in range(20):
        check(["".join(rng.choices(PIECES, k=rng.randrange(30))) for _ in range(10)])
        assert len(tokenizer.known) < 200


def test_pair_grammar_round_trip():
    rng = np.random.default_rng(4)
    for ids, ends in ((np.tile([1, 2, 3, 1, 2], 400), [7, 1000, 2000]), (np.full(999, 5), [999]), (np.array([3]), [1]),
                      (rng.integers(0, 9, 3000), [1, 2, 1500, 3000])):
        symbols, rules, lengths, closing = compress(ids, np.array(ends), 10)
        assert expand(symbols, rules, 10).tolist() == ids.tolist() and len(closing) == len(ends)
        assert [len(expand(np.array([10 + i]), rules, 10)) for i in range(len(rules))] == lengths.tolist()
        assert [len(expand(symbols[:end], rules, 10)) for end in closing] == ends


def test_url_rules_equal_trying_every_rule(spark):
    rules = [("net/", "block"), ("Example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"),
             ("ads*.example.org/", "block"), ("example.com/d", "allow"), ("*/track", "block")]
    hosts = ["example.net", "EXAMPLE.com", "a.b.example.net", "notexample.net", "xnet", "net", "example.org", "ads1.example.org", ""]
    urls = [f"http://{h}{p}{q}" for h in hosts for p in ("", "/", "/en/x", "/de/", "/de", "/DE/", "/fr/1", "/track9") for q in ("", "?a=/en/", "#f")]
    urls += [None, "", "example.net/en/", "://", "x://net/", "http://net/", "http://net/"]

    def judged(url):
        rest = (url or "").partition("://")[2] if "://" in (url or "") else ""
        end = min([rest.find(c) for c in "?#" if c in rest] + [len(rest)])
        host, slash, path = rest[:end].partition("/")
        host, path = host.lower(), slash + path
        fits = []
        for n, (rule, verdict) in enumerate(rules):
            wanted, _, start = rule.partition("/")
            wanted, start = wanted.lower(), "/" + start
            if wanted == "*":
                ok = start in path or host and path.startswith(start)
            elif wanted.startswith("ads*"):
                ok = host.startswith("ads1.") and path.startswith(start)
            else:
                ok = (host == wanted or host.endswith("." + wanted)) and path.startswith(start)
            if ok and host:
                fits.append((-len(rule), n, rule, verdict))
        return (host, path, *(min(fits)[2:] if fits else (None, "allow")))

    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id bigint, url string, verdict string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert got == {i: judged(u) for i, u in enumerate(urls)}
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_search_equals_all_scores_with_ties_by_id(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(700, 8)).round(1)
    vectors[100:160] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(700, None), (720, [1.0, None]), (740, [float("nan")] * 8), (760, [float("inf")] * 8)]
    df = spark.createDataFrame(rows + rows[:3], "vec_id bigint, embedding array<double>").select(
        "vec_id", floored(F.col("embedding"), 64).alias("vector"), F.lit(1).alias("score"))
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in top_matches(df.where("vec_id % 20 = 0"), df, 20).collect()}
    whole = np.floor(64 * vectors).astype(int)
    for q in range(0, 700, 20):
        scores = whole @ whole[q]
        best = sorted((i for i in range(700) if i != q), key=lambda i: (-scores[i], i))[:20]
        assert [got.pop((q, n + 1)) for n in range(20)] == [(i, scores[i]) for i in best]
    assert not got
    few = df.where("vec_id < 5")
    assert top_matches(few.where("vec_id = 0"), few, 20).count() == 4 and top_matches(few.limit(0), few.limit(0), 3).count() == 0


def test_vector_search_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 50)
    draw = np.random.default_rng(3)
    # Skewed components let some queries stop long before others; a few vectors are short, empty or repeated.
    values = np.floor(draw.standard_exponential((600, 6)) ** 3 * 10).astype(int)
    vectors = {i: [int(x) for x in row[:0 if i == 7 else 3 if i % 50 == 1 else 6]] for i, row in enumerate(values)}
    df = spark.createDataFrame([*vectors.items(), (7, []), (8, vectors[8])], "vec_id bigint, vector array<bigint>")
    expected = set()
    for q in range(0, 600, 5):
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:4], 1)}
    assert {tuple(r) for r in top_matches(df.where("vec_id % 5 = 0"), df, 4).collect()} == expected
