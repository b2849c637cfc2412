"""Operators on documents against brute force; all texts are made up for the tests."""

import random
import re

import pytest
from pyspark.sql import functions as F

from carelens.llm.fingerprints import fingerprints, lexicon, likeness
from carelens.llm.language import fit_languages, identify_languages
from carelens.llm.near_duplicates import near_duplicate_groups
from carelens.llm.neighbours import in_descending_slices
from carelens.llm.repeated_passages import _in_buckets, repeated_passages
from carelens.llm.source_mix import mix_plan, mixed_documents
from carelens.operators.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Columns with the names of results and intermediate columns; operators must not trip over them.
SCHEMA = "doc_id bigint, text string, source string, id string, kept string, bin string, size string, component_id int"


def table(spark, rows):
    return spark.createDataFrame([(i, t, s, "x", "x", "x", "x", 7) for i, t, s in rows], SCHEMA)


def prose(rng, n, vocabulary=400):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


@pytest.fixture(scope="module")
def varied():
    """Copies, edited copies in a chain, shared passages, short, empty, null and very long texts."""
    rng = random.Random(3)
    base, passage = prose(rng, 120), prose(rng, 60)
    texts = [" ".join(base)] * 3
    for edits in range(1, 25):
        words = list(base)
        for at in rng.sample(range(len(words)), edits % 5):
            words[at] = f"new{rng.randrange(10**6)}"
        texts.append(" ".join(words))
    texts += [" ".join(prose(rng, 30) + passage + prose(rng, 30)) for _ in range(6)]
    texts += [" ".join(passage[:50]), " ".join(passage[:49]), " ".join(passage + passage), "  ".join(passage).upper()]
    texts += [None, "", " \n\t", "one", "ONE", "one two three four", "one two three four", "a\x0bb\x0cc é ü\xa0x"]
    texts += [" ".join(prose(rng, 30_000))]
    rng.shuffle(texts)
    return [(i * 3, t, None if i % 7 == 0 else f"s{i % 3}") for i, t in enumerate(texts)]


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicate_groups_equal_all_pairs_comparison(spark, varied):
    sets = {i: shingles(t) for i, t, _ in varied}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    got = near_duplicate_groups(table(spark, varied)).collect()
    assert {tuple(r) for r in got} == {(i, len(sets[i]), group[i], group[i] == i) for i in sets}
    assert len(got) == len(varied)


def test_repeated_rows_and_null_ids_are_returned(spark):
    rows = [(5, "a b c d e f", None), (5, "a b c d e f", None), (None, "a b c d e f", None), (None, None, None)]
    got = [tuple(r) for r in near_duplicate_groups(table(spark, rows)).collect()]
    assert len(got) == 4 and got.count((5, 2, 5, True)) == 2
    assert [r.n_removed for r in repeated_passages(table(spark, rows), window=5).collect()] == [0, 0, 0, 0]


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(1, 40)] + [(7, 7), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert got == {i: 0 for i in range(61)} | {100 + i: 100 for i in range(40)}


@pytest.mark.parametrize("window", [5, 50])
def test_repeated_passages_equal_a_search_of_every_window(spark, varied, window):
    first, expected = {}, {}
    for i, text, _ in sorted(varied):
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for at in range(len(words) - window + 1):
            if first.setdefault(tuple(words[at:at + window]), i) < i:
                gone[at:at + window] = [True] * window
        expected[i] = (len(words), sum(gone), [w for w, g in zip(words, gone) if not g])
    got = repeated_passages(table(spark, varied), window=window, carried=["kept", "source"]).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, WORD.findall(r.kept_text or "")) for r in got} == expected
    whole = {i: t for i, t, _ in varied}
    assert all(r.kept_text == whole[r.doc_id] and r.kept == "x" for r in got if not r.n_removed)


@pytest.mark.parametrize("batch", [3, 10_000])
def test_a_line_that_most_documents_have_leaves_no_large_bucket(spark, monkeypatch, batch):
    rng = random.Random(9)
    line, passage = prose(rng, 12), prose(rng, 15)
    rows = []
    for i in range(120):
        shared = passage if i % 10 == 0 else []
        rows.append((i, " ".join(prose(rng, 20, 10**6) + line + shared + prose(rng, 20, 10**6)), None))
    rows += [(i, " ".join(["again"] * 90), None) for i in range(120, 130)]
    first, expected = {}, {}
    for i, text, _ in rows:
        words = text.split()
        gone = [False] * len(words)
        for at in range(len(words) - 19):
            if first.setdefault(tuple(words[at:at + 20]), i) < i:
                gone[at:at + 20] = [True] * 20
        expected[i] = " ".join(w for w, g in zip(words, gone) if not g)
    docs = table(spark, rows)
    monkeypatch.setattr("carelens.llm.repeated_passages.BUCKET_WINDOWS", 60)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        got = repeated_passages(docs, window=20).collect()
        keyed = docs.select(F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_key")).alias("key"),
                            "text", F.lit(1).alias("others"))
        packed = _in_buckets(keyed, 20, 60).cache()
        held = packed.where("words is not null").groupBy("bin").agg(
            F.sum(F.expr("last - first + 1 - 19")).alias("windows")).agg(F.max("windows")).first()[0]
        most = packed.where("hash is not null").groupBy("id", "bin", "hash").count().agg(F.max("count")).first()[0]
        packed.unpersist()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {r.doc_id: r.kept_text for r in got} == expected and sum(r.n_removed > 0 for r in got) == 20
    assert (held or 0) <= 60 and most == 1


def test_mix_meets_its_targets_and_reruns_agree(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(prose(rng, rng.choice([3, 40, 400]))), s) for i, s in
            enumerate(["a"] * 300 + ["b"] * 60 + ["c"] * 40 + [None] * 80)] + [(900, None, "empty"), (901, "", None)]
    sizes = {s: sum(len(WORD.findall(t or "")) for _, t, x in rows if x == s) for s in ("a", "b", "c", "empty", None)}
    weights, left, free = dict(zip(sizes, (3, 1, 2, 3, 1))), 1.5 * sum(sizes.values()), set(sizes)
    targets = {}
    while over := [s for s in free if left * weights[s] / sum(weights[x] for x in free) > 2 * sizes[s]]:
        targets |= {s: 2 * sizes[s] for s in over}
        left -= sum(targets[s] for s in over)
        free -= set(over)
    targets |= {s: left * weights[s] / sum(weights[x] for x in free) for s in free}
    plan = mix_plan(table(spark, rows)).collect()
    source = {i: s for i, _, s in rows}
    assert all(r.target == pytest.approx(targets[source[r.doc_id]]) and 0 <= r.copies <= 2 for r in plan)
    for s in sizes:
        assert sum(r["size"] * r.copies for r in plan if source[r.doc_id] == s) == pytest.approx(targets[s], rel=0.03, abs=1)
    again = mixed_documents(table(spark, rows))
    assert again.columns == table(spark, rows).columns
    counts = {r.doc_id: r["count"] for r in again.groupBy("doc_id").count().collect()}
    assert counts == {r.doc_id: r.copies for r in plan if r.copies}


def test_fingerprints_are_equal_for_equal_texts_and_follow_edits(spark, varied):
    letters = str.maketrans("0123456789", "abcdefghij")  # terms are runs of letters
    rows = [(i, t and t.translate(letters)) for i, t, _ in varied]
    rows = [(i, t, t and " ".join(t.split(" ")[:-2] + ["other", "end"])) for i, t in rows]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, edited string").na.fill("")
    terms = lexicon(df, rarest=0.02, commonest=0.9)
    got = (fingerprints(df, terms, ["doc_id"], ["text", "edited"], []).join(df.select("doc_id", F.col("text").alias("t")), "doc_id")
           .select("t", "text", likeness(F.col("text"), F.col("edited")).alias("near")).collect())
    by_text = {}
    for r in got:
        by_text.setdefault(r.t, set()).add(tuple(r.text))
    assert len(got) == len(rows) and all(len(prints) == 1 for prints in by_text.values())
    long_ones = [r.near for r in got if 100 < len(r.t.split()) < 200]
    assert all(0 <= r.near <= 1 for r in got) and sum(long_ones) / len(long_ones) > 0.7


def test_each_row_meets_the_next_one_in_descending_order(spark):
    from pyspark.sql import Window
    ids = sorted({random.Random(1).randrange(10**9) for _ in range(300)} | {5, 6, 7}, reverse=True)
    for some in (ids, ids[:1]):
        rows = in_descending_slices(spark.createDataFrame([(i,) for i in some], "doc_id bigint"), "doc_id", 16)
        order = Window.partitionBy("slice").orderBy("lent", F.desc("doc_id"))
        got = rows.withColumn("next", F.lead("doc_id").over(order)).where("not lent").collect()
        assert {r.doc_id: r.next for r in got} == dict(zip(some, some[1:] + some[:1])) and len(got) == len(some)


def test_languages_are_told_apart_on_texts_held_out(spark):
    rng = random.Random(8)
    parts = {"aa": ["tha", "ing", "ou", "er"], "bb": ["ção", "ão", "lh", "os"], "cc": ["ße", "sch", "ü", "ung"]}
    texts = [(lang, " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(30))) for lang in parts for _ in range(60)]
    df = spark.createDataFrame([(n % 3 == 0, lang, t, 1) for n, (lang, t) in enumerate(texts)],
                               "held_out boolean, lang string, text string, lang_pred int")
    found = identify_languages(df.where("held_out"), fit_languages(df.where("not held_out"), per_language=30, landmarks=40)).collect()
    assert len(found) == 60 and all(r.lang_pred == r.lang and 0 <= r.lang_score <= 1 for r in found)
    odd = spark.createDataFrame([(t,) for t in (None, "", "123 !?", "thaing ouer")], "text string")
    assert [r.lang_pred for r in identify_languages(odd, fit_languages(df)).collect()] == ["und", "und", "und", "aa"]
    assert [r.lang_pred for r in identify_languages(odd, fit_languages(df.limit(0))).collect()] == ["und"] * 4


def test_empty_tables_give_empty_results(spark):
    empty = table(spark, [])
    results = [near_duplicate_groups(empty), repeated_passages(empty), mix_plan(empty), mixed_documents(empty),
               fingerprints(empty.select("doc_id", "text"), lexicon(empty), ["doc_id"], ["text"], []),
               in_descending_slices(empty, "doc_id", 4), identify_languages(empty, fit_languages(empty, lang_col="source"))]
    assert [r.count() for r in results] == [0] * len(results)
