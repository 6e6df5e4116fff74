"""Corpus operators on small tables made up for the tests, against brute force where there is one."""

from __future__ import annotations

import base64
import hashlib
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lexiflow.llm import (decontamination, language_mix, lm_scores, mixing, near_duplicates, quality_classifier,
                          quality_rules, sharding, toxicity, warc)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
RNG = random.Random(3)
WORDS = ["".join(RNG.choice("abcdefghijklmnop") for _ in range(RNG.randint(2, 8))) for _ in range(400)]


def prose(n: int, rng: random.Random = RNG) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, blank, wordless, very long and repeated texts, and null columns."""
    text = prose(80)
    texts = [None, "", " \t\n", "?!", "x", text, text, prose(60_000), "\u00e9\u4e2d " * 70, text + " more"]
    rows = [(i, t, ["en", None, "fr"][i % 3], ["a", None][i % 2], None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_components(texts: dict, percent: int) -> dict:
    sets = {i: shingles(t) for i, t in texts.items()}
    component = {i: i for i in texts}
    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(component[a], component[b]), min(component[a], component[b])
                component = {i: new if c == old else c for i, c in component.items()}
    return component


@pytest.mark.parametrize("block", [256, 3])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rng, texts = random.Random(5), {}
    for family in range(12):  # families of edited copies, most of them near the threshold
        words = prose(150, rng).split()
        for _ in range(12):
            copy = list(words)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS)
            texts[len(texts)] = " ".join(copy)
    texts |= {1000: None, 1001: "", 1002: "one two", 1003: "One\ttwo", 1004: "one"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r["doc_id"]: r for r in near_duplicates.near_duplicates(docs, 0.85).collect()}
    assert {i: r["component_id"] for i, r in got.items()} == brute_components(texts, 85)
    assert all(r["n_shingles"] == len(shingles(texts[i])) and r["kept"] == (r["component_id"] == i)
               for i, r in got.items())


def test_shards_are_even_and_keep_copies_together(spark):
    texts = [f"text {i // 3}" for i in range(90)] + ["the same"] * 70 + [prose(9) for _ in range(43)] + [None] * 2
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sharding.shard_documents(docs).collect()
    sizes = Counter(r["shard"] for r in rows)
    assert len(rows) == len(texts) and set(sizes) == set(range(8)) and max(sizes.values()) - min(sizes.values()) <= 1
    for s, n in sizes.items():
        assert sorted(r["slot"] for r in rows if r["shard"] == s) == list(range(n))
    places = {}
    for r in rows:
        places.setdefault(texts[r["doc_id"]], set()).add(r["shard"])
        assert r["size"] == len((texts[r["doc_id"]] or "").encode()) + 1
    assert sum(len(p) - 1 for t, p in places.items() if t and t.startswith("text")) <= 8  # at most one cut a shard
    assert len(places["the same"]) <= 5  # 70 copies fill three shards by themselves; scattered, they are in all eight


def test_mix_reaches_its_targets(spark):
    rng = random.Random(8)
    rows = [(i, prose(rng.randint(1, 60), rng), "en", rng.choice(["a", "b", "c", None]), 0) for i in range(600)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mixing.mix_sources(docs.select("doc_id", "source", mixing.word_count().alias("w")), F.col("w")).collect()
    total, sources = sum(r["size"] for r in mixed), {r["source"]: r for r in mixed}
    assert sum(r["target"] for r in sources.values()) == pytest.approx(1.5 * total)
    for source, r in sources.items():
        taken = sum(x["copies"] * x["size"] for x in mixed if x["source"] == source)
        assert taken == pytest.approx(r["target"], rel=0.01) and r["target"] <= 2 * r["source_size"]
    assert {r["copies"] for r in mixed} <= {0, 1, 2}
    counts = Counter(r["doc_id"] for r in mixing.repeat_documents(docs).collect())
    assert counts == Counter({r["doc_id"]: r["copies"] for r in mixed if r["copies"]})


def test_passages_are_found_exact_and_edited(spark):
    rng = random.Random(2)
    passage = prose(40, rng)
    edited = passage.upper().replace(" ", ",  ", 9)
    edited = edited[:50] + "qz" + edited[51:]
    texts = [prose(200, rng) + " " + passage + " " + prose(30, rng), prose(20, rng) + edited, prose(300, rng),
             passage[:40], None, "", passage]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(7, passage), (8, None), (9, ""), (10, "short")], "item_id long, text string")
    found = {r["doc_id"]: r for r in decontamination.find_passages(docs, items).collect()}
    assert set(found) == {0, 1, 6} and {r["item_id"] for r in found.values()} == {7}
    assert found[0]["edits"] == 0 and texts[0].encode()[found[0]["start"]:found[0]["end"]].decode() in passage
    assert {r["doc_id"] for r in decontamination.remove_contaminated(docs, items).collect()} == {2, 3, 4, 5}


def test_quotes_are_found_at_every_offset(spark):
    rng = random.Random(4)
    passage = prose(80, rng).replace(" ", "")
    quotes = [f"{prose(20, rng)} {passage[i:i + 55]} {prose(20, rng)}" for i in range(len(passage) - 54)]
    docs = spark.createDataFrame(list(enumerate(quotes)), "doc_id long, text string")
    items = spark.createDataFrame([(6, prose(50, rng)), (7, passage), (8, prose(50, rng))], "item_id long, text string")
    found = decontamination.find_passages(docs, items).collect()
    assert len(quotes) > 200 and {(r["doc_id"], r["item_id"]) for r in found} == {(i, 7) for i in range(len(quotes))}


def test_passages_are_found_in_any_case(spark):
    passage = " ".join(f"{w}\u00e9\u00e7 {w}\u00df \u00ef{w}" for w in WORDS[:12])
    texts = [passage, passage.upper(), "\u00c9\u00df \u0130 " + passage.title() + " \u1e9e", passage.upper().lower()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for item in (passage, passage.upper()):
        found = decontamination.find_passages(docs, spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
        assert {(r["doc_id"], r["edits"]) for r in found} == {(i, 0) for i in range(len(texts))}
        for r in found:
            quote = texts[r["doc_id"]].encode()[r["start"]:r["end"]].decode()
            assert quote.casefold() in passage.casefold()


def test_archives_round_trip(spark, scratch, monkeypatch):
    pages = [(1, "http://a/\u00e9 x", "<p>\u00e9</p>\r\n\r\nWARC/1.1\r\n"), (2, None, None), (3, "u", ""), (4, "u", "same"),
             (9, "v", "same"), (5, "w", "long " * 500_000)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    archives = warc.write_archives(table, os.path.join(scratch, "warc"))
    got = {r["page_id"]: tuple(r)[1:] for r in warc.read_records(archives).collect()}
    last = {"": 3, "same": 9}
    for page_id, _, html in pages:
        payload, first = (html or "").encode(), last.get(html or "", page_id)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        kind = ("response", None) if first == page_id else ("revisit", first)
        assert got[page_id] == (len(payload), digest, *kind)
    chunks = warc.read_chunks(archives).where("page_id = 5").orderBy("chunk_no").collect()
    assert len(chunks) == 3 and b"".join(c["chunk"] for c in chunks).decode() == pages[-1][2]


@pytest.mark.parametrize("numbered,common", [(lm_scores.NUMBERED, lm_scores.COMMON), (9, 1), (3, 1), (2, 2), (0, 5)])
def test_scores_equal_a_plain_model(spark, monkeypatch, numbered, common):
    import math
    monkeypatch.setattr(lm_scores, "COMMON", common)
    texts = ["a b a b c", "a b d c", "B a d c", "", None, "zz", "e d c d c e", "e d c a"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    words = [(t or "").lower().split() for t in texts]
    one, two = Counter(w for d in words for w in d), Counter(p for d in words for p in zip(d, d[1:]))
    got = {r["doc_id"]: r for r in lm_scores.score_documents(docs, numbered).collect()}
    for i, d in enumerate(words):
        own = Counter(zip(d, d[1:]))
        want = sum(math.log(0.4 * one[w] / sum(one.values())) for w in d) + sum(
            n * (math.log((two[p] - n) / one[p[0]]) - math.log(0.4 * one[p[1]] / sum(one.values())))
            for p, n in own.items() if two[p] > n)
        assert got[i]["log_score"] == pytest.approx(want) and got[i]["n_words"] == len(d)


def test_quality_rules_measures(spark):
    line = " ".join(WORDS[:12])
    docs = spark.createDataFrame([(1, f"{line}\n{line}\n \n#a $b | <c>", "en"), (2, None, None), (3, "a b a b a b", "en"),
                                  (4, prose(300), "en")], "doc_id long, text string, lang string")
    got = {r["doc_id"]: r for r in quality_rules.judge_quality(docs).collect()}
    assert (got[1]["n_words"], got[1]["n_dup_lines"], got[1]["n_repeat_words"], got[1]["n_symbols"]) == (28, 1, 24, 5)
    assert got[3]["n_repeat_words"] == 6 and got[2]["n_words"] == 0 and got[2]["base_failed"]
    assert not got[4]["base_failed"]


@pytest.mark.parametrize("query,label,least", [
    (quality_classifier.document_quality, "quality", 0.95), (toxicity.document_toxicity, "toxic", 0.9)])
def test_held_out_accuracy(spark, sf001, query, label, least):
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    rows = query(spark, sf001).join(labels, "doc_id").where("held_out").collect()
    assert sum(r["predicted"] == r[label] for r in rows) / len(rows) >= least - 0.1
    good, bad = ([r["score"] for r in rows if r[label] == k] for k in (1, 0))
    assert sum((g > b) + (g == b) / 2 for g in good for b in bad) / len(good) / len(bad) >= least - 0.1


def test_languages_and_mixtures(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    rows = language_mix.document_languages(spark, sf001).join(docs.select("doc_id", "lang"), "doc_id").where("held_out")
    assert rows.where("lang_pred = lang").count() >= 0.98 * rows.count()
    model = language_mix.learn_languages(docs)
    long = {r["lang"]: r["text"][:3000] for r in docs.where("n_chars > 3000").collect()}
    both = spark.createDataFrame([(1, long["de"] + "\n" + long["es"])], "doc_id long, text string")
    mixture = language_mix.identify_languages(both, model).first()["mixture"]
    assert {m["lang"] for m in mixture} == {"de", "es"} and all(0.35 < m["share"] < 0.65 for m in mixture)


def test_a_text_has_only_its_own_trigrams():
    import pyarrow as pa
    texts = ["12345", "plain words", "x", "plain words", "", None, "it", "9"]
    together = [dict(zip(*map(list, found))) for found in language_mix.trigram_counts(pa.array(texts))]
    alone = [dict(zip(*map(list, next(language_mix.trigram_counts(pa.array([t], pa.string())))))) for t in texts]
    assert together == alone
    assert [sum(found.values()) for found in together] == [0, 11, 1, 11, 0, 0, 2, 0]


def test_only_texts_without_letters_are_dropped(spark):
    texts = ["plain words", "12345 ?!", None, "", "x", "\u4e2d", "\u20ac 100 \u2014 200", "\u00bd \u00a3", "\u2026", "\u00a0", "\U0001f600"]
    for lang in (None, "en", language_mix.UNKNOWN):
        docs = spark.createDataFrame([(i, t, lang) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
        assert {r["doc_id"] for r in language_mix.keep_identified(docs).collect()} == {0, 4, 5}


def test_symbols_have_no_language(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    model = language_mix.learn_languages(docs, 50)
    text = docs.where("lang = 'de' and n_chars > 300").first()["text"]
    texts = ["\u20ac 100 \u2014 200", "\u00bd \u00a3", "\u2026", "\u00a0", "\U0001f600", "\u0301", text, text.replace(" ", "\u2003\u2014\U0001f600")]
    asked = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language_mix.identify_languages(asked, model).collect()}
    assert {found[i] for i in range(6)} == {("und", 0.0)} and found[6] == found[7] and found[6][0] == "de"


def test_archives_lie_where_the_cluster_reads(spark):
    assert warc.cluster_path(spark, "/data/x") == "file:///data/x" and warc.cluster_path(spark, "s3a://b/x") == "s3a://b/x"
    with pytest.raises(ValueError, match="cannot keep archives"):
        warc.cluster_path(spark, "ftp://host/x")


def test_index_equals_full_comparison(spark, sf001):
    import numpy as np
    import pyarrow as pa
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text")
    labelled = docs.join(spark.read.parquet(os.path.join(sf001, "labels.parquet")), "doc_id").where("toxic is not null")
    index = toxicity.build_index(labelled)
    texts = {r["doc_id"]: r["text"] for r in labelled.collect()}
    assert set(index.ids) == {i for i, t in texts.items() if toxicity.distinct_words(pa.array([t], pa.string()))[0].size}

    def dense(texts):
        text, words, values = index.vectors(pa.array(texts))
        vectors = np.zeros((len(texts), len(index.words)))
        vectors[text, words] = values
        return vectors

    everything = dense([texts[i] for i in index.ids])
    for vector, (_, similar) in zip(everything, index.nearest(pa.array([texts[i] for i in index.ids]))):
        assert np.allclose(similar, np.sort(everything @ vector)[::-1][:len(similar)], atol=1e-5)


def test_every_example_and_word_counts_for_toxicity(spark):
    rng = random.Random(5)
    texts = [prose(30, rng) + f" only{i}" for i in range(40)]
    labelled = spark.createDataFrame([(i, t, int(i % 8 == 0)) for i, t in enumerate(texts)], "doc_id long, text string, toxic int")
    asked = spark.createDataFrame([(i, f"only{i}") for i in range(40)] + [(99, None)], "doc_id long, text string")
    found = {r["doc_id"]: r for r in toxicity.score_toxicity(asked, toxicity.build_index(labelled)).collect()}
    assert found.pop(99)["evidence"] == []
    assert all(r["evidence"][0]["doc_id"] == i for i, r in found.items())
    assert min(found[i]["score"] for i in range(0, 40, 8)) > max(r["score"] for i, r in found.items() if i % 8)


def test_odd_and_empty_tables(spark, odd, nothing):
    clashing = odd.withColumn("score", F.lit(1)).withColumn("size", F.lit("s")).withColumn("copies", F.lit(0))
    items = spark.createDataFrame([(1, prose(40))], "item_id long, text string")
    labelled = odd.withColumn("toxic", (F.col("doc_id") % 2).cast("int"))
    for docs, n in ((clashing, 10), (nothing, 0)):
        model = quality_classifier.learn_quality(docs, docs)
        index = toxicity.build_index(labelled if n else labelled.limit(0))
        for result in (near_duplicates.near_duplicates(docs), sharding.shard_documents(docs), lm_scores.score_documents(docs),
                       quality_rules.judge_quality(docs), quality_classifier.score_quality(docs, model),
                       toxicity.score_toxicity(docs, index),
                       language_mix.identify_languages(docs, language_mix.learn_languages(docs))):
            assert result.count() == n
        for name, stage in corpus_pipeline.STAGES[:4]:
            if name == "remove benchmark passages":
                assert decontamination.remove_contaminated(docs, items).columns == docs.columns
            else:
                assert stage(spark, docs, "").columns == docs.columns, name


def test_pipeline(spark, sf001):
    rows = corpus_pipeline.run(spark, sf001).collect()
    sizes = Counter(r["shard"] for r in rows)
    assert rows and max(sizes.values()) - min(sizes.values()) <= 1


def test_repetitive_texts_cost_their_length_only(spark):
    """Rows of equal letters and short periods, as padding and encoded zeros leave them (made up for the test)."""
    mixed = prose(9) + "q" * 60 + prose(9)
    items = spark.createDataFrame([(1, "a" * 3000), (2, "xyz" * 400), (3, mixed)], "item_id long, text string")
    texts = ["A" * 1_000_000, "xyz" * 100_000, "q" * 300_000, "q" * 200_000 + mixed, "b" * 90_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["edits"] for r in decontamination.find_passages(docs, items).collect()}
    assert {k: e for k, e in found.items() if k != (2, 3)} == {(0, 1): 0, (1, 2): 0, (3, 3): 0}


def test_passages_equal_a_plain_search(spark):
    """Every item is compared with every place of every text, without an index."""
    rng = random.Random(12)
    items = [prose(n, rng) for n in (3, 12, 12, 30)]
    plain = ["".join(c for c in i if c.isalnum()) for i in items]
    texts = []
    for _ in range(60):
        copy = list(rng.choice(items))
        for _ in range(rng.randint(0, 14)):
            copy[rng.randrange(len(copy))] = rng.choice("xyz")
        texts.append(prose(rng.randint(0, 6), rng) + " " + "".join(copy) + " " + prose(5, rng))

    def edits(piece: str, text: str) -> int:
        row = [0] * (len(text) + 1)
        for i, a in enumerate(piece, 1):
            new = [i]
            for j, b in enumerate(text, 1):
                new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
            row = new
        return min(row)

    want = set()
    for d, text in enumerate("".join(c for c in t if c.isalnum()) for t in texts):
        for i, item in enumerate(plain):
            if len(item) < decontamination.LEAST:
                continue
            for size, stride in decontamination.PIECES:
                if len(item) > size or size == 100:
                    last = max(0, len(item) - size)
                    pieces = [item[a:a + size] for a in (*range(0, last, stride), last)]
                    if any(edits(p, text) <= int(len(p) * decontamination.EDITS) for p in pieces):
                        want.add((d, i))
    found = decontamination.find_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                          spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == want and 10 < len(want) < 60


def test_task_functions_load_without_the_package(spark, tmp_path):
    """Executors may lack the package: everything that a task runs travels with the task."""
    import pkgutil
    import subprocess
    import sys
    from types import FunctionType

    import lexiflow
    from pyspark import cloudpickle
    functions = []
    for info in pkgutil.walk_packages(lexiflow.__path__, "lexiflow."):
        module = __import__(info.name, fromlist=["_"])
        functions += [f for f in vars(module).values() if getattr(f, "__module__", None) == info.name and callable(f)]
    # A cached function is pickled by name, which only works where the package is installed.
    assert len(functions) > 100 and all(isinstance(f, (FunctionType, type)) for f in functions)
    shipped = [decontamination._search([(1, prose(40))], 24), toxicity.distinct_words, near_duplicates._sets, warc.read_records]
    (tmp_path / "functions").write_bytes(cloudpickle.dumps(shipped))
    code = f"import pickle; f = pickle.load(open({str(tmp_path / 'functions')!r}, 'rb')); print(len(list(f[0](iter([])))))"
    ran = subprocess.run([sys.executable, "-c", code], cwd=tmp_path, env={"PATH": os.environ["PATH"]}, capture_output=True, text=True)
    assert ran.stdout.strip() == "0", ran.stderr


def test_each_stage_of_the_pipeline_takes_effect(spark, tmp_path):
    rng = random.Random(21)
    texts = {i: prose(80, rng) for i in range(40)}
    passage = prose(40, rng)
    texts |= {100: "12345 \u2014 67", 101: texts[3].upper(), 102: texts[5] + " more", 103: f"{prose(30, rng)} {passage} {prose(30, rng)}"}
    rows = [(i, t, "en", "a" if i % 2 else "b", len(t)) for i, t in texts.items()]
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs, left = spark.createDataFrame(rows, SCHEMA), set(texts)
    for (name, stage), gone in zip(corpus_pipeline.STAGES[:3], ({100}, {101, 102}, {103})):
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        left -= gone
        assert {r["doc_id"] for r in docs.collect()} == left, name
    mixed = corpus_pipeline.mix(spark, docs, str(tmp_path)).checkpoint()
    copies = Counter(r["doc_id"] for r in mixed.collect())
    assert set(copies) <= left and set(copies.values()) <= {1, 2} and sum(copies.values()) > len(left)
    shards = Counter(r["shard"] for r in corpus_pipeline.shard(spark, mixed, str(tmp_path)).collect())
    assert sum(shards.values()) == sum(copies.values()) and max(shards.values()) - min(shards.values()) <= 1
