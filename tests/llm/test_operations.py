"""The text operations against plain computations over small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import textwrap

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.conftest import folder
from tillsync.llm import bpe, fingerprints, language, licenses, mixture, near_text, near_vectors, quality, queries, url_rules, warc
from tillsync.llm.license_texts import MIT, full_texts, known_texts

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
DOCUMENTS = "doc_id long, text string, lang string, source string"


def words(seed: int, n: int, letters: str = "abcdefghij") -> list[str]:
    r = random.Random(seed)
    return ["".join(r.choices(letters, k=r.randint(2, 7))) for _ in range(n)]


def test_url_rules_match_a_plain_search(spark):
    rules = [("org", "/", "allow"), ("a.org", "/x/", "block"), ("a.org", "/x/y", "allow"), ("a.org", "/x/yz", "block"), ("com", "/d", "block")]
    hosts, paths = ["a.org", "B.A.org", "aa.org", "org", "x.com", "com.net", "a.org.", ""], ["", "/", "/x", "/x/", "/x/y", "/x/yzz", "/x/z", "/d/\U0010ffff", "/X/"]
    urls = [f"http://{h}{p}{end}" for h in hosts for p in paths for end in ("", "?q=://", "#/x/")] + [None, "", "no url", "://", "http://a.org/x/y"]

    def plain(url):
        if url is None or "://" not in url:
            return "", "", None, "allow"
        rest = url.split("://", 1)[1]
        cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, rest = rest[:cut].lower(), rest[cut:]
        path = rest[: min([rest.find(c) for c in "?#" if c in rest], default=len(rest))]
        fits = [(h.count("."), len(p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        return (host, path, *(max(fits)[2:] if fits else (None, "allow")))

    df = spark.createDataFrame([(i, u, "kept") for i, u in enumerate(urls)], "page_id int, url string, host string")
    got = url_rules.judge(df, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got} == {i: plain(u) for i, u in enumerate(urls)}


def test_urls_of_a_busy_host_are_dealt_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(url_rules, "SLICE_ROWS", 100)
    rules = spark.createDataFrame([("org", "/", "allow"), ("org", "/5", "block")], "host string, path string, verdict string")
    urls = spark.range(2000).select(F.lit("org").alias("below"), F.lit("a.org").alias("_host"), F.concat(F.lit("/"), "id").alias("_path"))
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        dealt = url_rules.deal(urls, url_rules.turning_points(rules)).filter("_host is not null")
        tasks = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset(setting)
    assert sum(tasks) == 2000 and len(tasks) > 3 and max(tasks) < 1000
    judged = url_rules.judge(urls.select(F.concat(F.lit("http://a.org"), "_path").alias("url")), rules)
    assert judged.filter("verdict = 'block'").count() == 1 + 10 + 100
    assert url_rules.judge(judged.select("url"), rules.limit(0)).filter("verdict = 'allow' and rule is null").count() == 2000
    assert url_rules.judge(judged.select("url").limit(0), rules).count() == 0


def test_licenses_are_found_whole_or_by_line(spark):
    rows = [(1, "Copyright (c) 2020 Someone\n" + MIT.upper()), (2, "Some text.\nReleased under the MIT Licence!"), (3, MIT[:500]), (4, None), (5, ""), (6, "not released under the MIT License here")]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id int, text string"), spark.createDataFrame(known_texts(), "license string, text string"))
    assert {(r.doc_id, r.license, r.whole) for r in found.collect()} == {(1, "MIT", True), (2, "MIT", False)}


def test_full_licenses_are_found(spark):
    texts = full_texts()
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-3.0", "MPL-2.0", "BSD-3-Clause", "CC0-1.0", "CC-BY-SA-4.0"} <= texts.keys()
    rows = [*texts.items(), ("terms only", texts["Apache-2.0"].split("APPENDIX")[0]), ("none", texts["GPL-3.0"][:9000])]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id string, text string"), spark.createDataFrame(known_texts(), "license string, text string"))
    assert {(r.doc_id, r.license) for r in found.filter("whole").collect()} == {("terms only", "Apache-2.0"), *((key, key) for key in texts)}


def test_licenses_are_found_in_wrapped_files_with_titles(spark):
    def wrapped(text, width):
        # Paragraphs with a copyright statement keep their lines.
        return "\n\n".join(p if "(C)" in p or "[yyyy]" in p else textwrap.fill(p, width, break_long_words=False) for p in text.split("\n\n"))

    heads = {"MIT": "MIT License", "ISC": "ISC License", "BSD-2-Clause": "BSD 2-Clause License", "BSD-3-Clause": "BSD 3-Clause License"}
    owners = ["Copyright (c) 2020, Some One\nAll rights reserved.", "Copyright The Some Authors", "(c) 2019-2021 Some One", "© Some One"]
    rows = []
    for key, text in full_texts().items():
        for width in range(40, 100, 3):
            head = f"{heads[key]}\n\n{owners[width % 4]}\n\n" if key in heads else ""
            rows.append((f"{key} {width}", head + wrapped(text, width)))
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id string, text string"), spark.createDataFrame(known_texts(), "license string, text string"))
    got = {(r.doc_id, r.license) for r in found.filter("whole").collect()}
    assert got == {(i, i.split()[0]) for i, _ in rows}


def test_fingerprints_of_edited_texts(spark):
    texts = [" ".join(words(i, 80)) for i in range(12)] + [None, "", "one", "\U0001f600 two three four"]
    texts.append(texts[0])
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    got = {r.doc_id: r for r in fingerprints.compare_edited(df).collect()}
    plain = [t or "" for t in texts]
    for i, t in enumerate(plain):
        quarter, after = len(t) // 4, plain[(i + 1) % len(plain)]
        edited = t[: len(t) - quarter] + after[:quarter]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(t), hashlib.sha256(edited.encode()).hexdigest())
    assert all(got[i].near_edited > 0.5 > got[i].near_next for i in range(11))
    assert got[0].fingerprint == got[16].fingerprint and got[16].near_next == 1.0


def test_fingerprints_of_repeated_ids_do_not_depend_on_the_partitions(spark):
    rows = [(i // 4, " ".join(words(i, 30))) for i in range(60)] + [(None, "a b"), (None, "c d")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    first, second = ([tuple(r) for r in fingerprints.compare_edited(t).collect()] for t in (df.repartition(7), df.orderBy(F.rand(2)).coalesce(1)))
    assert len(first) == 62 and sorted(first, key=str) == sorted(second, key=str)


def test_quality_on_held_out_documents(spark):
    scored = queries.document_quality(spark, folder("sf0.1"))
    labels = queries.table(spark, folder("sf0.1"), "labels")
    held = scored.filter("held_out").join(labels, "doc_id").filter("quality is not null")
    assert held.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.97
    none = spark.createDataFrame([], "doc_id long, quality int")
    model = quality.fit(spark.createDataFrame([(1, None)], "doc_id long, text string"), none)
    assert quality.score(spark.createDataFrame([(1, None), (1, "x")], "doc_id long, text string"), model).count() == 2


def test_mixture_reaches_targets(spark):
    rows = [(i, " ".join(["w"] * (i % 37 + 1)), None if i % 9 == 0 else f"s{min(i % 7, 3)}") for i in range(1500)] + [(1500, None, "s1"), (1501, "", "empty")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixture.mix(df).collect()
    sizes: dict = {}
    for r in got:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
    order = sorted((s for s in sizes if s is not None)) + [None]
    weight, left, target = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}, 1.5 * sum(sizes.values()), {}
    while True:  # clamp, and share the rest out again
        open_ = [s for s in order if s not in target]
        level = left / sum(weight[s] for s in open_)
        over = [s for s in open_ if level * weight[s] > 2 * sizes[s]]
        target |= {s: 2 * sizes[s] for s in over} if over else {s: level * weight[s] for s in open_}
        if not over:
            break
        left -= sum(2 * sizes[s] for s in over)
    for s in order:
        taken = sum(r.taken for r in got if r.source == s)
        assert abs(taken - target[s]) <= 3 and {round(r.target, 6) for r in got if r.source == s} == {round(target[s], 6)}
    assert all(r.taken <= 2 * r.size for r in got)
    assert sorted(mixture.mix(df.repartition(7)).collect(), key=lambda r: r.doc_id) == sorted(got, key=lambda r: r.doc_id)


def test_mixture_fills_the_gap_that_a_long_document_leaves(spark):
    # One document holds a third of its source; ids repeat or are missing in another one.
    rows = [(i, "w " * 100, "a") for i in range(200)] + [(200, "w " * 10000, "a")]
    rows += [(None if i % 50 == 0 else 1000 + i // 2, "w " * (i % 40 + 1), "b") for i in range(400)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for seed in range(4):
        got = mixture.mix(df, seed=seed, weights=(1, 1), total_share=0.4).collect()
        for source in "ab":
            taken, target = sum(r.taken for r in got if r.source == source), next(r.target for r in got if r.source == source)
            assert abs(taken - target) <= 50
        copies: dict = {}
        for r in got:
            assert copies.setdefault((r.source, r.doc_id), r.copies) == r.copies


def test_one_of_each_with_missing_and_repeated_ids(spark, tmp_path):
    a, b, c, d = (" ".join(words(seed, 60)) for seed in range(4))
    rows = [(None, a), (None, b), (7, b), (5, c), (5, c), (5, d), (9, c + " end"), (None, None), (3, None)]
    spark.createDataFrame([(i, t, "en", "s") for i, t in rows], DOCUMENTS).repartition(3).write.parquet(str(tmp_path / "docs"))
    kept = corpus_pipeline.one_of_each(spark, spark.read.parquet(str(tmp_path / "docs")), "").collect()
    assert sorted((str(r.doc_id), str(r.text)) for r in kept) == sorted((str(i), str(t)) for i, t in [(None, a), (7, b), (5, c), (5, d), (None, None), (3, None)])


def test_similar_short_texts_share_a_sketch():
    r = np.random.default_rng(1)
    for n in range(5, near_text.SHORT + 1):
        for _ in range(1000):
            keys = r.integers(0, 1 << 63, n + 1, dtype=np.uint64)
            pairs = [(keys[:n], keys[: n - 1]), (keys[:n], np.delete(keys[:n], n // 2))]
            pairs += [(keys[:n], keys[1:])] if n == near_text.SHORT else []
            for a, b in pairs:
                assert near_text.similarity(a, b) >= near_text.SIMILAR
                assert np.intersect1d(near_text.sketches(a), near_text.sketches(b)).size


def test_archives_round_trip(spark, tmp_path):
    rows = [(3, "http://x/ü\r\nX: 1", "é" * 60), (2, None, "é" * 60), (1, "http://y", "short"), (4, "http://y", "short"), (5, "u", None), (6, "u", "a\r\n\r\nb" * 50)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    at = str(tmp_path / "w")
    index = warc.write_archives(df, at)
    got = {int(r.key): r for r in warc.summarize(warc.read_records(index, at), at).collect()}
    for i, _, html in rows:
        payload = (html or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
    assert {i: r.refers_to for i, r in got.items() if r.record_type == "revisit"} == {3: "2"}


def test_archives_of_odd_tables(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "SPLIT_BYTES", 1 << 10)
    page = "".join(words(1, 50_000))
    rows = [(1, "u", page), (1, "u", page), (None, "u", page), (2, None, page), (None, None, None)]
    held = [("1", len(page), None), ("1", len(page), None), (None, len(page), None), ("2", len(page), "1"), (None, 0, None)]
    for name, table, expected in (("none", [], []), ("odd", rows, held)):
        at = str(tmp_path / name)
        records = warc.read_records(warc.write_archives(spark.createDataFrame(table, "page_id long, url string, html string"), at), at)
        if table:  # a task for every so many bytes, however few rows the index has
            assert records.rdd.getNumPartitions() > 50
        got = [(r.key, r.payload_bytes, r.refers_to) for r in warc.summarize(records, at).collect()]
        assert sorted(got, key=str) == sorted(expected, key=str)


def test_languages_of_held_out_documents(spark):
    found = queries.document_languages(spark, folder("sf0.01")).filter("held_out")
    documents = queries.table(spark, folder("sf0.01"), "documents").filter("lang is not null")
    right = found.join(documents.select("doc_id", "lang"), "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.98
    nothing = language.fit(spark.createDataFrame([(1, None, "en", "s")], DOCUMENTS))
    odd = language.identify(spark.createDataFrame([(1, None), (2, "12 !"), (3, "word")], "doc_id long, text string"), nothing)
    assert {(r.lang_pred, r.score) for r in odd.collect()} == {("und", 0.0)}


def test_near_texts_match_all_pairs(spark):
    texts = []
    for i in range(12):
        base = words(i, 150)
        texts.append(" ".join(base))
        for j in range(i % 4):
            copy = base.copy()
            copy[20 + 40 * j] = "changed"
            texts.append(" ".join(copy).upper() + ".")
        texts.append(" ".join(base[:60] + words(100 + i, 90)))
    texts += [texts[0], None, None, "", "", "!!", "a b"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_text.near_duplicates(df).collect()}
    known = [None if t is None else t.lower().replace(".", "").split() for t in texts]
    sets = [None if w is None else {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} for w in known]
    want = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] is not None and sets[j] is not None and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                want = [want[j] if x == want[i] else x for x in want]
    assert got == {i: want.index(x) for i, x in enumerate(want)}


def test_near_texts_of_one_passage_join_across_classes(spark):
    """Chains of edits around one long passage: most texts are unlike their group's centre."""
    base, texts = words(1, 300), []
    for i in range(60):
        text = base[:240] + words(1000 + i // 3, 60)
        for j in range(i % 3):
            text[10 + 70 * j] = f"edit{i}"
        texts.append(text)
    df = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_text.near_duplicates(df).collect()}
    sets = [{tuple(t[k : k + 5]) for k in range(len(t) - 4)} for t in texts]
    want = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                want = [want[j] if x == want[i] else x for x in want]
    assert got == {i: want.index(x) for i, x in enumerate(want)} and len(set(want)) == 20


def test_vector_links_match_all_pairs(spark, monkeypatch):
    r = np.random.default_rng(3)
    base = r.normal(size=(40, 8))
    vectors = [(base[i % 40] + 0.12 * r.normal(size=8)).tolist() for i in range(600)]
    vectors[5] = vectors[6] = vectors[7]
    odd = [None, [0.0] * 8, [float("nan")] * 8, [None] * 8, [], [1.0, 2.0]]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors + odd)] + [(900, vectors[0], None)]
    monkeypatch.setattr(near_vectors, "BLOCK", 64)
    got = {x.vec_id: x for x in near_vectors.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    linked = (unit @ unit.T >= 0.93) & (np.arange(600)[:, None] % 2 == np.arange(600) % 2) & ~np.eye(600, dtype=bool)
    component = np.arange(600)
    for _ in range(600):
        new = np.minimum(component, np.where(linked, component, 600).min(axis=1))
        if (new == component).all():
            break
        component = new
    assert all((got[i].n_links, got[i].component_id) == (linked[i].sum(), component[i]) for i in range(600))
    assert all(got[i].n_links == 0 and got[i].kept for i in [*range(600, 606), 900])


def test_tokens_equal_the_tokenizers_library(spark):
    texts = ["aaaaaaa  b<|endoftext|> c", "\x1c a\x85b\xa0\xa0c 　x", " \n\n  a\t b\n", "日本語 ١٢٣ ½", "\U0001f468‍\U0001f469 é", "", None, "it's " * 3000]
    df = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id int, text string, ids string")
    got = {r.doc_id: r for r in bpe.decode(bpe.encode(df, TOKENIZER), TOKENIZER).collect()}
    library = Tokenizer.from_file(TOKENIZER)
    for i, t in enumerate(texts):
        assert got[i].ids == library.encode(t or "", add_special_tokens=False).ids and got[i].decoded == (t or "")


def test_long_words_equal_the_tokenizers_library(monkeypatch):
    r, library, vocabulary = random.Random(3), Tokenizer.from_file(TOKENIZER), bpe.Vocabulary(TOKENIZER)
    texts = ["".join(r.choices("abcdefghijklmnopqrstuvwxyz", k=320_000)), "a" * 9001, "abab" * 3000, "\u65e5\u672c\u8a9e" * 2000]
    encode = bpe.Encoder(vocabulary)
    assert encode(pa.array([*texts, "a b"]))[0].to_pylist() == [library.encode(t, add_special_tokens=False).ids for t in [*texts, "a b"]]
    # The same way for words of any length.
    monkeypatch.setattr(bpe, "LONG_WORD", 0)
    short = [*words(4, 300, "aaabenrst"), "x", "aaa", "'s"]
    assert [vocabulary.merge_long(w.encode()).tolist() for w in short] == [library.encode(w, add_special_tokens=False).ids for w in short]


@pytest.mark.parametrize("name", ["near_duplicates", "mix", "compare_edited", "similar_vectors"])
def test_empty_tables(spark, name):
    documents, vectors = spark.createDataFrame([], DOCUMENTS), spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    run = {
        "near_duplicates": lambda: near_text.near_duplicates(documents),
        "mix": lambda: mixture.mix(documents),
        "compare_edited": lambda: fingerprints.compare_edited(documents),
        "similar_vectors": lambda: near_vectors.similar_vectors(vectors),
    }
    assert run[name]().count() == 0


def test_long_texts_are_scored_in_stretches(monkeypatch):
    texts = [" ".join(words(1, 3000)), "", "a", " ".join(words(2, 40)), "1 2"]
    models = language.Models(["x", "y"], [language.fit_language([" ".join(words(s, 500, alphabet))]) for s, alphabet in ((3, "abcdefghij"), (4, "fghijklmno"))])
    whole, lengths = models.entropies(texts)
    monkeypatch.setattr(language, "STRETCH", 50)
    parts, again = models.entropies(texts)
    assert (lengths == again).all()
    np.testing.assert_allclose(parts, whole)
    # Each character by itself, given those before it.
    codes, starts, _ = language.characters(texts)
    at = starts[3] + np.arange(lengths[3])
    np.testing.assert_allclose(whole[3], -models.log_probabilities(language.hashes(codes), at).mean(axis=0), rtol=1e-5)
