"""Divergence of sources against a plain computation over whole vocabularies."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from tillsync.llm import source_audit

ROWS = "text string, lang string, source string, term int"
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def plain(rows):
    times, documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source, _ in rows:
        terms = re.findall("[a-z\x80-\U0010ffff]+", (text or "").translate(LOWER))
        times[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))

    def shares(counts, kept):
        total = sum(counts[t] for t in kept) + len(kept)
        return {t: 1 + 10**9 * (counts[t] + 1) // total for t in kept}

    out = []
    for lang, found in documents.items():
        kept = [t for t, n in found.items() if n >= 3]
        groups = {s: c for (of, s), c in times.items() if of == lang}
        own = {s: shares(c, kept) for s, c in groups.items()}
        whole = shares(sum(groups.values(), Counter()), kept)
        for source, p in own.items():
            parts = {
                "pair": [(o, sum((p[t] - q[t]) ** 2 // q[t] for t in kept)) for o, q in own.items() if o != source],
                "term": [(t, (p[t] - whole[t]) ** 2 // whole[t]) for t in kept if groups[source][t] and p[t] > whole[t]],
            }
            for part, items in parts.items():
                items = sorted(items, key=lambda x: (-x[1], x[0].encode()))[: 200 if part == "term" else None]
                out += [(lang, source, part, item, value, rank) for rank, (item, value) in enumerate(items, 1)]
    return sorted(out)


def found(spark, rows):
    return sorted(map(tuple, source_audit.compare_sources(spark.createDataFrame(rows, ROWS)).collect()))


def made_up(n):
    r = random.Random(2)
    vocabulary = ["".join(r.choices("abÄéß語Z", k=r.randint(1, 3))) for _ in range(400)]
    rows = [(" 1,".join(r.choices(vocabulary, k=r.randint(0, 40))), r.choice(["x", "x", "y", None]), f"s{min(r.randint(0, 9), 5)}", 1) for _ in range(n)]
    return [*rows, rows[0], rows[0], (None, "x", "silent", 1), ("", None, None, 1), ("one", "few", "a", 1), ("two", "few", "b", 1)]


def test_sources_match_a_plain_computation(spark):
    rows = made_up(300)
    assert found(spark, rows) == plain(rows)


def test_cells_and_stretches_do_not_change_the_result(spark, monkeypatch):
    rows = made_up(60)
    for name, value in {"SOURCES": 2, "TERMS": 50}.items():
        monkeypatch.setattr(source_audit, name, value)
    assert found(spark, rows) == plain(rows)


def test_long_texts_are_split_at_spaces(monkeypatch):
    monkeypatch.setattr(source_audit, "STRETCH", 5)
    text = "Ab cd1ef  " * 20 + "z" * 30 + " É"
    assert sum(source_audit.words(text.encode()), []) == re.findall(rb"[a-z\x80-\xff]+", text.encode().lower())


def test_no_documents(spark):
    assert found(spark, []) == []
