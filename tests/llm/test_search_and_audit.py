"""Lexical search, licence notices and the audit of sources, against plain Python on small tables."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from sparkscrub.llm.lexical_search import rank_documents
from sparkscrub.llm.license_scan import document_licenses, scan_licenses
from sparkscrub.llm.source_divergence import audit_sources


def small(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def made_up_texts(rng, n):
    pool = [f"w{i}" for i in range(40)] + ["Ähre", "naïve", "x", "It's", "ÉTÉ", "A1b"]
    return [rng.choice([" ", ", ", "\n"]).join(rng.choices(pool, k=rng.randrange(60))) for _ in range(n)]


def test_ranks_equal_scoring_every_document(spark):
    rng = random.Random(4)
    texts = made_up_texts(rng, 300) + [None, "", "!!", "w1 " * 5000]
    texts += texts[:40]  # copies tie
    items = [(i, t) for i, t in enumerate(made_up_texts(rng, 12))] + [(50, None), (51, ""), (52, "nowhere"), (3, None), (60, "w1 w1 w2")]
    docs = [Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", small(t))) for t in texts]
    held = Counter(t for d in docs for t in d)
    n, total = sum(bool(d) for d in docs), sum(d.total() for d in docs)
    want = []
    for item, text in items:
        scores = []
        for i, d in enumerate(docs):
            m = 100 - 75 + (75 * d.total() * n) // total
            score = 0
            for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", small(text)):
                score += math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * ((10**9 * d[t]) // (1000 * d[t] + 8 * m)) if d[t] else 0
            if score > 0:
                scores.append((-score, i))
        want += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:10], 1)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'x' as id", "1 as terms").repartition(5)
    asked = spark.createDataFrame(items + items[:2], "item_id long, text string")
    for at_once in (5000, 4):
        assert sorted(map(tuple, rank_documents(rows, asked, items_at_once=at_once).collect())) == sorted(want)
    assert rank_documents(rows.limit(0), asked).count() == 0
    assert rank_documents(rows, asked.limit(0)).count() == 0


# The notices below are made up for the tests.
NOTICES = [
    None,
    "",
    "Released under the MIT License. Under the\nmit LICENSE!",
    "Licensed under the Apache License, Version 2.0; CC BY-NC 4.0",
    "apache license version 21 and under the mit licenses",
    "under the mit licence",
    "under the wit license, apache license version 3",
    "Été: GNU General Public Licence, version 3",
    "cc by nc cc by nc",
    "word " * 30_000 + "under the MIT license",
]


def test_certain_notices_equal_a_search_word_by_word(spark, scratch_dir):
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    want = {}
    for i, text in enumerate(NOTICES):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", small(text))
        places = [(at, label) for p, label in phrases.items() for at in range(len(words)) if words[at : at + len(p.split())] == p.split()]
        starts = [at for at, _ in places]
        want[i] = (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({l for _, l in places})))
    spark.createDataFrame(list(enumerate(NOTICES)), "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    rows = {r["doc_id"]: r for r in document_licenses(spark, scratch_dir).collect()}
    assert {i: (r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) for i, r in rows.items()} == want
    assert [rows[i]["labels"] for i in (4, 5, 6, 7)] == ["mit", "mit", "", "gpl-3"]
    assert all((r["score"] == 1.0) == (r["n_base"] > 0) and 0 <= r["score"] <= 1 for r in rows.values())


def test_notices_come_with_their_text(spark):
    docs = spark.createDataFrame([(t, 1) for t in NOTICES], "text string, notices int")
    for row in scan_licenses(docs).collect():
        assert all(row["text"][n["start"] : n["end"]] == n["match"] for n in row["notices"])
    found = scan_licenses(docs.where("text like 'Été%'")).first()["notices"]
    assert [(n["match"], n["edits"]) for n in found] == [("GNU General Public Licence, version 3", 1)]
    assert scan_licenses(docs.limit(0)).count() == 0


@pytest.mark.parametrize("shard_rows", [500_000, 7])
def test_divergences_equal_direct_counting(spark, shard_rows):
    rng = random.Random(9)
    rows = [(t, rng.choice(["en", "de", None]), rng.choice(["a", "b", "c", ""])) for t in made_up_texts(rng, 60)]
    rows += [(None, "en", "silent"), ("", "fr", "a"), ("one two", "fr", "b"), ("solo " * 4, "it", "a"), rows[0], rows[0]]
    counts, held = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", small(text))
        counts[lang or "", source or ""].update(found)
        held[lang or ""].update(set(found))
    want = []
    for lang in held:
        kept = [t for t, n in held[lang].items() if n >= 3]
        groups = {s: c for (l, s), c in counts.items() if l == lang}
        whole = sum(groups.values(), Counter())

        def shares(c):
            size = sum(c[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (c[t] + 1) // size for t in kept}

        p, usual = {s: shares(c) for s, c in groups.items()}, shares(whole)
        for s in groups:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o.encode()) for o in groups if o != s]
            terms = [(-((p[s][t] - usual[t]) ** 2 // usual[t]), t.encode()) for t in kept if groups[s][t] and p[s][t] > usual[t]]
            for part, found, most in (("pair", pairs, None), ("term", terms, 5)):
                want += [(lang, s, part, i.decode(), -v, rank) for rank, (v, i) in enumerate(sorted(found)[:most], 1)]
    docs = spark.createDataFrame(rows, "text string, lang string, source string").selectExpr("*", "1 as term", "2 as times")
    got = audit_sources(docs.repartition(3), top=5, shard_rows=shard_rows).select("lang", "source", "part", "item", "value", "rank")
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert audit_sources(docs.limit(0)).count() == 0
