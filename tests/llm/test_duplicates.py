"""Near-duplicates, benchmark passages, repeated lines and neighbours, against direct computation."""

import itertools
import random

import numpy as np

from sparkscrub.llm.decontamination import find_passages
from sparkscrub.llm.jaccard_join import link_documents
from sparkscrub.llm.line_dedup import drop_repeated_lines
from sparkscrub.llm.neighbours import nearest_neighbours, search_graph
from pyspark.sql import functions as F


def words(rng, n):
    return [f"w{rng.randrange(500)}" for _ in range(n)]


def edited(rng, text, n):
    out = list(text)
    for _ in range(n):
        out[rng.randrange(len(out))] = f"x{rng.randrange(10**6)}"
    return out


def shingle_set(text):
    w = (text or "").encode().lower().split()
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_groups_equal_all_pairs(spark):
    rng = random.Random(3)
    base = [words(rng, n) for n in (60, 60, 120, 400)]
    texts = [" ".join(edited(rng, b, rng.randrange(8))) for b in base for _ in range(25)]
    texts += [" ".join(words(rng, 30) + base[0][:20]) for _ in range(30)]  # a shared passage links nothing
    texts += [None, "", " \t", "A b", "a\nB", "a b c", *texts[:3]]
    rows = [(i, t) for i, t in enumerate(texts)]
    sets = [shingle_set(t) for t in texts]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    docs = spark.createDataFrame([*rows, (None, "a b"), rows[5]], "doc_id long, text string").withColumn("component", F.lit(1))
    got = link_documents(docs).collect()
    assert len(got) == len(docs.collect())
    assert {(r["id"], r["n_shingles"], r["component"]) for r in got if r["id"] is not None} == {
        (i, len(s), g) for i, s, g in zip(range(len(texts)), sets, group)
    }
    assert [r["component"] for r in got if r["id"] is None] == [None]
    assert link_documents(docs.limit(0)).count() == 0


def test_edited_passages_are_found_and_other_texts_are_not(spark):
    rng = random.Random(5)
    letters = "etaoinshrdlu"
    text = lambda n: " ".join("".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(n))
    items = [text(n) for n in (12, 40, 90)]
    near = items[1][:60] + "q" + items[1][61:100] + items[1][102:]
    docs = [text(50) + "\n" + items[0].upper().replace(" ", "!! ") + " " + text(5), near, text(300), None, "", items[2][:200], items[0]]
    got = find_passages(
        spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"),
        spark.createDataFrame([*enumerate(items), (7, None), (8, "short")], "item_id long, text string"),
        block_chars=100,
    ).collect()
    assert {(r["doc_id"], r["item_id"]) for r in got} == {(0, 0), (1, 1), (5, 2), (6, 0)}
    exact = next(r for r in got if r["doc_id"] == 6)
    assert (exact["start"], exact["end"], exact["edits"]) == (0, len(items[0]), 0)


def test_short_items_must_occur_letter_by_letter(spark):
    items = [(1, "Name the capital of Peru now"), (2, "too short"), (1, "Name the capital of Peru now")]
    texts = ["name the capital, of Peru now!", "name the capitol of Peru now", "x " * 99 + items[0][1], "too short", None]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = spark.createDataFrame(list(enumerate([*texts, texts[0]])), "doc_id long, text string")
    found = [(r["doc_id"], r["item_id"], r["edits"]) for r in find_passages(docs, benchmark).collect()]
    assert sorted(found) == [(0, 1, 0), (2, 1, 0), (5, 1, 0)]
    assert find_passages(docs, benchmark.limit(0)).count() == find_passages(docs.limit(0), benchmark).count() == 0


def test_a_passage_is_found_wherever_it_starts_in_its_item(spark):
    rng = random.Random(6)
    item, before, after = ("".join(rng.choices("etaoinshrdlu", k=n)) for n in (400, 150, 150))
    passages = [item[i : i + 120] for i in range(281)]
    changed = [p[:30] + "q" + p[31:60] + p[61:90] + "qq" + p[90:] for p in passages]  # four edits
    docs = [before + p + after for p in passages + changed] + [before + item[100:190] + after]
    found = find_passages(
        spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"),
        spark.createDataFrame([(1, item)], "item_id long, text string"),
    ).collect()
    assert {r["doc_id"] for r in found} == set(range(2 * 281))
    assert all(r["edits"] <= (0 if r["doc_id"] < 281 else 4) for r in found)
    # The allowed edits let a span reach a little over the passage.
    assert all(130 <= r["start"] <= 151 and 270 <= r["end"] <= 291 for r in found)


def test_boilerplate_on_a_tenth_of_the_pages_goes_and_chance_repeats_stay(spark):
    rows = []
    for site, planted in (("a", 17), ("b", 20), ("c", 26)):
        for i in range(200):
            lines = [f"own text number {i} of a page of {site}, long enough to stay"]
            lines += ["All rights reserved."] * (i < planted) + ["So it was."] * (i >= 191)
            rows.append((site, "\n".join(lines)))
    left = drop_repeated_lines(spark.createDataFrame(rows, "source string, text string")).collect()
    assert not [r for r in left if "All rights reserved." in r["text"]]
    assert sum("So it was." in r["text"] for r in left) == 3 * 9


def test_only_lines_over_the_ratio_go(spark):
    rows = [(i, "a", f"menu line\nown text number {i} of this page, long enough") for i in range(20)]
    rows += [(30 + i, "b", f"menu line\nother {i} text of a page") for i in range(4)]  # too few pages
    rows += [(50 + i, "c", "copy of one page\nsecond line") for i in range(30)] + [(90, None, None), (91, "a", "")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("host", F.lit(0))
    got = {r["doc_id"]: (r["text"], r["dropped_lines"]) for r in drop_repeated_lines(docs).collect()}
    for doc_id, source, text in rows:
        assert got[doc_id] == ((text.split("\n")[1], 1) if source == "a" and text else (text, 0))
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_neighbours_reach_nine_tenths_of_brute_force(spark):
    vectors = np.random.default_rng(2).normal(size=(1500, 16)).astype(np.float32)
    vectors[100:140] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2050, [0.0] * 16), (2100, [float("nan")] * 16), (2150, [1.0])]
    got = nearest_neighbours(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"), F.col("id") % 50 == 0)
    found = {}
    for r in got.collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = r["vec_id"]
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    hits = 0
    assert set(found) == set(range(0, 1500, 50))
    for q, near in found.items():
        scores = (unit @ unit[q]).round(12)
        scores[q] = -2
        hits += len(set(np.lexsort((np.arange(1500), -scores))[:5]) & set(near.values()))
    assert hits >= 0.9 * 5 * len(found)
    assert [found[100][i] for i in range(1, 6)] == [101, 102, 103, 104, 105]


def test_search_follows_a_path_to_its_end(spark):
    vectors = spark.createDataFrame([(i, [np.cos(i / 10).item(), np.sin(i / 10).item()]) for i in range(10)], "id long, vector array<float>")
    path = [0, *range(9, 0, -1)]  # the nearest vector comes last
    graph = spark.createDataFrame(list(zip(path, path[1:])), "id long, neighbour long")
    found = search_graph(vectors.where("id = 0"), vectors, graph, beam=4, expand=2)
    assert {r["neighbour"] for r in found.collect()} == {0, 1, 2, 3}


def test_outliers_beside_a_tight_cluster_have_neighbours(spark):
    rng = np.random.default_rng(4)
    centre = rng.normal(size=16)
    vectors = centre + 0.001 * rng.normal(size=(1500, 16))
    vectors[0] = -centre  # on the other side of every plane
    docs = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    assert nearest_neighbours(docs, F.col("id") == 0).count() == 5
