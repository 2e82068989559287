"""Word lists too large for literals are joined, with the same results as literals."""

from __future__ import annotations

import pytest

from sparkscrub.operators.text import (
    clean_text,
    drop_listed_tokens,
    normalize_tokens,
    text_tokens,
    word_list,
)

# Made-up texts for the test: markup, a URL, digits, stop words only, repeats, null.
TEXTS = [
    ("a", "The <b>quick</b> brown fox http://x.example/y jumps over 12 lazy dogs"),
    ("b", "and the and the"),
    ("c", None),
    ("d", ""),
    ("e", "Brown brown BROWN foxes were jumping"),
    ("f", "The <b>quick</b> brown fox http://x.example/y jumps over 12 lazy dogs"),
]
STOPS = ["and", "over", "the", "were"]


@pytest.fixture
def texts(spark):
    return spark.createDataFrame(TEXTS, "id string, t string")


@pytest.fixture
def stop_table(spark):
    return spark.createDataFrame([(w,) for w in STOPS + ["the", None]], "word string")


def by_id(df, column):
    return {r["id"]: r[column] for r in df.collect()}


def test_small_list_comes_back_as_words(stop_table):
    assert word_list(stop_table, "word") == STOPS


def test_large_list_stays_a_table(stop_table):
    words = word_list(stop_table, "word", limit=2)
    assert sorted(r.word for r in words.collect()) == STOPS


@pytest.mark.parametrize("null_as", [None, "nan"])
def test_clean_text_joined_equals_literal(texts, stop_table, null_as):
    literal = clean_text(texts, ["t"], STOPS, null_as=null_as)
    joined = clean_text(texts, ["t"], word_list(stop_table, "word", limit=2), null_as=null_as)
    want = by_id(literal, "t")
    assert by_id(joined, "t") == want
    assert want["b"] == "" and want["d"] == ""
    assert want["c"] == (None if null_as is None else "nan")
    assert joined.count() == len(TEXTS)


def test_text_tokens_joined_equals_literal(texts, stop_table):
    literal = by_id(text_tokens(texts, "t", STOPS), "tokens")
    joined = by_id(text_tokens(texts, "t", word_list(stop_table, "word", limit=2)), "tokens")
    assert joined == literal
    assert literal["e"] == ["brown", "brown", "brown", "foxes", "jumping"]
    assert literal["c"] is None and literal["b"] == []


def test_drop_listed_tokens_keeps_order_and_repeats(spark):
    df = spark.createDataFrame(
        [(1, ["x", "a", "y", "a", "x"]), (2, []), (3, None), (4, ["a"])], "id int, toks array<string>"
    )
    words = spark.createDataFrame([("a",)], "word string")
    got = {r.id: r.toks for r in drop_listed_tokens(df, "toks", words).collect()}
    assert got == {1: ["x", "y", "x"], 2: [], 3: None, 4: []}


def test_normalize_joined_equals_literal(spark):
    df = spark.createDataFrame(
        [("a", ["running", "dogs", "cats", "running"]), ("b", []), ("c", None), ("d", ["unknown"])],
        "id string, tokens array<string>",
    )
    lexicon = spark.createDataFrame(
        [
            ("running", "run", "stem"),
            ("dogs", "dog", "stem"),
            ("dogs", "dog", "stem"),
            ("run", "run", "lemma"),
            ("dog", "hound", "lemma"),
            ("cats", "cat", "lemma"),
        ],
        "token string, form string, kind string",
    )
    literal = by_id(normalize_tokens(df, "tokens", lexicon), "tokens")
    joined = by_id(normalize_tokens(df, "tokens", lexicon, limit=1), "tokens")
    assert joined == literal
    assert literal == {"a": ["run", "hound", "cat", "run"], "b": [], "c": None, "d": ["unknown"]}


def test_normalize_join_refuses_two_forms(spark):
    df = spark.createDataFrame([("a", ["x"])], "id string, tokens array<string>")
    lexicon = spark.createDataFrame(
        [("x", "y", "stem"), ("x", "z", "stem")], "token string, form string, kind string"
    )
    with pytest.raises(ValueError):
        normalize_tokens(df, "tokens", lexicon, limit=1)
