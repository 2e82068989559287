"""Text preparation over whole columns, and token normalisation."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Union

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkscrub.config import materialize
from sparkscrub.functions.columns import col
from sparkscrub.functions.text import clean_text_column, prepared_tokens
from sparkscrub.operators.relational import join_null_safe
from sparkscrub.operators.text_keys import copied_if_small, distinct_texts, text_key, with_text_keys, with_texts

# Word lists up to this size become literals in the plan.  The plan travels
# with every task, so larger lists are joined to the tokens instead, where
# adaptive execution broadcasts or shuffles them by their measured size.
MAX_LEXICON_ROWS = 20_000

# A word list: literal words, or a one-column DataFrame of words too many to
# hold as literals.
Words = Union[Sequence[str], DataFrame]


def word_list(df: DataFrame, column: str, limit: int = MAX_LEXICON_ROWS) -> Words:
    """A word list (stop words, say), as literals when it is small.

    At most ``limit + 1`` distinct words are fetched.  Up to ``limit`` the
    sorted words are returned and become a hash-set lookup inside the plan;
    beyond it the distinct words stay a one-column DataFrame (``word``), and
    the text operators remove them with a join instead.
    """
    words = df.select(col(column).alias("word")).where(F.col("word").isNotNull()).distinct()
    rows = words.limit(limit + 1).collect()
    if len(rows) > limit:
        return words
    return sorted(r["word"] for r in rows)


def _rebuild_lists(df: DataFrame, column: str, step) -> DataFrame:
    """Rewrite the token lists of ``column`` through a join on their tokens.

    Each distinct list is exploded with the positions of its tokens;
    ``step`` maps the exploded rows (``__list``, ``__pos``, ``__tok``) by
    joining a word table, and may drop rows.  The lists are then rebuilt in
    position order and joined back on the original list.  One list is one
    row's text, so no group outgrows a row; repeated lists are exploded once.
    Null stays null and a list left without tokens becomes empty.
    """
    lists = df.select(col(column).alias("__list")).where(F.col("__list").isNotNull()).distinct()
    exploded = lists.select("__list", F.posexplode("__list").alias("__pos", "__tok"))
    rebuilt = (
        step(exploded)
        .groupBy("__list")
        .agg(F.sort_array(F.collect_list(F.struct("__pos", "__tok"))).alias("__s"))
        .select("__list", F.col("__s.__tok").alias("__new"))
    )
    empty = F.array().cast(df.schema[column].dataType)
    return (
        df.join(rebuilt, col(column) == F.col("__list"), "left")
        .withColumn(column, F.when(col(column).isNotNull(), F.coalesce(F.col("__new"), empty)))
        .drop("__list", "__new")
    )


def drop_listed_tokens(df: DataFrame, column: str, words: DataFrame) -> DataFrame:
    """Remove from each list of ``column`` every token found in ``words`` (column ``word``)."""
    listed = words.select(F.col("word").alias("__tok"))
    return _rebuild_lists(df, column, lambda ex: ex.join(listed, "__tok", "left_anti"))


def _joined_tokens(
    texts: DataFrame, column: str, stop_words: DataFrame, latin_only: bool, null_as: str | None, name: str
) -> DataFrame:
    """Token lists of ``column`` with a large stop-word table removed by a join."""
    base = texts.withColumn(name, prepared_tokens(col(column), (), latin_only, null_as))
    return drop_listed_tokens(base, name, stop_words)


def _per_distinct_text(
    df: DataFrame, column: str, make, texts: DataFrame | None, name: str
) -> DataFrame:
    """Evaluate ``make(text)`` once per distinct text and join it back.

    Descriptive columns repeat the same few texts on many rows, so the
    regular expressions run once per distinct text instead of once per row.
    The distinct texts come from a partial aggregate; the join back is
    broadcast by adaptive execution when the distinct set turns out small
    and a sort-merge join otherwise.  ``texts`` may name another DataFrame
    holding every text of ``df`` (a cheaper upstream scan, say).
    """
    source = df if texts is None else texts
    lookup = source.select(col(column)).distinct().withColumn(name, make(col(column)))
    return join_null_safe(df, lookup, [column], "left")


def clean_text(
    df: DataFrame,
    cols: Sequence[str],
    stop_words: Words = (),
    null_as: str | None = None,
    latin_only: bool = False,
    distinct: bool = False,
    texts: DataFrame | None = None,
) -> DataFrame:
    """Clean each text column in place.

    By default this is one projection with no shuffle.  With ``distinct``
    each distinct text is cleaned once and joined back, which pays off for
    columns that repeat a small set of texts (see ``cleaned_texts``).  A
    stop-word DataFrame (a list too large for literals) always takes that way.
    ``texts`` may name another DataFrame holding every text of ``df`` (a
    cheaper upstream scan, say).
    """
    if not distinct and not isinstance(stop_words, DataFrame):
        return df.withColumns(
            {c: clean_text_column(col(c), stop_words, latin_only, null_as) for c in cols}
        )
    source = df if texts is None else texts
    if null_as is not None:
        df, source = (x.withColumns({c: F.coalesce(col(c), F.lit(null_as)) for c in cols}) for x in (df, source))
    return with_texts(with_text_keys(df, cols), cols, copied_if_small(cleaned_texts(source, cols, stop_words, latin_only)))


def cleaned_texts(df: DataFrame, cols: Sequence[str], stop_words: Words = (), latin_only: bool = False) -> DataFrame:
    """``key`` and cleaned ``text`` of each distinct text in ``cols``, written once.

    All columns are cleaned alike, so their texts share one table.  It is
    mostly small enough to be copied to every executor: then the rows, which
    are many, stay where they are, and a text on most of them is no burden.
    """
    texts = distinct_texts(df, cols)
    if isinstance(stop_words, DataFrame):
        cleaned = _joined_tokens(texts, "text", stop_words, latin_only, None, "__tok")
        made = F.array_join("__tok", " ")
    else:
        cleaned, made = texts, clean_text_column(F.col("text"), stop_words, latin_only)
    return materialize(cleaned.select(text_key(F.col("text")).alias("key"), made.alias("text")), "cleaned-texts")


def text_tokens(
    df: DataFrame,
    column: str,
    stop_words: Words = (),
    latin_only: bool = False,
    name: str = "tokens",
    distinct: bool = False,
) -> DataFrame:
    """Add the filtered token list of ``column`` (null text gives null).

    ``distinct`` tokenises each distinct text once and joins the lists back.
    A stop-word DataFrame is removed by a join, per distinct text.
    """
    if isinstance(stop_words, DataFrame):
        source = df.select(col(column)).distinct()
        lookup = _joined_tokens(source, column, stop_words, latin_only, None, name)
        return join_null_safe(df, lookup, [column], "left")

    def make(x):
        return prepared_tokens(x, stop_words, latin_only)

    if not distinct:
        return df.withColumn(name, make(col(column)))
    return _per_distinct_text(df, column, make, None, name)


def lexicon_map(df: DataFrame, kind: str, limit: int = MAX_LEXICON_ROWS) -> dict[str, str] | None:
    """The ``token -> form`` entries of one ``kind`` of a word-form lexicon.

    ``None`` when there are more than ``limit`` entries: the caller then
    joins the lexicon instead of holding it as a literal map.
    """
    rows = df.where(F.col("kind") == kind).select("token", "form").distinct().limit(limit + 1).collect()
    if len(rows) > limit:
        return None
    out: dict[str, str] = {}
    for r in rows:
        if r["token"] in out and out[r["token"]] != r["form"]:
            raise ValueError(f"lexicon gives two {kind} forms for {r['token']!r}")
        out[r["token"]] = r["form"]
    return out


def _replace_from(lookup):
    def replace(t):
        return F.coalesce(F.element_at(lookup, t), t)

    return replace


def _forms_by_join(df: DataFrame, column: str, lexicon: DataFrame, kind: str) -> DataFrame:
    """One normalisation step with the lexicon joined to the exploded tokens."""
    forms = (
        lexicon.where(F.col("kind") == kind)
        .select(F.col("token").alias("__tok"), F.col("form").alias("__form"))
        .distinct()
    )
    if forms.groupBy("__tok").count().where(F.col("count") > 1).limit(1).count():
        raise ValueError(f"lexicon gives two {kind} forms for one token")
    return _rebuild_lists(
        df,
        column,
        lambda ex: ex.join(forms, "__tok", "left").select(
            "__list", "__pos", F.coalesce("__form", "__tok").alias("__tok")
        ),
    )


def normalize_tokens(
    df: DataFrame,
    column: str,
    lexicon: DataFrame,
    steps: Sequence[str] = ("stem", "lemma"),
    limit: int = MAX_LEXICON_ROWS,
) -> DataFrame:
    """Replace each token by its form of each kind in ``steps``, in order.

    Exact matches only; unknown tokens stay.  Order, repeats and list length
    are kept, null stays null.  A step with at most ``limit`` entries is a
    map literal looked up inside the array transform, so no token is
    exploded or shuffled; a larger one is joined to the exploded tokens of
    each distinct list.
    """
    out = df
    for kind in steps:
        m = lexicon_map(lexicon, kind, limit)
        if m is None:
            out = _forms_by_join(out, column, lexicon, kind)
        elif m:
            lookup = F.create_map(*[F.lit(x) for kv in sorted(m.items()) for x in kv])
            out = out.withColumn(column, F.transform(col(column), _replace_from(lookup)))
    return out


def token_counts(df: DataFrame, column: str, weight: str | None = None) -> DataFrame:
    """Per distinct token: total occurrences and number of rows containing it.

    ``weight`` names a column giving how many input rows each row stands for
    (rows collapsed to their distinct text, say).  One explode of tagged
    entries -- every token once as an occurrence and each row's distinct
    tokens once as a row hit -- and one partial aggregate, so frequent
    tokens are combined map-side.
    """
    tokens = col(column)
    w = F.lit(1).cast("long") if weight is None else col(weight).cast("long")
    tagged = F.concat(
        F.transform(tokens, lambda t: F.struct(t.alias("t"), F.lit(1).alias("o"), F.lit(0).alias("r"))),
        F.transform(F.array_distinct(tokens), lambda t: F.struct(t.alias("t"), F.lit(0).alias("o"), F.lit(1).alias("r"))),
    )
    return (
        df.where(tokens.isNotNull())
        .select(F.explode(tagged).alias("e"), w.alias("__w"))
        .groupBy(F.col("e.t").alias("token"))
        .agg(
            F.sum(F.col("e.o") * F.col("__w")).cast("long").alias("occurrences"),
            F.sum(F.col("e.r") * F.col("__w")).cast("long").alias("rows"),
        )
    )
