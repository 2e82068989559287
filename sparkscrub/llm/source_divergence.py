"""How far the sources of each language differ in the words they use.

Tasks count the terms of their documents with Arrow's compute functions and
hand on partial counts.  The merged counts are cut into columnar shards of
terms; each shard holds all sources of a language, so it can compare every two
of them over its terms, and the sums over the shards are the divergences.  All
of it is whole-number arithmetic, so the result doesn't depend on the shards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkscrub.config import materialize
from sparkscrub.functions.columns import col
from sparkscrub.llm.features import parts_by_size
from sparkscrub.sources.tables import table_path

# What stands between terms: all ASCII characters but letters.
BETWEEN_TERMS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
MIN_DOCS = 3
TOP_TERMS = 200
SHARD_ROWS = 500_000
CELLS = 1 << 20  # counts of sources and terms compared at once


def term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language, source and term: occurrences and documents, of (``lang``, ``source``, ``text``) batches.

    Each pair of a language and a source also gets a row for the empty term, so
    that sources without any term are known too.
    """
    names = ["lang", "source", "term", "times", "docs"]
    for batch in batches:
        for part in parts_by_size(batch, 2):
            langs, sources = (part.column(i).dictionary_encode() for i in (0, 1))
            width = max(1, len(sources.dictionary))
            group = pc.add(pc.multiply(langs.indices.cast(pa.int64()), width), sources.indices.cast(pa.int64()))

            def named(groups: pa.Array, *others: pa.Array) -> pa.RecordBatch:
                lang = pc.divide(groups, width)
                source = pc.subtract(groups, pc.multiply(lang, width))
                return pa.RecordBatch.from_arrays([langs.dictionary.take(lang), sources.dictionary.take(source), *others], names=names)

            groups = group.unique()
            none = pa.repeat(pa.scalar(0, pa.int64()), len(groups))
            yield named(groups, pa.repeat("", len(groups)), none, none)

            split = pc.split_pattern_regex(pc.ascii_lower(part.column(2)), BETWEEN_TERMS)
            terms = pc.list_flatten(split).dictionary_encode()
            words = pa.table({"row": pc.list_parent_indices(split), "term": terms.indices})
            words = words.filter(pc.not_equal(terms.dictionary, "").take(terms.indices))
            by_row = words.group_by(["row", "term"]).aggregate([([], "count_all")])
            by_row = by_row.append_column("group", group.take(by_row["row"].combine_chunks()))
            found = by_row.group_by(["group", "term"]).aggregate([("count_all", "sum"), ("count_all", "count")])
            found = found.combine_chunks()
            if len(found):
                group_of, term, times, docs = (
                    found[name].chunk(0) for name in ("group", "term", "count_all_sum", "count_all_count")
                )
                yield named(group_of, terms.dictionary.take(term), times, docs)


def per_billion(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """1 plus ``part / whole`` in billionths, rounded down; exact while ``whole`` is below 9 * 10**15."""
    share, rest = np.divmod(part, whole)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, whole)
        share = share * 1000 + digits
    return share + 1


def compare_sources(rows: pa.Table, top: int) -> pa.Table:
    """Partial divergences from one shard of the terms of a language.

    Rows with a term are counts.  Those without one are totals: of a source, or
    of the whole language where the source is null too; ``vocabulary`` is the
    number of terms of the language.
    """
    is_total = pc.is_null(rows["term"])
    totals, counts = rows.filter(is_total), rows.filter(pc.invert(is_total))
    of_lang = pc.is_null(totals["source"])
    vocabulary = totals["vocabulary"][0].as_py()
    lang_size = totals.filter(of_lang)["times"][0].as_py() + vocabulary
    totals = totals.filter(pc.invert(of_lang))
    sources = totals["source"].combine_chunks()
    sizes = totals["times"].to_numpy()[:, None] + vocabulary

    encoded = counts["term"].combine_chunks().dictionary_encode()
    names, term = encoded.dictionary, encoded.indices.to_numpy()
    source = pc.index_in(counts["source"].combine_chunks(), sources).to_numpy()
    times = counts["times"].to_numpy()
    order = np.argsort(term, kind="stable")
    term, source, times = term[order], source[order], times[order]

    apart = np.zeros((len(sources), len(sources)), np.int64)
    telling = []
    step = max(1, CELLS // max(1, len(sources)))
    for low in range(0, len(names), step):
        at = slice(*np.searchsorted(term, [low, low + step]))
        held = np.zeros((len(sources), min(step, len(names) - low)), np.int64)
        held[source[at], term[at] - low] = times[at]
        share = per_billion(held + 1, sizes)
        for i, own in enumerate(share):
            apart[i] += ((own - share) ** 2 // share).sum(axis=1)
        usual = per_billion(held.sum(axis=0) + 1, np.int64(lang_size))
        s, t = np.nonzero((held > 0) & (share > usual))
        telling.append(np.stack([s, t + low, (share[s, t] - usual[t]) ** 2 // usual[t]]))

    s, t, value = np.concatenate([np.zeros((3, 0), np.int64), *telling], axis=1)
    order = np.lexsort((-value, s))
    s, t, value = s[order], t[order], value[order]
    # Of each source, the highest values and all equal to the last of them.
    first = np.searchsorted(s, np.arange(len(sources)))
    last = np.minimum(first + top, np.searchsorted(s, np.arange(len(sources)), "right")) - 1
    chosen = value >= value[last[s]] if len(s) else np.zeros(0, bool)
    s, t, value = s[chosen], t[chosen], value[chosen]

    a, b = np.nonzero(~np.eye(len(sources), dtype=bool))
    columns = {
        "source": pa.concat_arrays([sources.take(pa.array(a)), sources.take(pa.array(s))]),
        "part": pa.concat_arrays([pa.repeat("pair", len(a)), pa.repeat("term", len(s))]),
        "item": pa.concat_arrays([sources.take(pa.array(b)), names.take(pa.array(t))]),
        "value": pa.array(np.concatenate([apart[a, b], value])),
    }
    lang = pa.repeat(rows["lang"][0], len(a) + len(s))
    return pa.table({"lang": lang, **columns})


def audit_sources(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    source: str = "source",
    min_docs: int = MIN_DOCS,
    top: int = TOP_TERMS,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Compare the sources of each language by their terms, and name the terms that set each source apart.

    A term is a run of letters (all characters above ASCII count as letters),
    with A to Z in lower case; those in at least ``min_docs`` documents of the
    language take part.  A source's share of a term is its count plus one, in
    billionths of all its counts plus one for each term, plus one.  Two shares
    p and q diverge by ``(p - q)**2 / q``, rounded down.

    Returns one row per language, source, ``part`` and ``item``, ranked by
    ``value``.  Part ``pair`` compares the source with every other one over all
    terms.  Part ``term`` has the ``top`` terms that the source uses more than
    the language as a whole.  Null counts as the empty text in all three
    columns.  Sources without terms are compared too; a language with a single
    source has no pairs.  Repeated rows count each time, and an empty table
    gives an empty result.  Other columns of the input play no part.
    """
    rows = docs.select(*[F.coalesce(col(c), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"), (text, "text"))])
    found = rows.mapInArrow(term_counts, "lang string, source string, term string, times long, docs long")
    merged = (
        found.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("times").alias("times"), F.sum("docs").alias("docs"))
    )
    same_term = Window.partitionBy("lang", "term")
    kept = (
        merged.withColumns({"in_docs": F.sum("docs").over(same_term), "nth": F.row_number().over(same_term.orderBy("source"))})
        .where((F.col("in_docs") >= min_docs) | (F.col("term") == ""))
        .select("lang", "term", "source", "times", "nth")
    )
    kept = materialize(kept, "source-term-counts")
    shards = max(1, -(-kept.count() // shard_rows))

    langs = kept.groupBy("lang").agg(
        F.sum("times").alias("times"), F.count_if((F.col("nth") == 1) & (F.col("term") != "")).alias("vocabulary")
    )
    sources = kept.groupBy("lang", "source").agg(F.sum("times").alias("times")).join(langs.select("lang", "vocabulary"), "lang")
    totals = sources.unionByName(langs.withColumn("source", F.lit(None).cast("string")))
    totals = totals.select("*", F.lit(None).cast("string").alias("term"), F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
    counts = kept.where("term != ''").select(
        "lang", "source", "times", F.lit(0).cast("long").alias("vocabulary"), "term", F.pmod(F.xxhash64("term"), F.lit(shards)).cast("int").alias("shard")
    )

    def compare(rows: pa.Table) -> pa.Table:
        return compare_sources(rows, top)

    compared = totals.unionByName(counts).groupBy("lang", "shard").applyInArrow(
        compare, "lang string, source string, part string, item string, value long"
    )
    compared = materialize(compared, "source-divergences")
    keys = ["lang", "source", "part"]
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("value"), "item")).alias("rank")
    pairs = compared.where("part = 'pair'").groupBy(*keys, "item").agg(F.sum("value").alias("value"))
    terms = compared.where("part = 'term'").select("*", rank).where(F.col("rank") <= top)
    return pairs.select("*", rank).unionByName(terms)


def document_source_divergence(spark: SparkSession, table_dir: str) -> DataFrame:
    """Which sources of the documents differ from the others of their language, and by which terms."""
    return audit_sources(spark.read.parquet(table_path(table_dir, "documents")))
