"""Packing tokenised documents into fixed-length training sequences.

Documents are cut into whole windows and a rest.  How many rests there are of
each length (at most one count per length, however large the corpus) decides
the packing: non-negative least squares chooses how often to use each
combination of up to three lengths that fills a window, the counts are rounded,
and what is left is packed greedily.  Every piece then finds its place from its
rank among the pieces of its length.
"""

from __future__ import annotations

import os
import zlib
from array import array
from bisect import bisect_right
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from sparkscrub.config import materialize
from sparkscrub.functions.columns import col
from sparkscrub.sources.tables import table_path

WINDOW = 2048
END_ID = 1
SLICE = 1000  # documents encoded at a time
PIECES = "doc_id {id}, start long, length long, ids_crc32 long, doc_tokens long"


class ByteSymbols(dict):
    """The symbols by which a byte-level tokeniser writes a character."""

    def __missing__(self, char: str) -> str:
        level = ByteLevel(add_prefix_space=False, use_regex=False)
        self[char] = "".join(part for part, _ in level.pre_tokenize_str(char))
        return self[char]


class WordIds(dict):
    """Numbers the distinct words and keeps their token ids, encoded when first asked for.

    Only for tokenisers that drop white space, where the ids of a text are
    those of its words in a row.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer, self.symbols = tokenizer, ByteSymbols()
        self.ids, self.ends = array("I"), array("q", [0])

    def __missing__(self, word: str) -> int:
        stem = word.rstrip(".,;:!?")
        if stem.isalpha() and stem.islower() and is_normalized("NFC", stem):
            # Lower-case letters are neither changed nor split, and end before punctuation.
            if stem != word:
                parts = [self[stem], self[word[len(stem) :]]]
                ids = [i for part in parts for i in self.ids[self.ends[part] : self.ends[part + 1]]]
            else:
                symbols = stem if stem.isascii() else "".join(map(self.symbols.__getitem__, stem))
                ids = [token.id for token in self.tokenizer.model.tokenize(symbols)]
        else:
            t = self.tokenizer
            split = t.pre_tokenizer.pre_tokenize_str(t.normalizer.normalize_str(word))
            ids = [token.id for part, _ in split for token in t.model.tokenize(part)]
        self.ids.extend(ids)
        self.ends.append(len(self.ids))
        self[word] = number = len(self.ends) - 2
        return number


class TextEncoder:
    """Token ids of whole texts.  The words' memory starts anew when it holds ``most`` words."""

    # Strings of special tokens, and control characters that only some count as space, need the whole text.
    UNUSUAL = "<\\||[\x1c-\x1f]"

    def __init__(self, definition: str, most: int = 800_000):
        self.most = most
        self.tokenizer = Tokenizer.from_str(definition)
        self.words = WordIds(self.tokenizer)
        one, two, both = (self.whole(text).tolist() for text in ("one", "two", "One \n TWO"))
        self.by_word = both == one + two  # neither case nor space counts

    def whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def encode(self, bodies: list[str | None]) -> list[np.ndarray]:
        """The ids of each text; null counts as empty."""
        if not self.by_word:
            return [self.whole(text or "") for text in bodies]
        if len(self.words) > self.most:
            self.words = WordIds(self.tokenizer)
        texts = pa.array([text or "" for text in bodies], pa.large_string())
        lists = pc.utf8_split_whitespace(pc.ascii_lower(texts))
        words = lists.flatten().dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False)
        numbers = np.fromiter(map(self.words.__getitem__, distinct), np.int64, len(distinct))
        which = numbers[words.indices.to_numpy()]
        known, limits = np.array(self.words.ids, np.uint32), np.array(self.words.ends)
        sizes = (limits[1:] - limits[:-1])[which]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        # For each id of the texts, its place among the ids of the known words.
        ids = known[np.repeat(limits[which] - ends[:-1], sizes) + np.arange(ends[-1])]
        bounds = ends[lists.offsets.to_numpy()]
        found = [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        for i in np.flatnonzero(pc.match_substring_regex(texts, self.UNUSUAL).to_numpy(zero_copy_only=False)):
            found[i] = self.whole(bodies[i])
        return found


def tokenize_documents(docs: DataFrame, definition: str, id_col: str, text: str, window: int) -> DataFrame:
    """Each document's ids with the end id, cut into pieces of ``window`` ids and a rest."""
    # A Python worker keeps a broadcast value, and so the words its encoder knows, for all its tasks.
    shared = docs.sparkSession.sparkContext.broadcast({"definition": definition})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = shared.value
        encoder = kept["encoder"] = kept.get("encoder") or TextEncoder(kept["definition"])
        for batch in (b.slice(at, SLICE) for b in batches for at in range(0, b.num_rows, SLICE)):
            source, start, length, crc, total = [], [], [], [], []
            for i, body in enumerate(encoder.encode(batch.column(1).to_pylist())):
                ids = np.append(body, np.uint32(END_ID)).astype("<u4")
                for at in range(0, len(ids), window):
                    piece = ids[at : at + window]
                    source.append(i)
                    start.append(at)
                    length.append(len(piece))
                    crc.append(zlib.crc32(piece))
                    total.append(len(ids))
            columns = [pa.array(x, pa.int64()) for x in (start, length, crc, total)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(source, pa.int64())), *columns],
                names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"],
            )

    columns = docs.select(col(id_col).alias("doc_id"), col(text).alias("text"))
    return columns.mapInArrow(cut, PIECES.format(id=columns.schema["doc_id"].dataType.simpleString()))


def window_fillings(lengths: np.ndarray, window: int) -> np.ndarray:
    """All combinations of two or three of the ``lengths`` that sum to ``window`` (rows; 0 for no third)."""
    present = np.zeros(window + 1, bool)
    present[lengths] = True
    found = []
    for shortest in [0, *lengths[lengths <= window // 3]]:
        rest = window - shortest
        middle = np.arange(max(shortest, 1), rest // 2 + 1)
        middle = middle[present[middle] & present[rest - middle]]
        found.append(np.stack([rest - middle, middle, np.full_like(middle, shortest)], axis=1))
    return np.concatenate(found)


def solve_repeats(fillings: np.ndarray, histogram: np.ndarray, steps: int = 200) -> np.ndarray:
    """How often to use each filling: least squares against the histogram, none negative."""
    if not len(fillings):
        return np.zeros(0)
    target = histogram.astype(float)
    target[0] = 0

    def used(repeats: np.ndarray) -> np.ndarray:
        total = sum(np.bincount(fillings[:, i], repeats, len(histogram)) for i in range(3))
        total[0] = 0
        return total

    uses = used(np.ones(len(fillings)))
    rate = 1 / (3 * max(uses.max(), 1))
    repeats = ahead = np.zeros(len(fillings))
    for step in range(steps):
        miss = target - used(ahead)
        moved = np.maximum(0, ahead + rate * miss[fillings].sum(axis=1))
        ahead = moved + step / (step + 3) * (moved - repeats)
        repeats = moved
    return repeats


def plan_sequences(histogram: np.ndarray, window: int) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of lengths and how many sequences use each; together they use up the histogram."""
    left = histogram.astype(np.int64).copy()
    plan = [((window,), int(left[window]))] if left[window] else []
    left[window] = 0
    fillings = window_fillings(np.flatnonzero(left), window)
    # Rounding the running total keeps the sum where single repeats are below one.
    totals = np.floor(np.cumsum(solve_repeats(fillings, left)) + 0.5).astype(np.int64)
    repeats = np.diff(totals, prepend=0)
    for filling, wanted in zip(fillings[repeats > 0].tolist(), repeats[repeats > 0].tolist()):
        lengths = tuple(n for n in filling if n)
        count = min(wanted, *(int(left[n]) // lengths.count(n) for n in lengths))
        if count:
            plan.append((lengths, count))
            for n in lengths:
                left[n] -= count
    # The rest: longest first, each time the longest that still fits.
    present = np.flatnonzero(left).tolist()
    while present:
        lengths, room, at = [], window, len(present)
        while (at := bisect_right(present, room, 0, at)) > 0:
            n = present[at - 1]
            times = min(room // n, int(left[n]))
            lengths += [n] * times
            room -= n * times
            at -= 1
        count = min(int(left[n]) // lengths.count(n) for n in set(lengths))
        plan.append((tuple(lengths), count))
        for n in lengths:
            left[n] -= count
        present = [n for n in present if left[n]]
    return plan


def places(plan: list[tuple[tuple[int, ...], int]]) -> pd.DataFrame:
    """Per run of ranks within a length: the sequence of its first rank and the offset in each sequence."""
    rows, taken, sequence = [], {}, 0
    for lengths, count in plan:
        offset = 0
        for n in lengths:
            rows.append((n, taken.get(n, 0), sequence, offset))
            taken[n] = taken.get(n, 0) + count
            offset += n
        sequence += count
    return pd.DataFrame(rows, columns=["length", "rank", "sequence", "offset"]).sort_values(["length", "rank"])


def rank_within_length(pieces: DataFrame, rows_per_task: int = 100_000) -> DataFrame:
    """Number the pieces of each length from 0 (``rank``).

    A length that very many pieces share is spread over groups by a hash;
    counts of the groups give where each one's numbers start.
    """
    groups = max(16, pieces.count() // rows_per_task)
    spread = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))
    sizes = spread.groupBy("length", "part").count()
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = sizes.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("length", "part").orderBy("doc_id", "start", "ids_crc32")
    ranked = spread.withColumn("rank", F.row_number().over(within) - 1)
    return ranked.join(first, ["length", "part"]).withColumn("rank", F.col("rank") + F.col("first")).drop("part", "first")


def pack_documents(
    docs: DataFrame, definition: str, id_col: str = "doc_id", text: str = "text", window: int = WINDOW
) -> DataFrame:
    """Pack all documents into sequences of at most ``window`` tokens.

    ``definition`` is the tokeniser as JSON text.  Returns one row per piece
    of a document: ``doc_id``, ``start`` (the document's ids before it),
    ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset``.
    A null or empty text has the end id alone.  Rows that repeat an id are
    packed each on its own.  An empty table gives an empty result.
    """
    pieces = materialize(tokenize_documents(docs, definition, id_col, text, window), "token-pieces")
    histogram = np.zeros(window + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        histogram[row["length"]] = row["count"]
    where = places(plan_sequences(histogram, window))
    # Lengths are at most the window, so one number orders length and rank.
    keys = (where["length"].to_numpy() << 48) + where["rank"].to_numpy()
    sequence, offset = where["sequence"].to_numpy(), where["offset"].to_numpy()

    @F.pandas_udf("struct<sequence_id:long,offset:long>")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        key = (length.to_numpy() << 48) + rank.to_numpy()
        run = np.searchsorted(keys, key, side="right") - 1
        return pd.DataFrame({"sequence_id": sequence[run] + key - keys[run], "offset": offset[run]})

    placed = rank_within_length(pieces).withColumn("place", place("length", "rank"))
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "place.*")


def tokenizer_definition(folder: str, name: str = "word_bpe_49k.json") -> str:
    with open(os.path.join(folder, name), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens of the word tokeniser in ``TOKENIZER_DIR``."""
    docs = spark.read.parquet(table_path(table_dir, "documents"))
    return pack_documents(docs, tokenizer_definition(os.environ["TOKENIZER_DIR"]))
