"""Finding passages of benchmark items in documents, small edits included.

Any window of an item's letters counts, wherever it starts.  A window that
occurs with at most k edits shares a known number of q-grams (runs of q
letters) with the document, all on neighbouring diagonals.  The windows that
reach this number in a band of diagonals are aligned letter by letter within
the band, all at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type

from sparkscrub.functions.columns import col
from sparkscrub.llm.features import MIX
from sparkscrub.sources.tables import table_path

Q = 10
WINDOW = 120
EDIT_RATE = 0.08
SHORTEST = 40  # letters from which an item may be edited; shorter ones must occur exactly
FILTER_BITS = 22
AT_ONCE = 10_000  # windows aligned together
POWERS = np.cumprod(np.full(Q, MIX))
# ASCII letters and digits, and all but the punctuation blocks above them; the last entry stands for all higher codes.
IS_LETTER = np.zeros(0x2C01, bool)
IS_LETTER[[*range(48, 58), *range(97, 123), *range(0xC0, 0x2000), 0x2C00]] = True


def letters(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The letters and digits of a text in lower case, and where each stands."""
    lower = text.lower()
    if len(lower) != len(text):  # a few characters grow in lower case
        lower = "".join(c if len(c.lower()) > 1 else c.lower() for c in text)
    codes = np.frombuffer(lower.encode("utf-32-le", "replace"), np.uint32)
    where = np.flatnonzero(IS_LETTER[np.minimum(codes, len(IS_LETTER) - 1)])
    return codes[where], where


def qgrams(codes: np.ndarray) -> np.ndarray:
    """A hash of each run of ``Q`` codes, put together from the hashes of shorter runs."""
    runs = {1: codes.astype(np.uint64)}
    for size, (front, back) in {2: (1, 1), 4: (2, 2), 8: (4, 4), Q: (8, 2)}.items():
        n = max(0, len(codes) - size + 1)
        runs[size] = runs[front][:n] * POWERS[back] + runs[back][front : front + n]
    return runs[Q] * MIX


def fewest_edits(differs: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Edits that turn each window of ``size`` letters into some part of a text, and the diagonal on which that part ends.

    ``differs`` tells for each diagonal of a band (row) and letter of the item
    (column) whether the text has another letter there.  Only alignments
    within the band count.
    """
    steps = np.arange(len(differs))[:, None]
    costs = np.zeros((len(differs), len(starts)), np.int64)  # after i letters of each window, by diagonal
    for i in range(size):
        best = costs + differs[:, starts + i]
        best[:-1] = np.minimum(best[:-1], costs[1:] + 1)
        costs = np.minimum.accumulate(best - steps) + steps
    return costs.min(axis=0), costs.argmin(axis=0)


class PassageIndex:
    """The q-grams of a set of texts."""

    def __init__(self, texts: list[str]):
        self.texts, self.items, keys, owner, place = [], [], [], [], []
        for item, text in enumerate(texts):
            codes, _ = letters(text)
            if len(codes) < Q:
                continue
            grams = qgrams(codes)
            keys.append(grams)
            owner.append(np.full(len(grams), len(self.texts)))
            place.append(np.arange(len(grams)))
            self.texts.append(codes)
            self.items.append(item)
        none = np.zeros(0, np.int64)
        keys = np.concatenate([none.astype(np.uint64), *keys])
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.owner, self.place = np.concatenate([none, *owner])[order], np.concatenate([none, *place])[order]
        self.present = np.zeros(1 << FILTER_BITS, bool)
        self.present[self.keys >> np.uint64(64 - FILTER_BITS)] = True
        lengths = np.array([len(t) for t in self.texts], np.int64)
        self.longest = int(lengths.max(initial=0))
        self.sizes = np.minimum(lengths, WINDOW)
        self.edits = np.minimum((self.sizes * EDIT_RATE).astype(np.int64), (self.sizes - Q) // Q) * (self.sizes >= SHORTEST)
        # k edits destroy at most k * Q of the q-grams.
        self.least = self.sizes - Q + 1 - self.edits * Q

    def bands(self, grams: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        """Texts, first diagonals of bands, and the starts of the windows that share enough q-grams there."""
        at = np.flatnonzero(self.present[grams >> np.uint64(64 - FILTER_BITS)])
        first, last = (np.searchsorted(self.keys, grams[at], side) for side in ("left", "right"))
        sizes = last - first
        hits = np.repeat(first - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        owner, place = self.owner[hits], self.place[hits]
        diagonal = np.repeat(at, sizes) - place + self.longest  # not negative
        # Bands twice as wide as the edits can drift, each half over the next.
        drift = self.edits[owner] + 1
        span = len(grams) + 2 * self.longest + WINDOW
        for half in (0, 1):
            band = owner * span + (diagonal + half * drift) // (2 * drift)
            keys, group, counts = np.unique(band, return_inverse=True, return_counts=True)
            enough = np.flatnonzero((counts >= self.least[keys // span])[group])
            enough = enough[np.lexsort((place[enough], group[enough]))]
            edges = np.flatnonzero(np.diff(group[enough])) + 1
            for members in np.split(enough, edges) if len(enough) else []:
                found, number = divmod(int(band[members[0]]), span)
                starts = self.window_starts(found, np.unique(place[members]))
                if len(starts):
                    width = int(self.edits[found]) + 1
                    yield found, (2 * number - half) * width - self.longest, starts

    def window_starts(self, found: int, places: np.ndarray) -> np.ndarray:
        """Where the windows of a text start that hold enough of the q-grams at ``places``."""
        size, least = int(self.sizes[found]), int(self.least[found])
        low, high = places[: max(0, len(places) - least + 1)], places[least - 1 :]
        together = high - low <= size - Q
        last_start = len(self.texts[found]) - size
        change = np.zeros(last_start + 2, np.int64)
        np.add.at(change, np.maximum(high[together] - (size - Q), 0), 1)
        np.add.at(change, np.minimum(low[together], last_start) + 1, -1)
        return np.flatnonzero(np.cumsum(change) > 0)

    def search(self, text: str) -> dict[int, tuple[int, int, int]]:
        """For each item found: where its first passage starts and its last one ends, and the fewest edits."""
        codes, where = letters(text)
        found: dict[int, tuple[int, int, int]] = {}
        if len(codes) < Q or not len(self.keys):
            return found
        for number, diagonal, all_starts in self.bands(qgrams(codes)):
            size, allowed = int(self.sizes[number]), int(self.edits[number])
            for starts in np.split(all_starts, range(AT_ONCE, len(all_starts), AT_ONCE)):
                base = int(starts[0])
                part = self.texts[number][base : int(starts[-1]) + size]
                # Beyond the text's ends stands no letter: what is missing there counts as edits.
                at = diagonal + base + np.arange(len(part) + 2 * allowed + 1)
                region = np.where((at >= 0) & (at < len(codes)), codes[np.clip(at, 0, len(codes) - 1)], 0)
                differs = np.lib.stride_tricks.sliding_window_view(region, len(part)) != part
                edits, step = fewest_edits(differs, starts - base, size)
                close = edits <= allowed
                if not close.any():
                    continue
                ends = (diagonal + starts + size + step)[close]
                begin = int(where[max(0, int(ends.min()) - size)])
                stop = int(where[min(int(ends.max()), len(codes)) - 1]) + 1
                item, fewest = self.items[number], int(edits[close].min())
                old = found.get(item, (begin, stop, fewest))
                found[item] = (min(old[0], begin), max(old[1], stop), min(old[2], fewest))
        return found


def benchmark_blocks(items: DataFrame, block_chars: int) -> Iterator[tuple[list, list[str]]]:
    """The items in blocks of bounded size."""
    ids, texts, size = [], [], 0
    for row in items.toLocalIterator():
        ids.append(row["id"])
        texts.append(row["text"])
        size += len(row["text"])
        if size >= block_chars:
            yield ids, texts
            ids, texts, size = [], [], 0
    yield ids, texts


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text: str = "text",
    item_col: str = "item_id",
    item_text: str = "text",
    block_chars: int = 4_000_000,
) -> DataFrame:
    """Benchmark items of which a document holds a passage.

    One row per document row and item: ``doc_id``, ``item_id``, ``start`` and
    ``end`` (code points) around the passages, and the ``edits`` of the closest
    one.  A passage is a whole item of 40 to 120 letters or any 120-letter
    window of a longer one, in which up to 8 % of the letters may be changed,
    added or missing; case, space and punctuation do not count.  Of an item of 10
    to 39 letters every letter must agree.  Still shorter ones prove nothing and
    are never found.  Null and empty texts hold nothing.
    The benchmark is searched in blocks of ``block_chars`` characters, so only
    a block at a time is sent to the executors.
    """
    spark = docs.sparkSession
    rows = docs.select(col(id_col).alias("doc_id"), col(text).alias("text")).where("text is not null")
    items = benchmark.select(col(item_col).alias("id"), col(item_text).alias("text")).where("text is not null").distinct()
    kinds = rows.schema["doc_id"].dataType.simpleString(), items.schema["id"].dataType.simpleString()
    schema = "doc_id {}, item_id {}, start long, end long, edits long".format(*kinds)

    def search_block(ids: list, texts: list[str]) -> DataFrame:
        shared = spark.sparkContext.broadcast(vars(PassageIndex(texts)))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = PassageIndex.__new__(PassageIndex)
            vars(index).update(shared.value)
            for batch in batches:
                hits = [
                    (i, item, *place)
                    for i, body in enumerate(batch.column(1))
                    for item, place in sorted(index.search(body.as_py()).items())
                ]
                source, item, start, end, edits = zip(*hits) if hits else ([],) * 5
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(source, pa.int64())),
                        pa.array([ids[i] for i in item], out_type),
                        *[pa.array(values, pa.int64()) for values in (start, end, edits)],
                    ],
                    names=["doc_id", "item_id", "start", "end", "edits"],
                )

        return rows.mapInArrow(search, schema)

    out_type = to_arrow_type(items.schema["id"].dataType)
    found = None
    for ids, texts in benchmark_blocks(items, block_chars):
        block = search_block(ids, texts)
        found = block if found is None else found.unionByName(block)
    return found


def documents_with_benchmark_passages(spark: SparkSession, table_dir: str) -> DataFrame:
    """All documents that hold a passage of a benchmark item, with the item and the place."""
    return find_passages(
        spark.read.parquet(table_path(table_dir, "documents")), spark.read.parquet(table_path(table_dir, "benchmark"))
    )
