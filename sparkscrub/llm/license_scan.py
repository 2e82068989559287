"""Finding short licence notices in texts, misspelt ones included.

A notice that occurs with at most k edits, cut into k + 1 pieces, keeps one
piece untouched.  So an exact search for all pieces at once finds every place
that is worth a closer look, and only there are the edits counted.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkscrub.functions.columns import col
from sparkscrub.sources.tables import table_path

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
# A to Z become small, and every other ASCII character outside words a space.
AS_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
LETTERS_PER_EDIT = 10


@dataclass(frozen=True)
class Notice:
    """A phrase in small letters, its words parted by single spaces, and the licence that it names.

    ``telling`` are the words that part it from the notices of other licences;
    they must occur unchanged.
    """

    label: str
    phrase: str
    telling: tuple[str, ...]


# The phrases that count as certain when they occur word for word.
CERTAIN = (
    Notice("mit", "under the mit license", ("mit",)),
    Notice("apache-2", "apache license version 2", ("apache", "2")),
    Notice("cc-by-nc", "cc by nc", ("cc", "by", "nc")),
)
NOTICES = (
    *CERTAIN,
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy", ("granted", "free", "charge")),
    Notice("apache-2", "licensed under apache 2 0", ("apache", "2")),
    Notice("gpl-2", "gnu general public license version 2", ("gnu", "general", "2")),
    Notice("gpl-3", "gnu general public license version 3", ("gnu", "general", "3")),
    Notice("lgpl", "gnu lesser general public license", ("gnu", "lesser")),
    Notice("agpl-3", "gnu affero general public license", ("gnu", "affero")),
    Notice("mpl-2", "mozilla public license version 2", ("mozilla", "2")),
    Notice("bsd", "redistribution and use in source and binary forms", ("source", "binary")),
    Notice("bsd", "under the bsd license", ("bsd",)),
    Notice("cc-by", "creative commons attribution license", ("commons", "attribution")),
    Notice("cc-by-nc", "creative commons attribution noncommercial", ("commons", "noncommercial")),
    Notice("cc-by-sa", "creative commons attribution sharealike", ("commons", "sharealike")),
    Notice("cc-by-sa", "cc by sa", ("cc", "by", "sa")),
    Notice("cc0", "cc0 1 0 universal", ("cc0",)),
    Notice("public-domain", "released into the public domain", ("public", "domain")),
)


class NoticeFinder:
    """Finds the places of notices in a text given as words between single spaces."""

    def __init__(self, notices: Sequence[Notice]):
        self.notices = notices
        self.edits = [len(n.phrase) // LETTERS_PER_EDIT for n in notices]
        self.patterns = [
            regex.compile(rf"(?e)(?<= )(?:{regex.escape(n.phrase, literal_spaces=True)}){{e<={k}}}(?= )") for n, k in zip(notices, self.edits)
        ]
        pieces = defaultdict(list)
        for i, (notice, k) in enumerate(zip(notices, self.edits)):
            cuts = [len(notice.phrase) * j // (k + 1) for j in range(k + 2)]
            for low, high in zip(cuts, cuts[1:]):
                pieces[notice.phrase[low:high]].append((i, high))
        self.seeds = ahocorasick.Automaton()
        for piece, uses in pieces.items():
            self.seeds.add_word(piece, uses)
        self.seeds.make_automaton()

    def find(self, text: str) -> list[tuple[int, int, int, int]]:
        """(start, end, number of the notice, edits) of each place, in order of their starts."""
        near: dict[int, list[list[int]]] = defaultdict(list)
        for last, uses in self.seeds.iter(text):
            for i, high in uses:
                size, k = len(self.notices[i].phrase), self.edits[i]
                start = last + 1 - high
                low, end = max(0, start - k - 1), start + size + k + 1
                if near[i] and low <= near[i][-1][1]:
                    near[i][-1][1] = max(end, near[i][-1][1])
                else:
                    near[i].append([low, end])
        return sorted(place for i, windows in near.items() for low, high in windows for place in self.places(text, i, low, high))

    def places(self, text: str, i: int, low: int, high: int) -> Iterator[tuple[int, int, int, int]]:
        """The places of one notice in a window: the exact ones, and edited ones between them."""
        notice, k = self.notices[i], self.edits[i]
        exact = f" {notice.phrase} "
        at = text.find(exact, low, high)
        while at >= 0:
            yield from self.edited(text, i, low, at + 1)
            yield at + 1, at + len(exact) - 1, i, 0
            low = at + len(exact) - 1
            at = text.find(exact, at + 1, high)
        yield from self.edited(text, i, low, high)

    def edited(self, text: str, i: int, low: int, high: int) -> Iterator[tuple[int, int, int, int]]:
        notice, k = self.notices[i], self.edits[i]
        if k and high - low >= len(notice.phrase) - k:
            for match in self.patterns[i].finditer(text, low, high):
                if set(notice.telling) <= set(match[0].split(" ")) and match[0] != notice.phrase:
                    yield match.start(), match.end(), i, sum(match.fuzzy_counts)


def scan_text(finder: NoticeFinder, text: bytes | None) -> tuple[int, list[dict]]:
    """The number of words of a whole text, and the notices in it."""
    raw = text or b""
    words = raw.translate(AS_WORDS).split()
    spaced = f" {b' '.join(words).decode('utf-8', 'replace')} "
    places = finder.find(spaced)
    if not places:
        return len(words), []
    whole = raw.decode("utf-8", "replace")
    spans = [m.span() for m in WORD.finditer(whole)]
    found, seen, at = [], 0, 0
    for start, end, i, edits in places:
        at, seen = at + spaced.count(" ", seen, start), start
        first, last = at - 1, at - 1 + spaced.count(" ", start, end)
        notice = finder.notices[i]
        found.append(
            {
                "label": notice.label,
                "phrase": notice.phrase,
                "edits": edits,
                "word": first,
                "start": spans[first][0],
                "end": spans[last][1],
                "match": whole[spans[first][0] : spans[last][1]],
            }
        )
    return len(words), found


FOUND = "array<struct<label: string, phrase: string, edits: int, word: long, start: long, end: long, match: string>>"


def scan_licenses(docs: DataFrame, text: str = "text", notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Add ``n_words`` and ``notices``, the licence notices in each whole text with up to one edit in ten letters.

    A notice has its ``label`` and ``phrase``, the ``edits`` that part the text
    from the phrase, its first ``word`` (from 0), and its span in code points
    (``end`` exclusive) with the text there.  Only letters and digits matter:
    case, punctuation and line breaks don't.  Every word-for-word occurrence
    counts, repeats and overlaps included; edited ones don't overlap those of
    the same phrase.  Null is an empty text.  Columns with these two names are replaced.
    """
    words = pa.int64()
    entry = pa.struct(
        [("label", pa.string()), ("phrase", pa.string()), ("edits", pa.int32()), ("word", words), ("start", words), ("end", words), ("match", pa.string())]
    )

    @F.arrow_udf(f"n_words long, notices {FOUND}")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder = NoticeFinder(notices)
        for texts in batches:
            rows = [scan_text(finder, text.as_py()) for text in texts.cast(pa.binary())]
            columns = [pa.array([n for n, _ in rows], words), pa.array([found for _, found in rows], pa.list_(entry))]
            yield pa.StructArray.from_arrays(columns, names=["n_words", "notices"])

    others = [col(c) for c in docs.columns if c not in ("n_words", "notices")]
    return docs.select(*others, scan(col(text)).alias("__scan")).select(*others, "__scan.n_words", "__scan.notices")


def document_licenses(spark: SparkSession, table_dir: str) -> DataFrame:
    """The licences that each document names, and where it does so word for word."""
    found = scan_licenses(spark.read.parquet(table_path(table_dir, "documents")).select("doc_id", "text"))
    certain = [notice.phrase for notice in CERTAIN]
    base = F.filter("notices", lambda n: (n["edits"] == 0) & n["phrase"].isin(certain))
    alike = F.transform("notices", lambda n: 1 - n["edits"] / F.length(n["phrase"]))

    def labels(notices):
        return F.array_join(F.array_sort(F.array_distinct(notices["label"])), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(base["word"]).alias("first_word"),
        F.array_max(base["word"]).alias("last_word"),
        labels(base).alias("base_labels"),
        labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(alike), F.lit(0.0)).alias("score"),
    )
