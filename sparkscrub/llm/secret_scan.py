"""Scanning texts for credentials: known forms, and strings that look random."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkscrub.functions.columns import col
from sparkscrub.llm.spans import find_spans, labelled, listing, overlaps
from sparkscrub.sources.tables import table_path

# Known forms of credentials: a value assigned to a telling name, an access key
# identifier, a long hexadecimal string
# (the look-ahead only spares most characters the trial of every word).
ASSIGNMENT = r"""(?=[PpSsTtAa])((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{14,}"
HEX_KEY = r"[0-9a-f]{16,}"
MIN_VALUE = 12

# Candidate strings for the entropy test: runs of credential characters.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
WINDOW = 20
# Character class, pattern of strings wholly in it, and the entropy in bits
# per character from which a window of it counts as random: what 99 % of the
# windows of random characters of the class exceed.
CLASSES = (
    ("hex", r"^(?=.*[0-9])(?=.*[A-Fa-f])[0-9A-Fa-f]+$", 2.88),
    ("capitals", r"^(?=.*[0-9])(?=.*[A-Z])[A-Z0-9]+=*$", 3.34),
    ("small", r"^(?=.*[0-9])(?=.*[a-z])[a-z0-9]+=*$", 3.34),
    ("mixed", r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])", 3.64),
    ("letters", r"^(?=.*[a-z])(?=.*[A-Z])[A-Za-z]+=*$", 3.58),
)
# Names made of words can have as much entropy, but are full of the letter
# pairs common in European languages; few random strings hold so many.
WORD_PAIR = (
    "(?i)(?=th|he|in|er|an|re|on|at|en|nd|ti|es|or|te|of|ed|is|it|al|ar|st|to|nt|ng|se|ha|as|ou|io|le|ve|co|me|de"
    "|hi|ri|ro|ic|ne|ea|ra|ce|li|ch|ll|be|ma|si|om|ur|ta|la|el|di|ec|tr|ac|ut|ge)"
)
MOST_PAIRS = 0.2  # per character
# Strings that look random but are no secrets: identifiers in the 8-4-4-4-12
# form, and placeholders in documentation.
ALLOWED = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"(?i)example|sample|placeholder|dummy|redacted|your[_-]?(key|token|secret)",
    r"(?i)0123456789|abcdefghij",
)


def peak_entropy(string: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy of any ``window`` characters in a row, in bits per character.

    One pass over the string: the counts of the window's characters, and the
    sum of ``c * log2(c)`` over them, change only by the character that
    enters and the one that leaves.  Shorter strings give null.
    """
    weight = F.array(*[F.lit(c * math.log2(c) if c else 0.0) for c in range(window + 2)])
    chars = F.split(string, "")
    symbols = F.transform(chars, lambda c: F.instr(F.lit(ALPHABET), c))

    def slide(state: Column, step: Column) -> Column:
        enters, leaves = step["enters"], step["leaves"]
        moved = F.transform(
            state["counts"],
            lambda c, i: c + (i + 1 == enters).cast("int") - (i + 1 == leaves).cast("int"),
        )
        added = F.element_at(state["counts"], enters)
        removed = F.element_at(state["counts"], leaves) + (enters == leaves).cast("int")
        total = (
            state["total"]
            + F.element_at(weight, added + 2)
            - F.element_at(weight, added + 1)
            + F.when(leaves > 0, F.element_at(weight, removed) - F.element_at(weight, removed + 1)).otherwise(0.0)
        )
        return F.struct(
            moved.alias("counts"),
            total.alias("total"),
            F.when(step["full"], F.least(state["least"], total)).otherwise(state["least"]).alias("least"),
        )

    steps = F.transform(
        symbols,
        lambda s, i: F.struct(
            s.alias("enters"),
            F.when(i >= window, F.get(symbols, i - window)).otherwise(-1).alias("leaves"),
            (i >= window - 1).alias("full"),
        ),
    )
    start = F.struct(
        F.array_repeat(F.lit(0), len(ALPHABET)).alias("counts"),
        F.lit(0.0).alias("total"),
        F.lit(float("inf")).alias("least"),
    )
    least = F.aggregate(steps, start, slide, lambda s: s["least"])
    return F.when(F.char_length(string) >= window, F.lit(math.log2(window)) - least / window)


def looks_random(string: Column, window: int = WINDOW) -> Column:
    """Whether a candidate is random for its character class, not made of words and on no allow-list."""
    of_class = [string.rlike(pattern) for _, pattern, _ in CLASSES]
    bits = F.coalesce(*[F.when(is_class, F.lit(least)) for is_class, (_, _, least) in zip(of_class, CLASSES)])
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | string.rlike(pattern)
    worded = F.regexp_count(string, F.lit(WORD_PAIR)) > MOST_PAIRS * F.char_length(string)
    return F.when(bits.isNull() | allowed | worded, False).otherwise(peak_entropy(string, window) >= bits)


def scan_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the credentials found in each whole text.

    Adds ``assign_spans``, ``access_spans``, ``hex_spans`` and
    ``entropy_spans``: arrays of start, end, matched text and the text before.
    The last holds random-looking strings that overlap none of the others.
    Null or empty text has no spans; every input row gives one output row, and
    columns of these names are replaced.
    """
    body = F.coalesce(col(text), F.lit(""))
    known = docs.withColumns(
        {
            "assign_spans": F.filter(
                find_spans(body, ASSIGNMENT),
                lambda s: F.char_length(F.regexp_extract(s["match"], ASSIGNMENT, 2)) >= MIN_VALUE,
            ),
            "access_spans": find_spans(body, ACCESS_KEY),
            "hex_spans": find_spans(body, HEX_KEY),
            "entropy_spans": find_spans(body, CANDIDATE),
        }
    )
    fresh = F.filter(
        F.col("entropy_spans"),
        lambda s: ~overlaps(F.col("assign_spans"), s)
        & ~overlaps(F.col("access_spans"), s)
        & ~overlaps(F.col("hex_spans"), s),
    )
    return known.withColumn("entropy_spans", F.filter(fresh, lambda s: looks_random(s["match"])))


def document_secrets(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per document, how many credentials of each form it holds, and where."""
    docs = spark.read.parquet(table_path(table_dir, "documents")).select("doc_id", "text")
    found = scan_secrets(docs)
    base = F.concat(
        labelled(F.col("assign_spans"), "assign", 0),
        labelled(F.col("access_spans"), "access", 1),
        labelled(F.col("hex_spans"), "hex", 2),
    )
    return found.select(
        "doc_id",
        F.size("assign_spans").cast("long").alias("n_assign"),
        F.size("access_spans").cast("long").alias("n_access"),
        F.size("hex_spans").cast("long").alias("n_hex"),
        F.sha2(listing(base), 256).alias("base_sha256"),
        listing(F.concat(base, labelled(F.col("entropy_spans"), "entropy", 3))).alias("spans"),
    )
