"""Finding personal data in texts: fixed forms, and numbers that weak evidence marks as private.

Addresses, cards and phone numbers of a fixed form are recognised outright.
Other long numbers may be private too (local phone numbers, national
identifiers) or may be order numbers.  Several unreliable labellers vote on
each one; expectation-maximisation estimates from their agreement how far to
trust each labeller, and a logistic classifier of the number's own features is
fitted to the resulting probabilities.  All texts are scanned and counted by
Spark; only counts of vote and feature combinations, of which there is a fixed
number, reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from sparkscrub.functions.columns import col
from sparkscrub.llm.spans import find_spans, labelled, listing, overlaps
from sparkscrub.sources.tables import table_path

# Possessive quantifiers keep long runs of one character class linear; an
# address starts where its run of characters starts or the last match ended.
EMAIL = (
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
)
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
NUMBER = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

# Words before a number that suggest a private or a harmless one, and common given names.
PRIVATE_CUES = r"(?i)\b(phone|tel|mobile|cell|fax|call|ssn|social security|passport|account|card|born)\b"
HARMLESS_CUES = r"(?i)\b(order|invoice|isbn|issn|item|part|model|version|page|ticket|case|total)\b"
GIVEN_NAMES = (
    "James", "Mary", "John", "Patricia", "Robert", "Jennifer", "Michael", "Linda", "David", "Elizabeth",
    "William", "Barbara", "Richard", "Susan", "Joseph", "Jessica", "Thomas", "Sarah", "Daniel", "Karen",
    "Maria", "Anna", "Hans", "Peter", "Klaus", "Jean", "Pierre", "Marie", "Carlos", "Carmen", "Jose", "Juan",
)
DIVIDED = r"^([0-9]{3}[ -][0-9]{2}[ -][0-9]{4}|([0-9]{3}[ -])?[0-9]{3}[ -][0-9]{4})$"
VOTES = ("form", "gazetteer", "context", "checksum")
FEATURES = ("divided", "short", "undivided_long", "after_private_cue", "after_harmless_cue", "after_name", "valid")


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether a string of digits has a valid check digit (every second one from the right doubled)."""
    doubled = F.transform(
        F.split(F.reverse(number), ""),
        lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
            d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)
        ),
    )
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def is_card(match: Column) -> Column:
    n = digits(match)
    return F.when(F.char_length(n).between(12, 19), passes_luhn(n)).otherwise(False)


def is_ip(match: Column) -> Column:
    small = F.transform(F.split(match, r"\."), lambda part: F.regexp_replace(part, "^0+(?=[0-9])", ""))
    return F.forall(small, lambda part: (F.char_length(part) < 4) & (F.lpad(part, 3, "0") <= "255"))


def evidence(span: Column) -> dict[str, Column]:
    """Each labeller's vote on a number (1 private, -1 harmless, 0 abstains) and the classifier's features."""
    match, before = span["match"], span["before"]
    n_digits = F.char_length(digits(match))
    flags = {
        "divided": match.rlike(DIVIDED),
        "short": n_digits < 12,
        "undivided_long": ~match.rlike("[ -]") & (n_digits >= 12),
        "after_private_cue": before.rlike(PRIVATE_CUES),
        "after_harmless_cue": before.rlike(HARMLESS_CUES),
        "after_name": before.rlike(r"\b(" + "|".join(GIVEN_NAMES) + r")\b"),
        "valid": is_card(match),
    }
    vote = {
        "form": F.when(flags["divided"], 1).when(~match.rlike("[ -]"), -1).otherwise(0),
        "gazetteer": F.when(flags["after_name"], 1).otherwise(0),
        "context": F.when(flags["after_private_cue"], 1).when(flags["after_harmless_cue"], -1).otherwise(0),
        "checksum": F.when(flags["valid"], 1).when(n_digits >= 12, -1).otherwise(0),
    }
    return vote | {name: flag.cast("int") for name, flag in flags.items()}


def vote_probabilities(counts: Sequence[tuple[tuple[int, ...], int]], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """For each combination of votes, the probability that it marks a private number.

    Expectation-maximisation over a hidden yes or no per number, given which
    the labellers err independently.  It starts from the votes' majority, and
    one imagined number of each kind per vote keeps rare votes from certainty.
    """
    private = {votes: 1 / (1 + math.exp(-2 * sum(votes))) for votes, _ in counts}
    for _ in range(rounds):
        mass = {y: sum(n * (private[v] if y else 1 - private[v]) for v, n in counts) + 1 for y in (0, 1)}
        chance = {}
        for y in (0, 1):
            for i in range(len(VOTES)):
                for vote in (-1, 0, 1):
                    seen = sum(n * (private[v] if y else 1 - private[v]) for v, n in counts if v[i] == vote)
                    agrees = 2.0 if vote == (1 if y else -1) else 1.0
                    chance[y, i, vote] = (seen + agrees) / (mass[y] + 3)
        for votes in private:
            odds = math.log(mass[1] / mass[0]) + sum(
                math.log(chance[1, i, vote] / chance[0, i, vote]) for i, vote in enumerate(votes)
            )
            private[votes] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return private


def fit_classifier(rows: Sequence[tuple[Sequence[int], float, int]], steps: int = 400) -> list[float]:
    """Logistic regression on (features, probability, count) rows; the intercept comes first."""
    weights = [0.0] * (len(FEATURES) + 1)
    total = sum(n for _, _, n in rows) or 1
    for _ in range(steps):
        slope = [0.001 * w for w in weights]
        for features, probability, n in rows:
            x = [1, *features]
            guess = 1 / (1 + math.exp(-sum(w * f for w, f in zip(weights, x))))
            for i, f in enumerate(x):
                slope[i] += n / total * (guess - probability) * f
        weights = [w - 2.0 * s for w, s in zip(weights, slope)]
    return weights


def fit_number_classifier(numbers: DataFrame) -> list[float]:
    """Fit the classifier to the votes on all ``numbers`` (a column ``span``)."""
    columns = evidence(F.col("span"))
    counted: list[Row] = (
        numbers.select(*[c.alias(name) for name, c in columns.items()]).groupBy(*columns).count().collect()
    )
    votes: dict[tuple[int, ...], int] = {}
    for row in counted:
        key = tuple(row[v] for v in VOTES)
        votes[key] = votes.get(key, 0) + row["count"]
    private = vote_probabilities(sorted(votes.items()))
    return fit_classifier(
        [([row[f] for f in FEATURES], private[tuple(row[v] for v in VOTES)], row["count"]) for row in sorted(counted)]
    )


def find_personal_data(docs: DataFrame, text: str = "text", certainty: float = 0.5) -> DataFrame:
    """Add the personal data found in each whole text.

    Adds ``email_spans``, ``ip_spans``, ``card_spans``, ``phone_spans`` and
    ``number_spans``: arrays of start, end, matched text and the text before.
    The last holds other numbers of 7 to 19 digits that the classifier gives
    at least ``certainty`` to be private.  Null or empty text has no spans;
    every input row gives one output row, and columns of these names are
    replaced.
    """
    body = F.coalesce(col(text), F.lit(""))
    with_at = F.when(body.contains("@"), body)
    found = docs.withColumns(
        {
            "email_spans": find_spans(with_at, EMAIL),
            "ip_spans": F.filter(find_spans(body, IP), lambda s: is_ip(s["match"])),
            "number_spans": F.filter(
                find_spans(body, NUMBER), lambda s: F.char_length(digits(s["match"])).between(7, 19)
            ),
            "phone_spans": F.filter(
                find_spans(body, PHONE), lambda s: F.char_length(digits(s["match"])).between(9, 15)
            ),
        }
    )
    weights = fit_number_classifier(found.select(F.explode("number_spans").alias("span")))

    def is_private(span: Column) -> Column:
        features = evidence(span)
        odds = F.lit(weights[0])
        for weight, name in zip(weights[1:], FEATURES):
            odds = odds + weight * features[name]
        return odds >= math.log(certainty / (1 - certainty))

    cards = F.filter("number_spans", lambda s: is_card(s["match"]))
    others = F.filter(
        "number_spans",
        lambda s: ~is_card(s["match"]) & ~overlaps(F.col("phone_spans"), s) & ~overlaps(F.col("ip_spans"), s),
    )
    return found.withColumns({"card_spans": cards, "number_spans": F.filter(others, is_private)})


def document_personal_data(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per document, how much personal data of each form it holds, and where."""
    docs = spark.read.parquet(table_path(table_dir, "documents")).select("doc_id", "text")
    found = find_personal_data(docs)
    kinds = ("email", "ip", "card", "phone")
    base = F.concat(*[labelled(F.col(f"{kind}_spans"), kind, i) for i, kind in enumerate(kinds)])
    return found.select(
        "doc_id",
        *[F.size(f"{kind}_spans").cast("long").alias(f"n_{kind}") for kind in kinds],
        F.sha2(listing(base), 256).alias("base_sha256"),
        listing(F.concat(base, labelled(F.col("number_spans"), "number", len(kinds)))).alias("spans"),
    )
