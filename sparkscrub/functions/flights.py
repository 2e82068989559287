"""Canonical forms of reported flight times and gates.

Sources write the same time as '7:10 a.m.', '7:10am Dec 4', '07:10' or
'12/04/2011 7:10 AM', and the same gate as 'B12' or 'Gate B12'.  Comparing
canonical forms lets sources agree although their formats differ.  Times
become 'h:mm a.m.' / 'h:mm p.m.' (the format of the ground truth); gates
lose the 'Gate ' prefix, and '--' becomes missing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Clock time with an optional a.m./p.m. marker, anywhere in the text.
TIME_PATTERN = r"(?i)(\d{1,2}):(\d{2})(?:\s*([ap])\.?\s*m\b)?"
TRUTH_TIME_FORMAT = r"^\d{1,2}:\d{2} [ap]\.m\.$"


def canonical_time(c: Column) -> Column:
    hour = F.regexp_extract(c, TIME_PATTERN, 1)
    minute = F.regexp_extract(c, TIME_PATTERN, 2)
    marker = F.lower(F.regexp_extract(c, TIME_PATTERN, 3))
    h = hour.cast("int")
    # Without a marker the clock is 24-hour.
    pm = F.when(marker == "p", F.lit(True)).when(marker == "a", F.lit(False)).otherwise(h >= 12)
    h12 = F.when(marker != "", h).otherwise(F.when(h % 12 == 0, F.lit(12)).otherwise(h % 12))
    text = F.concat(h12.cast("string"), F.lit(":"), minute, F.lit(" "), F.when(pm, F.lit("p.m.")).otherwise(F.lit("a.m.")))
    return F.when(hour == "", F.lit(None).cast("string")).otherwise(text)


def canonical_gate(c: Column) -> Column:
    g = F.trim(F.regexp_replace(c, r"(?i)^\s*gate\s+", ""))
    return F.when((g == "") | (g == "--"), F.lit(None).cast("string")).otherwise(g)


def canonical_value(attribute: Column, value: Column) -> Column:
    return F.when(attribute.endswith("_gate"), canonical_gate(value)).otherwise(canonical_time(value))


MONTH = r"(?:jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)[a-z]*\.?"
DATE = rf"(?:\d{{1,2}}/\d{{1,2}}(?:/\d{{2,4}})?|\d{{4}}-\d{{2}}-\d{{2}}|{MONTH} \d{{1,2}}(?:,? \d{{4}})?)"
# One clock time, with a date before or after it at most.
WHOLE_TIME = rf"(?i)\A(?:{DATE},? )?(\d{{1,2}}):([0-5]\d)(?: ?([ap])\.?m\b\.?)?(?:,? {DATE})?\z"


def standard_time(c: Column) -> Column:
    """``c`` in the form of the ground truth; text that is no clock time stays as it is."""
    hour = F.regexp_extract(c, WHOLE_TIME, 1).try_cast("int")
    marked = F.regexp_extract(c, WHOLE_TIME, 3) != ""
    known = F.when(marked, hour.between(1, 12)).otherwise(hour.between(0, 23))
    return F.when(known, canonical_time(c)).otherwise(c)


def standard_gate(c: Column) -> Column:
    """``c`` without a leading ``Gate ``; ``--`` is missing."""
    return F.when(c != "--", F.regexp_replace(c, r"\AGate ", ""))


STANDARD_TIME = r"\A(1[0-2]|[1-9]):([0-5]\d) ([ap])\.m\.\z"


def minute_of_day(c: Column) -> Column:
    """Minutes since midnight of a time in standard form; null for any other text."""
    hour, minute, half = (F.regexp_extract(c, STANDARD_TIME, i) for i in (1, 2, 3))
    return F.when(c.rlike(STANDARD_TIME), hour.try_cast("int") % 12 * 60 + F.when(half == "p", 720).otherwise(0) + minute.try_cast("int"))


def delay(scheduled: Column, actual: Column) -> Column:
    """Minutes from one time of day to another, the shorter way round the clock; twelve hours are 720."""
    return (F.pmod(minute_of_day(actual) - minute_of_day(scheduled) + 719, F.lit(1440)) - 719).cast("int")
