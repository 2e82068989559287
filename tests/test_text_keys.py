"""Long texts stay out of the steps that only carry them along."""

from __future__ import annotations

import datetime as dt

import pytest
from sparkscrub.plans import indicators
from sparkscrub.schemas import INDICATOR_ROWS, STOP_WORDS


@pytest.fixture
def made_up_tables(spark, scratch_dir):
    # Made-up reports: repeated and conflicting ones, with and without texts.
    texts = [None, "b <i>rates</i>", "a table", "é table"]
    rows = [
        ("Cat", f"Ind{i % 3}", "2013", "Male", None, f"Place{i % 4}", float(i % 5), texts[i % 4], texts[i // 5 % 4], dt.datetime(2019, 1, 1 + i % 7))
        for i in range(90)
    ]
    spark.createDataFrame(rows + rows[:9], INDICATOR_ROWS).write.parquet(f"{scratch_dir}/indicator_rows.parquet")
    spark.createDataFrame([("the",)], STOP_WORDS).write.parquet(f"{scratch_dir}/stop_words.parquet")
    return scratch_dir


def types_seen(monkeypatch, step):
    """The types of ``source`` and ``methods`` in the rows that ``step`` gets."""
    seen, original = [], getattr(indicators, step)

    def watched(df, *args, **kwargs):
        seen.append({dict(df.dtypes)[c] for c in indicators.TEXT_COLUMNS})
        return original(df, *args, **kwargs)

    monkeypatch.setattr(indicators, step, watched)
    return seen


def test_cleaning_decides_without_texts(spark, made_up_tables, monkeypatch):
    seen = types_seen(monkeypatch, "impute_then_resolve")
    cleaned = indicators.clean_city_indicators(spark, made_up_tables)
    assert seen == [{"binary"}] and {dict(cleaned.dtypes)[c] for c in indicators.TEXT_COLUMNS} == {"string"}


def test_distinct_rows_compare_keys_of_texts(spark, made_up_tables, monkeypatch):
    seen = types_seen(monkeypatch, "distinct_rows")
    got = indicators.distinct_indicator_rows(spark, made_up_tables).collect()
    assert seen == [{"binary"}] and len(got) == len(set(got))
    assert set(got) == set(indicators.indicator_rows(spark, made_up_tables).collect())
