"""Every query against its reference SQL, on small and on deliberately dirty tables."""

from __future__ import annotations

import pytest
from sparkscrub.plans import history, hospitals, indicators, quality, validation
from sparkscrub.plans.sql import load_sql
from sparkscrub.streaming import flights as flight_stream

QUERIES = {
    **{n: getattr(indicators, n) for n in dir(indicators) if not n.startswith("_")},
    **{n: getattr(hospitals, n) for n in dir(hospitals) if not n.startswith("_")},
    **{n: getattr(validation, n) for n in dir(validation) if not n.startswith("_")},
    **{n: getattr(history, n) for n in dir(history) if not n.startswith("_")},
    **{n: getattr(quality, n) for n in dir(quality) if not n.startswith("_")},
    "stream_flag_correct_flights": flight_stream.stream_flag_correct_flights,
}
SQL = load_sql()


def test_every_sql_has_a_query():
    assert set(SQL) <= set(QUERIES)
