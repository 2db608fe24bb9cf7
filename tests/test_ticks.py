import pytest

from tickframe.plans import ticks as T

from .compare import assert_matches_sql

CASES = [
    (T.tick_ohlc_bars, T.TICK_OHLC_BARS_SQL),
    (T.tick_bar_returns, T.TICK_BAR_RETURNS_SQL),
    (T.history_coverage, T.HISTORY_COVERAGE_SQL),
    (T.tick_positions, T.TICK_POSITIONS_SQL),
    (T.head_by_time, T.HEAD_BY_TIME_SQL),
    (T.trailing_extrema, T.TRAILING_EXTREMA_SQL),
    (T.last_tick_per_second, T.LAST_TICK_PER_SECOND_SQL),
    (T.breakout_signals, T.BREAKOUT_SIGNALS_SQL),
    (T.attach_symbol, T.ATTACH_SYMBOL_SQL),
    (T.decode_ticks, T.DECODE_TICKS_SQL),
    (T.unify_ticks, T.UNIFY_TICKS_SQL),
    (T.resample_midpoints, T.RESAMPLE_MIDPOINTS_SQL),
    (T.pair_spread, T.PAIR_SPREAD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_tick_jobs_match_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_tick_jobs_on_odd_rows(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), odd, sql)
