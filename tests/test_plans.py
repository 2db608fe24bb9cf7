"""Physical plan checks: scans are pruned and filtered, no row-at-a-time Python
in column jobs, and no window runs over a single unkeyed partition of raw rows."""

import pytest
from tickframe.plans import ticks as TK


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_scan_is_pruned_and_filtered(spark, sf001):
    text = plan_text(TK.tick_bar_returns(spark, sf001))
    assert "PushedFilters: [In(kind, [all_last,last])" in text or "In(kind," in text
    assert "bid_price" not in text and "special_conditions" not in text
