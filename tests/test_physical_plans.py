"""Tests for physical plan properties that cannot be verified from results on small datasets."""

import re

import pytest

from afterbell import schemas
from afterbell.operators import features
from afterbell.plans import indicators, landing, report, strategies
from afterbell.sources.tables import MarketData
from tests.builders import make_bars, make_df, series


@pytest.fixture
def explained(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def whole_panel(spark, data_dir):
    data = MarketData(spark, data_dir)
    return features.feature_panel(data.prices, data.flows)


@pytest.mark.parametrize(
    "query",
    [
        whole_panel,
        report.feature_snapshot,
        indicators.indicators_by_name,
        strategies.next_open_fills,
    ],
)
def test_prices_flows_and_all_indicators_share_one_shuffle(
    spark, sample_dir, explained, query
):
    plan = explained(query(spark, sample_dir))
    assert plan.count("Exchange") == 1
    assert "Python" not in plan


@pytest.fixture
def panel_steps(spark, explained):
    """Untruncated lines of the full feature panel's physical plan, in reverse execution order."""
    prices = make_df(spark, schemas.PRICES, make_bars([1, 2]))
    flows = make_df(spark, schemas.FLOWS, series(foreign_net_shares=[5, 7]))
    spark.conf.set("spark.sql.debug.maxToStringFields", 1000)
    yield explained(features.feature_panel(prices, flows)).splitlines()
    spark.conf.unset("spark.sql.debug.maxToStringFields")


def test_panel_sorts_run_before_sliding_windows_add_columns(panel_steps):
    sort_indices = [i for i, step in enumerate(panel_steps) if "Sort [" in step]
    window_indices = [
        i for i, step in enumerate(panel_steps) if re.search(r"-\d+, currentrow", step)
    ]
    assert max(window_indices) < min(sort_indices)


def test_52_week_range_shares_lag_offsets_with_returns(panel_steps):
    offsets = set(re.findall(r"RowFrame, -(\d+), -\1\)", "".join(panel_steps)))
    assert {int(offset) for offset in offsets if int(offset) >= 60} == {
        60,
        120,
        180,
        192,
    }


def test_screen_prunes_columns_and_pushes_down_date_filter(
    spark, sample_dir, explained
):
    plan = explained(report.momentum_ranking(spark, sample_dir), "formatted")
    assert (
        "ReadSchema: struct<ticker:string,date:date,close:double,adj_close:double>"
        in plan
    )
    assert "GreaterThanOrEqual(date,2025-" in plan
    assert "WindowGroupLimit" in plan
    assert "institutional_flows" not in plan


@pytest.mark.parametrize(
    "query",
    [
        landing.parse_vendor_prices,
        landing.parse_vendor_flows,
        landing.parse_exchange_months,
    ],
)
def test_landed_records_are_partially_aggregated_before_every_shuffle(
    spark, sample_dir, explained, query
):
    steps = explained(query(spark, sample_dir)).splitlines()
    shuffle_inputs = [
        child
        for step, child in zip(steps, steps[1:], strict=False)
        if "Exchange" in step
    ]
    assert shuffle_inputs
    assert all("Aggregate" in step for step in shuffle_inputs)
