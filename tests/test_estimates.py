"""Tests for queries with no SQL equivalent, validated against exact calculations."""

import numpy as np
import pytest

from afterbell.market import DAILY_FACTORS
from afterbell.plans import factors, landing, market, sql
from tests.comparing import connect_duckdb


def test_approx_quantiles_are_observed_returns_within_rank_tolerance(spark, data_dir):
    returns = (
        connect_duckdb(data_dir)
        .sql(sql.statement("daily_returns"))
        .filter("move IS NOT NULL")
    )
    sorted_returns = dict(
        returns.aggregate("date, list(move ORDER BY move)").fetchall()
    )
    rows = market.approx_return_quantiles(spark, data_dir).collect()
    assert {row.date: row.n_returns for row in rows} == {
        d: len(r) for d, r in sorted_returns.items()
    }
    for day, count, *quantiles in rows:
        assert quantiles == sorted(quantiles)
        for probability, quantile in zip(
            (0.05, 0.25, 0.5, 0.75, 0.95), quantiles, strict=True
        ):
            ranks = [
                rank
                for rank, value in enumerate(sorted_returns[day], 1)
                if value == quantile
            ]
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.01 * count + 1
            )


def test_landing_estimates_are_within_five_percent(spark, data_dir):
    expected = connect_duckdb(data_dir).sql("""
        SELECT dataset, coalesce(day::VARCHAR, 'all'), count(*), count(DISTINCT stock_id),
               count(DISTINCT (stock_id, date)) FILTER (stock_id IS NOT NULL AND date IS NOT NULL)
        FROM (SELECT *, (fetched_at AT TIME ZONE 'UTC')::DATE AS day
              FROM (SELECT 'prices' AS dataset, * FROM vendor_prices
                    UNION ALL BY NAME SELECT 'flows' AS dataset, * FROM vendor_flows))
        GROUP BY dataset, ROLLUP (day)
    """)
    actual = sorted(landing.approx_landing_coverage(spark, data_dir).collect())
    for actual_row, expected_row in zip(
        actual, sorted(expected.fetchall()), strict=True
    ):
        assert actual_row[:3] == expected_row[:3]
        assert actual_row[3:] == pytest.approx(expected_row[3:], rel=0.05)


def test_factor_returns_match_ridge_regression_per_date(spark, data_dir):
    observations = connect_duckdb(data_dir).sql(f"""
        SELECT * EXCLUDE (move), lead(move) OVER (PARTITION BY ticker ORDER BY date) AS target
        FROM ({sql.statement("factor_scores")})
        JOIN ({sql.statement("daily_returns")}) USING (ticker, date)
    """)
    expected = {}
    for day, rows in observations.df().dropna().groupby("date"):
        if len(rows) >= 5:
            z_scores = rows[[f"{name}_z" for name in DAILY_FACTORS]]
            design_matrix = np.column_stack([np.ones(len(rows)), z_scores])
            ridge_system = np.vstack([design_matrix, np.eye(5)[1:]]), np.append(
                rows.target, np.zeros(4)
            )
            expected[day.date()] = (len(rows), *np.linalg.lstsq(*ridge_system)[0])
    actual = {
        row[0]: row[1:]
        for row in factors.factor_return_regression(spark, data_dir).collect()
    }
    assert actual == {
        day: pytest.approx(fit, abs=1e-9) for day, fit in expected.items()
    }
