from random import Random

import numpy as np
import pandas as pd
import pytest

from afterbell import schemas
from afterbell.operators.comovement import correlation, market_factor, peers, tiles
from afterbell.operators.components import find_connected_components
from afterbell.plans import factors, sql
from tests.builders import make_bars, day, make_df, values
from tests.comparing import connect_duckdb


def load_returns(data_dir):
    returns = connect_duckdb(data_dir).sql(sql.statement("daily_returns")).df()
    return returns.pivot(index="date", columns="ticker", values="move")


def generate_returns(n_tickers, days, sector_weight, market_weight=0.5):
    """Generate synthetic returns from a market factor, six-ticker sector factors and noise."""
    rng = np.random.default_rng(3)
    market = (
        rng.normal(size=(days, 1)) * rng.uniform(0.5, 1.5, n_tickers) * market_weight
    )
    sectors = (
        rng.normal(size=(days, n_tickers))[:, np.arange(n_tickers) // 6] * sector_weight
    )
    returns = 0.01 * (market + sectors + rng.normal(size=(days, n_tickers)))
    return pd.DataFrame(returns, columns=[f"{n:04d}" for n in range(n_tickers)])


def prices_from_returns(spark, returns):
    prices = (
        pd.concat([returns.iloc[:1] * 0, returns], ignore_index=True).add(1).cumprod()
    )
    prices["date"] = [day(n) for n in prices.index]
    return spark.createDataFrame(
        prices.melt("date", var_name="ticker", value_name="adj_close"),
        "date date, ticker string, adj_close double",
    )


def check_peers_and_get_recall(peers_df, returns):
    """Validate peer ranks and correlations, and return top-5 recall with a 0.02 tolerance."""
    corr_matrix = returns.corr(min_periods=60)
    peers_pdf = peers_df.orderBy("place").toPandas()
    hits = []
    for ticker in corr_matrix:
        candidates = corr_matrix[ticker].drop(ticker).dropna()
        ticker_peers = peers_pdf[peers_pdf.ticker == ticker]
        assert list(ticker_peers.place) == list(range(1, min(len(candidates), 5) + 1))
        assert list(ticker_peers.correlation) == pytest.approx(
            list(candidates[ticker_peers.peer]), abs=1e-9
        )
        ranking = list(zip(-ticker_peers.correlation, ticker_peers.peer, strict=True))
        assert ranking == sorted(set(ranking))
        hits += list(ticker_peers.correlation >= candidates.nlargest(5).min() - 0.02)
    return np.mean(hits)


def test_peers_query_has_full_recall(spark, data_dir):
    peers_df = factors.approx_correlated_peers(spark, data_dir)
    assert check_peers_and_get_recall(peers_df, load_returns(data_dir)) == 1


@pytest.mark.parametrize(
    ("tickers", "days", "sector_weight"), [(400, 500, 1.0), (900, 70, 0)]
)
def test_peers_have_full_recall_across_multiple_tiles(
    spark, monkeypatch, tickers, days, sector_weight
):
    monkeypatch.setattr(tiles, "TILE_TICKERS", 64)
    returns = generate_returns(
        tickers, days, sector_weight, market_weight=sector_weight / 2
    )
    assert (
        check_peers_and_get_recall(
            peers.find_correlated_peers(prices_from_returns(spark, returns)), returns
        )
        == 1
    )


def assert_leading_component(loadings_df, returns):
    valid_returns = returns.loc[
        :, (returns.count() >= 60) & (returns.max() > returns.min())
    ]
    centered = (valid_returns - valid_returns.mean()).fillna(0).to_numpy()
    normalized = centered / np.linalg.norm(centered, axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(normalized.T @ normalized)
    expected_loadings = eigenvectors[:, -1] * np.sign(eigenvectors[:, -1].sum())
    actual = loadings_df.toPandas().set_index("ticker").sort_index()
    assert dict(actual.n_days) == dict(valid_returns.count())
    assert list(actual.loading) == pytest.approx(list(expected_loadings), abs=1e-6)
    assert list(actual.explained_share) == pytest.approx(
        [eigenvalues[-1] / len(actual)] * len(actual)
    )


def test_loadings_match_leading_eigenvector_of_full_matrix(spark, data_dir):
    loadings_df = factors.market_factor_loadings(spark, data_dir)
    assert_leading_component(loadings_df, load_returns(data_dir))


@pytest.mark.parametrize("max_basis", [144, 384])
def test_loadings_converge_without_a_dominant_factor(spark, monkeypatch, max_basis):
    monkeypatch.setattr(market_factor, "_MAX_BASIS", max_basis)
    returns = generate_returns(200, 300, sector_weight=0, market_weight=0)
    assert_leading_component(
        market_factor.compute_market_loadings(prices_from_returns(spark, returns)),
        returns,
    )


def test_correlation_is_null_for_zero_variance_on_overlapping_days(spark):
    varying_closes = [10 + n % 3 for n in range(70)]
    prices_df = make_df(
        spark,
        schemas.PRICES,
        [
            *make_bars([7] * 70 + varying_closes, "1000"),
            *make_bars(varying_closes, "2000"),
        ],
    )
    assert [
        tuple(row) for row in correlation.compute_correlations(prices_df).collect()
    ] == [("1000", "2000", 69, None)]


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    chain = Random(5).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((999, n) for n in range(300, 400)),
        (500, 500),
    ]
    schema = schemas.build_schema(a=schemas.INT, b=schemas.INT)
    components_df = find_connected_components(
        make_df(spark, schema, ({"a": a, "b": b} for a, b in edges))
    )
    expected = dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(301, 400), 999], 300
    )
    assert values(components_df, "node", "root") == list(expected.items())
