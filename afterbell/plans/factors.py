"""Queries for factors, co-movement and the direction model."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from afterbell.execution import new_scratch_path
from afterbell.functions.instants import date_literal
from afterbell.models.direction import train_direction_model
from afterbell.operators import (
    calendar,
    factors,
    features,
    fundamentals,
    portfolio,
    styles,
)
from afterbell.operators.comovement import correlation, market_factor, peers
from afterbell.plans.common import BAR_TRAINING_CUTOFF, REPORT_DATE
from afterbell.sources.tables import MarketData


def factor_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily z-scores for momentum, mean reversion, volatility and institutional flow."""
    data = MarketData(spark, data_dir)
    return factors.factor_scores(data.prices, data.flows)


def value_quality_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-end value and quality scores from point-in-time financials and dividends."""
    data = MarketData(spark, data_dir)
    return fundamentals.compute_value_quality_scores(
        data.prices, data.dividends, data.company_accounts
    )


def portfolio_factor_exposures(
    spark: SparkSession, data_dir: str, on: date = REPORT_DATE
) -> DataFrame:
    """Compute portfolio exposures to momentum, mean reversion, volatility, value and quality."""
    data = MarketData(spark, data_dir)
    as_of = calendar.last_trading_day(data.prices, on)
    latest_features = features.compute_latest_features(
        data.prices, data.flows, as_of, portfolio.PRICING_FEATURES
    )
    scores = styles.compute_current_scores(
        data.prices, data.dividends, data.company_accounts, as_of
    )
    exposures = styles.compute_exposures(
        portfolio.valuation(data.holdings, latest_features, as_of), scores
    )
    key_column, *metric_columns = exposures.columns
    return exposures.select(
        key_column, date_literal(as_of).alias("as_of"), *metric_columns
    )


def momentum_quintile_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute next-month returns for momentum quintiles formed at each month end."""
    return factors.compute_momentum_quintiles(MarketData(spark, data_dir).prices)


def factor_return_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily factor returns by regressing next-bar returns on the factor scores."""
    data = MarketData(spark, data_dir)
    return factors.compute_factor_returns(data.prices, data.flows)


def return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily return correlations for all ticker pairs with enough overlapping history."""
    return correlation.compute_correlations(MarketData(spark, data_dir).prices)


def correlation_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tickers that are correlated, either directly or transitively."""
    return correlation.clusters(MarketData(spark, data_dir).prices)


def approx_correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ticker's five most correlated peers without materializing all pairs."""
    return peers.find_correlated_peers(MarketData(spark, data_dir).prices)


def market_factor_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's loading on the dominant common factor of daily returns."""
    return market_factor.compute_market_loadings(MarketData(spark, data_dir).prices)


def next_day_direction_model(
    spark: SparkSession, data_dir: str, cutoff: date = BAR_TRAINING_CUTOFF
) -> DataFrame:
    """Train on bars before ``cutoff``; predict the probability of a rise for each later bar."""
    data = MarketData(spark, data_dir)
    model_path = new_scratch_path(spark, "direction-model")
    return train_direction_model(
        data.prices, data.flows, cutoff, model_path
    ).predictions
