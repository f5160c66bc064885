"""Trade ledger calculations: transaction costs, round trips and positions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    try_divide,
    when,
)

from afterbell.functions.numeric import all_positive, or_zero
from afterbell.market import SETTLEMENT_DAYS, CostModel
from afterbell.operators.calendar import TradingDayIndex
from afterbell.operators.ordered import MAX_GROUP_ROWS, MIN, PRODUCT, SUM, OrderedGroups

POSITION_KEY = ("run_id", "ticker")


def _is_buy() -> Column:
    return col("shares") > 0


def _gross_value() -> Column:
    return F.abs("shares") * col("price")


def _transaction_cost(costs: CostModel) -> Column:
    return _gross_value() * when(_is_buy(), costs.buy_rate).otherwise(costs.sell_rate)


def cash_flow(costs: CostModel) -> Column:
    """Return a normalized trade's cash flow net of costs; negative for a buy."""
    return -col("shares") * col("price") - _transaction_cost(costs)


def normalize_trades(trades: DataFrame) -> DataFrame:
    """Return valid, deduplicated trades with ``shares`` positive for buys and negative for sells."""
    side, qty = col("side"), col("qty")
    shares = when(side == "buy", qty).otherwise(-qty)
    return (
        trades.filter(side.isin("buy", "sell") & all_positive(qty, col("price")))
        .select(
            "trade_id", *POSITION_KEY, "trade_date", shares.alias("shares"), "price"
        )
        .distinct()
    )


def trade_costs(
    trades: DataFrame, days: TradingDayIndex, costs: CostModel
) -> DataFrame:
    """Compute each trade's brokerage, tax, slippage and settlement date."""
    indexed_trades = days.locate(normalize_trades(trades), "trade_date").withColumn(
        "settle_no", col("days_through") + SETTLEMENT_DAYS
    )
    return days.date_of(indexed_trades, "settle_no", "settle_date").select(
        "trade_id",
        "run_id",
        _gross_value().alias("gross"),
        (_gross_value() * costs.brokerage_rate).alias("brokerage"),
        when(_is_buy(), 0.0)
        .otherwise(_gross_value() * costs.sell_tax_rate)
        .alias("tax"),
        (_gross_value() * costs.slippage_rate).alias("slippage"),
        _transaction_cost(costs).alias("total_cost"),
        cash_flow(costs).alias("cash_flow"),
        "settle_date",
    )


def _replay_trades(trades: DataFrame, max_group_rows: int) -> OrderedGroups:
    """Order each position's trades and add the running share ``balance`` after each trade."""
    ordered_trades = OrderedGroups.of(
        normalize_trades(trades),
        POSITION_KEY,
        ["trade_date", "trade_id"],
        census=trades,
        max_group_rows=max_group_rows,
    )
    return ordered_trades.preceding("balance", SUM, col("shares")).with_columns(
        balance=or_zero("balance") + col("shares")
    )


def round_trips(
    trades: DataFrame, costs: CostModel, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Group trades into round trips, each ending when the position returns to zero.

    ``traded`` is the gross value of a trip's buys and sells. ``pnl`` is null for open trips.
    """
    is_flat = col("balance") == 0
    numbered_trades = _replay_trades(trades, max_group_rows).preceding(
        "trips_before", SUM, is_flat.cast("int")
    )
    trip_no = (or_zero("trips_before") + 1).cast("int")
    is_closed = bool_or(is_flat)
    return numbered_trades.rows.groupBy(*POSITION_KEY, trip_no.alias("trip_no")).agg(
        F.min("trade_date").alias("opened_at"),
        when(is_closed, F.max("trade_date")).alias("closed_at"),
        count("*").alias("n_trades"),
        F.sum(_transaction_cost(costs)).alias("costs"),
        when(is_closed, F.sum(cash_flow(costs))).alias("pnl"),
        F.sum(_gross_value()).alias("traded"),
    )


def journal_positions(
    trades: DataFrame, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Compute the final position per run and ticker using average-cost accounting.

    The calculation is normally sequential but has a closed form. A sell is capped at the shares
    held, so the shares held equal the balance minus its running minimum. A sell also retains the
    same fraction of every earlier buy, so the remaining cost basis is each buy's cost times the
    fractions retained by all later sells. The rest of the cost has been realized.
    """
    shares = col("shares")
    price = col("price")
    balance = col("balance")
    held_before = col("held_before")
    held_after = col("held_after")
    retained_per_sell = when(~_is_buy(), try_divide(held_after, held_before))
    journal = (
        _replay_trades(trades, max_group_rows)
        .preceding("lowest", MIN, balance)
        .with_columns(held_before=balance - shares - least("lowest", lit(0)))
        .with_columns(held_after=greatest(held_before + shares, lit(0)))
        .following("kept", PRODUCT, retained_per_sell)
    )
    retained_fraction = coalesce("kept", lit(1.0))
    buy_cost = when(_is_buy(), shares * price).otherwise(0.0)
    sell_proceeds = greatest(held_before - held_after, lit(0)) * price
    final_qty = F.sum(held_after - held_before)
    opened_at = F.max(when(_is_buy() & (held_before == 0), col("trade_date")))
    return journal.rows.groupBy(*POSITION_KEY).agg(
        final_qty.alias("qty"),
        try_divide(F.sum(buy_cost * retained_fraction), final_qty).alias("avg_cost"),
        F.sum(sell_proceeds - buy_cost * (1 - retained_fraction)).alias("realized_pnl"),
        (final_qty - F.sum(shares)).alias("oversold_shares"),
        when(final_qty > 0, opened_at).alias("opened_at"),
    )
