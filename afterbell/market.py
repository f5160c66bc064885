"""Exchange rules and the trading assumptions used in research."""

from dataclasses import dataclass
from datetime import timedelta

# Exchange conventions.
BOARD_LOT = 1000
SETTLEMENT_DAYS = 2
TRADING_DAYS_PER_YEAR = 252
UTC_OFFSET = timedelta(hours=8)
CLOSING_TIME_UTC = timedelta(hours=5, minutes=30)
# The daily limit is 10%, but limit prices are rounded to the tick size, so 9.5% counts as a hit.
PRICE_LIMIT_THRESHOLD = 0.095

INVESTOR_TYPES = ("foreign", "trust", "dealer")
REGIMES = ("Bull", "Neutral", "Bear")
# Daily factors are scored on every bar; style factors describe an investment style.
DAILY_FACTORS = ("momentum", "reversion", "volatility", "flow")
STYLE_FACTORS = ("momentum", "reversion", "volatility", "value", "quality")

# Research defaults.
STARTING_CAPITAL = 10_000_000.0
RISK_FREE_RATE = 0.015


@dataclass(frozen=True)
class CostModel:
    """Transaction costs, relative to a trade's gross value."""

    base_rate: float
    discount_multiplier: float
    sell_tax_rate: float
    slippage_bps: float

    @property
    def brokerage_rate(self) -> float:
        """Commission rate after the broker's discount, applied to both buys and sells."""
        return self.base_rate * self.discount_multiplier

    @property
    def slippage_rate(self) -> float:
        """Slippage as a fraction, applied to both buys and sells."""
        return self.slippage_bps / 10_000

    @property
    def buy_rate(self) -> float:
        """Total cost rate for a buy: commission and slippage."""
        return self.brokerage_rate + self.slippage_rate

    @property
    def sell_rate(self) -> float:
        """Total cost rate for a sell: commission, slippage and tax."""
        return self.buy_rate + self.sell_tax_rate


@dataclass(frozen=True)
class PositionSizing:
    """Equal-weight position sizing."""

    capital: float = STARTING_CAPITAL
    max_positions: int = 8
    cash_buffer_pct: float = 10.0

    def __post_init__(self) -> None:
        if (
            self.capital <= 0
            or self.max_positions < 1
            or not 0 <= self.cash_buffer_pct < 100
        ):
            raise ValueError(f"{self} leaves nothing to invest")

    @property
    def budget(self) -> float:
        """Capital allocated to each position, after the cash buffer."""
        return self.capital * (100 - self.cash_buffer_pct) / 100 / self.max_positions
