"""Load and validate strategy files: universe, entry and exit rules, and position sizing."""

import hashlib
import json
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path
from typing import Any

from afterbell.config import (
    DEFAULTS,
    SUFFIXES,
    ConfigError,
    require_choice,
    load_document,
    require_keys,
)
from afterbell.functions import rules
from afterbell.functions.indicators import require_window_length
from afterbell.functions.text import require_ticker
from afterbell.market import REGIMES, STYLE_FACTORS, PositionSizing
from afterbell.sources import lists

DAILY_FREQUENCY = "daily_signals"
# Value and quality are scored at month ends, so a factor strategy cannot rebalance more often.
PERIODS_PER_YEAR = {"monthly": 12, "quarterly": 4}
_METADATA_KEYS = ("hypothesis", "version")


@dataclass(frozen=True)
class Exit:
    """Exit rule: a holding limit of ``max_bars`` bars or a ``stop_pct`` percent trailing stop."""

    max_bars: int | None
    stop_pct: float | None


@dataclass(frozen=True)
class Universe:
    """Explicit tickers, a named list or point-in-time index members; defaults to all tickers."""

    tickers: tuple[str, ...] = ()
    list_name: str | None = None
    index: str | None = None

    def __str__(self) -> str:
        return ",".join(self.tickers) or self.list_name or self.index or "all tickers"


@dataclass(frozen=True)
class Strategy:
    """An entry rule tree with its exit and sizing. Without an exit, it only generates signals."""

    name: str
    version: str
    hypothesis: str
    universe: Universe
    entry: Mapping[str, Any]
    exit: Exit | None
    sizing: PositionSizing
    rebalance: str


@dataclass(frozen=True)
class FactorStrategy:
    """A strategy that holds the index members with the best weighted factor scores.

    Runs on every index if ``index`` is unset. Selects nothing on days in an ``avoided`` regime.
    """

    name: str
    version: str
    hypothesis: str
    index: str | None
    weights: Mapping[str, float]
    avoided: tuple[str, ...]
    sizing: PositionSizing
    rebalance: str

    @property
    def universe(self) -> str:
        """Human-readable description of the strategy's universe."""
        return self.index or "every index"


def _parse_exit(node: Any) -> Exit:
    """Parse exit rules, keeping the tightest limit and stop since they always trigger first."""
    limits, stops = [], []
    for rule in require_keys(node, "exit", required=["any"])["any"]:
        match rule:
            case {"holding_days": limit} if len(rule) == 1:
                limits.append(
                    require_window_length(
                        require_keys(limit, "holding_days", ["max"])["max"]
                    )
                )
            case {"indicator": "trailing_stop", "params": params} if len(rule) == 2:
                stops.append(
                    float(require_keys(params, "trailing_stop", ["pct"])["pct"])
                )
            case _:
                raise ConfigError(f"expected trailing_stop or holding_days: {rule!r}")
    if not limits and not stops:
        raise ConfigError("exit: at least one rule is required")
    if not all(0 < stop < 100 for stop in stops):
        raise ConfigError(f"trailing_stop: pct must lie between 0 and 100, not {stops}")
    return Exit(min(limits, default=None), min(stops, default=None))


def _parse_sizing(node: Any) -> PositionSizing:
    sizing_keys = ["capital", "max_positions", "cash_buffer_pct"]
    require_keys(node, "sizing", optional=["method", *sizing_keys])
    require_choice(
        node.get("method", "equal_weight"), ["equal_weight"], "sizing method"
    )
    return PositionSizing(**{key: node[key] for key in sizing_keys if key in node})


def _load_universe_file(name: str, folder: Path) -> Universe:
    """Load a universe file, resolving ``name`` against the strategy's folder, then its parents."""
    folder = folder.resolve()
    paths = (base / name for base in (folder, *folder.parents))
    match next((load_document(path) for path in paths if path.is_file()), None):
        case {"type": lists.STATIC_TYPE, "tickers": list(tickers)}:
            return _universe(tickers, folder)
        case {"type": lists.INDEX_TYPE, "index": str(index)}:
            return Universe(index=index)
    raise ConfigError(
        f"universe: {name} must be a file that lists tickers or names an index"
    )


def _universe(node: Any, folder: Path) -> Universe:
    match node:
        case None:
            return Universe()
        case str(name):
            return _load_universe_file(name, folder)
        case [_, *_]:
            return Universe(tuple(require_ticker(str(ticker)) for ticker in node))
        case {"list": str(name)} if len(node) == 1:
            return Universe(list_name=name)
        case {"index": str(name)} if len(node) == 1:
            return Universe(index=name)
    raise ConfigError(
        f"universe: expected a file, tickers, a list or an index, found {node!r}"
    )


def _parse_metadata(document: Mapping[str, Any]) -> dict[str, str]:
    """Extract the name, version and hypothesis. The version defaults to a content hash."""
    content = json.dumps(document, sort_keys=True, default=str).encode()
    return {
        "name": str(document["name"]),
        "version": str(
            document.get("version", hashlib.sha256(content).hexdigest()[:12])
        ),
        "hypothesis": str(document.get("hypothesis", "")),
    }


def parse_strategy(document: Mapping[str, Any], folder: Path = Path()) -> Strategy:
    """Parse and fully validate a strategy document, so typos fail before any data is read."""
    optional_keys = ["exit", "sizing", "rebalance", "universe", *_METADATA_KEYS]
    require_keys(document, "strategy", ["name", "entry"], optional_keys)
    rules.condition(document["entry"])
    frequencies = (DAILY_FREQUENCY, "weekly", "monthly", "quarterly")
    return Strategy(
        **_parse_metadata(document),
        universe=_universe(document.get("universe"), folder),
        entry=document["entry"],
        exit=_parse_exit(document["exit"]) if "exit" in document else None,
        sizing=_parse_sizing(document.get("sizing", {})),
        rebalance=require_choice(
            document.get("rebalance", DAILY_FREQUENCY), frequencies, "rebalance"
        ),
    )


def load_strategies(path: str | Path = DEFAULTS / "strategies") -> list[Strategy]:
    """Load strategies from a file or folder, defaulting to the three bundled strategies."""
    path = Path(path)
    files = [path]
    if path.is_dir():
        files = sorted(file for file in path.iterdir() if file.suffix in SUFFIXES)
    strategies = [parse_strategy(load_document(file), file.parent) for file in files]
    names = [strategy.name for strategy in strategies]
    if not names or len(set(names)) < len(names):
        raise ConfigError(
            f"{path}: expected strategies with distinct names, found {names}"
        )
    return strategies


def load_factor_strategy(
    path: str | Path = DEFAULTS / "factor_strategy.json",
) -> FactorStrategy:
    """Load a factor strategy from a file, rejecting unknown keys, factors and regimes."""
    optional_keys = ["index", "avoid_regimes", "sizing", "rebalance", *_METADATA_KEYS]
    document = require_keys(
        load_document(path), "factor strategy", ["name", "weights"], optional_keys
    )
    weights = require_keys(document["weights"], "weights", optional=STYLE_FACTORS)
    if not weights:
        raise ConfigError(
            f"weights: expected at least one of {', '.join(STYLE_FACTORS)}"
        )
    return FactorStrategy(
        **_parse_metadata(document),
        index=document.get("index"),
        weights={factor: float(weight) for factor, weight in weights.items()},
        avoided=tuple(
            require_choice(regime, REGIMES, "regime")
            for regime in document.get("avoid_regimes", [])
        ),
        sizing=_parse_sizing(document.get("sizing", {})),
        rebalance=require_choice(
            document.get("rebalance", "monthly"), PERIODS_PER_YEAR, "rebalance"
        ),
    )
