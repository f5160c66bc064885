"""Per-bar predicates, and a compiler for the all / any / not rule trees in strategy files.

A leaf is one of::

    {"indicator": "sma_cross", "params": {"fast": 20, "slow": 60, "direction": "above"}}
    {"flow": "trust_net", "params": {"days": 3, "direction": "positive"}}
    {"indicator": "rsi", "params": {"window": 14}, "below": 35}
    {"factor": "momentum", "above": 1}
    {"regime": "Bear"}

Any registered indicator or daily factor z-score can be compared with a numeric threshold. Rules use
SQL three-valued logic: a comparison with null is null, as is its negation, and a signal fires only
if the tree evaluates to true. Regime leaves evaluate to false on days with no regime.
"""

import operator
from collections.abc import Mapping
from functools import partial, reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from afterbell.config import ConfigError, require_choice, require_keys
from afterbell.functions import indicators, series
from afterbell.functions.numeric import exceeds
from afterbell.functions.registry import Registry
from afterbell.market import DAILY_FACTORS, INVESTOR_TYPES, REGIMES

RULES = Registry("rule")

_LOGICAL_OPERATORS = {"all": operator.and_, "any": operator.or_}
_COMPARISONS = {
    "above": operator.gt,
    "below": operator.lt,
    "at_least": operator.ge,
    "at_most": operator.le,
}


def crossover_direction(fast: Column, slow: Column) -> Column:
    """Return 'above' or 'below' where ``fast`` crosses ``slow``, else null; ties count as below."""
    is_above = exceeds(fast, slow)
    current = series.shared(is_above)
    previous = series.earlier(is_above)
    return when(current > previous, "above").when(current < previous, "below")


@RULES.register("sma_cross")
def sma_cross(fast: int = 20, slow: int = 60, direction: str = "above") -> Column:
    """Return whether the fast SMA crosses the slow SMA on this bar; false if either is null."""
    require_choice(direction, ("above", "below"), "direction")
    return crossover_direction(indicators.sma(fast), indicators.sma(slow)).eqNullSafe(
        direction
    )


@RULES.register("above_sma")
def above_sma(window: int = 20) -> Column:
    """Return whether the close is above its simple moving average."""
    return exceeds(col("close"), indicators.sma(window))


def net_flow_run(
    investor: str, /, days: int = 3, direction: str = "positive"
) -> Column:
    """Return whether the investor type's net buying or selling streak is at least ``days`` bars."""
    sign = (
        1
        if require_choice(direction, ("positive", "negative"), "direction")
        == "positive"
        else -1
    )
    return indicators.flow_streak(investor) * sign >= indicators.require_window_length(
        days
    )


for _investor in INVESTOR_TYPES:
    RULES.register(f"{_investor}_net")(partial(net_flow_run, _investor))


def _compile_leaf(node: Mapping[str, Any]) -> Column:
    kind = "flow" if "flow" in node else "indicator"
    require_keys(node, "rule", required=[kind], optional=["params", *_COMPARISONS])
    if not node.keys() & _COMPARISONS:
        return RULES.column(node[kind], node.get("params"))
    return _apply_comparisons(
        indicators.INDICATORS.column(node[kind], node.get("params")), node
    )


def _apply_comparisons(value: Column, node: Mapping[str, Any]) -> Column:
    predicates = (
        op(value, float(node[name]))
        for name, op in _COMPARISONS.items()
        if name in node
    )
    return reduce(operator.and_, predicates)


def has_leaf_kind(tree: Any, kind: str) -> bool:
    """Return whether a rule tree has a leaf of the given kind, such as 'regime' or 'factor'."""
    if isinstance(tree, Mapping):
        return kind in tree or has_leaf_kind(
            [tree.get(name) for name in ("not", *_LOGICAL_OPERATORS)], kind
        )
    return isinstance(tree, list) and any(has_leaf_kind(child, kind) for child in tree)


def condition(tree: Mapping[str, Any]) -> Column:
    """Compile a rule tree into a boolean column; raise ``ValueError`` if the tree is invalid."""
    match tree:
        case {"not": child} if len(tree) == 1:
            return ~condition(child)
        case {"all": [_, *_]} | {"any": [_, *_]} if len(tree) == 1:
            ((op_name, children),) = tree.items()
            return reduce(_LOGICAL_OPERATORS[op_name], map(condition, children))
        case {"indicator": str()} | {"flow": str()}:
            return _compile_leaf(tree)
        case {"regime": label} if len(tree) == 1:
            return col("regime").eqNullSafe(require_choice(label, REGIMES, "regime"))
        case {"factor": name} if tree.keys() & _COMPARISONS:
            require_keys(tree, "rule", required=["factor"], optional=_COMPARISONS)
            return _apply_comparisons(
                col(f"{require_choice(name, DAILY_FACTORS, 'factor')}_z"), tree
            )
    raise ConfigError(
        f"expected all or any with a list of rules, not, or a single rule: {tree!r}"
    )
