"""Markdown rendering for reports."""

from collections.abc import Mapping, Sequence
from datetime import date
from typing import Any

from pyspark.sql import Row

TITLES = {
    "market_regime": "Market regime",
    "top_movers": "Gainers and losers",
    "volume_anomalies": "Unusual volume",
    "near_52_week_extremes": "Near the 52-week high or low",
    "top_institutional_flows": "Largest foreign buys and sells",
    "joint_buying": "Bought by both foreign investors and trusts",
    "active_flow_streaks": "Buying and selling streaks",
    "momentum_ranking": "Momentum ranking",
    "mean_reversion_candidates": "Mean reversion candidates",
    "watchlist_features": "Watchlist",
    "data_health": "Data health",
}
BRIEFING_TITLES = {
    "breadth": "Advancers and decliners",
    "trust_flows": "Largest trust buys and sells",
    "gaps": "Gaps in the data",
    "validation": "Closes checked against the exchange",
    "mismatches": "Closes that the exchange does not confirm",
}
PORTFOLIO_TITLES = {
    "holdings_valuation": "Holdings",
    "portfolio_totals": "Portfolio total",
}

_ROW_ORDER = ("list_name", "status", "dataset", "side", "place", "ticker")
_PERCENT_MARKERS = (
    "ret_",
    "pct",
    "dist_",
    "_move",
    "_score",
    "_share",
    "_return",
    "_rate",
)


def _format_cell(column: str, value: Any) -> str:
    match value:
        case None:
            return "n/a"
        case bool():
            return "yes" if value else "no"
        case int():
            return f"{value:,}"
        case float() if any(marker in column for marker in _PERCENT_MARKERS):
            return f"{value:.1%}"
        case float():
            return f"{value:,.2f}"
    return " ".join(str(value).split()).replace("|", r"\|")


def table(rows: Sequence[Row]) -> str:
    """Render rows as a Markdown table in a deterministic order."""
    if not rows:
        return "Nothing to show."
    columns = [name for name in rows[0].asDict() if name != "portfolio_id"]
    sorted_rows = sorted(
        rows, key=lambda row: [row[name] for name in _ROW_ORDER if name in columns]
    )
    table_rows = [
        [column.replace("_", " ") for column in columns],
        ["---"] * len(columns),
        *(
            [_format_cell(column, row[column]) for column in columns]
            for row in sorted_rows
        ),
    ]
    return "\n".join(f"| {' | '.join(cells)} |" for cells in table_rows)


def render(as_of: date, sections: Mapping[str, Sequence[Row]]) -> str:
    """Render a Markdown report with one table per section. The output is deterministic."""
    blocks = [f"# Market report for {as_of.isoformat()}"]
    for name, title in (TITLES | BRIEFING_TITLES | PORTFOLIO_TITLES).items():
        if name in sections:
            blocks += [f"## {title}", table(sections[name])]
    return "\n\n".join(blocks) + "\n"
