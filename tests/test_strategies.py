import json

import pytest

from afterbell import schemas
from afterbell.operators import signals
from afterbell.sources.strategies import Exit, Universe, load_strategies, parse_strategy
from tests.builders import make_bars, day, make_df, series, values

POSITIVE_RETURN_RULE = {"indicator": "returns", "above": 0}
FOREIGN_SELLING_RULE = {
    "flow": "foreign_net",
    "params": {"days": 2, "direction": "negative"},
}


def make_market_data(spark, closes, foreign=()):
    flows_df = make_df(spark, schemas.FLOWS, series(foreign_net_shares=foreign))
    return make_df(spark, schemas.PRICES, make_bars(closes)), flows_df


@pytest.mark.parametrize(
    ("document", "offsets"),
    [
        ({"entry": POSITIVE_RETURN_RULE}, [1, 5, 6, 7]),
        ({"entry": {"not": POSITIVE_RETURN_RULE}}, [2]),
        ({"entry": {"all": [POSITIVE_RETURN_RULE, FOREIGN_SELLING_RULE]}}, [1]),
        (
            {
                "entry": {
                    "any": [
                        {"not": POSITIVE_RETURN_RULE},
                        {"all": [FOREIGN_SELLING_RULE]},
                    ]
                }
            },
            [1, 2, 3],
        ),
        ({"entry": {"indicator": "returns", "at_least": 0.5, "below": 1}}, [6]),
        ({"entry": POSITIVE_RETURN_RULE, "rebalance": "weekly"}, [6, 7]),
        ({"entry": POSITIVE_RETURN_RULE, "universe": ["2000"]}, []),
    ],
)
def test_entry_rules(spark, document, offsets):
    strategy = parse_strategy({"name": "trial", **document})
    inputs = make_market_data(spark, [1, 2, 1, None, 1, 2, 3, 4], foreign=[-1] * 4)
    assert values(signals.generate_entry_signals(*inputs, [strategy]), "date") == [
        day(n) for n in offsets
    ]


@pytest.mark.parametrize(
    ("mistake", "message"),
    [
        ({"entries": POSITIVE_RETURN_RULE}, "unknown keys"),
        ({"entry": {"indicator": "moon_phase"}}, "unknown rule 'moon_phase'"),
        (
            {"entry": {"indicator": "sma_cross", "params": {"quick": 5}}},
            "bad parameters",
        ),
        (
            {"entry": {"indicator": "sma_cross", "params": {"direction": "up"}}},
            "unknown direction",
        ),
        (
            {"entry": {"flow": "trust_net", "params": {"investor": "dealer"}}},
            "bad parameters",
        ),
        ({"entry": {**POSITIVE_RETURN_RULE, "under": 3}}, "unknown keys"),
        ({"entry": {"all": []}}, "expected all or any"),
        (
            {"entry": {"all": [POSITIVE_RETURN_RULE], "not": POSITIVE_RETURN_RULE}},
            "expected all or any",
        ),
        ({"exit": {"any": []}}, "is required"),
        ({"entry": {"regime": "Sideways"}}, "unknown regime"),
        ({"entry": {"factor": "luck", "above": 0}}, "unknown factor"),
        ({"universe": "nowhere.json"}, "must be a file"),
        ({"exit": {"any": [{"take_profit": 5}]}}, "expected trailing_stop"),
        ({"sizing": {"method": "all_in"}}, "unknown sizing method"),
        ({"sizing": {"cash_buffer_pct": 100}}, "nothing to invest"),
        ({"rebalance": "hourly"}, "unknown rebalance"),
    ],
)
def test_parse_strategy_rejects_invalid_config(spark, mistake, message):
    with pytest.raises(ValueError, match=message):
        parse_strategy({"name": "trial", "entry": POSITIVE_RETURN_RULE, **mistake})


def test_loads_strategy_from_yaml(spark, tmp_path):
    pytest.importorskip("yaml")
    (tmp_path / "own.yaml").write_text(
        "name: own\n"
        "entry: {all: [{flow: trust_net, params: {days: 3, direction: positive}}]}\n"
        "exit: {any: [{holding_days: {max: 5}}]}\n"
        "sizing: {method: equal_weight, max_positions: 4, cash_buffer_pct: 20}\n"
    )
    (strategy,) = load_strategies(tmp_path)
    assert (strategy.exit, strategy.sizing.budget) == (Exit(5, None), 2_000_000)


def test_repeated_exit_rules_use_tightest_threshold(spark):
    holding_limits = [{"holding_days": {"max": max_days}} for max_days in (5, 60)]
    trailing_stops = [
        {"indicator": "trailing_stop", "params": {"pct": pct}} for pct in (8, 12)
    ]
    document = {
        "name": "trial",
        "entry": POSITIVE_RETURN_RULE,
        "exit": {"any": [*holding_limits, *trailing_stops]},
    }
    assert parse_strategy(document).exit == Exit(5, 8)


@pytest.mark.parametrize(
    ("content", "universe"),
    [
        ({"type": "static", "tickers": ["0050", 1000]}, Universe(("0050", "1000"))),
        ({"type": "index_constituents", "index": "large"}, Universe(index="large")),
    ],
)
def test_resolves_universe_path_relative_to_project_root(
    spark, tmp_path, content, universe
):
    files = {
        "config/universe.json": content,
        "strategies/own.json": {
            "name": "own",
            "universe": "config/universe.json",
            "entry": POSITIVE_RETURN_RULE,
        },
    }
    for relative_path, document in files.items():
        (tmp_path / relative_path).parent.mkdir()
        (tmp_path / relative_path).write_text(json.dumps(document))
    assert load_strategies(tmp_path / "strategies")[0].universe == universe
