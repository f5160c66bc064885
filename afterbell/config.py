"""Load and validate user configuration files in JSON or, if PyYAML is installed, YAML."""

import json
from collections.abc import Collection, Mapping
from pathlib import Path
from typing import Any

from afterbell.market import CostModel

DEFAULTS = Path(__file__).parent / "defaults"
SUFFIXES = (".json", ".yaml", ".yml")


class ConfigError(ValueError):
    """Raised when a configuration is invalid or cannot be loaded."""


def load_document(path: str | Path) -> Mapping[str, Any]:
    """Parse a ``.json``, ``.yaml`` or ``.yml`` file. An empty file yields an empty mapping."""
    path = Path(path)
    text = path.read_text(encoding="utf-8")
    if path.suffix == ".json":
        return json.loads(text or "{}")
    try:
        import yaml
    except ImportError as error:
        raise ConfigError(
            f"{path}: reading YAML needs PyYAML; install it or use JSON"
        ) from error
    return yaml.safe_load(text) or {}


def require_keys(
    node: Any,
    label: str,
    required: Collection[str] = (),
    optional: Collection[str] = (),
) -> Mapping[str, Any]:
    """Validate that ``node`` is a mapping with all required and no unknown keys, and return it."""
    if not isinstance(node, Mapping):
        raise ConfigError(f"{label}: expected a mapping, found {node!r}")
    if missing := [key for key in required if key not in node]:
        raise ConfigError(f"{label}: missing keys {missing}")
    if unknown := [key for key in node if key not in required and key not in optional]:
        raise ConfigError(f"{label}: unknown keys {unknown}")
    return node


def require_choice(value: str, choices: Collection[str], label: str) -> str:
    """Validate that ``value`` is one of ``choices``, and return it."""
    if value not in choices:
        raise ConfigError(f"unknown {label} {value!r}; known: {', '.join(choices)}")
    return value


def load_costs(path: str | Path = DEFAULTS / "costs.json") -> CostModel:
    """Load the transaction cost model from a file with brokerage, tax and slippage sections."""
    match load_document(path):
        case {
            "brokerage": {"base_rate": base_rate, "discount_multiplier": discount},
            "tax": {"sell_tax_rate": tax},
            "slippage": {"bps": slippage},
        }:
            return CostModel(*map(float, (base_rate, discount, tax, slippage)))
    raise ConfigError(
        f"{path}: expected brokerage.base_rate, brokerage.discount_multiplier, "
        "tax.sell_tax_rate and slippage.bps"
    )
