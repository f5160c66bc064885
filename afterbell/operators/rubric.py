"""Headline scoring with a paid language model, subject to a daily spending cap.

The library does not include a model client. It either calls a user-supplied function or replays
recorded calls.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields
from pathlib import Path
from typing import Self

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    forall,
    from_json,
    lit,
    octet_length,
    pandas_udf,
    regexp_replace,
    when,
)

from afterbell.config import DEFAULTS, load_document, require_keys
from afterbell.functions.numeric import or_zero
from afterbell.functions.text import is_ticker, strip
from afterbell.operators.keyed import latest_per_key
from afterbell.operators.news import HIGHEST_SCORE, LOWEST_SCORE
from afterbell.operators.ordered import SUM, OrderedGroups

# Decimal sums are order-independent, so a retried task reaches the spending cap at the same story.
_MONEY_TYPE = "decimal(18,6)"
_VERDICT_SCHEMA = (
    "category string, impact_score int, tickers array<string>, rationale string"
)
_OPENING_FENCE_PATTERN = r"\A\s*```[a-z]*"


@dataclass(frozen=True)
class Rubric:
    """Scoring configuration: prompt content, token prices and the daily spending cap."""

    categories: Sequence[str]
    guidance: str
    daily_cap: float
    input_token_price: float
    output_token_price: float
    max_output_tokens: int

    @classmethod
    def load(cls, path: str | Path = DEFAULTS / "rubric.json") -> Self:
        """Load a rubric from a file whose keys exactly match this class's fields."""
        return cls(
            **require_keys(
                load_document(path), str(path), [f.name for f in fields(cls)]
            )
        )

    def prompt(self) -> Column:
        """Build the prompt for each row's ``headline``."""
        instructions = (
            f"Answer with one JSON object: category (one of {', '.join(self.categories)}), "
            f"impact_score ({LOWEST_SCORE} to {HIGHEST_SCORE}), tickers (a list of four-digit "
            f"codes) and rationale (one sentence). {self.guidance} Headline:"
        )
        return concat_ws("\n", lit(instructions), "headline")

    def cost(self, input_tokens: Column, output_tokens: Column) -> Column:
        """Compute the cost of a call, using the upper bound for any null or negative token count."""
        billed_input = when(input_tokens >= 0, input_tokens).otherwise(
            octet_length(self.prompt())
        )
        billed_output = when(output_tokens >= 0, output_tokens).otherwise(
            self.max_output_tokens
        )
        return (
            billed_input * self.input_token_price
            + billed_output * self.output_token_price
        ).cast(_MONEY_TYPE)

    def verdict(self, response: Column) -> Column:
        """Parse a model response into a struct, or null if it fails validation against the rubric."""
        parsed = from_json(
            regexp_replace(response, _OPENING_FENCE_PATTERN, ""), _VERDICT_SCHEMA
        )
        is_valid = (
            parsed["category"].isin(*self.categories)
            & parsed["impact_score"].between(LOWEST_SCORE, HIGHEST_SCORE)
            & forall(parsed["tickers"], is_ticker)
        )
        return when(is_valid, parsed.withField("rationale", strip(parsed["rationale"])))


@dataclass(frozen=True)
class LiveModel:
    """A model called on the executors; ``ask`` returns a response or None per prompt in a batch."""

    ask: Callable[[Sequence[str]], Sequence[str | None]]

    def priced(self, stories: DataFrame, rubric: Rubric) -> DataFrame:
        """Add a ``cost`` column with the maximum cost of scoring each story."""
        return stories.withColumn("cost", rubric.cost(lit(None), lit(None)))

    def answers(self, stories: DataFrame, rubric: Rubric) -> DataFrame:
        """Return each story's ``url`` and ``answer``. Every evaluation repeats the paid calls."""
        ask = self.ask

        @pandas_udf("string")
        def call_model(prompts: pd.Series) -> pd.Series:
            return pd.Series(ask(prompts.tolist()), dtype=object)

        return stories.select("url", call_model(rubric.prompt()).alias("answer"))


@dataclass(frozen=True)
class RecordedModel:
    """A model that replays the latest recorded call per ``news_id`` at its billed cost."""

    replies: DataFrame

    def priced(self, stories: DataFrame, rubric: Rubric) -> DataFrame:
        """Return the stories whose first occurrence has a recorded reply, with its ``cost``."""
        stories_with_replies = stories.join(
            latest_per_key(self.replies, ["news_id"], "reply_id"), "news_id"
        )
        billed_cost = rubric.cost(col("input_tokens"), col("output_tokens"))
        return stories_with_replies.withColumn("cost", billed_cost)

    def answers(self, stories: DataFrame, rubric: Rubric) -> DataFrame:
        """Return the ``url`` and recorded ``answer`` for stories produced by :meth:`priced`."""
        return stories.select("url", col("body").alias("answer"))


LanguageModel = LiveModel | RecordedModel


def apply_spending_cap(
    priced_stories: DataFrame, prior_calls: DataFrame, rubric: Rubric
) -> DataFrame:
    """Return the stories that fit in the budget remaining for their ``day`` after ``prior_calls``.

    Stories are accepted in arrival order until one would exceed the cap. A story that costs more
    than the entire daily cap is skipped, so that it does not block the rest of that day's stories.
    """
    eligible_stories = priced_stories.where(col("cost") <= rubric.daily_cap)
    daily_queues = OrderedGroups.of(
        eligible_stories, ["day"], ["fetched_at", "news_id"]
    )
    daily_spend = prior_calls.groupBy("day").agg(
        F.sum(col("cost").cast(_MONEY_TYPE)).alias("spent")
    )
    return (
        daily_queues.preceding("ahead", SUM, col("cost"))
        .rows.join(broadcast(daily_spend), "day", "left")
        .where(or_zero("spent") + or_zero("ahead") + col("cost") <= rubric.daily_cap)
        .select(priced_stories.columns)
    )
