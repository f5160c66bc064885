import json
from pathlib import Path

from afterbell import schemas
from afterbell.jobs import news as jobs
from afterbell.operators import news
from afterbell.sources.tables import MarketData
from afterbell.store.warehouse import PRICES
from tests.builders import (
    LANDED_AT,
    make_bars,
    day,
    make_df,
    make_sighting,
    values,
    write_tables,
)

HOLDINGS = [
    {"portfolio_id": n, "ticker": "1000", "qty": n, "avg_cost": 1} for n in (1, 2)
]


def test_load_polls_deduplicates_overlapping_batches_and_keeps_earliest_sighting(
    spark, warehouse
):
    first_batch = [
        make_sighting(5, "a"),
        make_sighting(6, "a", 30),
        make_sighting(7, ""),
    ]
    late_arriving_batch = [make_sighting(6, "a", 30), make_sighting(9, "a", -1)]
    for batch in (first_batch, first_batch, late_arriving_batch):
        jobs.load_polls(make_df(spark, schemas.NEWS, batch), warehouse)
    assert values(
        jobs.get_stories_with_counts(warehouse), "url", "news_id", "n_sightings"
    ) == [("a", 9, 3)]


def test_lowering_threshold_escalates_more_stories_without_duplicates(
    spark, warehouse, tmp_path
):
    news_rows = [
        make_sighting(1, "a", impact_score=8, tickers=["1000"]),
        make_sighting(2, "b", impact_score=5),
    ]
    data = MarketData(
        spark, write_tables(tmp_path / "data", holdings=HOLDINGS, news=news_rows)
    )
    stories = news.deduplicate_stories(data.news)
    assert values(jobs.escalate(stories, data, warehouse), "url") == ["a"]
    escalations = jobs.escalate(stories, data, warehouse, threshold=5)
    assert values(escalations, "url", "n_portfolios") == [("a", 2), ("b", 0)]


def test_writes_one_json_briefing_per_portfolio_under_report_date(
    spark, warehouse, tmp_path
):
    story = make_sighting(
        4, "a", published_at=LANDED_AT, impact_score=9, tickers=["1000"]
    )
    data = MarketData(
        spark, write_tables(tmp_path / "data", holdings=HOLDINGS, news=[story])
    )
    warehouse[PRICES].replace(make_df(spark, schemas.PRICES, make_bars([3] * 32)))
    jobs.write_briefings(news.deduplicate_stories(data.news), data, warehouse, day(31))
    files = Path(warehouse.root / "reports/2024-02-01/briefings").glob(
        "version=*/*.json"
    )
    briefings = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    actual = [
        (row["portfolio_id"], row["unrealized_pnl"], row["top_news_id"])
        for row in briefings
    ]
    assert sorted(actual) == [(1, 2, 4), (2, 4, 4)]
