"""Load holdings files into the positions table."""

from pyspark.sql import DataFrame

from afterbell import schemas
from afterbell.operators import portfolio
from afterbell.store.warehouse import POSITIONS, Warehouse


def load_positions(holdings: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the positions table with the rows of all valid files; return the invalid rows.

    A partial portfolio would give misleading totals, so one invalid row rejects its whole file.
    If ``holdings`` is empty, the table is left unchanged.
    """
    schemas.assert_schema(holdings, schemas.HOLDINGS, "holdings")
    invalid_df = warehouse.publish(
        "rejected_holdings", portfolio.find_invalid_holdings(holdings), POSITIONS.key
    )
    if not holdings.isEmpty():
        rejected_ids = invalid_df.select("portfolio_id").distinct()
        valid_df = holdings.join(rejected_ids, "portfolio_id", "left_anti")
        warehouse[POSITIONS].replace(valid_df.to(POSITIONS.schema))
    return invalid_df
