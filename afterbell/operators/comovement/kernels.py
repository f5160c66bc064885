"""NumPy kernels that run on executors, over Arrow tables of ``ticker``, ``days`` and ``moves``."""

import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value, so executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TileKernel = Callable[[tuple, pa.Table, pa.Table], pa.Table]

MIN_COMMON_DAYS = 60
# Below this fraction of the raw sum of squares, catastrophic cancellation makes variance unreliable.
_CANCELLATION_THRESHOLD = 1e-4
_MATMUL_CHUNK_ROWS = 256


def _get_tickers(histories: pa.Table) -> np.ndarray:
    return histories["ticker"].to_numpy(zero_copy_only=False)


def _to_dense_matrix(
    histories: pa.Table | pa.RecordBatch, days: np.ndarray
) -> np.ndarray:
    """Build a dense matrix of tickers by ``days``, with NaN for missing returns."""
    matrix = np.full((histories.num_rows, len(days)), np.nan)
    row_idx = np.repeat(
        np.arange(histories.num_rows), pc.list_value_length(histories["days"])
    )
    col_by_day_offset = np.searchsorted(days, np.arange(days[0], days[-1] + 1))
    col_idx = col_by_day_offset[
        np.asarray(pc.list_flatten(histories["days"])) - days[0]
    ]
    matrix[row_idx, col_idx] = pc.list_flatten(histories["moves"])
    return matrix


def _center_rows(matrix: np.ndarray) -> np.ndarray:
    return np.nan_to_num(matrix - np.nanmean(matrix, axis=1, keepdims=True))


def _two_pass_correlation(series: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Correlate ``series`` with each row of ``others``, centering each pair on its common days."""
    x = np.where(np.isnan(others), np.nan, series)
    y = np.where(np.isnan(series), np.nan, others)
    has_variance = (np.nanmax(x, 1) > np.nanmin(x, 1)) & (
        np.nanmax(y, 1) > np.nanmin(y, 1)
    )
    x, y = _center_rows(x), _center_rows(y)
    return np.where(
        has_variance, (x * y).sum(1) / np.sqrt((x * x).sum(1) * (y * y).sum(1)), np.nan
    )


def correlate(left: pa.Table, right: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return common day counts and Pearson correlations, as matrices of left by right tickers.

    Each correlation uses only the pair's common days. It is NaN if there are too few of them, or if
    either ticker's returns are constant over them.
    """
    days = np.union1d(
        *(pc.unique(pc.list_flatten(side["days"])) for side in (left, right))
    )
    raw_x = _to_dense_matrix(left, days)
    raw_y = _to_dense_matrix(right, days)
    x, y = _center_rows(raw_x), _center_rows(raw_y).T
    mask_x = 1.0 * ~np.isnan(raw_x)
    mask_y = 1.0 * ~np.isnan(raw_y).T
    n_common = mask_x @ mask_y
    has_min_days = n_common >= MIN_COMMON_DAYS
    with np.errstate(divide="ignore", invalid="ignore"):
        sum_x = x @ mask_y
        sum_y = mask_x @ y
        sum_sq_x = x**2 @ mask_y
        sum_sq_y = mask_x @ y**2
        m2_x = sum_sq_x - sum_x**2 / n_common
        m2_y = sum_sq_y - sum_y**2 / n_common
        corr = (x @ y - sum_x * sum_y / n_common) / np.sqrt(m2_x * m2_y)
        is_unstable = (m2_x <= _CANCELLATION_THRESHOLD * sum_sq_x) | (
            m2_y <= _CANCELLATION_THRESHOLD * sum_sq_y
        )
        for row, col_mask in enumerate(is_unstable & has_min_days):
            if col_mask.any():
                corr[row, col_mask] = _two_pass_correlation(raw_x[row], raw_y[col_mask])
    # Floating-point error depends on the tile's shape; round so equal correlations compare equal.
    return n_common.astype(np.int64), np.where(
        has_min_days, corr.round(12).clip(-1, 1), np.nan
    )


def make_grouped_kernel(kernel: TileKernel) -> Callable[[tuple, pa.Table], pa.Table]:
    """Wrap ``kernel`` for ``applyInArrow``, splitting each tile's rows by ``on_left``.

    A tile with an empty side produces no rows.
    """

    def apply_kernel(tile: tuple, table: pa.Table) -> pa.Table:
        left = table.filter(table["on_left"])
        right = table.filter(pc.invert(table["on_left"]))
        return (
            kernel(tile, left, right)
            if left.num_rows and right.num_rows
            else pa.table({})
        )

    return apply_kernel


def _unique_pair_mask(
    tile: tuple, left: pa.Table, right: pa.Table
) -> np.ndarray | bool:
    """Return a mask that excludes the duplicate pairs and self-pairs of a diagonal tile."""
    return (
        _get_tickers(left)[:, None] < _get_tickers(right)
        if tile[0] == tile[1]
        else True
    )


def pairs(tile: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
    """Return the correlation of each pair in the tile with at least ``MIN_COMMON_DAYS``."""
    n_common, corr = correlate(left, right)
    row_idx, col_idx = np.nonzero(
        (n_common >= MIN_COMMON_DAYS) & _unique_pair_mask(tile, left, right)
    )
    return pa.table(
        {
            "ticker": left["ticker"].take(row_idx),
            "peer": right["ticker"].take(col_idx),
            "n_days": n_common[row_idx, col_idx],
            "correlation": pa.array(corr[row_idx, col_idx], from_pandas=True),
        }
    )


def links(
    tile: tuple, left: pa.Table, right: pa.Table, *, threshold: float
) -> pa.Table:
    """Return each linked ticker's degree and component root (smallest ticker) within the tile.

    This preserves the tile's connectivity in one row per ticker, however dense the graph is.
    """
    row_idx, col_idx = np.nonzero(
        (correlate(left, right)[1] >= threshold) & _unique_pair_mask(tile, left, right)
    )
    tickers, node_ids = np.unique(
        np.append(_get_tickers(left), _get_tickers(right)), return_inverse=True
    )
    edges = np.stack([node_ids[row_idx], node_ids[left.num_rows + col_idx]])
    roots = np.arange(len(tickers))
    while (roots[edges[0]] != roots[edges[1]]).any():
        np.minimum.at(roots, roots[edges], roots[edges[::-1]])
        roots = roots[roots]
    n_links = np.bincount(edges.ravel(), minlength=len(tickers))
    return pa.table(
        {"ticker": tickers, "root": tickers[roots], "n_links": n_links}
    ).filter(n_links > 0)


def _top_peers_per_row(
    left: pa.Table, right: pa.Table, corr: np.ndarray, top: int
) -> pa.Table:
    top_idx = np.argsort(-corr, axis=1, kind="stable")[:, :top]
    row_idx, ranks = np.nonzero(~np.isnan(np.take_along_axis(corr, top_idx, axis=1)))
    col_idx = top_idx[row_idx, ranks]
    return pa.table(
        {
            "ticker": left["ticker"].take(row_idx),
            "peer": right["ticker"].take(col_idx),
            "correlation": corr[row_idx, col_idx],
        }
    )


def best_peers(tile: tuple, left: pa.Table, right: pa.Table, *, top: int) -> pa.Table:
    """Return each ticker's ``top`` most correlated peers from the other side of the tile."""
    left = left.sort_by("ticker")
    right = right.sort_by("ticker")
    corr = correlate(left, right)[1]
    corr[_get_tickers(left)[:, None] == _get_tickers(right)] = np.nan
    peer_tables = [_top_peers_per_row(left, right, corr, top)]
    if tile[0] != tile[1]:
        peer_tables.append(_top_peers_per_row(right, left, corr.T, top))
    return pa.concat_tables(peer_tables)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    centered = _center_rows(matrix)
    return centered / np.linalg.norm(centered, axis=1, keepdims=True)


def _iter_normalized_chunks(
    batches: Iterable[pa.RecordBatch], days: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, _MATMUL_CHUNK_ROWS):
            histories = batch.slice(start, _MATMUL_CHUNK_ROWS)
            yield histories, _normalize_rows(_to_dense_matrix(histories, days))


def gram_product(
    batches: Iterable[pa.RecordBatch], *, days: np.ndarray, vectors: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's partial sum of Z'Z @ ``vectors``, where Z holds unit-norm returns."""
    product = np.zeros_like(vectors)
    for _, normalized in _iter_normalized_chunks(batches, days):
        product += normalized.T @ (normalized @ vectors)
    columns = {f"v{index}": column for index, column in enumerate(product.T)}
    yield pa.record_batch({"day": days, **columns}).filter(product.any(axis=1))


def projections(
    batches: Iterable[pa.RecordBatch], *, days: np.ndarray, vector: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the dot product of each ticker's unit-norm returns with ``vector``."""
    for histories, normalized in _iter_normalized_chunks(batches, days):
        n_days = pc.list_value_length(histories["days"]).cast(pa.int64())
        yield pa.record_batch(
            {
                "ticker": histories["ticker"],
                "n_days": n_days,
                "loading": normalized @ vector,
            }
        )
