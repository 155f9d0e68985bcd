"""Find each symbol's most correlated peers by daily return.

Each pair of symbols is compared only on overlapping days, so there is no fixed vector per symbol for a
nearest-neighbour index to use. The search is exact instead. Symbols are hashed into blocks of bounded size, and each
pair of blocks (a tile) is computed with a few matrix products in one task, which emits only each symbol's top peers.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.operators.ranking import top_n_per_group
from tallyfold.plans.stock.series import daily_returns
from tallyfold.sources.storage import materialize

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PEERS_SCHEMA = (
    "symbol string, peer_symbol string, shared_days bigint, correlation double"
)


def correlated_peers(
    quotes: DataFrame,
    num_peers: int = 5,
    min_days: int = 200,
    block_symbols: int = 1024,
) -> DataFrame:
    """Return each symbol's top `num_peers` peers by Pearson correlation of daily returns.

    A pair needs at least `min_days` overlapping days, over which neither series is constant.
    """
    # Each symbol's array is bounded by the number of trading days.
    series = materialize(
        daily_returns(quotes)
        .dropna(subset="daily_return")
        .groupBy("symbol")
        .agg(
            F.collect_list(
                F.struct(F.unix_date("trade_date").alias("day"), "daily_return")
            ).alias("days")
        )
        .where(F.size("days") >= min_days)
        .select("symbol", "days.day", "days.daily_return")
    )
    num_blocks = max(math.ceil(series.count() / block_symbols), 1)
    candidates = (
        series.withColumn("block", F.pmod(F.hash("symbol"), F.lit(num_blocks)))
        .withColumn("to_meet", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1))))
        .groupBy(F.least("block", "to_meet"), F.greatest("block", "to_meet"))
        .applyInPandas(
            lambda tile: _top_peers_in_tile(tile, num_peers, min_days), _PEERS_SCHEMA
        )
    )
    top_peers = top_n_per_group(
        candidates,
        "symbol",
        [F.desc("correlation"), "peer_symbol"],
        num_peers,
        "peer_rank",
    )
    return top_peers.select(
        "symbol", "peer_rank", "peer_symbol", "shared_days", "correlation"
    )


def _top_peers_in_tile(
    tile: pd.DataFrame, num_peers: int, min_days: int
) -> pd.DataFrame:
    """Return each symbol's top peers from the tile's other block, or from its own block in a single-block tile."""
    tile = tile.sort_values("symbol")
    symbols = tile["symbol"].to_numpy()
    row_idx = np.repeat(np.arange(len(tile)), tile["day"].map(len))
    days, col_idx = np.unique(np.concatenate(tile["day"].tolist()), return_inverse=True)
    returns = np.full((len(tile), len(days)), np.nan)
    returns[row_idx, col_idx] = np.concatenate(tile["daily_return"].tolist())

    left_idx = np.flatnonzero(tile["block"] <= tile["to_meet"])
    right_idx = np.flatnonzero(tile["block"] >= tile["to_meet"])
    shared_days, correlations = _pairwise_correlations(
        returns[left_idx], returns[right_idx]
    )
    correlations[(shared_days < min_days) | (left_idx[:, None] == right_idx)] = np.nan

    def select_top_peers(
        symbol_idx: np.ndarray,
        peer_idx: np.ndarray,
        counts: np.ndarray,
        scores: np.ndarray,
    ) -> pd.DataFrame:
        top_idx = np.argsort(-scores, axis=1, kind="stable")[:, :num_peers]
        cells = np.repeat(np.arange(len(symbol_idx)), top_idx.shape[1]), top_idx.ravel()
        pairs = {
            "symbol": symbols[symbol_idx[cells[0]]],
            "peer_symbol": symbols[peer_idx[cells[1]]],
        }
        return pd.DataFrame(
            {
                **pairs,
                "shared_days": counts[cells].astype(int),
                "correlation": scores[cells],
            }
        ).dropna()

    left_peers = select_top_peers(left_idx, right_idx, shared_days, correlations)
    return (
        left_peers
        if np.array_equal(left_idx, right_idx)
        else pd.concat(
            [
                left_peers,
                select_top_peers(right_idx, left_idx, shared_days.T, correlations.T),
            ]
        )
    )


def _pairwise_correlations(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each pair of rows, the number of columns where neither is NaN and the correlation over them.

    The correlation is NaN if either row is constant over those columns.
    """
    (x, mask_x), (y, mask_y) = (
        (np.nan_to_num(matrix), 1.0 - np.isnan(matrix)) for matrix in (left, right.T)
    )
    counts = mask_x @ mask_y
    sum_x = x @ mask_y
    sum_y = mask_x @ y

    def compute_scaled_variance(
        total: np.ndarray, sum_squares: np.ndarray
    ) -> np.ndarray:
        scaled_variance = counts * sum_squares - total**2
        return np.where(scaled_variance > 1e-12 * total**2, scaled_variance, np.nan)

    variance_products = compute_scaled_variance(
        sum_x, x**2 @ mask_y
    ) * compute_scaled_variance(sum_y, mask_x @ y**2)
    return counts, (
        (counts * (x @ y) - sum_x * sum_y) / np.sqrt(variance_products)
    ).clip(-1, 1)
