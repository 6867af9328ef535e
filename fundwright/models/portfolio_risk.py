"""Historical simulation: apply every market day's returns to each investor's current portfolio.

P&L is needed per investor and day, so each scheme's returns are packed into one array and aggregated with
NumPy. Investors are partitioned into one group per core, and a return history is shuffled once to each group
that holds the scheme rather than once per holding. An investor's holdings stream through a single task,
which keeps only their running sum.
"""

from __future__ import annotations

import sys
import tempfile
from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from fundwright.functions.sql import double, exprs
from fundwright.operators.frames import union_by_name
from fundwright.operators.joins import lookup
from fundwright.runtime import MeasuredFrame, checkpoint, checkpoint_with_stats

# Pickle the task function by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TAIL_PROBABILITY = Fraction(1, 20)
_HOLDINGS_BATCH_SIZE = 512


def compute_investor_tail_risk(positions: DataFrame, aligned: DataFrame) -> DataFrame:
    """Compute each investor's one-day 95% value at risk (VaR) and conditional VaR in rupees. Losses are negative.

    Only holdings in schemes with a price on every market date are covered. `undiversified_var_inr` is the sum
    of their standalone VaRs. All three measures are null if no holding is covered.
    """
    histories = checkpoint_with_stats(
        aligned.groupBy("amfi_code")
        .agg(
            *exprs(
                "count(*) = max(market_dates) AS complete",
                "array_compact(sort_array(collect_list(struct(nav_date, daily_return))).daily_return) AS returns",
                f"percentile(daily_return, {double(_TAIL_PROBABILITY)}) AS own_var",
            )
        )
        .filter("complete")
    )
    open_positions = positions.selectExpr(
        "investor_id", "amfi_code", "market_value_inr AS value"
    ).filter("value > 0")
    standalone_var = checkpoint_with_stats(histories.frame.drop("returns"))
    holdings = checkpoint(
        lookup(
            open_positions,
            standalone_var,
            ["amfi_code"],
            spread_by="investor_id",
            how="left",
        )
    )
    covered_df = holdings.filter("own_var IS NOT NULL").select(*open_positions.columns)
    tail_risk_df = _partition_by_investor_group(covered_df, histories).mapInArrow(
        _run_historical_simulation,
        "investor_id STRING, var_95_inr DOUBLE, cvar_95_inr DOUBLE",
    )
    return (
        holdings.groupBy("investor_id")
        .agg(
            *exprs(
                "count(complete) AS covered_schemes",
                "sum(IF(complete, value, 0)) AS covered_inr",
                "sum(IF(complete, 0, value)) AS uncovered_inr",
                "sum(value * own_var) AS undiversified",
            )
        )
        .join(tail_risk_df, "investor_id", "left")
        .selectExpr(
            "* EXCEPT (undiversified)", "undiversified AS undiversified_var_inr"
        )
    )


def _partition_by_investor_group(
    holdings: DataFrame, histories: MeasuredFrame
) -> DataFrame:
    """Build one partition per investor group: scheme `returns` sorted by code, then holdings sorted by investor.

    Investors with the same lowest scheme code are co-located, which reduces the number of histories a group needs.
    """
    num_groups = holdings.sparkSession.sparkContext.defaultParallelism
    # Range boundaries are sampled, so checkpoint to ensure that both downstream branches see the same partitioning.
    grouped_df = checkpoint(
        holdings.selectExpr(
            "*", "min(amfi_code) OVER (PARTITION BY investor_id) AS first_code"
        )
        .repartitionByRange(num_groups, "first_code", "investor_id")
        .selectExpr(*holdings.columns, "spark_partition_id() AS group_no")
    )
    group_histories = lookup(
        grouped_df.select("group_no", "amfi_code").distinct(),
        histories,
        ["amfi_code"],
        spread_by=None,
    )
    return (
        union_by_name(
            [grouped_df, group_histories.select("group_no", "amfi_code", "returns")]
        )
        .repartitionById(num_groups, col("group_no"))
        .sortWithinPartitions(isnull("returns"), "investor_id", "amfi_code")
    )


def _iter_daily_pnl(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield investor IDs and daily P&L for a group's holdings. Histories spill to disk, so they need not fit in memory."""
    with tempfile.TemporaryFile() as spill_file:
        scheme_codes, returns = [], None
        for batch in batches:
            holdings_start = len(batch) - batch["returns"].null_count
            if holdings_start:
                scheme_codes += batch["amfi_code"][:holdings_start].to_pylist()
                spill_file.write(batch["returns"].flatten().to_numpy().data)
                spill_file.flush()
            for start in range(holdings_start, len(batch), _HOLDINGS_BATCH_SIZE):
                if returns is None:
                    scheme_codes, returns = np.array(scheme_codes), np.memmap(
                        spill_file, np.float64, "r"
                    ).reshape(len(scheme_codes), -1)
                holdings = batch.slice(start, _HOLDINGS_BATCH_SIZE)
                pnl = np.asarray(returns)[
                    np.searchsorted(scheme_codes, holdings["amfi_code"].to_numpy())
                ]
                pnl *= holdings["value"].to_numpy()[:, None]
                yield holdings["investor_id"].to_numpy(zero_copy_only=False), pnl


def _run_historical_simulation(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum P&L per investor and yield tail metrics. A batch's last investor may continue in the next, so is carried over."""
    carryover = None
    for investor_ids, pnl in _iter_daily_pnl(batches):
        if carryover and carryover[0][0] == investor_ids[0]:
            pnl[0] += carryover[1][0]
        elif carryover:
            yield _compute_tail_metrics(*carryover)
        start_indices = np.flatnonzero(
            np.append(True, investor_ids[1:] != investor_ids[:-1])
        )
        investor_ids = investor_ids[start_indices]
        pnl = np.add.reduceat(pnl, start_indices)
        carryover = investor_ids[-1:], pnl[-1:].copy()
        yield _compute_tail_metrics(investor_ids[:-1], pnl[:-1])
    if carryover:
        yield _compute_tail_metrics(*carryover)


def _compute_tail_metrics(investor_ids: np.ndarray, pnl: np.ndarray) -> pa.RecordBatch:
    lower_rank, fraction = divmod((pnl.shape[1] - 1) * _TAIL_PROBABILITY, 1)
    upper_rank = lower_rank + (fraction > 0)
    low, high = np.partition(pnl, [lower_rank, upper_rank])[
        :, [lower_rank, upper_rank]
    ].T
    value_at_risk = low + (high - low) * float(fraction)
    conditional_var = np.minimum(
        np.mean(pnl, axis=1, where=pnl <= low[:, None]), value_at_risk
    )
    columns = {
        "investor_id": pa.array(investor_ids, pa.string()),
        "var_95_inr": value_at_risk,
        "cvar_95_inr": conditional_var,
    }
    return pa.record_batch(columns)
