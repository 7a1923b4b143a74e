"""Simulate stock levels and costs for an ordering policy over historical demand.

Each policy is a row of the policy table. Amounts are stored as integer cents, and holding cost as
mills (tenths of a cent), so all rounding is exact.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from depotflow.functions.inventory import DAYS_PER_YEAR
from depotflow.functions.series import apply_in_blocks, to_lists, to_matrix

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_DAILY_FIELDS = (
    "received",
    "fulfilled",
    "on_hand",
    "placed",
    "on_order",
    "holding_mills",
    "total_cents",
)
_SUM_FIELDS = ("received", "fulfilled", "lost", "stockouts", "orders", "total_cents")
_CLOSING_FIELDS = ("on_hand", "on_order")
_BLOCK_SIZE = 1024

# Converts cents times basis points per year to mills per day.
_HOLDING_DIVISOR = DAYS_PER_YEAR * 1000


def daily_flow(units: Column, lead_days: Column) -> Column:
    """Simulate the row's policy and return a struct of arrays with one entry per day of ``units``.

    ``lead_days`` is also an array, giving the lead time of an order placed on each day.
    """

    def simulate_block(
        series: pa.Array, lead_times: pa.Array, policy_params: pa.Array
    ) -> pa.Array:
        demand, lengths = to_matrix(series, np.int64)
        flow = _simulate_flow(demand, to_matrix(lead_times, np.int64)[0], policy_params)
        return pa.StructArray.from_arrays(
            [to_lists(flow[name], lengths) for name in _DAILY_FIELDS], _DAILY_FIELDS
        )

    @F.arrow_udf(", ".join(f"{name} array<bigint>" for name in _DAILY_FIELDS))
    def daily_stock_flow(
        series: pa.Array, lead_times: pa.Array, policy_params: pa.Array
    ) -> pa.Array:
        return apply_in_blocks(
            simulate_block, _BLOCK_SIZE, series, lead_times, policy_params
        )

    return daily_stock_flow(units, lead_days, _policy_params())


def total_flow(units: Column, lead_days: Column) -> Column:
    """Return a struct of ``daily_flow`` totals and closing stock for a constant lead time."""

    def simulate_block(
        series: pa.Array, lead_time: pa.Array, policy_params: pa.Array
    ) -> pa.Array:
        demand, lengths = to_matrix(series, np.int64)
        flow = _simulate_flow(
            demand, np.broadcast_to(lead_time.to_numpy(), demand.shape), policy_params
        )
        valid_mask = np.arange(len(demand))[:, None] < lengths
        sums = [(flow[name] * valid_mask).sum(axis=0) for name in _SUM_FIELDS]
        closing_stock = [
            flow[name][lengths - 1, np.arange(len(lengths))] for name in _CLOSING_FIELDS
        ]
        return pa.StructArray.from_arrays(
            sums + closing_stock, _SUM_FIELDS + _CLOSING_FIELDS
        )

    @F.arrow_udf(", ".join(f"{name} bigint" for name in _SUM_FIELDS + _CLOSING_FIELDS))
    def total_stock_flow(
        series: pa.Array, lead_time: pa.Array, policy_params: pa.Array
    ) -> pa.Array:
        return apply_in_blocks(
            simulate_block, _BLOCK_SIZE, series, lead_time, policy_params
        )

    return total_stock_flow(units, lead_days, _policy_params())


def _policy_params() -> Column:
    integer_params = {
        "opening_stock": F.col("opening_stock"),
        "reorder_point": F.col("reorder_point"),
        "order_qty": F.col("order_qty"),
        "yearly_holding": F.col("unit_cost") * F.col("holding_rate") * 1_000_000,
        "ordering_cents": F.col("fixed_ordering_cost") * 100,
        "penalty_cents": F.col("stockout_penalty") * 100,
    }
    return F.struct(
        *(value.cast("bigint").alias(name) for name, value in integer_params.items())
    )


def _simulate_flow(
    demand: np.ndarray, lead_times: np.ndarray, policy_params: pa.Array
) -> dict[str, np.ndarray]:
    """Return (steps, series) matrices of stock movements and costs under a lost-sales model."""
    policy = {
        field.name: policy_params.field(field.name).to_numpy()
        for field in policy_params.type
    }
    num_steps, num_series = demand.shape
    series_indices = np.arange(num_series)
    # The extra row collects deliveries scheduled after the last day.
    scheduled_receipts = np.zeros((num_steps + 1, num_series), np.int64)
    fulfilled = np.empty_like(demand)
    placed = np.empty_like(demand)
    stock = policy["opening_stock"].copy()
    position = policy["opening_stock"].copy()
    for step in range(num_steps):
        stock += scheduled_receipts[step]
        fulfilled[step] = np.minimum(stock, demand[step])
        stock -= fulfilled[step]
        position -= fulfilled[step]
        placed[step] = (position <= policy["reorder_point"]) * policy["order_qty"]
        position += placed[step]
        scheduled_receipts[
            step + np.minimum(lead_times[step], num_steps - step), series_indices
        ] += placed[step]

    received = scheduled_receipts[:num_steps]
    lost_sales = demand - fulfilled
    has_order = placed > 0
    on_hand = policy["opening_stock"] + np.cumsum(received - fulfilled, axis=0)
    holding_mills = _scale_half_even(
        on_hand, policy["yearly_holding"], _HOLDING_DIVISOR
    )
    order_and_penalty_cents = (
        has_order * policy["ordering_cents"] + lost_sales * policy["penalty_cents"]
    )
    return {
        "received": received,
        "fulfilled": fulfilled,
        "lost": lost_sales,
        "stockouts": lost_sales > 0,
        "on_hand": on_hand,
        "placed": placed,
        "orders": has_order,
        "on_order": np.cumsum(placed - received, axis=0),
        "holding_mills": holding_mills,
        "total_cents": _scale_half_even(
            holding_mills + 10 * order_and_penalty_cents, 1, 10
        ),
    }


def _scale_half_even(
    amount: np.ndarray, factor: np.ndarray | int, divisor: int
) -> np.ndarray:
    """Round ``amount * factor / divisor`` half to even, avoiding overflow in the full product."""
    factor_quotient, factor_remainder = divmod(factor, divisor)
    quotient, remainder = np.divmod(amount * factor_remainder, divisor)
    quotient += amount * factor_quotient
    return quotient + (2 * remainder + (quotient & 1) > divisor)
