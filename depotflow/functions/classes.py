"""Threshold-based ABC/XYZ classification and lookup expressions."""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive upper bounds on cumulative revenue share for classes A and B.
ABC_CUTS = (Decimal("0.80"), Decimal("0.95"))
# Inclusive upper bounds on the coefficient of variation for classes X and Y.
XYZ_CUTS = (Decimal("0.55"), Decimal("0.95"))


def abc_class(
    cumulative_share: Column, thresholds: Sequence[Decimal] = ABC_CUTS
) -> Column:
    """Classify by cumulative revenue share, from A (top products) to C (long tail or null)."""
    return _classify_by_thresholds(cumulative_share, thresholds, "ABC")


def xyz_class(cv: Column, thresholds: Sequence[Decimal] = XYZ_CUTS) -> Column:
    """Classify demand by coefficient of variation, from X (stable) to Z (erratic or null)."""
    return _classify_by_thresholds(cv, thresholds, "XYZ")


def map_lookup(key: Column, mapping: Mapping) -> Column:
    """Look up ``key`` in a small literal map, returning null if it is missing."""
    entries = [F.lit(item) for entry in mapping.items() for item in entry]
    return F.try_element_at(F.create_map(*entries), key)


def _classify_by_thresholds(
    value: Column, thresholds: Sequence[Decimal], labels: str
) -> Column:
    low, high = thresholds
    return (
        F.when(value <= low, labels[0])
        .when(value <= high, labels[1])
        .otherwise(labels[2])
    )
