"""Tests for demand pattern classification at and around the thresholds."""

from depotflow.operators.patterns import classify_demand_patterns
from tests.support import make_demand_df, index_by_key


def test_node_at_threshold_is_classified_as_above_it():
    series = {
        "smooth": [4, 16, 4, 16, 0, None],
        "erratic": [3, 17],
        "intermittent": [5] * 25 + [0] * 8,
        "lumpy": [3, 0, 17],
        "no_sales": [0, 0],
    }
    patterns = index_by_key(classify_demand_patterns(make_demand_df(series)), "sku_id")
    assert {sku: row.demand_pattern for sku, row in patterns.items()} == {
        sku: sku for sku in series
    }
    assert patterns["smooth"][2:6] == (5, 4, 1.25, 0.36)
    assert (
        patterns["intermittent"].days_per_sale,
        patterns["erratic"].size_cv_squared,
    ) == (1.32, 0.49)
    assert patterns["no_sales"][2:6] == (2, 0, None, None)
