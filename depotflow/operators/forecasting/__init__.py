"""Demand forecasts and their evaluation.

Every model returns ``forecast_date``, ``sku_id``, ``warehouse_id``, ``actual_units`` and
``forecast_units`` for the holdout rows of each node with history before the cutoff.
"""
