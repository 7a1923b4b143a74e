"""Line-level validation of manually created CSV demand uploads.

Spark's CSV reader tolerates stray quotes and does not report why it rejects a record. Uploads need
a status per line, so the line structure is checked with a regex and each field is validated
separately.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotflow.functions.rounding import MONEY
from depotflow.operators.calendar import NO_EVENT

FIELDS = (
    "demand_date",
    "sku_id",
    "warehouse_id",
    "demand_units",
    "sell_price",
    "event_name",
)

# A field is either fully quoted or contains no quotes or commas. Possessive quantifiers avoid
# backtracking and stack overflows on long lines.
_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^",]*+),'
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_UNITS_PATTERN = r"\A[0-9]{1,9}\z"
_PRICE_PATTERN = r"\A([0-9]{1,8}(\.[0-9]{1,2})?)?\z"


def parse_demand_lines(lines: DataFrame) -> DataFrame:
    """Drop headers, add a validation ``status`` and parse ``ok`` lines into typed ``FIELDS``."""
    text = F.concat(F.regexp_replace("line_text", r"\r\z", ""), F.lit(","))
    is_well_formed = text.rlike(rf"\A{_FIELD_PATTERN * len(FIELDS)}\z")
    fields = F.when(
        is_well_formed,
        F.transform(F.regexp_extract_all(text, F.lit(_FIELD_PATTERN)), _unquote),
    )
    # The explode blocks predicate pushdown, so filtering on status splits each line once
    # instead of once per check.
    split_lines = lines.filter(F.col("line_no") != 1).withColumn(
        "fields", F.explode(F.array(fields))
    )

    day, sku, warehouse, units, price, event = (
        F.col("fields")[i] for i in range(len(FIELDS))
    )
    status = (
        F.when(F.isnull("fields"), "bad_shape")
        .when(~day.rlike(_DATE_PATTERN) | day.try_cast("date").isNull(), "bad_date")
        .when((sku == "") | (warehouse == ""), "missing_key")
        .when(~units.rlike(_UNITS_PATTERN), "bad_units")
        .when(~price.rlike(_PRICE_PATTERN), "bad_price")
        .otherwise("ok")
    )
    typed_fields = (
        day.try_cast("date"),
        sku,
        warehouse,
        units.try_cast("bigint"),
        F.nullif(price, F.lit("")).try_cast(MONEY),
        F.when(event == "", NO_EVENT).otherwise(event),
    )
    is_valid = F.col("status") == "ok"
    return split_lines.withColumn("status", status).select(
        *lines.columns,
        "status",
        *(
            F.when(is_valid, value).alias(name)
            for name, value in zip(FIELDS, typed_fields, strict=True)
        ),
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)
