"""Tests for validating uploaded CSV lines. All lines are synthetic, and most are deliberately malformed."""

from datetime import date
from decimal import Decimal

from depotflow.operators.uploads import FIELDS, parse_demand_lines
from depotflow.sources.schemas import DEMAND_FILE_LINES
from tests.support import make_df, index_by_key, to_value_map

EXPECTED_STATUS_BY_LINE = {
    "2024-02-29,K,W,3,1.5,\r": "ok",
    '2024-02-29,K,W,3,1.5,"' + 'a""b,' * 20_000 + '"': "ok",
    None: "bad_shape",
    "": "bad_shape",
    "2024-02-29;K;W;3;1.5;": "bad_shape",
    "2024-02-29,K,W,3,1.5,,extra": "bad_shape",
    '2024-02-29,"K"x,W,3,1.5,': "bad_shape",
    '2024-02-29,K,W,3,1.5,"' + "open," * 20_000: "bad_shape",
    "2023-02-29,,W,x,1.5,": "bad_date",
    " 2024-02-29,K,W,3,1.5,": "bad_date",
    '2024-02-29,K,"",x,1.5,': "missing_key",
    '2024-02-29,K,W,"1,200",x,': "bad_units",
    "2024-02-29,K,W,1000000000,1,": "bad_units",
    "2024-02-29,K,W,3\n,1,": "bad_units",
    "2024-02-29,K,W,3,.5,": "bad_price",
    "2024-02-29,K,W,3,NaN,": "bad_price",
}


def parse_lines(*lines):
    rows = [
        (n, "upload.csv", n, line) for n, line in enumerate(["header", *lines], start=1)
    ]
    return parse_demand_lines(make_df(DEMAND_FILE_LINES, rows))


def test_status_reports_first_validation_failure():
    assert (
        to_value_map(parse_lines(*EXPECTED_STATUS_BY_LINE), "line_text", "status")
        == EXPECTED_STATUS_BY_LINE
    )


def test_valid_lines_are_parsed_to_typed_fields_without_trimming():
    parsed_df = parse_lines(
        '"2024-01-05", K,"W,1",007,,"A ""big"" day"',
        "2024-01-05,K,W,0,2,",
        "x,K,W,0,2,",
    )
    assert {
        n: row[1:]
        for n, row in index_by_key(
            parsed_df.select("line_no", *FIELDS), "line_no"
        ).items()
    } == {
        2: (date(2024, 1, 5), " K", "W,1", 7, None, 'A "big" day'),
        3: (date(2024, 1, 5), "K", "W", 0, Decimal("2.00"), "None"),
        4: (None,) * 6,
    }
