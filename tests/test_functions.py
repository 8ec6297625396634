import math
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import col

from formbook.functions.geo import great_circle_km
from formbook.functions.parsing import (
    csv_fields,
    parse_decimal,
    parse_integer,
    parse_time,
)
from formbook.functions.probability import is_correct, log_loss, logistic, percentage
from formbook.functions.times import week_calendar, whole_days_between
from formbook.workspace import create_literal_df


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates a column function on rows of arguments with the given data types."""

    def evaluate(column_fn, dtypes, rows):
        schema = ", ".join(
            f"c{index} {dtype}" for index, dtype in enumerate(dtypes.split())
        )
        df = create_literal_df(
            spark, [row if isinstance(row, tuple) else (row,) for row in rows], schema
        )
        return [row[0] for row in df.select(column_fn(*map(col, df.columns))).collect()]

    return evaluate


def test_parse_time_accepts_only_supported_formats(apply):
    cases = {
        "2023-09-10": datetime(2023, 9, 10),
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
    }
    invalid_dates = [
        "2023-11-31",
        "2023-9-10",
        "2023",
        "13:30",
        " 2023-09-10",
        "2023-09-10 24:00:00",
        "TBD",
        "",
        None,
    ]
    assert apply(parse_time, "string", [*cases, *invalid_dates]) == [
        *cases.values(),
        *[None] * len(invalid_dates),
    ]


def test_numeric_parsing_is_strict(apply):
    decimals = {
        " -1.5 ": -1.5,
        "+.5e1": 5.0,
        "3.": 3.0,
        "1e999": None,
        "NaN": None,
        "3,43": None,
        "1d": None,
        "": None,
    }
    assert apply(parse_decimal, "string", decimals) == list(decimals.values())
    integers = {"07": 7, "-3": -3, "3.0": None, "wk3": None, "99999999999": None}
    assert apply(parse_integer, "string", integers) == list(integers.values())


def test_csv_fields(apply):
    cases = {
        "a, b ,,": ["a", "b", None, None],
        '"x, ""y""", " z ","",""""': ['x, "y"', "z", None, '"'],
        'a,"open': None,
        '"' + '""' * 20_000 + '",end': ['"' * 20_000, "end"],
    }
    assert apply(csv_fields, "string", cases) == list(cases.values())


def test_whole_days_between_uses_wall_clock_time(apply):
    cases = {
        (datetime(2023, 9, 10, 20), datetime(2023, 9, 17, 13)): 6,
        (datetime(2025, 3, 2, 3), datetime(2025, 3, 9, 2, 30)): 6,
        (datetime(2025, 3, 8, 12), datetime(2025, 3, 9, 12)): 1,
        (datetime(2023, 10, 1), datetime(2024, 9, 8)): 343,
        (None, datetime(2024, 9, 8)): None,
    }
    assert apply(whole_days_between, "timestamp_ntz timestamp_ntz", cases) == list(
        cases.values()
    )


def test_week_calendar(apply):
    assert apply(week_calendar, "int int", [(2023, 1), (2023, None)]) == [
        datetime(2023, 1, 8),
        datetime(2023, 1, 1),
    ]


def test_great_circle_distances(apply):
    cases = {
        (0, 0, 0, 90): 10007.543398,
        (0, 179.5, 0, -179.5): 111.194927,
        (10, 20, -10, -160): 20015.086796,
        (48.1, 11.6, 48.1, 11.6): 0,
    }
    assert apply(great_circle_km, "double " * 4, cases) == pytest.approx(
        list(cases.values()), rel=1e-7
    )
    assert apply(great_circle_km, "double " * 4, [(0, None, 0, 0)]) == [None]


def test_log_loss_is_finite_and_even_odds_predict_home_win(apply):
    predictions_and_labels = [(0.0, 1), (1.0, 0), (0.5, 1), (0.5, 0)]
    assert apply(log_loss, "double int", predictions_and_labels) == pytest.approx(
        [36.043653, 36.043653, math.log(2), math.log(2)]
    )
    assert apply(is_correct, "double int", predictions_and_labels) == [
        False,
        False,
        True,
        False,
    ]
    assert apply(logistic, "double", [-1e6, 0.0, 1e6]) == [0.0, 0.5, 1.0]


def test_percentage_rounds_half_to_even(apply):
    midpoints = np.arange(5005, 10000, 10) / 10000
    assert (
        apply(percentage, "double", midpoints.tolist())
        == (midpoints * 100).round(1).tolist()
    )
