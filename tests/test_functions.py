from datetime import date, datetime, timedelta

from pyspark.sql.functions import col

from kithgraph.functions.dates import age_on, next_birthday, utc_floor, utc_month
from kithgraph.functions.parsing import parse_date, parse_id
from tests.networks import LARGEST_ID, SMALLEST_ID, make_df
from tests.support import index_by_first_column

VALUE = "value"


def assert_expression_results(spark, data_type, expression, expected):
    input_df = make_df(spark, f"{VALUE} {data_type}", [(value,) for value in expected])
    assert (
        index_by_first_column(input_df.select(VALUE, expression.alias("result")))
        == expected
    )


def test_parse_id(spark):
    valid = {"007": 7, " +7 ": 7, "-0": 0, "0" * 30 + "1": 1}
    valid |= {str(limit): limit for limit in (LARGEST_ID, SMALLEST_ID)}
    invalid = [
        "",
        " ",
        "7.0",
        "7L",
        "1e3",
        "0x7",
        "+-7",
        "7 7",
        "\t7",
        "7\n",
        "１２",
        str(LARGEST_ID + 1),
        None,
    ]
    assert_expression_results(
        spark, "STRING", parse_id(col(VALUE)), valid | dict.fromkeys(invalid)
    )


def test_parse_date(spark):
    valid = {
        "2/29/2000": date(2000, 2, 29),
        "02/05/1985": date(1985, 2, 5),
        "1/1/0001": date(1, 1, 1),
    }
    invalid = [
        "2/29/1900",
        "0/1/1990",
        "4/2/90",
        "1990-04-02",
        "4/2/1990 ",
        "004/2/1990",
        "1/1/0000",
        "",
    ]
    assert_expression_results(
        spark, "STRING", parse_date(col(VALUE)), valid | dict.fromkeys(invalid)
    )


def test_age_increments_on_birthday(spark):
    ages = {
        date(1990, 2, 28): 29,
        date(1990, 3, 1): 28,
        date(2000, 2, 29): 18,
        date(2019, 6, 1): -1,
    }
    assert_expression_results(
        spark, "DATE", age_on(VALUE, date(2019, 2, 28)), ages | {None: None}
    )
    assert_expression_results(
        spark, "DATE", age_on(VALUE, date(2020, 2, 29)), {date(2000, 2, 29): 20}
    )


def test_next_birthday_handles_year_rollover(spark):
    birthdays = {
        date(1990, 12, 30): date(2018, 12, 30),
        date(2000, 2, 29): date(2019, 3, 1),
    }
    assert_expression_results(
        spark, "DATE", next_birthday(VALUE, date(2018, 12, 30)), birthdays
    )
    assert_expression_results(
        spark,
        "DATE",
        next_birthday(VALUE, date(2019, 3, 2)),
        {date(2000, 2, 29): date(2020, 2, 29)},
    )


def test_timestamps_are_truncated_in_utc(spark):
    month_end = datetime(2019, 1, 31, 23, 59, 59, 999999)
    before_epoch = datetime(1969, 12, 31, 23, 30)
    assert_expression_results(
        spark,
        "TIMESTAMP",
        utc_month(VALUE),
        {month_end: date(2019, 1, 1), before_epoch: date(1969, 12, 1)},
    )
    hours = {
        month_end: datetime(2019, 1, 31, 23),
        before_epoch: datetime(1969, 12, 31, 23),
    }
    assert_expression_results(
        spark, "TIMESTAMP", utc_floor(VALUE, timedelta(hours=1)), hours
    )
