from datetime import date, datetime

from pyspark.sql.functions import col

from tests.helpers import make_df, collect_rows
from tillbeat.functions import dates, money, text


def evaluate(spark, function, values, value_type="string"):
    df = make_df(spark, [(value,) for value in values], f"value {value_type}")
    return dict(collect_rows(df.select("value", function("value"))))


def test_month_extraction_slices_without_validation(spark):
    order_cases = {
        "2021-01-05 00:00:00.0": "202101",
        "2021-1": "20211",
        "21": "21",
        "03/01/2022": "03/0/2",
    }
    order_cases |= {"": "", None: None}
    crime_cases = {
        "01/05/2021 10:00:00 AM": "202101",
        "unknown": "nun",
        "𝒜𝒜/05/2021": "2021𝒜𝒜",
        "": "",
        None: None,
    }
    assert evaluate(spark, dates.cut_order_month, order_cases) == order_cases
    assert evaluate(spark, dates.cut_crime_month, crime_cases) == crime_cases


def test_month_labels(spark):
    number_cases = {
        "202101": 202101,
        "000000": 0,
        "20211": None,
        "+20211": None,
        "202101\n": None,
        "２０２１０１": None,
    }
    unpadded_cases = {"202101": "20211", "202112": "202112", "000000": "00000"}
    assert evaluate(spark, dates.month_number, number_cases) == number_cases
    assert evaluate(spark, dates.unpadded_month, unpadded_cases) == unpadded_cases


def test_real_day_parses_only_valid_calendar_dates(spark):
    valid = {
        "2024-02-29 anything": date(2024, 2, 29),
        "2000-02-29": date(2000, 2, 29),
        "0001-01-01": date(1, 1, 1),
        "1582-10-10": date(1582, 10, 10),
        "9999-12-31": date(9999, 12, 31),
    }
    invalid = ["2023-02-29", "1900-02-29", "0000-01-01", "2023-04-31", "2023-13-01"]
    invalid += ["2023-1-1", " 2023-01-01", "2023-01-1 "]
    expected = valid | dict.fromkeys(
        [*invalid, "+2023-01-1", "2023-1-1T0", "２０２３-01-01", "2023", "", None]
    )
    assert evaluate(spark, dates.real_day, expected) == expected


def test_real_time_parses_12_hour_timestamps_without_time_zone(spark):
    valid = {
        "01/02/2023 12:00:01 AM": datetime(2023, 1, 2, 0, 0, 1),
        "01/02/2023 12:30:00 PM": datetime(2023, 1, 2, 12, 30),
        "12/31/9999 11:59:59 PM": datetime(9999, 12, 31, 23, 59, 59),
        "02/29/0004 01:00:00 AM": datetime(4, 2, 29, 1),
        "03/12/2023 02:30:00 AM": datetime(2023, 3, 12, 2, 30),
    }
    invalid_date_cases = [
        f"{day} 01:00:00 AM"
        for day in ("02/29/2023", "02/29/1900", "04/31/2023", "01/01/0000", "1/2/2023")
    ]
    invalid_times = (
        "00:00:00 AM",
        "13:00:00 PM",
        "01:00:60 AM",
        "01:00:00 am",
        "01:00:00 AM\n",
    )
    invalid_time_cases = [f"01/02/2023 {time}" for time in invalid_times]
    expected = valid | dict.fromkeys(
        [*invalid_date_cases, *invalid_time_cases, "01/02/2023", "", None]
    )
    assert evaluate(spark, dates.real_time, expected) == expected


def test_ntz_epoch_seconds_ignores_daylight_saving_time(spark):
    timestamps = [
        datetime(2023, 3, 12, 2, 30),
        datetime(2023, 11, 5, 1, 30),
        datetime(1, 1, 1),
    ]
    expected = {ts: (ts - datetime(1970, 1, 1)).total_seconds() for ts in timestamps}
    assert (
        evaluate(
            spark,
            lambda name: dates.ntz_epoch_seconds(col(name)),
            timestamps,
            "timestamp_ntz",
        )
        == expected
    )


def test_month_keys_from_dates(spark):
    expected = {
        date(2021, 1, 31): "202101",
        date(2021, 12, 1): "202112",
        date(7, 3, 1): "000703",
    }
    assert evaluate(spark, dates.month_key, expected, "date") == expected
    indices = evaluate(spark, dates.month_index, expected, "date")
    assert sorted(
        evaluate(spark, dates.month_index_key, indices.values(), "int").values()
    ) == sorted(expected.values())


def test_to_cents_rounds_half_away_from_zero(spark):
    expected = {
        0.1 + 0.2: 30,
        0.125: 13,
        -0.125: -13,
        1.005: 101,
        0.004: 0,
        19.99: 1999,
    }
    expected[-999_999_999.99] = -99_999_999_999
    assert evaluate(spark, money.to_cents, expected, "double") == expected


def test_cents_as_text_has_two_decimals_and_no_exponent(spark):
    expected = {
        125050: "1250.50",
        -25: "-0.25",
        0: "0.00",
        2**63 - 1: "92233720368547758.07",
    }
    assert evaluate(spark, money.cents_as_text, expected, "bigint") == expected


def test_folded_only_lowercases_ascii_and_trims_spaces(spark):
    expected = {
        "  Ann LEE ": "ann lee",
        "ZOË": "zoË",
        "\tA": "\ta",
        "İ": "İ",
        "  ": None,
        None: None,
    }
    assert evaluate(spark, text.folded, expected) == expected


def test_digits_as_id(spark):
    expected = {
        "0012": 12,
        " 12": None,
        "+12": None,
        "12\n": None,
        "9" * 30: None,
        "": None,
    }
    assert evaluate(spark, text.digits_as_id, expected) == expected
