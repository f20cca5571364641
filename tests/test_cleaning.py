"""The cleaning rules. All the damaged text here is made up for the tests."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from gaugehouse.catalog import DEFAULT_FEEDS, parse_feed_list
from gaugehouse.functions.text import format_byte_size
from gaugehouse.operators import cleaning
from gaugehouse.policy import Policy
from gaugehouse.session import literal_frame
from gaugehouse.tables import FEED_RECORDS
from tests.support import build_df, collect_column, collect_sorted_rows


def collect_cleaned_column(spark, column: str, rows: list[dict]) -> list:
    records_df = build_df(spark, FEED_RECORDS, *rows)
    return collect_column(
        cleaning.clean_records(records_df, "record_id"), column, by="record_id"
    )


def test_feed_list_preserves_order_and_uses_defaults_when_blank():
    assert parse_feed_list(" \t") == parse_feed_list(" , ") == DEFAULT_FEEDS
    assert parse_feed_list(" wind-speed, ,rainfall,wind-speed,") == (
        "wind-speed",
        "rainfall",
    )


@pytest.mark.parametrize("setting", ["rain fall", "a/b", "régn", "x;y"])
def test_rejects_unsafe_feed_names(setting):
    with pytest.raises(ValueError):
        parse_feed_list(setting)


def test_parses_only_finite_ascii_decimals(spark):
    numbers = {
        "+1": 1,
        ".5": 0.5,
        "7.": 7,
        "1e3": 1000,
        "\t2.5\N{NO-BREAK SPACE}\n": 2.5,
    }
    numbers |= {"-1E-2": -0.01, "1e308": 1e308, "0.1234567890123": 0.1234567890123}
    invalid = [
        None,
        "",
        "-",
        ".",
        "n/a",
        "1,5",
        "25F",
        "1d",
        "0x1p3",
        "nan",
        "Infinity",
        "1e999",
    ]
    invalid += ["1_000", "\N{ARABIC-INDIC DIGIT ONE}", "1 2", "approx (5)", "9" * 400]
    cases = numbers | dict.fromkeys(invalid)
    rows = [{"requested": "rainfall", "value": text} for text in cases]
    assert collect_cleaned_column(spark, "value", rows) == list(cases.values())


def test_nullifies_sensor_faults_and_preserves_valid_zeros(spark):
    cases = {
        ("temperature", "0"): None,
        ("currentTemp", "-0.0"): None,
        ("heat-index", "0.0"): None,
        ("humidity", "0e5"): None,
        ("pressure", "0"): None,
        ("pressure", "-1"): None,
        ("temperature", "-1"): -1,
        ("temperature", "0.0004"): 0.0004,
        ("rainfall", "0"): 0,
        ("wind-speed", "0"): 0,
        ("Temperature", "0"): 0,
    }
    rows = [{"requested": feed, "value": text} for feed, text in cases]
    assert collect_cleaned_column(spark, "value", rows) == list(cases.values())


def test_outcome_reports_reason_for_null_value(spark):
    cases = {None: "missing", " null ": "missing", "N/a": "missing", "-": "missing"}
    cases |= {"--": "unparseable", "nan": "unparseable", "0": "fault", "1": "ok"}
    outcomes_df = cleaning.classify_values(
        build_df(spark, FEED_RECORDS, *({"value": t} for t in cases))
    )
    assert collect_column(outcomes_df, "outcome", by="record_id") == list(
        cases.values()
    )


def test_extracts_wind_degrees_from_first_parenthesized_number(spark):
    cases = {
        "SW (231.4°)": (231.4, "bracket"),
        "N (0°)": (0, "bracket"),
        "(var) NE (-40": (-40, "bracket"),
        "E (90°) gust (120°)": (90, "bracket"),
        "S (7.e2)": (7, "bracket"),
        " 400 ": (400, "plain"),
        "N ( 5)": (None, "none"),
        "N (.5)": (None, "none"),
        "SE": (None, "none"),
    }
    rows = [
        {"requested": "", "parameter": "wind_direction", "value": text}
        for text in cases
    ]
    degrees_df = cleaning.extract_wind_degrees(build_df(spark, FEED_RECORDS, *rows, {}))
    assert [row[1:] for row in collect_sorted_rows(degrees_df)] == list(cases.values())
    assert collect_cleaned_column(spark, "value", rows) == [
        degrees for degrees, _ in cases.values()
    ]


def test_requested_feed_overrides_record_parameter(spark):
    cases = {
        ("currentPres", "humidity"): "pressure",
        (None, "accumulated_rain_1h"): "rainfall",
        ("", "CurrentPres"): "CurrentPres",
        ("", "wind_speed "): "wind_speed ",
        (None, None): None,
    }
    rows = [
        {"requested": requested, "parameter": parameter}
        for requested, parameter in cases
    ]
    assert collect_cleaned_column(spark, "parameter", rows) == list(cases.values())


def test_normalizes_units(spark):
    cases = {
        ("pressure", " MSLP"): "hPa",
        ("humidity", None): "%",
        ("temperature", "\N{REPLACEMENT CHARACTER}C"): "°C",
        ("rainfall", "degC"): "°C",
        ("temperature", "° C"): "° C",
        ("temperature", "c"): "c",
        ("soil", "Mslp"): "Mslp",
        ("soil", " "): "",
    }
    rows = [{"requested": feed, "readable_unit": unit} for feed, unit in cases]
    assert collect_cleaned_column(spark, "unit", rows) == list(cases.values())


def test_site_ids_must_be_64_bit_integers(spark):
    cases = {" +007\n": 7, "-3": -3, str(2**63 - 1): 2**63 - 1, "0" * 30 + "5": 5}
    cases |= dict.fromkeys([str(2**63), "7.0", "ST-7", "", None])
    assert collect_cleaned_column(
        spark, "site_id", [{"site_id": text} for text in cases]
    ) == list(cases.values())


def test_trims_only_surrounding_whitespace_from_site_names(spark):
    spaced_name = "a" + " " * 200_000 + "b"
    cases = {
        "\N{IDEOGRAPHIC SPACE} Dam\n2 \t": "Dam\n2",
        " \n": "",
        None: None,
        "é🌦": "é🌦",
    }
    cases[f" {spaced_name} "] = spaced_name
    assert collect_cleaned_column(
        spark, "site_name", [{"site_name": t} for t in cases]
    ) == list(cases.values())


def test_parses_local_times_to_utc_timestamps_and_local_dates(spark):
    texts = ["2025-07-18 23:59:59", "2025-7-19 0:0:0"]
    records_df = build_df(
        spark, FEED_RECORDS, *({"observed_at": text} for text in texts)
    )
    local_midnight_utc = datetime(2025, 7, 18, 16, tzinfo=UTC)
    before, after = collect_sorted_rows(cleaning.parse_observation_times(records_df))
    assert before[3:] == (local_midnight_utc.replace(hour=15), date(2025, 7, 18))
    assert after[1:] == (
        local_midnight_utc,
        datetime(2025, 7, 19),
        local_midnight_utc,
        date(2025, 7, 19),
    )
    kathmandu_df = cleaning.parse_observation_times(
        records_df, Policy(zone="Asia/Kathmandu")
    )
    assert collect_sorted_rows(kathmandu_df)[1][1] == datetime(
        2025, 7, 18, 18, 15, tzinfo=UTC
    )


def test_parses_timestamp_in_session_time_zone_dst_gap(spark):
    records_df = build_df(spark, FEED_RECORDS, {"observed_at": "2025-03-09 02:30:00"})
    assert collect_sorted_rows(
        cleaning.parse_observation_times(records_df),
        "observed_at",
        "observed_at_manila",
    ) == [(datetime(2025, 3, 8, 18, 30, tzinfo=UTC), datetime(2025, 3, 9, 2, 30))]


def test_malformed_timestamps_are_null(spark):
    day = "2025-07-18"
    texts = [
        f"{day}T10:00:00",
        f"{day} 24:00:00",
        f"{day} 10:00:60",
        f"{day} 10:00:00\n",
        day,
    ]
    texts += [
        f"{day} 10:00:00.5",
        f"{day}  1:00:00",
        "2025-02-30 10:00:00",
        "0000-01-01 00:00:00",
    ]
    assert set(
        collect_cleaned_column(
            spark, "observed_at", [{"observed_at": text} for text in texts]
        )
    ) == {None}


def test_byte_sizes_use_smallest_unit_with_value_below_10240(spark):
    cases = {0: "0 bytes", 10_239: "10239 bytes", 10_240: "10 kB", 10_752: "11 kB"}
    cases |= {10_485_247: "10239 kB", 10_485_248: "10 MB", 2**54: "16384 TB"}
    sizes_df = literal_frame(spark, [[size] for size in cases], "size bigint")
    assert (
        dict(
            collect_sorted_rows(
                sizes_df.withColumn("text", format_byte_size(F.col("size")))
            )
        )
        == cases
    )
