import pytest
from pyspark.sql import Column
from pyspark.sql.functions import to_timestamp

from mailwake.functions.ids import pack_id, unpack_id
from mailwake.functions.text import normalize_email, has_value
from mailwake.functions.times import format_time, parse_provider_time, parse_rundate
from mailwake.session import settings
from tests.builders import DataFrameFactory, to_utc, values


def assert_expression_results(
    frames: DataFrameFactory, expression: Column, expected: dict
) -> None:
    assert (
        dict(values(frames.texts(*expected).select("text", expression.alias("result"))))
        == expected
    )


def test_has_value_is_false_only_for_null_empty_string_and_zero(frames):
    assert_expression_results(
        frames,
        has_value("text"),
        {None: False, "": False, "0": False, " ": True, "00": True, "0.0": True},
    )


def test_normalize_email_requires_one_at_sign_between_non_empty_parts(frames):
    expected = {
        " ÉVA@Shop.example ": "éva@shop.example",
        "\ta@b": "\ta@b",
        "a@b\n": "a@b\n",
    }
    assert_expression_results(
        frames,
        normalize_email("text"),
        expected | dict.fromkeys(["@b", "a@ ", "a@b@c", "NOT FOUND", "", None]),
    )


def test_parse_provider_time_converts_to_utc_and_truncates_to_seconds(frames):
    valid = {
        "2024-02-29": to_utc("2024-02-29"),
        "2024-02-29 23:59:59": to_utc("2024-02-29 23:59:59"),
        "2024-02-29T23:59:59.9999999Z": to_utc("2024-02-29 23:59:59"),
        "2024-02-29T23:00:00-05:30": to_utc("2024-03-01 04:30:00"),
        "1708673552": to_utc("2024-02-23 07:32:32"),
    }
    invalid = [
        "2023-02-29",
        "0000-00-00 00:00:00",
        "0000-01-01",
        "2024-02-01 24:00:00",
        "2024",
        "10:15",
        "now",
    ]
    invalid += ["2024-02-01\n", " 2024-02-01", "17086735", "١٧٠٨٦٧٣٥٥٢", "", None]
    assert_expression_results(
        frames, parse_provider_time("text"), valid | dict.fromkeys(invalid)
    )


def test_parse_rundate_accepts_only_sql_format(frames):
    valid = {
        "2023-12-01": to_utc("2023-12-01"),
        "2023-12-01 15:30:00": to_utc("2023-12-01 15:30:00"),
    }
    invalid = dict.fromkeys(
        ["2023-12-01T15:30:00", "2023-12-01 15:30", "1708673552", "2023-11-31", "0", ""]
    )
    assert_expression_results(frames, parse_rundate("text"), valid | invalid)


def test_format_time_12h_omits_am_pm(frames):
    expected = {
        "2024-01-01 13:05:00": "2024-01-01 01:05:00",
        "2024-01-01 00:00:00": "2024-01-01 12:00:00",
    }
    assert_expression_results(
        frames, format_time(to_timestamp("text"), "12h"), expected
    )
    with pytest.raises(ValueError):
        format_time("text", "am/pm")


def test_format_time_uses_session_time_zone(spark, frames):
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert_expression_results(
            frames,
            format_time(parse_provider_time("text")),
            {"2024-01-01T03:00:00Z": "2023-12-31 22:00:00"},
        )


def test_pack_and_unpack_round_trip_ids_to_canonical_form(frames):
    dashed_id = "0123abcd-0123-4567-89ab-0123456789ab"
    valid = {
        dashed_id: dashed_id,
        dashed_id.upper().replace("-", ""): dashed_id,
        "0F-" * 18: "0f" * 18,
    }
    invalid = dict.fromkeys(
        [
            dashed_id[:-1],
            dashed_id + "0",
            f" {dashed_id}",
            f"{dashed_id}\n",
            "g" * 32,
            "",
            None,
        ]
    )
    assert_expression_results(frames, unpack_id(pack_id("text")), valid | invalid)
