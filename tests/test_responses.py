"""Tests for envelope parsing and record and batch validation. All malformed bodies are synthetic."""

import json
import random

import pyarrow.parquet as pq

from gaugehouse.operators import batches, feeds, responses
from gaugehouse.plans.ingest import ingest
from gaugehouse.queries.feeds import explode_records
from gaugehouse.sources.landing import land_responses, read_responses
from gaugehouse.tables import FEED_RESPONSES
from tests.support import (
    ABSENT,
    build_response_body,
    build_df,
    collect_column,
    record,
    collect_sorted_rows,
    build_default_catalog,
)

TWO_FEEDS = ("wind-speed", "rainfall")


def build_feed_responses(spark, *bodies):
    return build_df(spark, FEED_RESPONSES, *({"body": content} for content in bodies))


def build_response_row(batch_id: int, feed: str, *elements) -> dict:
    return {
        "batch_id": batch_id,
        "requested": feed,
        "body": build_response_body(*elements),
    }


def test_envelope_errors(spark):
    valid_body = b'{"success": true, "data": []}'
    cases = {
        "blank": [None, b"", " \n\N{NO-BREAK SPACE}".encode()],
        "not_json": [
            b"<html>",
            valid_body[:-1],
            valid_body + b" x",
            valid_body + valid_body,
            valid_body + b"]",
            valid_body + b",1]",
            b"\xef\xbb\xbf" + valid_body,
            b"{'success': true, 'data': []}",
            b'{"success": NaN, "data": []}',
            b'{"success": true, "data": [1,]}',
        ],
        "not_object": [b"[]", b"null", b"5", b'"text"'],
        "unsuccessful": [
            b"{}",
            b'{"Success": true, "data": []}',
            b'{"success": true, "success": 0, "data": []}',
            *(
                b'{"success": %s}' % v
                for v in b'null false 0 0.00 -0 0e3 "" [] {}'.split()
            ),
        ],
        "no_data": [b'{"success": "0"}', b'{"success": [0], "Data": []}'],
        "data_not_list": [
            b'{"success": 1, "data": %s}' % v for v in (b"null", b"{}", b'"[]"')
        ],
        None: [
            b" " + valid_body + b"\n",
            b'{"data": 1, "success": "false", "data": [1, null]}',
        ],
    }
    bodies = [content for contents in cases.values() for content in contents]
    errors = collect_column(
        responses.parse_envelopes(build_feed_responses(spark, *bodies)),
        "error",
        by="response_id",
    )
    assert errors == [error for error, contents in cases.items() for _ in contents]


def test_json_validation_matches_stdlib_on_fuzzed_bodies(spark):
    def build_fuzzed_body() -> bytes:
        content = bytearray(
            build_response_body(record(lat=1.5e3, value=[None, True, {"a": -0.25}]))
        )
        for _ in range(rng.randint(1, 2)):
            offset = rng.randrange(len(content) + 1)
            content[offset : offset + rng.randint(0, 1)] = [
                rng.choice(b'{}[]",:\\ 0.e-\n\xb0')
            ]
        return bytes(content)

    def is_json(content: bytes) -> bool:
        try:
            json.loads(content.decode(errors="replace"))
        except ValueError:
            return False
        return True

    rng = random.Random(1)
    bodies = [build_fuzzed_body() for _ in range(3000)]
    errors = collect_column(
        responses.parse_envelopes(build_feed_responses(spark, *bodies)),
        "error",
        by="response_id",
    )
    assert [error != "not_json" for error in errors] == list(map(is_json, bodies))


def test_invalid_utf8_decodes_to_replacement_characters(spark):
    rng = random.Random(2)
    alphabet = b"a\x80\x90\xa0\xbf\xc0\xc2\xe0\xe2\xed\xf0\xf4\xff"
    names = [bytes(rng.choices(alphabet, k=5)) for _ in range(2000)]
    bodies = (b'{"success": 1, "data": [{"site_name": "%s"}]}' % name for name in names)
    actual = collect_column(
        responses.extract_raw_records(build_feed_responses(spark, *bodies)),
        "site_name",
        by="response_id",
    )
    assert actual == [name.decode(errors="replace") for name in names]


def test_raw_records_round_trip(spark):
    elements = [
        record(lat=10.0, value=None),
        'say "5"',
        "5",
        5,
        10**50,
        None,
        True,
        [1, [2]],
        {},
    ]
    actual = collect_sorted_rows(
        responses.extract_raw_records(
            build_feed_responses(
                spark, build_response_body(*elements), build_response_body()
            )
        ),
        "pos",
        "record",
    )
    assert json.dumps([json.loads(text) for _, text in actual]) == json.dumps(elements)


def test_oversized_element_does_not_invalidate_other_records(spark):
    valid_json = json.dumps(record())
    oversized = [
        "9" * 1001,
        f'{{"{"k" * 50_001}": 1}}',
        f'"{"s" * 20_000_001}"',
        "[" * 1000 + "]" * 1000,
    ]
    bodies = [
        f'{{"data": 1, "success": true, "data": [{valid_json}, {element} ,{valid_json}]}}'
        for element in oversized
    ]
    malformed_bodies = [
        bodies[3].replace("[]", "[1 2]"),
        bodies[0] + "x",
        bodies[0][:-1],
        bodies[0].replace(" ,", "s"),
    ]
    responses_df = build_feed_responses(
        spark, *(text.encode() for text in bodies + malformed_bodies)
    )
    envelopes_df = responses.parse_envelopes(responses_df)
    assert (
        collect_column(envelopes_df, "error", by="response_id")
        == [None] * 4 + ["not_json"] * 4
    )
    validated_df = responses.validate(responses.explode_envelopes(envelopes_df)).filter(
        "pos IS NOT NULL"
    )
    reasons = [
        reason
        for *_, reason in collect_sorted_rows(
            validated_df, "pos", "response_id", "reject_reason"
        )
    ]
    assert reasons == [
        *[None] * 4,
        "not_object",
        "site_id",
        "not_object",
        "not_object",
        *[None] * 4,
    ]
    assert (
        collect_column(
            responses.extract_raw_records(responses_df).filter("pos = 1"),
            "record",
            "response_id",
        )
        == oversized
    )


def test_preserves_numbers_beyond_double_range_or_precision(spark):
    numbers = ["1e999", '{"a": 0.12345678901234567890123456789}', "9007199254740993.5"]
    responses_df = build_feed_responses(
        spark, b'{"success": 1, "data": [%s]}' % ", ".join(numbers).encode()
    )
    assert (
        collect_column(responses.extract_raw_records(responses_df), "record", by="pos")
        == numbers
    )
    ids = [b"9007199254740993.5", b"9007199254740993.0", b"1.5e10", b"7.50"]
    bodies = (
        build_response_body(record(site_id="id")).replace(b'"id"', number)
        for number in ids
    )
    validated_df = responses.validate(
        responses.explode_envelopes(
            responses.parse_envelopes(build_feed_responses(spark, *bodies))
        )
    )
    assert collect_column(validated_df, "reject_reason", "response_id") == [
        "site_id",
        None,
        None,
        "site_id",
    ]


def test_explode_preserves_all_feed_records(spark, medium_data):
    expected = {}
    for response in pq.read_table(f"{medium_data}/feed_responses.parquet").to_pylist():
        try:
            envelope = json.loads((response["body"] or b"").decode(errors="replace"))
        except ValueError:
            continue
        if isinstance(envelope, dict) and envelope.get("success"):
            data = envelope["data"] if isinstance(envelope.get("data"), list) else []
            expected |= {
                (response["response_id"], pos): item for pos, item in enumerate(data)
            }
    actual = collect_sorted_rows(
        explode_records(spark, medium_data), "response_id", "pos", "record"
    )
    assert {
        (response, pos): json.loads(text) for response, pos, text in actual
    } == expected


def test_reject_reason_is_first_invalid_field(spark):
    cases = {
        "not_object": [None, 17, "no report", [record()]],
        "site_id": [
            {},
            *(record(site_id=v, lat=None) for v in (1.5, True, None, ABSENT, [1])),
        ],
        "site_name": [record(site_name=5), record(site_name=None)],
        "lat": [record(lat=value) for value in ("x", "", "nan", True, None, ABSENT)],
        "lon": [record(lon="1,5")],
        "parameter": [record(parameter=ABSENT)],
        "readable_parameter": [record(readable_parameter=1)],
        "readable_unit": [record(readable_unit=None)],
        "observed_at": [record(observed_at=20250718)],
        "value": [record(value=ABSENT, Value=1)],
        None: [
            record(
                site_id=7.0, site_name="", lat=" 1e1 ", lon=999, value=None, battery={}
            ),
            record(
                site_id="ST-1",
                readable_parameter=None,
                readable_unit=ABSENT,
                observed_at="",
            ),
        ],
    }
    elements = [element for group in cases.values() for element in group]
    exploded_df = responses.explode_envelopes(
        responses.parse_envelopes(
            build_feed_responses(spark, build_response_body(*elements))
        )
    )
    reasons = collect_column(responses.validate(exploded_df), "reject_reason", by="pos")
    assert reasons == [reason for reason, group in cases.items() for _ in group]


def test_json_values_are_coerced_to_double_or_null(spark):
    cases = [
        (True, 1),
        (False, 0),
        (1e-7, 1e-7),
        (0.1 + 0.2, 0.1 + 0.2),
        (10**40, 1e40),
    ]
    cases += [(["(5)"], None), ({"(5)": 1}, None), (None, None), ("true", None)]
    elements = [record(site_id=20000.0, value=raw_value) for raw_value, _ in cases]
    parsed_df = responses.parse_responses(
        build_df(
            spark, FEED_RESPONSES, build_response_row(1, "wind-direction", *elements)
        )
    )
    assert collect_column(parsed_df, "value", by="pos") == [
        expected for _, expected in cases
    ]
    assert set(collect_column(parsed_df, "site_id", by="pos")) == {20000}


def test_duplicate_json_keys_use_last_value(spark):
    profile_df = feeds.profile_feed_schemas(
        build_feed_responses(spark, b'{"success": 1, "data": [{"a": 1, "a": "x"}, 3]}')
    )
    assert collect_sorted_rows(profile_df, "field", "json_type", "record_count") == [
        ("a", "string", 1)
    ]


def test_batch_evaluation_uses_only_latest_attempt_per_expected_feed(spark):
    valid, invalid = record(), record(lat=None)
    response_rows = [
        *(
            build_response_row(1, "rainfall"),
            build_response_row(1, "rainfall", valid, invalid),
            build_response_row(1, "wind-speed", valid),
        ),
        *(
            build_response_row(2, "wind-speed", valid),
            build_response_row(2, "wind-speed", invalid),
            build_response_row(2, "rainfall", valid),
        ),
        build_response_row(3, "dew-point", valid),
    ]
    parsed_df = responses.parse_responses(
        build_df(spark, FEED_RESPONSES, *response_rows)
    )
    columns = (
        "batch_id",
        "loadable",
        "failed_feeds",
        "valid_records",
        "invalid_records",
    )
    assert collect_sorted_rows(
        batches.evaluate_batches(parsed_df, TWO_FEEDS), *columns
    ) == [
        (1, True, "", 2, 1),
        (2, False, "wind-speed", 1, 1),
        (3, False, "wind-speed,rainfall", 0, 0),
    ]


def test_batches_are_atomic_and_constraints_apply_after_deduplication(spark):
    rainfall_by_batch = {
        1: [record(value=1e9), record(value=None, site_name="Last")],
        2: [record(), record(site_id="ST-2")],
        3: [record(), record(site_id=2, lat=91)],
        4: [record(value=9_999_999.9995)],
        5: [record(site_id=10**30)],
        6: [],
    }
    response_rows = [
        build_response_row(batch_id, "rainfall", *records)
        for batch_id, records in rainfall_by_batch.items()
    ]
    response_rows += [
        build_response_row(batch_id, "wind-speed", record(lat=95))
        for batch_id in rainfall_by_batch
    ]
    ingested = ingest(
        build_df(spark, FEED_RESPONSES, *response_rows),
        TWO_FEEDS,
        build_default_catalog(spark),
    )
    assert collect_column(ingested.verdicts, "exit_code", by="batch_id") == [
        0,
        1,
        2,
        2,
        1,
        1,
    ]
    stations_df, readings_df = ingested.stations_and_readings()
    assert collect_sorted_rows(stations_df) == [(1, 1, "Last", 10, 120)]
    assert collect_sorted_rows(readings_df, "parameter", "value") == [
        ("rainfall", None),
        ("wind-speed", 20),
    ]


def test_read_responses_prunes_unrequested_feed_partitions(spark, tmp_path):
    response_rows = [
        build_response_row(1, feed, record())
        for feed in ("rainfall", "007", "humidity", "a/b", "")
    ]
    land_responses(build_df(spark, FEED_RESPONSES, *response_rows), str(tmp_path))
    for file in (tmp_path / "feed=humidity").glob("*.parquet"):
        file.write_bytes(b"unreadable")
    responses_df = read_responses(spark, str(tmp_path), ["007", "rainfall"])
    assert collect_sorted_rows(responses_df, "requested", "body") == [
        (f, build_response_body(record())) for f in ("007", "rainfall")
    ]


def test_read_responses_derives_metadata_from_json_file_paths(spark, tmp_path):
    for feed, response_id, content in [
        ("rainfall", 11, build_response_body()),
        ("rainfall", 12, b""),
        ("x", 13, b"1"),
    ]:
        partition_dir = tmp_path / "batch_id=7" / f"requested={feed}"
        partition_dir.mkdir(parents=True, exist_ok=True)
        (partition_dir / f"{response_id}.json").write_bytes(content)
    envelopes_df = responses.parse_envelopes(
        read_responses(spark, str(tmp_path), ["rainfall"])
    )
    assert collect_sorted_rows(envelopes_df, "response_id", "batch_id", "error") == [
        (11, 7, None),
        (12, 7, "blank"),
    ]
