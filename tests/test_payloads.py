"""Tests for payload field parsing. The malformed payloads are synthetic test data."""

import json
import random
from datetime import date, datetime

import pytest

from dealmart.functions import calendar, documents, money
from dealmart.operators import payloads, typed
from dealmart.sources.schemas import RECORDS
from tests.tables import make_deal, make_df, make_record, collect_sorted_rows


def project_payloads(spark, formula, raw_payloads):
    df = make_df(spark, [(text,) for text in raw_payloads], "payload string")
    return dict(payloads.project(df, {"value": formula}, keep=["payload"]).collect())


def project_field_values(spark, formula, raw_values):
    values = project_payloads(
        spark, formula, [f'{{"A":{value}}}' for value in raw_values]
    )
    return {payload[5:-1]: value for payload, value in values.items()}


def test_only_well_formed_json_objects_are_parsed(spark):
    valid = ["{}", ' {"a":1}\n', '{"a":[1,{"b":null}]}', '{"a":1,"a":2}']
    invalid = [
        *["", " ", "null", "[]", '[{"a":1}]', '"a"', "5", "<html></html>"],
        *[
            '{"a":1',
            '{"a":"cut',
            '{"a":[1',
            '{"a":1,}',
            "{'a':1}",
            '{"a":NaN}',
            '{"a":01}',
        ],
        *[
            '{"a":1} x',
            '{"a":1}{"a":2}',
            '{"a":1},{"a":2}',
            '{"a":1}]',
            '{"a":1},{"a":2}]',
        ],
        *['{"a":"line\nbreak"}', '{"a":"\\q"}'],
    ]
    df = make_df(spark, [(text,) for text in valid + invalid], "payload string")
    for schema in (
        documents.build_fields_schema({"a": "string"}),
        documents.ALL_FIELDS_SCHEMA,
    ):
        parsed_df = payloads.with_document(df, "payload", schema).filter(
            "document IS NOT NULL"
        )
        assert {row.payload for row in parsed_df.select("payload").collect()} == set(
            valid
        )


def generate_corrupted_payloads(count):
    """Yield fuzzed payloads with up to three random insertions, deletions or replacements."""
    rng = random.Random(1)
    valid_payloads = [
        '{"A":"x y","B":{"id":"1","name":"n"},"C":[1,{"k":2.50}]}',
        '{"C":null,"A":"q\\"\\u00e9","B":{"z":[1],"id":7.10,"name":null}}',
        '{"B":"s","A":{"id":1e2}}',
        '{"B":[{"id":1}],"A":true}',
    ]
    tokens = [*"{}[],:\"\\ \n\x0001-.ea'", "", "", "", "NaN", "null", ",{}", "/**/"]
    for text in rng.choices(valid_payloads, k=count):
        for _ in range(rng.randint(1, 3)):
            offset = rng.randrange(len(text) + 1)
            text = (
                text[:offset] + rng.choice(tokens) + text[offset + rng.randint(0, 1) :]
            )
        yield text


def parse_strict_json_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        document = json.loads(
            text, parse_constant=reject_constant, parse_float=str, parse_int=str
        )
    except ValueError:
        return None
    return document if isinstance(document, dict) else None


def test_corrupted_payload_parsing_matches_strict_parser(spark):
    df = make_df(
        spark,
        [(text,) for text in set(generate_corrupted_payloads(60_000))],
        "payload string",
    )
    columns = {
        "is_sound": payloads.source_column("document IS NOT NULL"),
        "a": payloads.text("A"),
        "b_id": payloads.text("B.id"),
    }
    for text, is_valid, a, b_id in payloads.project(
        df, columns, keep=["payload"]
    ).collect():
        document = parse_strict_json_object(text)
        assert is_valid == (document is not None), text
        if is_valid:
            lookup = document["B"] if isinstance(document.get("B"), dict) else {}
            for actual, expected in [(a, document.get("A")), (b_id, lookup.get("id"))]:
                is_json_text = isinstance(expected, dict | list | bool)
                assert actual in text if is_json_text else actual == expected, text


def test_text_is_null_for_malformed_payload_or_missing_field(spark):
    raw_payloads = [
        '{"A":"x","B":"cut',
        '{"A":"x"} trailing',
        '{"a":"x"}',
        '{"B":{"A":"x"}}',
    ]
    assert set(project_payloads(spark, payloads.text("A"), raw_payloads).values()) == {
        None
    }


def test_text_unescapes_strings_and_returns_other_values_verbatim(spark):
    unescaped = {
        '"\\u00fc\\n"': "ü\n",
        '""': "",
        '" a "': " a ",
        '"1.50"': "1.50",
        '"[x"': "[x",
    }
    literals = ["101", "true", "1.50", "12345678.9", "1e5", "-0", "0"]
    literals += ['{"b": [1, 2.50, "}"]}', "[ ]"]
    expected = {**unescaped, "null": None, **{value: value for value in literals}}
    assert project_field_values(spark, payloads.text("A"), expected) == expected


def test_text_returns_deeply_nested_json_verbatim(spark):
    literals = [
        "[" * 50 + '1.50, "]\\"["' + "]" * 50,
        '{"A": ' * 300 + "[ 2.0 ]" + "}" * 300,
    ]
    assert project_field_values(spark, payloads.text("A"), literals) == {
        value: value for value in literals
    }


def test_text_extracts_raw_value_from_exact_path(spark):
    payload = (
        '{"B":{"A":{"id":9.90}},"C":"\\"A\\":7.70","A":{"x":{"id":8.80}, "id" : 1.10}}'
    )
    assert project_payloads(spark, payloads.text("A.id"), [payload]) == {
        payload: "1.10"
    }


def test_long_text_is_not_truncated(spark):
    text = '{"quoted": [\\' * 20_000
    payload = json.dumps({"B": text, "A": text})
    assert project_payloads(spark, payloads.text("A"), [payload]) == {payload: text}


@pytest.mark.parametrize("value", ["Closed Won", "101", "a/b", "é", 'say "hi"', ""])
def test_prefilter_keeps_all_json_encodings_of_value(spark, value):
    escaped = "".join(f"\\u{ord(character):04X}" for character in value)
    encodings = {
        f'"{escaped}"',
        json.dumps(value),
        json.dumps(value).replace("/", "\\/"),
    }
    df = make_df(spark, [(f'{{"A":{text}}}',) for text in encodings], "payload string")
    filtered_df = payloads.project(
        payloads.prefilter_by_text(df, value), {"a": payloads.text("A")}
    )
    assert collect_sorted_rows(filtered_df) == [(value,)] * len(encodings)


def test_prefilter_drops_payload_without_value(spark):
    df = make_df(spark, [('{"Stage":"Closed Lost"}',)], "payload string")
    assert payloads.prefilter_by_text(df, "Closed Won").isEmpty()


def test_lookup_field_must_be_json_object(spark):
    expected = {
        '{"id":"1"}': "1",
        '{"id":7}': "7",
        "{}": None,
        '"1"': None,
        '[{"id":"1"}]': None,
    }
    expected[json.dumps('{"id":"1"}')] = None
    assert project_field_values(spark, payloads.text("A.id"), expected) == expected


def test_invalid_lookup_does_not_affect_other_fields(spark):
    records_df = make_df(
        spark, [make_deal("1", "Trial", 5, Owner="Ana", Pipeline="Platform")], RECORDS
    )
    deals_df = typed.DEALS.read(records_df, "stage", "owner_name", "pipeline")
    assert collect_sorted_rows(deals_df) == [("Trial", None, "Platform")]


def test_number_requires_json_number_syntax(spark):
    invalid = ['""', '" 1"', '"1\\n"', '"+1"', '"01"', '"1."', '".5"']
    invalid += ['"1d"', '"NaN"', '"1,25"', "true"]
    expected = {"50": 50.0, "-2.5e3": -2500.0, '"7.25"': 7.25, "12345678.9": 12345678.9}
    expected |= dict.fromkeys(invalid)
    assert project_field_values(spark, payloads.number("A"), expected) == expected


def test_flag_parses_only_lowercase_booleans(spark):
    expected = {"true": True, '"true"': True, "false": False, '"TRUE"': None, "1": None}
    assert project_field_values(spark, payloads.flag("A"), expected) == expected


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata", "America/Los_Angeles"])
def test_timestamps_and_dates_are_utc_in_any_session_time_zone(spark, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    timestamps = {
        '"2025-04-01"': datetime(2025, 4, 1),
        '"2025-03-09 02:30:00"': datetime(2025, 3, 9, 2, 30),
        '"2025-04-01T02:00:00+05:30"': datetime(2025, 3, 31, 20, 30),
        '"2025-03-31T21:00:00.999999999999-05:00"': datetime(2025, 4, 1, 2),
        '"1969-12-31T23:59:59.9Z"': datetime(1969, 12, 31, 23, 59, 59),
    }
    invalid = [
        "2025",
        "2025-4-1",
        "2025-02-30",
        "01/04/2025",
        "2025-04-01T25:00:00",
        "2025-04-01Z",
    ]
    invalid += [
        "2025-04-01T10:00",
        " 2025-04-01",
        "2025-04-01\n",
        "2025-04-01T10:00:00+0530",
        "",
    ]
    timestamps |= dict.fromkeys(map(json.dumps, invalid))
    dates = {
        text: timestamp and timestamp.date() for text, timestamp in timestamps.items()
    }
    assert (
        project_field_values(spark, payloads.timestamp("A"), timestamps) == timestamps
    )
    assert project_field_values(spark, payloads.date("A"), dates) == dates


def test_fiscal_year_starts_in_april(spark):
    days = [
        date(2025, 3, 31),
        date(2025, 4, 1),
        date(1999, 7, 1),
        date(2009, 1, 1),
        None,
    ]
    periods_df = make_df(spark, [(day,) for day in days], "day date").selectExpr(
        "day", calendar.fiscal_year("day"), calendar.fiscal_month("day")
    )
    expected_periods = [
        ("FY2024-25", 12),
        ("FY2025-26", 1),
        ("FY1999-00", 4),
        ("FY2008-09", 10),
    ]
    expected = dict(zip(days, [*expected_periods, (None, None)]))
    assert {day: tuple(period) for day, *period in periods_df.collect()} == expected


def test_deals_derive_stage_order_and_outcome_flags(spark):
    stages = [
        "Demo (Pipleline)",
        "Demo",
        "Closed Won",
        "closed won",
        "Closed Lost",
        None,
    ]
    records_df = make_df(
        spark, [make_deal(str(n), stage) for n, stage in enumerate(stages)], RECORDS
    )
    deals_df = typed.DEALS.read(
        records_df, "id", "stage", "stage_order", "is_won", "is_lost", "is_open"
    )
    assert collect_sorted_rows(deals_df) == [
        ("0", "Demo", 30, 0, 0, 1),
        ("1", "Demo", 999, 0, 0, 1),
        ("2", "Closed Won", 100, 1, 0, 0),
        ("3", "closed won", 999, 0, 0, 1),
        ("4", "Closed Lost", 110, 0, 1, 0),
        ("5", None, 999, None, None, None),
    ]


def test_amount_inr_divides_by_exchange_rate_without_truncation(spark):
    rates = [2, 0.0125, 0, None]
    rows = [
        make_deal(str(n), "Trial", 7, Exchange_Rate=rate)
        for n, rate in enumerate(rates)
    ]
    rows += [
        make_record("Deals", "4", "<html>"),
        make_deal("5", "Trial", 7, is_deleted=1),
    ]
    deals_df = typed.DEALS.read(make_df(spark, rows, RECORDS), "id", "amount_inr")
    assert dict(deals_df.collect()) == {
        "0": 3.5,
        "1": 560.0,
        "2": None,
        "3": None,
        "4": None,
    }


@pytest.mark.parametrize(
    ("amounts", "expected"),
    [
        ([0.1] * 10 + [0.005], 1.01),
        ([-1.0, -0.005], -1.01),
        ([1e15, 0.004, 0.001, -1e15], 0.01),
        ([None, 2.675], 2.68),
        ([None], None),
    ],
)
def test_total_is_independent_of_summation_order(spark, amounts, expected):
    for ordered in (amounts, amounts[::-1]):
        df = make_df(
            spark, [(amount,) for amount in ordered], "amount double"
        ).coalesce(1)
        assert df.agg(money.total("amount")).first()[0] == expected
