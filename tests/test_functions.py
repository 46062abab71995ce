"""Test column expressions against hand-computed expected values."""

from __future__ import annotations

import json
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit, when

from starloom.functions import money, text
from starloom.functions.conditions import differs, first_matching_label
from starloom.functions.dates import parse_date_key, key_of_day, month_start_from_key
from starloom.functions.payloads import parse_json_object
from starloom.sources.tables import create_literal_df


def to_decimals(*values: str | None) -> tuple:
    return tuple(value and Decimal(value) for value in values)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_line_totals(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    max_amount = "9999999999999999.99"
    cases = [
        (3, *to_decimals("19.99", "15", "59.97", "68.97")),
        (1, *to_decimals("0.01", "49.996", "0.01", "0.02")),
        (-1, *to_decimals("0.01", "49.996", "-0.01", "-0.02")),
        (1, *to_decimals("0.01", "49.994", "0.01", "0.01")),
        (1, *to_decimals("5", None, "5", None)),
        (None, *to_decimals("5", "15", None, None)),
        (1, *to_decimals(max_amount, "1", max_amount, None)),
        (2**31 - 1, *to_decimals(max_amount, "999999999999999.999", None, None)),
    ]
    schema = f"q int, p {money.AMOUNT_TYPE}, r decimal(18,3), net {money.AMOUNT_TYPE}, gross {money.AMOUNT_TYPE}"
    totals_df = create_literal_df(spark, cases, schema).withColumns(
        money.line_totals(*map(col, "qpr"))
    )
    for row in totals_df.collect():
        assert (row.total_before_tax, row.total_after_tax) == (row.net, row.gross)


@pytest.mark.parametrize(
    ("people", "total", "mean"),
    [
        (2, "0.0001", "0.0001"),
        (2, "-0.0001", "-0.0001"),
        (3, "0.0001", "0"),
        (100_001, "5", "0"),
    ],
)
def test_mean_pay_is_rounded_once(spark, people, total, mean):
    pay = when(col("id") == 0, Decimal(total)).otherwise(0).cast(money.PAY_TYPE)
    assert spark.range(people).agg(money.mean_pay(pay)).first()[0] == Decimal(mean)


def test_integer_divide_truncates_toward_zero(spark):
    quotients = [
        money.integer_divide(lit(Decimal(n)), lit(2)) for n in ("21.99", "-21.99")
    ]
    assert tuple(spark.range(1).select(quotients).first()) == (10, -10)


def test_text_functions(spark):
    null_string = lit(None).cast("string")
    actual_df = spark.range(1).select(
        text.display_name(null_string, lit("Lee")),
        text.stored_length(lit(" 😀\t  ")),
        text.fold_name(lit(" ÄB c  ")),
    )
    assert tuple(actual_df.first()) == (" Lee", 3, " äb c")


def test_only_null_safe_comparison_detects_change_to_null(spark):
    df = create_literal_df(
        spark, [(1, 1), (1, 2), (1, None), (None, None)], "a int, b int"
    )
    column_pairs = [(col("a"), col("b"))]
    actual = df.select(
        differs(column_pairs), differs(column_pairs, null_safe=False)
    ).collect()
    assert list(map(tuple, actual)) == [
        (False, False),
        (True, True),
        (True, False),
        (False, False),
    ]


def test_first_matching_label_uses_first_true_condition(spark):
    conditions = {
        "unknown": lit(None).cast("boolean"),
        "first": lit(True),
        "next": lit(True),
    }
    assert spark.range(1).select(first_matching_label(conditions)).first()[0] == "first"


def test_date_keys(spark):
    assert parse_date_key(key_of_day(date(2012, 2, 29))) == date(2012, 2, 29)
    keys_df = create_literal_df(spark, [(20121231,)], "date_key int")
    assert keys_df.select(month_start_from_key("date_key")).first()[0] == date(
        2012, 12, 1
    )


def test_payload_must_be_exactly_one_json_object(spark):
    # The malformed payloads are synthetic test data.
    cases = {
        ' {"a":"1","b":null}\n': {"a": "1", "b": None},
        "{}": {},
        '{"a":12345678.50,"b": -1e3,"c":true}': {
            "a": "12345678.50",
            "b": "-1e3",
            "c": "true",
        },
        r'{"a":"x\":1.5,","b":[1,2],"c":2.0}': {
            "a": 'x":1.5,',
            "b": "[1,2]",
            "c": "2.0",
        },
        '{"a":-0,"b":-0.0,"c":0}': {"a": "-0", "b": "-0.0", "c": "0"},
        '{"a": {"a": 1.50},"b":[1.50, 2]}': {"a": '{"a": 1.50}', "b": "[1.50, 2]"},
        '{"a":": ["}': {"a": ": ["},
        '{"a":[ {"é":"]\\""},\n[] ] ,"b":1.0}': {
            "a": '[ {"é":"]\\""},\n[] ]',
            "b": "1.0",
        },
        **dict.fromkeys(
            ['{"a":[1,]}', '{"a":{"b"}}', '{"a":[1}', '{"a":[1]} x', '{"a":-01}']
        ),
        '{"a":"' + r"\\" * 50_000 + '"}': {"a": "\\" * 50_000},
        **dict.fromkeys(
            [None, "", "null", "1", '[{"a":"1"}]', "{'a':'1'}", '{"a":NaN}']
        ),
        **dict.fromkeys(
            ['{"a":"1"', '{"a":"1",}', '{"a":"1"}}', '{"a":"1"} x', "{}{}", "{},{}"]
        ),
        **dict.fromkeys(
            ['{"a":01.5}', '{"a":1.}', '{"a":"1"},"b":"2"', '{},"body":{"a":"1"}']
        ),
    }
    df = create_literal_df(spark, [(payload,) for payload in cases], "payload string")
    assert (
        dict(df.select("payload", parse_json_object(col("payload"))).collect()) == cases
    )


def test_parse_json_object_matches_strict_parser_on_mutated_payloads(spark):
    def parse_strict(payload: str) -> dict | None:
        try:
            parsed = json.loads(payload, parse_float=str, parse_int=str)
        except ValueError:
            return None
        return parsed if isinstance(parsed, dict) else None

    # Synthetic test data: apply each replacement at every position of one valid payload.
    valid_json = r' {"a":"\"é\u00e9","b":1.50,"c":null} '
    replacements = [*'{}[]",:\\ \t\n0.e/', "", "},", "}]", r"\q"]
    payloads = {
        valid_json[:i] + replacement + valid_json[i + 1 :]
        for i in range(len(valid_json))
        for replacement in replacements
    }
    df = create_literal_df(
        spark, [(payload,) for payload in payloads], "payload string"
    )
    actual = dict(df.select("payload", parse_json_object(col("payload"))).collect())
    assert actual == {payload: parse_strict(payload) for payload in payloads}
