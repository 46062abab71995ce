"""Strict JSON payload parsing that preserves numeric precision."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    crc32,
    from_json,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    struct,
    to_json,
    transform,
    when,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_REFORMATTED_NUMBER_PATTERN = (
    r"(?:-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?(?:[eE][-+]?\d++)?|-0(?!\d))"
)
# Captures the text up to the next member value that is an unquoted float or -0, then that value.
_UP_TO_REFORMATTED_NUMBER_PATTERN = rf'\G((?:[^":]++|{_STRING_PATTERN}|:(?!\s*+{_REFORMATTED_NUMBER_PATTERN}))*+:\s*+)({_REFORMATTED_NUMBER_PATTERN})'
# Matches a bracket or brace, or all text up to the next one outside a string literal.
_TOKEN_PATTERN = rf'[\[\]{{}}]|(?:[^"\[\]{{}}]++|{_STRING_PATTERN})++'
_MAYBE_NESTED_PATTERN = r":\s*+[\[{]"


def parse_json_object(payload: Column) -> Column:
    """Parse JSON into a map of strings. Return null unless the payload is exactly one object.

    Values other than strings and nulls keep their original text. ``from_json`` would re-serialize
    them, so any that it could reformat are quoted first.
    """

    def parse_lossless(text: Column) -> Column:
        return _parse_single_object(
            regexp_replace(text, _UP_TO_REFORMATTED_NUMBER_PATTERN, '$1"$2"')
        )

    parsed_nested = when(
        _parse_single_object(payload).isNotNull(),
        _bind_once(_quote_nested_values(payload), parse_lossless),
    )
    return when(payload.rlike(_MAYBE_NESTED_PATTERN), parsed_nested).otherwise(
        parse_lossless(payload)
    )


def _parse_single_object(payload: Column) -> Column:
    """Parse a single JSON object, returning null if there is trailing content.

    ``from_json`` ignores anything after the first value, so the payload is wrapped in an array
    whose second element must contain the payload's checksum.
    """

    def parse(text: Column) -> Column:
        checksum = crc32(text.cast("binary")).cast("string")
        wrapped = concat(lit("["), text, lit(',{"seal":'), checksum, lit("}]"))
        parsed = from_json(wrapped, "array<map<string,string>>", _STRICT_JSON_OPTIONS)
        return _bind_once(
            parsed, lambda pair: when(get(pair, 1)["seal"] == checksum, get(pair, 0))
        )

    return _bind_once(payload, parse)


def _quote_nested_values(payload: Column) -> Column:
    """Convert each array or object nested in a valid JSON object to a JSON string."""

    def make_state(depth: Column, output: Column, pending: Column) -> Column:
        return struct(
            depth.alias("depth"), output.alias("done"), pending.alias("pending")
        )

    def consume_token(acc: Column, token: Column) -> Column:
        is_opening = token.isin("[", "{")
        is_closing = token.isin("]", "}")
        depth = acc["depth"] + is_opening.cast("int") - is_closing.cast("int")
        pending = concat(acc["pending"], token)
        quoted = regexp_replace(to_json(array(pending)), r"\A\[|\]\z", "")
        output = concat(acc["done"], when(acc["depth"] > 1, quoted).otherwise(token))
        nested_state = make_state(depth, acc["done"], pending)
        return when(depth > 1, nested_state).otherwise(
            make_state(depth, output, lit(""))
        )

    tokens = regexp_extract_all(payload, lit(_TOKEN_PATTERN), 0)
    return aggregate(tokens, make_state(lit(0), lit(""), lit("")), consume_token)[
        "done"
    ]


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` via a single-element array so that ``value`` is evaluated only once."""
    return transform(array(value), func)[0]
