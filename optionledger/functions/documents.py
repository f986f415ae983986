"""Parsing of JSON objects in the raw layer.

`parse` converts text into a *document* struct, which the accessor functions read. Keys are
case-sensitive, a duplicate key resolves to its first value, and scalars keep their original
text. Anything other than exactly one valid JSON object yields a document with null members.
"""

import re
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    map_contains_key,
    map_keys,
    regexp_replace,
    split,
    struct,
    substring,
    transform,
    try_element_at,
    when,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_MEMBERS_SCHEMA = "map<string,string>"
# A random key, so that input data cannot spoof it.
_END_SENTINEL = uuid.uuid4().hex

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_PLAIN_STRING = r'"(?>[^"\\\x00-\x1f]+)"'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_UNQUOTED_VALUE = r'"\s*+:\s*+[^"n]'
_NEXT_NUMBER = rf'\G((?:{_STRING}|[^"\d-]++)*+)({_NUMBER})(?!\s*:)'
_NEXT_STRING_VALUE = rf'\G((?:{_STRING}(?=\s*:)|[^"]++)*+){_STRING}'


def parse(text: Column) -> Column:
    """Parse JSON text into a document.

    When parsed as strings, the array [1] and the string "[1]" are indistinguishable, and numbers
    are converted through a double. For the few objects with non-string values, numbers are quoted
    first, and a second parse with string values blanked out isolates the `unquoted` values.
    """
    mixed_types = struct(
        _parse_members(regexp_replace(text, _NEXT_NUMBER, '$1"$2"')).alias("members"),
        _parse_members(regexp_replace(text, _NEXT_STRING_VALUE, '$1""')).alias(
            "unquoted"
        ),
    )
    only_strings = struct(
        _parse_members(text).alias("members"),
        lit(None).cast(_MEMBERS_SCHEMA).alias("unquoted"),
    )
    return when(text.rlike(_UNQUOTED_VALUE), mixed_types).otherwise(only_strings)


def is_plain(text: Column, keys: Sequence[str]) -> Column:
    """Check that JSON text has exactly these keys, in order, with non-empty, escape-free strings.

    This is the fast path: most records qualify, and a regex match is much cheaper than parsing.
    """
    if not all(re.fullmatch(r"[\w ]+", key) for key in keys):
        return lit(False)
    members_pattern = ", ?".join(f'"{key}": ?{_PLAIN_STRING}' for key in keys)
    return text.rlike(rf"\A\{{{members_pattern}\}}\z")


def scalars(text: Column, keys: Sequence[str]) -> Column:
    """Extract the `scalar` value of each key from JSON text into an array."""

    def extract_from_tokens(tokens: Column) -> Column:
        return array([tokens[4 * index + 3] for index in range(len(keys))])

    def extract_from_document(document: Column) -> Column:
        return transform(lit(list(keys)), lambda key: scalar(document, key))

    return when(
        is_plain(text, keys), _evaluate_once(split(text, '"'), extract_from_tokens)
    ).otherwise(_evaluate_once(parse(text), extract_from_document))


def is_object(document: Column) -> Column:
    """Check whether the source text was a single valid JSON object."""
    return document["members"].isNotNull()


def keys(document: Column) -> Column:
    """Return the distinct top-level keys in order of first appearance."""
    return array_distinct(map_keys(document["members"]))


def has_key(document: Column, key: Column) -> Column:
    """Check whether the key is present, regardless of its value."""
    return array_contains(map_keys(document["members"]), key)


def is_nested(document: Column, key: Column) -> Column:
    """Check whether the key's value is an array or an object. Never returns null."""
    return substring(_get_unquoted_value(document, key), 1, 1).isin("[", "{")


def scalar(document: Column, key: Column) -> Column:
    """Return the key's value as text if it is a string, number or boolean, otherwise null."""
    return when(~is_nested(document, key), try_element_at(document["members"], key))


def string(document: Column, key: Column) -> Column:
    """Return the key's value if it is a JSON string, otherwise null."""
    return when(
        _get_unquoted_value(document, key) == "",
        try_element_at(document["members"], key),
    )


def _get_unquoted_value(document: Column, key: Column) -> Column:
    return coalesce(try_element_at(document["unquoted"], key), lit(""))


def _parse_members(text: Column) -> Column:
    """Parse a single JSON object into a map, rejecting trailing content.

    `from_json` ignores anything after the first value, so the text is wrapped in an array.
    Requiring the sentinel as the second element catches input that closes the array early.
    """

    def get_single_object(values: Column) -> Column:
        return when(map_contains_key(get(values, 1), _END_SENTINEL), get(values, 0))

    wrapped = concat(lit("["), text, lit(f',{{"{_END_SENTINEL}":null}}]'))
    return _evaluate_once(
        from_json(wrapped, f"array<{_MEMBERS_SCHEMA}>", _STRICT_JSON_OPTIONS),
        get_single_object,
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once however often `func` references it."""
    return transform(array(value), func)[0]
