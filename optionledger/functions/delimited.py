"""Parsing of delimited text whose delimiter and header vary by file.

Spark's CSV reader takes one delimiter and one schema for all files, drops extra fields and
cannot distinguish empty fields from missing ones. Here the delimiter and the header are columns.

A field that starts with a double quote may contain delimiters, line breaks and doubled quotes.
Quotes elsewhere are literal, as are backslashes. An unterminated opening quote is also literal,
so it corrupts only one field rather than all subsequent records.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    btrim,
    coalesce,
    concat,
    concat_ws,
    create_map,
    get,
    left,
    lit,
    map_filter,
    map_from_arrays,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    reverse,
    size,
    split,
    substr,
    to_json,
    transform,
    when,
)

from optionledger.functions.text import BYTE_ORDER_MARK, null_if_empty

# Candidate delimiters by priority: unambiguous ones first, then those that occur in column names.
_DELIMITER_RANKS = (",\t;|", ":", " ")
DELIMITERS = "".join(_DELIMITER_RANKS)
# JSON key for values beyond the last header column.
EXTRA_FIELDS_KEY = "null"

# In these patterns a comma is a placeholder for the file's delimiter.
_INSIDE_QUOTES = r'(?:[^"]+|"")*+'
_UNQUOTED = r"(?>[^,\n]*)"
_FIELD = rf'(?:"{_INSIDE_QUOTES}")?+{_UNQUOTED}'
_RECORD = rf"(?=[^\n]){_FIELD}(?:[,]{_FIELD})*+"
_CLOSED_FIELD = rf'(?:"{_INSIDE_QUOTES}"|(?!")){_UNQUOTED}'
_CLOSED_RECORD = rf"{_CLOSED_FIELD}(?:[,]{_CLOSED_FIELD})*+\n"
_QUOTED_START = rf'\A"({_INSIDE_QUOTES})"'

# Matches a quoted column name before the delimiter has been detected.
_QUOTED_NAME = rf'(?<![^\n{DELIMITERS}])"{_INSIDE_QUOTES}"'


def normalize(body: Column) -> Column:
    """Strip a leading byte-order mark and normalize CRLF and CR to LF."""
    text = when(body.startswith(BYTE_ORDER_MARK), substr(body, lit(2))).otherwise(body)
    return replace(replace(text, lit("\r\n"), lit("\n")), lit("\r"), lit("\n"))


def find_delimiter(text: Column) -> Column:
    """Detect the delimiter as the header's first unquoted comma, tab, semicolon or pipe.

    Falls back to colon, then space, and defaults to comma. Returns null for empty text.
    """
    header = regexp_extract(text, rf"\A\n*+((?:{_QUOTED_NAME}|[^\n])*+)", 1)
    unquoted = regexp_replace(header, _QUOTED_NAME, "")
    candidates = [
        regexp_extract(unquoted, f"[{chars}]", 0) for chars in _DELIMITER_RANKS
    ]
    return when(text != "", left(concat(*candidates, lit(",")), lit(1)))


def split_records(text: Column, delimiter: Column) -> Column:
    """Split text into raw records, including the header and skipping empty lines."""
    return regexp_extract_all(text, _build_pattern(_RECORD, delimiter), 0)


def first_record(text: Column, delimiter: Column) -> Column:
    """Return the first element of `split_records` without scanning the remaining text."""
    return regexp_substr(text, _build_pattern(_RECORD, delimiter))


def ends_inside_quotes(text: Column, delimiter: Column) -> Column:
    """Check whether the trailing line feed is inside a quoted field."""
    complete_records = regexp_substr(
        text, _build_pattern(rf"(?:{_CLOSED_RECORD})*+", delimiter)
    )
    return coalesce(octet_length(complete_records), lit(0)) < octet_length(text)


def can_close_quotes(text: Column) -> Column:
    """Check whether the text would terminate a quoted field opened before it."""
    return text.contains('"') & text.rlike(rf'\A{_INSIDE_QUOTES}"')


def split_fields(record: Column, delimiter: Column) -> Column:
    """Split a record into field values, unquoted and otherwise unchanged."""
    fields = regexp_extract_all(
        concat(delimiter, record), _build_pattern(f"[,]({_FIELD})", delimiter), 1
    )
    return when(record.contains('"'), transform(fields, _unquote)).otherwise(
        split(record, concat(lit("\\"), delimiter))
    )


def to_document(header: Column, fields: Column) -> Column:
    """Serialize a record as a JSON object mapping column names to strings.

    Missing fields become null, a duplicate column name keeps its last value, and extra fields
    are stored as an array under `EXTRA_FIELDS_KEY`.
    """
    n_columns = size(header)
    names = array_distinct(header)

    def get_last_value(name: Column) -> Column:
        return get(
            fields, n_columns - array_position(reverse(header), name).cast("int")
        )

    named_fields = map_from_arrays(names, transform(names, get_last_value))
    extra_fields = create_map(
        lit(EXTRA_FIELDS_KEY), F.slice(fields, n_columns + 1, size(fields))
    )
    json_with_extras = _merge_maps_to_json(
        map_filter(named_fields, lambda name, _: name != EXTRA_FIELDS_KEY), extra_fields
    )
    is_well_formed = (size(fields) == n_columns) & (size(names) == n_columns)
    return (
        when(is_well_formed, to_json(map_from_arrays(header, fields)))
        .when(size(fields) <= n_columns, to_json(named_fields))
        .otherwise(json_with_extras)
    )


def _merge_maps_to_json(*maps: Column) -> Column:
    """Merge maps into a single JSON object. Their value types may differ."""
    members = [null_if_empty(btrim(to_json(entries), lit("{}"))) for entries in maps]
    return concat(lit("{"), concat_ws(",", *members), lit("}"))


def _build_pattern(template: str, delimiter: Column) -> Column:
    return replace(lit(template), lit(","), delimiter)


def _unquote(field: Column) -> Column:
    unquoted = replace(regexp_replace(field, _QUOTED_START, "$1"), lit('""'), lit('"'))
    return when(field.startswith('"') & field.rlike(_QUOTED_START), unquoted).otherwise(
        field
    )
