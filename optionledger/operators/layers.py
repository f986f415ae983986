"""Convert raw documents to structured rows and error rows according to a source definition.

`unpack` produces one uncleaned string column per field. Cleaning and routing take these columns
as input (`texts`), so they work for both raw documents and tables of plain string columns.
"""

import operator
from collections.abc import Callable, Iterable
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    current_timestamp,
    inline,
    lit,
    quote,
    raise_error,
    struct,
    when,
)

from optionledger.functions import documents, numbers, text
from optionledger.sources.catalog import LINE_BREAK_REASON, Field, FieldType, Source

DOCUMENT = "_document"

VALID = "valid"
MISSING_FIELD = "missing_field"
UNREADABLE_NUMBER = "unreadable_number"

_PARSERS: dict[FieldType, Callable[[Column], Column]] = {
    FieldType.TEXT: text.clean,
    FieldType.PARAGRAPH: text.clean_paragraph,
    FieldType.WHOLE: numbers.parse_whole,
    FieldType.AMOUNT: numbers.parse_amount,
}


def with_columns_evaluated_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Like `withColumns`, but evaluate each expression exactly once per row.

    Predicate pushdown inlines a projected expression into each downstream filter on it, which would
    parse a document several times. Wrapping the expressions in a generator prevents this.
    """
    computed = struct(*[value.alias(name) for name, value in columns.items()])
    passthrough_columns = [name for name in df.columns if name not in columns]
    return df.select(*passthrough_columns, inline(array(computed)))


def with_document(raw: DataFrame, column: str = "content") -> DataFrame:
    """Parse a JSON string column and add the result as `DOCUMENT`."""
    return with_columns_evaluated_once(raw, {DOCUMENT: _parse_document(column)})


def unpack(raw: DataFrame, source: Source) -> DataFrame:
    """Extract each field from the JSON `content` into an uncleaned string column."""
    texts = {
        column: col("_texts")[index] for index, column in enumerate(source.columns)
    }
    return (
        with_columns_evaluated_once(raw, {"_texts": _extract_field_texts(source)})
        .withColumns(texts)
        .drop("_texts")
    )


@cache
def typed(field: Field) -> Column:
    """Return the field's cleaned, typed value, or null if missing or an unparseable number."""
    return _PARSERS[field.kind](col(field.column))


def unreadable_number_text(field: Field) -> Column:
    """Return the text of a numeric field if it fails to parse, otherwise null."""
    return when(typed(field).isNull(), text.first_line(field.column))


@cache
def is_complete(source: Source) -> Column:
    """Return whether every required field is present. Blank strings count as present."""
    return ~_any(
        ~text.has_line(field.column) for field in source.fields if field.required
    )


def has_line_break(field: Field) -> Column:
    """Return whether the field contains a line feed. The result is never null."""
    return coalesce(col(field.column).contains("\n"), lit(False))


def error_reason(source: Source) -> Column:
    """Return the reason a record belongs in the error table, or null if there is none."""
    has_multiline_paragraph = _any(
        has_line_break(f) for f in source.fields if f.kind is FieldType.PARAGRAPH
    )
    return when(~is_complete(source), source.missing_reason).when(
        has_multiline_paragraph, LINE_BREAK_REASON
    )


def structured(texts: DataFrame, source: Source, check_all: bool = False) -> DataFrame:
    """Filter to complete records, then clean and cast their fields.

    An unparseable number fails any job that uses it. With `check_all`, it fails the job even if
    a downstream step drops its row or column.
    """
    typed_columns = {
        field.column: _cast_or_fail(field, source) for field in source.fields
    }
    complete_df = texts.filter(is_complete(source)).select(source.columns)
    return (
        with_columns_evaluated_once(complete_df, typed_columns)
        if check_all
        else complete_df.withColumns(typed_columns)
    )


def raw_to_structured(raw: DataFrame, source: Source) -> DataFrame:
    """Convert a raw table to a structured table."""
    return structured(unpack(raw, source), source)


def raw_to_errors(raw: DataFrame, source: Source) -> DataFrame:
    """Build the error table: incomplete records and copies of those with a multiline paragraph."""
    return to_error_rows(filter_error_rows(raw, source), error_reason(source))


def filter_error_rows(raw: DataFrame, source: Source) -> DataFrame:
    """Return the unpacked rows for the error table. Documents passing `is_plain` are not parsed."""
    candidates_df = raw.filter(~documents.is_plain(col("content"), source.headers))
    return unpack(candidates_df, source).filter(error_reason(source).isNotNull())


def to_error_rows(df: DataFrame, reason: Column) -> DataFrame:
    """Convert rows with `content` to the error table schema."""
    return df.select(
        concat("content", lit("|"), reason).alias("error_record_with_reason"),
        current_timestamp().alias("load_ts"),
    )


def route_records(texts: DataFrame, source: Source) -> DataFrame:
    """Assign each record a `route` instead of failing. Fields are nulled unless it is `VALID`."""
    numeric_columns = [field.column for field in source.fields if field.is_number]
    parsed_df = with_columns_evaluated_once(
        texts,
        {
            "_complete": is_complete(source),
            "_given": array(*[text.has_line(column) for column in numeric_columns]),
            **{field.column: typed(field) for field in source.fields},
        },
    )
    has_parse_error = _any(
        col("_given")[index] & col(column).isNull()
        for index, column in enumerate(numeric_columns)
    )
    route = when(~col("_complete"), MISSING_FIELD).when(
        has_parse_error, UNREADABLE_NUMBER
    )
    is_valid = col("route") == VALID
    return (
        parsed_df.withColumn("route", route.otherwise(VALID))
        .withColumns({column: when(is_valid, col(column)) for column in source.columns})
        .drop("_complete", "_given")
    )


@cache
def _parse_document(column: str) -> Column:
    return documents.parse(col(column))


@cache
def _extract_field_texts(source: Source) -> Column:
    return documents.scalars(col("content"), source.headers)


@cache
def _cast_or_fail(field: Field, source: Source) -> Column:
    if not field.is_number:
        return typed(field)
    error_prefix = lit(f"Unreadable {field.header} in {source.name}: ")
    parse_error = raise_error(concat(error_prefix, quote(field.column)))
    # Spark may evaluate this before the filter, and a rejected record must not fail the job.
    must_parse = is_complete(source) & text.has_line(field.column)
    return coalesce(typed(field), when(must_parse, parse_error))


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))
