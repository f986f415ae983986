"""Scalar reference implementations of the parsing rules, using only the Python standard library."""

import csv
import io
import json
import re
from decimal import ROUND_HALF_UP, Context, Decimal
from fractions import Fraction

# Python treats four separator control characters as whitespace, but Unicode does not.
WHITE_SPACE = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c < " "
)

_DECIMAL_CONTEXT = Context(prec=200, rounding=ROUND_HALF_UP)


def first_line(text: str | None) -> str | None:
    return next(filter(None, (text or "").split("\n")), None)


def clean(text: str | None) -> str | None:
    line = first_line(text)
    return line and line.strip(WHITE_SPACE)


def whole(text: str | None) -> int | None:
    line = first_line(text) or ""
    is_valid = re.fullmatch(r" *[+-]?[0-9]+ *", line) and -(2**63) <= int(line) < 2**63
    return int(line) if is_valid else None


def amount(text: str | None) -> Decimal | None:
    line = first_line(text) or ""
    if not re.fullmatch(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", line):
        return None
    value = Decimal(line)
    if value.copy_abs() >= 10**29:
        return None
    value = value.quantize(Decimal("1e-9"), context=_DECIMAL_CONTEXT)
    return value if value.copy_abs() < 10**29 else None


def round_amount(value: Fraction) -> Decimal:
    """Round to nine decimal places, with ties rounded away from zero."""
    quotient = _DECIMAL_CONTEXT.divide(value.numerator, value.denominator)
    return quotient.quantize(Decimal("1e-9"), context=_DECIMAL_CONTEXT)


def members(text: str) -> dict | None:
    """Parse a JSON object, keeping numbers as strings and the first value of a duplicate key."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        parsed = json.loads(
            text,
            object_pairs_hook=lambda pairs: dict(reversed(pairs)),
            parse_int=str,
            parse_float=str,
            parse_constant=reject_constant,
        )
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def scalar(text: str, key: str) -> str | None:
    value = (members(text) or {}).get(key)
    if isinstance(value, bool):
        return json.dumps(value)
    return value if isinstance(value, str) else None


def parse_records(content: str) -> list[tuple[list[str], dict]]:
    """Parse a delimited file into one (fields, JSON object) pair per record."""
    text = re.sub("\r\n?", "\n", content.removeprefix("\ufeff"))
    unquoted = re.sub('"[^"]*"', "", first_line(text) or "")
    delimiter = next(
        (c for candidates in (",\t;|", ":", " ") for c in unquoted if c in candidates),
        ",",
    )
    header, *rows = [
        *filter(None, csv.reader(io.StringIO(text), delimiter=delimiter))
    ] or [[]]
    result = []
    for fields in rows:
        document = dict(zip(header, fields + [None] * len(header)))
        if len(fields) > len(header):
            document["null"] = fields[len(header) :]
        result.append((fields, document))
    return result
