"""Source definitions. Each one configures a source's raw, structured and error tables."""

from __future__ import annotations

import re
import tomllib
from dataclasses import dataclass
from enum import StrEnum
from importlib import resources

from optionledger.functions.delimited import DELIMITERS
from optionledger.functions.numbers import MONEY

# Validation failure reasons written to the error tables.
MISSING_FIELD_REASON = "single col or multiple cols having null"
LINE_BREAK_REASON = "column contains newline char"
UNREADABLE_NUMBER_REASON = "number is not readable"


class FieldType(StrEnum):
    """How a field's raw text is parsed into a typed value."""

    TEXT = "text"  # first non-empty line, trimmed
    PARAGRAPH = (
        "paragraph"  # all lines joined by spaces, trimmed; line breaks are reported
    )
    WHOLE = "whole"  # first non-empty line, cast to bigint
    AMOUNT = "amount"  # first non-empty line, cast to decimal(38, 9)


_NUMBER_TYPES = {FieldType.WHOLE: "bigint", FieldType.AMOUNT: MONEY}


@dataclass(frozen=True)
class Field:
    """A source field, identified by its name in the file header."""

    header: str
    kind: FieldType = FieldType.TEXT
    required: bool = False

    @property
    def column(self) -> str:
        """The field's column name in the structured table."""
        return re.sub(r"\W+", "_", self.header).lower()

    @property
    def is_number(self) -> bool:
        return self.kind in _NUMBER_TYPES


@dataclass(frozen=True)
class Source:
    """A source file definition. Records missing a required field get `missing_reason`.

    If `delimiter` is not set, it is detected from each file's header.
    """

    name: str
    fields: tuple[Field, ...]
    missing_reason: str = MISSING_FIELD_REASON
    delimiter: str | None = None

    def __post_init__(self):
        if self.delimiter not in (None, *DELIMITERS):
            raise ValueError(
                f"The delimiter of {self.name} must be one of {list(DELIMITERS)}"
            )

    @property
    def columns(self) -> list[str]:
        return [field.column for field in self.fields]

    @property
    def headers(self) -> list[str]:
        return [field.header for field in self.fields]

    @property
    def structured_schema(self) -> str:
        return ", ".join(
            f"{f.column} {_NUMBER_TYPES.get(f.kind, 'string')}" for f in self.fields
        )

    @property
    def file_name(self) -> str:
        return f"{self.name}.csv"

    @property
    def raw_table(self) -> str:
        return f"{self.name}_raw"

    @property
    def structured_table(self) -> str:
        return f"{self.name}_structured"

    @property
    def error_table(self) -> str:
        return f"{self.name}_error"

    @property
    def feed_table(self) -> str:
        return f"{self.name}_feed"


def parse_sources(toml_text: str) -> dict[str, Source]:
    """Read source descriptions written like those in `sources.toml`."""
    sources = {}
    for name, config in tomllib.loads(toml_text).items():
        fields = tuple(
            Field(**field | {"kind": FieldType(field.get("kind", FieldType.TEXT))})
            for field in config["fields"]
        )
        sources[name] = Source(name, **config | {"fields": fields})
    return sources


SOURCES = parse_sources(
    (resources.files(__package__) / "sources.toml").read_text("utf-8")
)

SALES = SOURCES["base_data"]
COSTS = SOURCES["options_data"]
NAMEPLATES = SOURCES["vehicle_line_mapping"]
LIST_PRICES = SOURCES["list_prices"]

# Sources required for a delivery to be complete.
CORE_SOURCES = (SALES, COSTS, NAMEPLATES)
