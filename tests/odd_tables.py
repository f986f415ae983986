"""Small synthetic input tables for the tests, with many deliberately malformed values.

Values are sampled from short lists to produce key collisions, ties and duplicate rows.
"""

import csv
import io
import json
import random
from datetime import datetime, timedelta

from optionledger.sources.catalog import COSTS, LIST_PRICES, NAMEPLATES, SALES, Source

MODELS = [
    "M1",
    "M1",
    "M1",
    "M2",
    "M2",
    "M3",
    "M4",
    "m1",
    "Mé",
    "M\uff21",
    "M\U0001f697",
]
CODES = [
    "A1",
    "A1",
    "A2",
    "B1",
    "B2",
    "C1",
    "D1",
    "007",
    "A1+A2",
    "\uff21",
    "\U0001f697",
]
UNLISTED_CODES = ["a1", "A", "A11", "1A", "7", "ZZ9"]
RARE_CODES = ["R1", "R2", "R3", "R4", "R5", "R6"]
DESCRIPTIONS = [
    "Tow bar",
    'Alloy 19"',
    "Mats; rubber, black",
    "in\\out",
    "Crème\u200b",
    "a\rb",
]
AMOUNTS = [
    *[
        "100",
        "100",
        "100.00",
        "1e2",
        "+120.5",
        "80",
        " 99.99 ",
        "300",
        "300.000000001",
        "33.33",
    ],
    *[
        "0",
        "-0.0",
        "-15",
        "0.000000001",
        "12.3456789015",
        "7.",
        ".5",
        "12000",
        "4.4E+02",
    ],
]
QUANTITIES = ["1", "1", "1", "2", "+1", "01", " 3 ", "0", "-1"]
UNPARSEABLE_NUMBERS = [
    "n/a",
    "NaN",
    "1,234.50",
    "  ",
    "1.0.0",
    "9" * 30,
    "\t5",
    "\u0665",
]
EDGE_CASE_SOURCES = ["", "007", "_hidden", "a=b %41 + [c]*", "données 静", " padded "]
MISSING_VALUES = [None, "", "\n", "\n\n"]

START = datetime(2025, 3, 20)
# Extract-to-landing delays in hours, at and just past each lateness threshold used by a job.
DELAY_HOURS = [0, 0.1, 0.1, 0.1, 1, 5, -2, 48, 48.001, 168, 168.001, 336, 336.001]


def make_edge_case_rows(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = _RandomRowGenerator(seed)
    dealer_stock = [
        (f"STOCK{index}", "1", code, "Tow bar", "M1", "100")
        for index in range(40)
        for code in ("A1", "B1", "C1", "D1")[: 3 + index % 2]
    ]
    renamed_options = [
        (None, code, f"Name {suffix}", "5")
        for index, code in enumerate(RARE_CODES)
        for suffix in (index, index + 1)
    ]
    return {
        SALES.name: rng.rows(SALES, 500) + dealer_stock,
        COSTS.name: [row for row in rng.rows(COSTS, 50) if row[1] not in MISSING_VALUES]
        + renamed_options,
        NAMEPLATES.name: rng.rows(NAMEPLATES, 14),
        SALES.raw_table: [(rng.document(SALES, row),) for row in rng.rows(SALES, 300)],
        COSTS.raw_table: [(rng.document(COSTS, row),) for row in rng.rows(COSTS, 60)],
        NAMEPLATES.raw_table: [
            (rng.document(NAMEPLATES, r),) for r in rng.rows(NAMEPLATES, 30)
        ],
        SALES.feed_table: rng.feed(SALES, 300),
        COSTS.feed_table: rng.feed(COSTS, 300),
        "landing_files": rng.landing_files(8),
        "staged_lines": rng.staged_lines(20),
        "price_list": rng.rows(LIST_PRICES, 80),
        "extract_files": [
            (*metadata, START + timedelta(seconds=rng.randrange(11_000)), body)
            for *metadata, _, body in rng.landing_files(8)
        ],
    }


def at_hour(hours: float | None) -> datetime | None:
    """Return the timestamp `hours` after `START`, or None if `hours` is None."""
    return None if hours is None else START + timedelta(hours=hours)


def sale_row(vin: str, code: str | None, price: str, model: str | None = "m") -> tuple:
    """Build a sales extract row."""
    return vin, "1", code, "Option", model, price


def cost_row(code: str | None, amount: str | None, model: str = "m") -> tuple:
    """Build a cost list row."""
    return model, code, "Option", amount


def document(source: Source, row: tuple) -> str:
    """Serialise a row to the JSON format used by the raw layer and the feeds."""
    return json.dumps(dict(zip(source.headers, row)))


def sale_feed_row(
    row_id: int, hours: float | None, price: str = "100", vin: str = "v"
) -> tuple:
    """Build a sales feed row for option `o` with no landing delay."""
    return (
        row_id,
        at_hour(hours),
        at_hour(hours or 0),
        document(SALES, sale_row(vin, "o", price)),
    )


def cost_feed_row(
    row_id: int, hours: float, amount: str, code: str = "o", model: str = "m"
) -> tuple:
    """Build a cost feed row with no landing delay."""
    return (
        row_id,
        at_hour(hours),
        at_hour(hours),
        document(COSTS, cost_row(code, amount, model)),
    )


class _RandomRowGenerator(random.Random):
    def chance(self, probability: float) -> bool:
        return self.random() < probability

    def text(self, values: list[str]) -> str | None:
        if self.chance(0.1):
            return self.choice([*MISSING_VALUES, "  ", "\u3000"])
        templates = ["{}"] * 8 + [
            " {}\t",
            "\u00a0{}\u2003",
            "\n{}\nsecond line",
            "{}\n",
        ]
        return self.choice(templates).format(self.choice(values))

    def number(self, values: list[str], unreadable: float) -> str | None:
        if self.chance(unreadable):
            return self.choice(UNPARSEABLE_NUMBERS)
        if self.chance(0.07):
            return self.choice(MISSING_VALUES)
        return self.choice(["{}"] * 9 + ["\n{}\nsecond line"]).format(
            self.choice(values)
        )

    def row(self, source: Source, unreadable: float = 0.0) -> tuple:
        model = self.text(MODELS)
        amount = self.number(AMOUNTS, unreadable)
        if source is SALES:
            vin = self.text(
                ["HOT"] * 20 + [f"V{index}" for index in range(40)] + ["v1"]
            )
            code = self.text(CODES + UNLISTED_CODES + RARE_CODES[:1])
            quantity = self.number(QUANTITIES, unreadable)
            return vin, quantity, code, self.text(DESCRIPTIONS), model, amount
        if source is COSTS:
            return model, self.text(CODES), self.text(DESCRIPTIONS), amount
        if source is LIST_PRICES:
            return model, self.text(CODES), self.text(["2025-01", "2025-02"]), amount
        return (
            model,
            self.text(["North", "South"]),
            self.text(["P1", "P2"]),
            self.text(["Name"]),
        )

    def rows(self, source: Source, count: int) -> list[tuple]:
        rows = [self.row(source) for _ in range(count)]
        return rows + self.choices(rows, k=count // 10)

    def document(self, source: Source, row: tuple) -> str:
        fields = list(zip(source.headers, row))
        index = self.randrange(len(fields))
        key, value = fields[index]
        if self.chance(0.3):
            fields[index : index + 1] = self.choice(
                [
                    [],
                    [(key.swapcase(), value)],
                    [(f"\ufeff{key} ", value)],
                    [(key, [value])],
                    [(key, {"value": value})],
                    [(key, value), ("Market", "[DE]"), ("null", ["x", "y"])],
                ]
            )
        if self.chance(0.2):
            self.shuffle(fields)
        text = json.dumps(dict(fields), ensure_ascii=self.chance(0.2))
        return (
            self.choice([text[:-3], f"[{text}]", "", "7"])
            if self.chance(0.05)
            else text
        )

    def feed(self, source: Source, count: int) -> list[tuple]:
        rows = []
        for index in range(count):
            event_time = START + timedelta(hours=12 * self.randrange(30))
            record = self.document(source, self.row(source, unreadable=0.05))
            extracted_at = None if self.chance(0.05) else event_time
            for _ in range(self.choice([1, 1, 1, 2, 3])):
                landed_at = event_time + timedelta(hours=self.choice(DELAY_HOURS))
                rows.append((index // 2, extracted_at, landed_at, record))
        return rows

    def file(self, source: Source) -> str:
        column_order = self.sample(
            range(len(source.fields)), len(source.fields) - self.chance(0.2)
        )
        column_order += self.sample(column_order, self.chance(0.2))
        body = io.StringIO()
        writer = csv.writer(
            body,
            delimiter=self.choice(",;\t|: "),
            lineterminator=self.choice(["\n", "\r\n"]),
        )
        writer.writerow(source.headers[index] for index in column_order)
        for row in self.rows(source, self.choice([0, 10, 25])):
            fields = [row[index] for index in column_order]
            writer.writerow(
                self.choice([fields] * 8 + [fields[:-1], [*fields, "x", ""], []])
            )
        text = body.getvalue().rstrip("\r\n") if self.chance(0.3) else body.getvalue()
        return "\ufeff" + text if self.chance(0.3) else text

    def landing_files(self, n_deliveries: int) -> list[tuple]:
        files = [(0, "empty.csv", ""), (0, "mark.csv", "\ufeff")]
        files += [(0, f"{source}.csv", "a\n1\n") for source in EDGE_CASE_SOURCES]
        for delivery in range(n_deliveries):
            for source in (SALES, COSTS, NAMEPLATES, LIST_PRICES):
                name = self.choice(
                    ["{}.csv"] * 9 + ["{}_v2.csv", "{}.CSV", "old_{}.csv"]
                )
                files.append((delivery, name.format(source.name), self.file(source)))
        return [
            (file_id, delivery, name, START + timedelta(hours=self.randrange(99)), body)
            for file_id, (delivery, name, body) in enumerate(files)
        ]

    def staged_lines(self, n_files: int) -> list[tuple]:
        valid = [
            '{"content": "{}"}',
            '{"n": 1, "content": " x "}',
            '{"content": ""}',
            "",
            " \t",
        ]
        invalid = [
            '{"content": 7}',
            '{"content": {}}',
            '{"content": null}',
            '{"Content": "x"}',
            '{"co',
        ]
        return [
            (file_id, line_no, self.choice(invalid if self.chance(0.1) else valid))
            for file_id in range(n_files)
            for line_no in range(1, 6)
        ]
