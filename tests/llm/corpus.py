"""Helpers for building small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from optionledger.llm.tables import SCHEMAS


def table(spark, schema: str, rows) -> DataFrame:
    """Create a three-partition DataFrame from tuples."""
    return spark.createDataFrame(_to_arrow_table(schema, rows)).repartition(3)


def make_documents(spark, texts) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its `doc_id`."""
    return table(spark, "doc_id bigint, text string", enumerate(texts))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add dummy columns with the given names, plus one whose name needs quoting."""
    return df.select("*", *[lit("clash").alias(name) for name in (*names, "odd.name")])


def write_corpus(data_dir: Path, **rows_by_table) -> str:
    """Write the corpus tables to `data_dir`; tables with no rows given are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(schema, rows_by_table.get(name, ())),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def random_words(
    rng: random.Random, count: int, syllables: str = "ta re mi no ku se la do"
) -> list[str]:
    """Generate random words of one to four syllables."""
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def random_prose(rng: random.Random, num_lines: int) -> str:
    """Generate random text with one sentence per line."""
    sentences = (
        " ".join(random_words(rng, rng.randint(8, 20))) for _ in range(num_lines)
    )
    return "\n".join(f"{sentence.capitalize()}." for sentence in sentences)


def random_low_quality_text(rng: random.Random) -> str:
    """Generate low-quality text: all caps, symbol-heavy, or a single repeated word."""
    words = random_words(rng, rng.randint(30, 120))
    return rng.choice(
        ["!! ".join(words).upper(), "$$$ ".join(words), f"{words[0]} " * len(words)]
    )


def _to_arrow_table(schema: str, rows) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )
