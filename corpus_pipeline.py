"""Training corpus pipeline: filter, deduplicate, mix and tokenize raw documents.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages but the last return the `documents` schema; extra columns are ignored. Texts are never
truncated, and empty input produces empty output. Documents are keyed by `doc_id`, so duplicate
rows are kept or dropped together, and the near-duplicate and mixing stages drop null ids.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from optionledger.llm.columns import sanitize_text, with_fields
from optionledger.llm.jaccard import JaccardJoin
from optionledger.llm.line_dedup import remove_repeated_lines
from optionledger.llm.pieces import PieceModel
from optionledger.llm.queries import sample_production_mix, train_quality_model
from optionledger.llm.tables import read_corpus_table, checkpoint_and_clean_shuffle
from optionledger.session import build_session

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by the quality model, scoring null text as empty. Keeps all rows if unlabelled."""
    docs = docs.select(*COLUMNS)
    return (
        train_quality_model(docs, sf_dir)
        .score(docs)
        .filter("predicted = 1")
        .select(*COLUMNS)
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate three-line windows and recompute `n_chars` for the modified texts.

    Documents reduced to whitespace are dropped. Null or blank inputs pass through unchanged.
    """
    is_modified = col("removed_lines") > 0
    return (
        remove_repeated_lines(docs.select(*COLUMNS))
        .filter(~is_modified | col("text").rlike(r"\S"))
        .withColumn(
            "n_chars", when(is_modified, length("text")).otherwise(col("n_chars"))
        )
        .select(*COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per cluster of exact and near duplicates, and all texts without words."""
    representatives = JaccardJoin(docs).components().filter("doc_id = component_id")
    return docs.select(*COLUMNS).join(representatives, "doc_id", "semi")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target mix. A null source or language is its own group."""
    docs = docs.select(*COLUMNS)
    return docs.join(sample_production_mix(docs).filter("sampled"), "doc_id", "semi")


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with token `ids` (empty for null). `lossless` flags an exact round trip."""
    return (
        with_fields(docs.select(*COLUMNS), PieceModel.load().round_trip("text"))
        .withColumn("lossless", col("decoded") == sanitize_text())
        .withColumn("n_tokens", size("ids").cast("bigint"))
        .select("doc_id", "lang", "source", "n_tokens", "ids", "lossless")
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, checkpointing each result to the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_and_clean_shuffle(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(build_session(), sys.argv[1]).write.parquet(sys.argv[2])
