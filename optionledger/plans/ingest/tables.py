"""Jobs that rebuild a single structured or error table from the stored raw layer."""

from pyspark.sql import DataFrame, SparkSession

from optionledger.operators import layers
from optionledger.sources.catalog import COSTS, NAMEPLATES, SALES, Source
from optionledger.sources.claim import claimed
from optionledger.sources.inputs import read_table
from optionledger.sources.store import TableStore


def base_data_structured(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cast and write raw sales with a VIN and price. A malformed number in them fails the job."""
    return _build_structured_table(spark, data_dir, output_dir, SALES)


def options_data_structured(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cast and write all raw cost records, unfiltered. An unparseable cost fails the job."""
    return _build_structured_table(spark, data_dir, output_dir, COSTS)


def vehicle_line_mapping_structured(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and write the raw nameplate records that have all four fields."""
    return _build_structured_table(spark, data_dir, output_dir, NAMEPLATES)


def base_data_error(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write raw sales missing a VIN or price, with the error reason and load timestamp."""
    return _build_error_table(spark, data_dir, output_dir, SALES)


def options_data_error(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a copy of the raw cost records whose description contains a line break."""
    return _build_error_table(spark, data_dir, output_dir, COSTS)


def vehicle_line_mapping_error(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write raw nameplate records missing a field, with the error reason and load timestamp."""
    return _build_error_table(spark, data_dir, output_dir, NAMEPLATES)


def _build_structured_table(
    spark: SparkSession, data_dir: str, output_dir: str | None, source: Source
) -> DataFrame:
    df = layers.raw_to_structured(read_table(spark, data_dir, source.raw_table), source)
    return _overwrite_table(TableStore(spark, output_dir), source.structured_table, df)


def _build_error_table(
    spark: SparkSession, data_dir: str, output_dir: str | None, source: Source
) -> DataFrame:
    df = layers.raw_to_errors(read_table(spark, data_dir, source.raw_table), source)
    return _overwrite_table(TableStore(spark, output_dir), source.error_table, df)


def _overwrite_table(store: TableStore, table: str, df: DataFrame) -> DataFrame:
    with claimed(store.root):
        return store.replace(table, df)
