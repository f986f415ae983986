"""User-defined Spark SQL transformations on the loaded tables."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from optionledger.sources.claim import claimed
from optionledger.sources.store import TableStore


def store_query(
    spark: SparkSession,
    output_dir: str,
    query: str,
    table: str,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run a query against the tables in `output_dir` and write the result there as `table`.

    Tables named in the query are registered as temporary views in the session. `:name` markers in
    the query are bound to the values in `parameters`.
    """
    store = TableStore(spark, output_dir)
    query_tokens = set(re.findall(r"\w+", query.lower()))
    with claimed(store.root):
        for name in store.root.children():
            if name.lower() in query_tokens:
                store.read(name).createOrReplaceTempView(name)
        return store.replace(table, spark.sql(query, args=dict(parameters or {})))
