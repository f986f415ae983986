"""Job registry used by the CLI, keyed by job name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from optionledger import streaming
from optionledger.plans import changes, costs, demand, ingest, learning, profit, quality

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name)
    for package in (
        ingest,
        profit,
        costs,
        quality,
        demand,
        changes,
        learning,
        streaming,
    )
    for name in package.__all__
}
