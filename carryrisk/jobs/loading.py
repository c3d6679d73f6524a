"""Jobs that ingest raw files into typed tables and quarantine invalid lines.

Each job reads from the ``files`` path if given, otherwise from the raw lines table in the input
directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carryrisk.sources.loan_files import read_loans, validate_loans
from carryrisk.sources.outputs import Outputs
from carryrisk.sources.price_files import read_prices, validate_prices
from carryrisk.sources.tables import read_table


def load_prices(
    spark: SparkSession, input_dir: str, output_dir: str, files: str | None = None
) -> DataFrame:
    """Validate price history files; write ``price_quarantine`` and ``price_curve``."""
    if files:
        result = read_prices(spark, files)
    else:
        result = validate_prices(read_table(spark, input_dir, "price_lines"))
    store = Outputs(spark, output_dir)
    store.write("price_quarantine", result.quarantine)
    return store.write("price_curve", result.curve)


def load_loans(
    spark: SparkSession, input_dir: str, output_dir: str, files: str | None = None
) -> DataFrame:
    """Validate loan files; write ``loan_quarantine`` and ``loans``."""
    if files:
        result = read_loans(spark, files)
    else:
        result = validate_loans(read_table(spark, input_dir, "loan_lines"))
    store = Outputs(spark, output_dir)
    store.write("loan_quarantine", result.quarantine)
    return store.write("loans", result.loans)
