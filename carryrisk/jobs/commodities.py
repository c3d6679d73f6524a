"""Jobs that forecast prices and value storage contracts from price history files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carryrisk.jobs.loading import load_prices
from carryrisk.operators import forecast, valuation
from carryrisk.operators.feeds import deduplicate_legs
from carryrisk.operators.inventory import audit_terms
from carryrisk.operators.legs import validate_and_price_legs, problem_legs
from carryrisk.sources.outputs import Outputs
from carryrisk.sources.tables import read_table
from carryrisk.workspace import materialize


def write_forecast(
    curve: DataFrame, store: Outputs, horizon: int = forecast.HORIZON_MONTHS
) -> DataFrame:
    """Fit a model per series; write ``price_trends``, ``price_seasons`` and ``price_forecast``."""
    table_builders = {
        "price_trends": lambda models: models.drop("seasons"),
        "price_seasons": forecast.price_seasonality,
        "price_forecast": lambda models: forecast.price_forecast(models, horizon),
    }
    output_dfs = store.write_all(
        materialize(forecast.fit_price_models(curve)), table_builders
    )
    return output_dfs["price_forecast"]


def write_valuation(
    curve: DataFrame, input_dir: str, store: Outputs, strict: bool = False
) -> DataFrame:
    """Value all contracts; write ``term_problems``, ``leg_problems`` and ``contract_values``."""
    contracts = read_table(store.spark, input_dir, "storage_contracts")
    legs = deduplicate_legs(read_table(store.spark, input_dir, "contract_legs"))
    validated_legs = materialize(validate_and_price_legs(legs, contracts, curve))
    table_builders = {
        "term_problems": lambda _: audit_terms(contracts),
        "leg_problems": problem_legs,
    }
    store.write_all(validated_legs, table_builders)
    if strict and (
        unpriced_count := validated_legs.filter("counts AND price IS NULL").count()
    ):
        raise ValueError(
            f"{unpriced_count} legs have no price; see {store.path('leg_problems')}"
        )
    return store.write(
        "contract_values", valuation.value_validated_legs(validated_legs, contracts)
    )


def forecast_prices(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    files: str | None = None,
    horizon: int = forecast.HORIZON_MONTHS,
) -> DataFrame:
    """Load the price files and write each series' trend, seasonality and ``price_forecast``.

    The forecast has the price curve columns, so it can be used to value contracts.
    """
    curve = load_prices(spark, input_dir, output_dir, files)
    return write_forecast(curve, Outputs(spark, output_dir), horizon)


def value_storage(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    files: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the price files and write ``contract_values`` for all storage contracts.

    ``leg_problems`` lists unpriced or excluded legs, and ``term_problems`` lists contracts with
    suspect terms. If ``strict`` is set, an unpriced leg raises an error and no valuations are
    published.
    """
    curve = load_prices(spark, input_dir, output_dir, files)
    return write_valuation(curve, input_dir, Outputs(spark, output_dir), strict)
