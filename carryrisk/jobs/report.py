"""Restartable pipeline that runs the price, storage, loss and rating jobs and reports metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, struct, try_divide, when

from carryrisk.functions.numbers import MONEY_TYPE, total
from carryrisk.jobs.commodities import write_forecast, write_valuation
from carryrisk.jobs.loading import load_prices
from carryrisk.jobs.modelling import boosted_losses, rating_priors
from carryrisk.models.boosting import NUM_TREES
from carryrisk.sources.outputs import Outputs


def _aggregate_to_struct(df: DataFrame, **aggregates: Column) -> Column:
    """Return a scalar subquery that computes the named aggregates as a single struct."""
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    return df.select(struct(*agg_exprs)).scalar()


def risk_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    files: str | None = None,
    trees: int = NUM_TREES,
) -> DataFrame:
    """Run the four main jobs, each in its own subdirectory, and write the one-row ``report``.

    Each output directory represents one run. Jobs whose final table already exists are skipped,
    so rerunning the same command resumes an interrupted run.
    """
    prices, storage, losses, ratings = (
        Outputs(spark, f"{output_dir}/{job}")
        for job in ("prices", "storage", "losses", "ratings")
    )
    if not prices.has("price_curve"):
        load_prices(spark, input_dir, prices.folder, files)
    if not prices.has("price_forecast"):
        write_forecast(prices.read("price_curve"), prices)
    if not storage.has("contract_values"):
        write_valuation(prices.read("price_curve"), input_dir, storage)
    if not losses.has("scored_book"):
        boosted_losses(spark, input_dir, losses.folder, trees)
    if not ratings.has("priors"):
        rating_priors(spark, input_dir, ratings.folder)

    def get_observed_rate(rating: int) -> Column:
        return F.max(when(col("rating") == rating, col("observed_rate")))

    top_ten_loss = F.sum(when(col("loss_rank") <= 10, col("expected_loss")))
    correct_predictions = F.sum(col("test_accuracy") * col("test_loans"))
    sections = {
        "trend": _aggregate_to_struct(
            prices.read("price_trends"), mean_monthly_slope=avg("slope")
        ),
        "storage": _aggregate_to_struct(
            storage.read("contract_values"),
            valued_contracts=count("net_margin"),
            total_net_margin=total("net_margin").cast(MONEY_TYPE),
        ),
        "loss": _aggregate_to_struct(
            losses.read("scored_book"),
            loan_count=count("*"),
            total_expected_loss=total("expected_loss"),
            top_ten_loss_share=try_divide(top_ten_loss, F.sum("expected_loss")),
        ),
        "model": _aggregate_to_struct(
            losses.read("test_accuracy"), boosted_accuracy=F.max("accuracy")
        ),
        "ratings": _aggregate_to_struct(
            ratings.read("priors"),
            best_rating_rate=get_observed_rate(1),
            worst_rating_rate=get_observed_rate(6),
            rating_only_accuracy=try_divide(correct_predictions, F.sum("test_loans")),
        ),
    }
    report = (
        spark.sql("SELECT 1")
        .withColumns(sections)
        .select([f"{name}.*" for name in sections])
    )
    return Outputs(spark, output_dir).write("report", report)
