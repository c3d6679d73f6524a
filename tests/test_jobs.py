"""Tests for batch job outputs, restart behavior and the CLI."""

from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import assert_true, col

from carryrisk import cli, workspace
from carryrisk.jobs import report
from carryrisk.jobs.commodities import forecast_prices, value_storage
from carryrisk.jobs.profiling import export_cohorts, profile_loans
from carryrisk.jobs.release import release_storage
from carryrisk.operators.valuation import value_contracts
from carryrisk.plans import loans_sql, prices_sql, storage_sql
from carryrisk.sources.outputs import Outputs
from tests.support import (
    assert_matches_sql,
    make_df,
    to_dicts,
    run_sql,
    to_sorted_tuples,
    write_tables,
)


def test_failed_write_preserves_previous_table(spark, tmp_path):
    outputs = Outputs(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        outputs.read("numbers")
    outputs.write("numbers", spark.range(3))
    failing_df = spark.range(100).where(assert_true(col("id") < 99).isNull())
    with pytest.raises(SparkRuntimeException):
        outputs.write("numbers", failing_df)
    assert outputs.read("numbers").count() == 3
    outputs.write("numbers", spark.range(5))
    assert outputs.read("numbers").count() == 5


def test_valuation_is_idempotent_and_reports_each_unpriced_leg(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        value_storage(spark, awkward_dir, str(tmp_path))
    outputs = Outputs(spark, str(tmp_path))
    values = outputs.read("contract_values")
    assert_matches_sql(values, awkward_dir, storage_sql.STORAGE_VALUATION_JOB)
    unpriced = outputs.read("leg_problems").where(
        "problem IN ('no_date', 'no_series', 'no_price')"
    )
    assert to_sorted_tuples(
        unpriced.groupBy("contract_id").count()
    ) == to_sorted_tuples(
        values.where("missing_prices > 0").select("contract_id", "missing_prices")
    )


def test_contracts_can_be_valued_using_stored_forecast(spark, tmp_path):
    (tmp_path / "gas_1.csv").write_text(
        "Dates,Prices\n1/31/21,1\n2/28/21,2\n3/31/21,3\n"
    )
    forecast = forecast_prices(
        spark, "", str(tmp_path / "out"), files=str(tmp_path / "gas_1.csv")
    )
    contracts = make_df(
        spark, "storage_contracts", [(1, 1, 0, 0, 0, None, 10, 10, 1, None)]
    )
    legs = [
        (1, 1, "inject", "2021-04-30", None),
        (2, 1, "withdraw", "2021-09-30", None),
    ]
    value = value_contracts(
        make_df(spark, "contract_legs", legs), contracts, forecast
    ).first()
    assert value.net_margin == pytest.approx((9 - 4) * 10 - 6)


def test_profile_job_writes_all_output_tables(spark, awkward_dir, tmp_path):
    profile_loans(spark, awkward_dir, str(tmp_path))
    for name, sql in {
        "class_counts": loans_sql.DEFAULT_CLASS_COUNTS,
        "fico_histogram": loans_sql.FICO_HISTOGRAM,
        "cohort_histograms": loans_sql.COHORT_HISTOGRAMS,
        "fico_income_grid": loans_sql.FICO_INCOME_GRID,
        "default_crosstab": loans_sql.DEFAULT_CROSSTAB,
        "credit_line_means": loans_sql.CREDIT_LINE_MEANS,
        "correlations": loans_sql.LOAN_CORRELATIONS,
    }.items():
        assert_matches_sql(Outputs(spark, str(tmp_path)).read(name), awkward_dir, sql)


def test_export_is_partitioned_by_cohort(spark, awkward_dir, tmp_path):
    export_cohorts(spark, awkward_dir, str(tmp_path))
    partition_dirs = Path(Outputs(spark, str(tmp_path)).path("cohorts")).glob(
        "cohort=*"
    )
    cohorts = {path.name.removeprefix("cohort=") for path in partition_dirs}
    assert cohorts == {"default", "non_default", "fico_600_up", "fico_below_600"}


def test_report_resumes_after_crash_and_matches_source_tables(
    spark, awkward_dir, tmp_path
):
    with mock.patch.object(report, "rating_priors", side_effect=InterruptedError):
        with pytest.raises(InterruptedError):
            report.risk_report(spark, awkward_dir, str(tmp_path), trees=3)
    completed_steps = [
        "load_prices",
        "write_forecast",
        "write_valuation",
        "boosted_losses",
    ]
    fail_if_called = mock.Mock(side_effect=AssertionError)
    with mock.patch.multiple(report, **dict.fromkeys(completed_steps, fail_if_called)):
        [metrics] = to_dicts(
            report.risk_report(spark, awkward_dir, str(tmp_path), trees=3)
        )

    sql = f"WITH {prices_sql.FILE_CURVE_CTE}, {prices_sql.FORECAST_CTE} FROM lines"
    slopes = run_sql(awkward_dir, sql).to_pandas()["slope"]
    margins = run_sql(awkward_dir, storage_sql.STORAGE_VALUATION_JOB)[
        "net_margin"
    ].drop_null()
    book = Outputs(spark, f"{tmp_path}/losses").read("scored_book").toPandas()
    test_set = book[book["is_test"]].merge(
        run_sql(awkward_dir, "FROM loans").to_pandas()
    )
    test_set = test_set[
        test_set["is_default"].isin([0, 1]) & test_set["raw_pd"].notna()
    ]
    rating_outputs = Outputs(spark, f"{tmp_path}/ratings")
    rates = dict(
        to_sorted_tuples(
            rating_outputs.read("priors").select("rating", "observed_rate")
        )
    )
    losses = book["expected_loss"]
    assert metrics.pop("total_net_margin") == sum(margins.to_pylist())
    assert metrics == pytest.approx(
        {
            "mean_monthly_slope": slopes.mean(),
            "valued_contracts": len(margins),
            "loan_count": len(book),
            "total_expected_loss": losses.sum(),
            "top_ten_loss_share": losses.nlargest(10).sum() / losses.sum(),
            "boosted_accuracy": (
                (test_set["raw_pd"] > 0.5) == test_set["is_default"]
            ).mean(),
            "best_rating_rate": rates[1],
            "worst_rating_rate": rates[6],
            "rating_only_accuracy": rating_outputs.read("test_accuracy")
            .first()
            .accuracy,
        }
    )


def test_cli_runs_jobs_streams_and_queries(spark, awkward_dir, tmp_path, capsys):
    path_args = ["--input", awkward_dir, "--output", str(tmp_path)]
    with mock.patch.object(cli, "build_session", return_value=spark):
        cli.main(["forecast-prices", *path_args, "--horizon", "2"])
        cli.main(["monitor-daily-scores", *path_args, "--files-per-batch", "1"])
        cli.main(["query", "loan_column_profile", *path_args])
    outputs = Outputs(spark, str(tmp_path))
    assert (
        outputs.read("price_forecast").count()
        == 2 * outputs.read("price_trends").count()
    )
    assert outputs.read("loan_column_profile").count() == 9
    assert "flagged_count" in capsys.readouterr().out
    assert "value-storage" in cli.build_parser().format_help()


def test_strict_valuation_reports_unpriced_legs_and_writes_no_values(
    spark, awkward_dir, tmp_path
):
    path_args = ["--input", awkward_dir, "--output", str(tmp_path)]
    with mock.patch.object(cli, "build_session", return_value=spark):
        with pytest.raises(ValueError, match="legs have no price"):
            cli.main(["value-storage", *path_args, "--strict"])
    outputs = Outputs(spark, str(tmp_path))
    assert outputs.has("leg_problems") and not outputs.has("contract_values")


def test_missing_price_blocks_release_of_affected_book_and_fails_job(spark, tmp_path):
    legs = [(1, 1, "inject", "2021-01-31"), (2, 2, "inject", "2021-02-28")]
    data_dir = write_tables(
        tmp_path / "in",
        price_lines=[(series_id, 1, "1/31/21,5") for series_id in (1, 2)],
        storage_contracts=[
            (n, min(n, 2), 0, 0, 0, 10, 10, 10, 0, None) for n in (1, 2, 3)
        ],
        contract_legs=[(*leg, "2021-01-01") for leg in legs],
    )
    outputs = Outputs(spark, str(tmp_path / "out"))
    for _ in range(2):
        with pytest.raises(
            ValueError, match="series 2 has no price on 2021-02-28 for leg 2"
        ):
            release_storage(spark, data_dir, outputs.folder)
    assert to_sorted_tuples(
        outputs.read("released_values").select("contract_id", "net_margin")
    ) == [(1, -50)]


def make_fake_cluster_session(settings):
    context = mock.Mock(master="yarn", **{"getCheckpointDir.return_value": None})
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_cluster_uses_configured_checkpoint_dir():
    session = make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert workspace.new_scratch_path(session, "job").startswith("hdfs:///shared/job-")
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.ensure_shared_folder(make_fake_cluster_session({}))
