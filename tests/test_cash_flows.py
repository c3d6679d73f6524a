"""Tests for the monthly cash flows of long-running storage contracts."""

from carryrisk.plans import storage, storage_sql
from carryrisk.sizing import TASK_BYTES_KEY, estimate_tasks_for_tables
from carryrisk.sources.tables import read_table
from tests.support import assert_matches_sql, write_tables


def write_long_contracts(data_dir):
    """Write 200 ten-year contracts on one series, followed by two short ones after a gap."""
    date_ranges = [("2010-01-15", "2020-01-15")] * 200
    date_ranges += [("2021-03-31", "2021-06-30"), ("2022-05-31", "2022-02-28")]
    contracts = [(n, 1, 1, 2, 3, 100, 10, 7, n, None) for n in range(len(date_ranges))]
    legs = [
        (2 * n + leg_index, n, side, date_range[leg_index], "2009-01-01")
        for n, date_range in enumerate(date_ranges)
        for leg_index, side in enumerate(("inject", "withdraw"))
    ]
    quotes = [(1, 1, "2010-01-15", 4.5, "2010-01-15", "2010-01-15")]
    return write_tables(
        data_dir, storage_contracts=contracts, contract_legs=legs, price_quotes=quotes
    )


def max_node_output_rows(plan):
    """Return the maximum ``numOutputRows`` across the nodes of an executed plan."""
    metric = plan.metrics().get("numOutputRows")
    children = plan.children()
    child_max_rows = [
        max_node_output_rows(children.apply(n)) for n in range(children.size())
    ]
    return max([metric.get().value() if metric.isDefined() else 0, *child_max_rows])


def test_rent_is_aggregated_without_exploding_contracts_by_month(
    spark, configure, tmp_path
):
    configure({"spark.sql.adaptive.enabled": "false"})
    data_dir = write_long_contracts(tmp_path)
    cash_flows = storage.storage_monthly_cash_flow(spark, data_dir)
    assert len(cash_flows.collect()) == 121 + 4 + 2
    assert (
        0 < max_node_output_rows(cash_flows._jdf.queryExecution().executedPlan()) <= 404
    )
    assert_matches_sql(cash_flows, data_dir, storage_sql.STORAGE_MONTHLY_CASH_FLOW)


def test_task_count_is_estimated_from_file_size(spark, configure, tmp_path):
    configure({TASK_BYTES_KEY: "1", "spark.sql.shuffle.partitions": "999"})
    legs = read_table(spark, write_long_contracts(tmp_path), "contract_legs")
    [file] = (tmp_path / "contract_legs.parquet").iterdir()
    assert estimate_tasks_for_tables(legs.distinct()) == file.stat().st_size
    assert estimate_tasks_for_tables(spark.range(3)) == 999
