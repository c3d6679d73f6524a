"""Tests for loading raw files from directories and quarantining invalid records.

All file contents, including the corrupted lines, are synthetic test data.
"""

import gzip

import pytest
from pyspark.errors import SparkRuntimeException

from carryrisk.jobs.loading import load_loans, load_prices
from carryrisk.plans.loans_sql import LOAN_FILES_LOAD
from carryrisk.plans.ratings import default_rate_by_rating
from carryrisk.sources.loan_files import read_loans
from carryrisk.sources.outputs import Outputs
from carryrisk.sources.price_files import read_prices
from carryrisk.sources.text_files import read_lines
from tests.support import assert_matches_sql, to_dicts, run_sql, to_sorted_tuples


def test_lines_are_numbered_across_splits(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    files = {
        7: [f"line {n}" * (n % 3) for n in range(900)],
        12: ["a", "b"],
        30: ["c", "d"],
    }
    (tmp_path / "q1_loans_7.csv").write_text("\n".join(files[7]))
    (tmp_path / "12 (new).txt").write_text("\r\n".join(files[12]))
    (tmp_path / "loans_30_final.csv.gz").write_bytes(
        gzip.compress("\n".join(files[30]).encode())
    )
    assert to_sorted_tuples(read_lines(spark, str(tmp_path), "file_id")) == [
        (file_id, *line)
        for file_id, lines in files.items()
        for line in enumerate(lines, start=1)
    ]


@pytest.mark.parametrize("names", [["gas.csv", "oil.csv"], ["gas_1.csv", "oil_1.csv"]])
def test_missing_or_duplicate_file_ids_are_rejected(spark, tmp_path, names):
    for name in names:
        (tmp_path / name).write_text("Dates,Prices\n1/31/21,5\n")
    with pytest.raises(SparkRuntimeException, match="no series_id of its own"):
        read_prices(spark, str(tmp_path))


def test_price_lines_are_quarantined_with_a_reason(spark, tmp_path):
    reason_by_line = {
        "Dates,Prices": None,
        "1/31/21,5": None,
        "01/31/21,5.00001": None,
        "2/28/21,6": "conflicting_price",
        "2/28/21,6.1": "conflicting_price",
        "2/30/21,6": "bad_date",
        "3/31/21,n/a": "bad_price",
        "3/31/21,7,5": "field_count",
    }
    (tmp_path / "gas_4.csv").write_text("\n".join(reason_by_line))
    curve, quarantine = read_prices(spark, str(tmp_path))
    assert to_sorted_tuples(curve.select("series_id", "price", "line_count")) == [
        (4, 5, 2)
    ]
    assert dict(to_sorted_tuples(quarantine.select("raw_line", "reason"))) == {
        line: reason for line, reason in reason_by_line.items() if reason
    }


def test_every_price_line_is_skipped_quarantined_or_loaded(spark, data_dir, tmp_path):
    loaded_count = sum(
        row["line_count"]
        for row in to_dicts(load_prices(spark, data_dir, str(tmp_path)))
    )
    quarantined_count = Outputs(spark, str(tmp_path)).read("price_quarantine").count()
    sql = "FROM price_lines WHERE trim(raw_line) NOT IN ('', 'Dates,Prices')"
    assert loaded_count + quarantined_count == len(run_sql(data_dir, sql))


def test_loan_records_are_quarantined_with_a_reason(spark, tmp_path):
    reason_by_line = {
        " Income ,CUSTOMER_ID,note,default": None,
        '5e4,1,"a, ""b""",1': None,
        "NaN,2,,": None,
        '1,3,"open,0': "broken_quoting",
        "1,4,x": "field_count",
        "inf,5,x,0": "bad_income",
        "1,6.0,x,0": "bad_customer_id",
        "1,7,x,2": "bad_default",
        "1,,x,0": "no_customer_id",
    }
    (tmp_path / "loans.csv").write_text("\n".join(reason_by_line), encoding="utf-8-sig")
    loans, quarantine = read_loans(spark, str(tmp_path / "loans.csv"), file_id=1)
    assert to_sorted_tuples(
        loans.select("customer_id", "income", "fico_score", "is_default", "line_no")
    ) == [
        (1, 50_000, None, 1, 2),
        (2, None, None, None, 3),
    ]
    assert dict(to_sorted_tuples(quarantine.select("raw_line", "reason"))) == {
        line: reason for line, reason in reason_by_line.items() if reason
    }


def test_loading_loan_files_matches_loading_loan_lines_table(
    spark, sample_dir, tmp_path
):
    (tmp_path / "files").mkdir()
    sql = "SELECT file_id, list(raw_line ORDER BY line_no) AS lines FROM loan_lines GROUP BY ALL"
    for file in to_dicts(run_sql(sample_dir, sql)):
        path = tmp_path / "files" / f"loans_{file['file_id']}.csv"
        path.write_text("\n".join(file["lines"]), encoding="utf-8")
    loans = load_loans(
        spark, sample_dir, str(tmp_path / "out"), files=str(tmp_path / "files")
    )
    assert_matches_sql(loans, sample_dir, LOAN_FILES_LOAD)


def test_loan_queries_can_read_output_of_single_file_load(spark, tmp_path):
    (tmp_path / "book.csv").write_text(
        "customer_id,fico_score,default\n1,810,0\n2,820,1\n"
    )
    load_loans(spark, "", str(tmp_path / "out"), files=str(tmp_path / "book.csv"))
    assert to_sorted_tuples(default_rate_by_rating(spark, str(tmp_path / "out"))) == [
        (1, 2, 2, 1, 0.5)
    ]
