"""DuckDB SQL equivalent of the holdout split. Fitted models are tested against other solvers."""

HOLDOUT_SPLIT = """
SELECT customer_id, draw < 0.3 AS is_test_30, draw < 0.6 AS is_test_60, draw < 0.7 AS is_test_70
FROM (SELECT customer_id, ('0x' || md5('123:' || customer_id)[:8])::BIGINT / 4294967296 AS draw
      FROM loans)
"""
