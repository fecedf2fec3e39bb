"""Compare each SQL-expressible plan with its reference query."""

import pyarrow.parquet as pq
import pytest

from tagflow import schemas
from tagflow.operators.joins import BROADCAST_LIMIT_KEY
from tagflow.plans.catalog import all_plans, get_reference_sql
from tagflow.session import settings
from tests.comparison import assert_matches_sql, run_sql
from tests.helpers import get_query_plan

PLANS = all_plans()

# Extra rows that introduce skew: one hot key holds over half of a table, and one row is
# heavily duplicated.
SKEWED_TABLE_SQL = {
    "tag_history": """
        SELECT * REPLACE ('hot' AS tag) FROM tag_history UNION ALL
        SELECT 'hot', TIMESTAMP '2024-06-04 11:00:00', NULL, TIMESTAMP '2024-06-05'
        FROM range(3000)""",
    "export_tags": "SELECT 'hot' FROM range(2)",
    "process_values": "SELECT * REPLACE ('GRID_LOAD' AS tag) FROM process_values",
    "lab_samples": """
        SELECT * REPLACE (sample_id || '+' AS sample_id, 'GRID_LOAD' AS source_tag)
        FROM lab_samples""",
}


@pytest.fixture(scope="module")
def skewed_dir(data_root, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("skewed")
    for table_name in schemas.TABLES:
        union_clause = (
            f" UNION ALL {SKEWED_TABLE_SQL[table_name]}"
            if table_name in SKEWED_TABLE_SQL
            else ""
        )
        arrow_table = run_sql(
            f"{data_root}/sf0.001", f"SELECT * FROM {table_name}{union_clause}"
        )
        pq.write_table(arrow_table, output_dir / f"{table_name}.parquet")
    return str(output_dir)


def assert_plan_matches_sql(spark, plan_name, data_dir):
    result_df = PLANS[plan_name](spark, data_dir)
    for cross_join_operator in ("CartesianProduct", "BroadcastNestedLoopJoin"):
        assert cross_join_operator not in get_query_plan(result_df)
    assert_matches_sql(result_df, data_dir, get_reference_sql(PLANS[plan_name]))


def test_every_plan_has_docstring():
    assert all(plan.__doc__ for plan in PLANS.values())
