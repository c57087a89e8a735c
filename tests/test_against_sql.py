"""Test queries against their reference SQL on realistic, adversarial and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from farelake import catalog, plain_sql
from tests.compare import assert_same_table, run_sql
from tests.hostile import AdversarialDataGenerator, write_snapshot

QUERIES = catalog.queries()
QUERIES_WITH_SQL = sorted(plain_sql.names() & QUERIES.keys())
QUERIES_WITHOUT_SQL = sorted(QUERIES.keys() - plain_sql.names())

# Run adversarial cases in a time zone far from UTC, with ANSI mode and auto broadcast joins off.
ADVERSARIAL_SPARK_CONF = {
    "spark.sql.session.timeZone": "Pacific/Chatham",
    "spark.sql.ansi.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


class Result(NamedTuple):
    frame: DataFrame
    rows: pa.Table


@pytest.fixture(scope="module")
def snapshots(realistic_snapshot, tmp_path_factory) -> dict[str, Path]:
    return {
        "realistic": realistic_snapshot,
        "hostile": write_snapshot(
            tmp_path_factory.mktemp("hostile"),
            AdversarialDataGenerator(seed=1).tables(),
        ),
        "empty": write_snapshot(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="module")
def running(request, spark, snapshots):
    """Run the selected tests' queries concurrently, since small queries spend most time waiting."""

    def run_query(name: str, tables: str) -> Result:
        session = spark.newSession()
        if tables == "hostile":
            for key, value in ADVERSARIAL_SPARK_CONF.items():
                session.conf.set(key, value)
        df = QUERIES[name](session, str(snapshots[tables]))
        return Result(df, df.toArrow())

    callspecs = [
        item.callspec for item in request.session.items if item.module is request.module
    ]
    cases = dict.fromkeys(
        (spec.params["name"], spec.params["tables"]) for spec in callspecs
    )
    pool = ThreadPoolExecutor(max_workers=8)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(running, name, tables) -> Result:
    return running[name, tables].result()


@pytest.mark.parametrize("tables", ["realistic", "hostile", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(result, snapshots, name, tables):
    assert_same_table(
        result.rows, run_sql(snapshots[tables], plain_sql.statement(name))
    )


@pytest.mark.parametrize("tables", ["realistic", "hostile"])
@pytest.mark.parametrize("name", ["process_next_batch"])
def test_process_next_batch_matches_reference_sql_except_attempt_id(
    result, snapshots, tables
):
    expected = run_sql(snapshots[tables], plain_sql.statement("next_run_summary"))
    assert_same_table(result.rows.drop_columns("attempt_id"), expected)


@pytest.mark.parametrize("tables", ["hostile", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_result_is_empty_iff_input_is_empty(result, tables):
    assert (result.rows.num_rows == 0) == (tables == "empty")


@pytest.mark.parametrize("tables", ["hostile"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_plan_has_no_cartesian_product_or_row_wise_python_udf(result, capsys):
    result.frame.explain()
    plan = capsys.readouterr().out
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan
