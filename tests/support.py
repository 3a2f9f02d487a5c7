"""Test helpers for comparing results with reference SQL, running jobs concurrently and inspecting query plans."""

import uuid
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import duckdb

from tillbook.plain_sql import statement
from tillbook.sources.schemas import SCHEMAS

CLUSTER_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "7",
}
LOW_HOT_KEY_THRESHOLD = 10


def run_sql(folder, query):
    """Run a DuckDB query on the folder's Parquet exports and return an Arrow table."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
            )
        return conn.sql(query).to_arrow_table()


def run_reference_query(folder, query_name):
    """Run the named reference SQL query and return an Arrow table."""
    return run_sql(folder, statement(query_name))


def query_rows(folder, query):
    """Run a query and return its rows as tuples. It may select from the reference queries by name."""
    return to_tuples(run_sql(folder, statement("asked", asked=query)))


def to_tuples(table):
    """Convert an Arrow table to a list of tuples, preserving row order."""
    return [tuple(row.values()) for row in table.to_pylist()]


def _row_multiset(table):
    def to_comparable(value):
        if isinstance(value, float):
            return float(f"{value:.9g}")
        return tuple(value) if isinstance(value, list) else value

    return Counter(tuple(map(to_comparable, row)) for row in to_tuples(table))


def assert_tables_equal(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, ignoring row order."""
    assert actual.column_names == expected.column_names
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        assert (
            actual_field.type == expected_field.type or actual_field.type.num_fields
        ), actual_field.name
    assert _row_multiset(actual) == _row_multiset(expected)


def sorted_rows(records):
    """Return the records as tuples, sorted with nulls last."""
    return sorted(
        map(tuple, records), key=lambda row: [(value is None, value) for value in row]
    )


def rows(df, *columns):
    """Collect the DataFrame, or only the given columns, as tuples ordered by ``sorted_rows``."""
    return sorted_rows((df.select(*columns) if columns else df).collect())


def selected_param_values(request, parameter):
    """Return a parameter's distinct values across the tests selected to run in the requesting module."""
    tests = [
        test
        for test in request.session.items
        if test.module is request.module and hasattr(test, "callspec")
    ]
    return list(
        dict.fromkeys(
            test.callspec.params[parameter]
            for test in tests
            if parameter in test.callspec.params
        )
    )


def run_concurrently(spark, job, names, settings=None):
    """Map each name to a completed future of ``job(session, name)``. Uses threads because tiny jobs mostly wait."""

    def run_in_new_session(name):
        session = spark.newSession()
        for key, value in (settings or {}).items():
            session.conf.set(key, value)
        return job(session, name)

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_in_new_session, name) for name in names}


def physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def executed_plan(df):
    """Execute the DataFrame and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return physical_plan(df).split("== Initial Plan ==")[0]


def get_stage_metrics(spark, job_group):
    """Return Spark's metrics for each stage of the completed jobs in a job group."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.listenerBus().waitUntilEmpty()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return [
        context.statusStore().lastStageAttempt(stage)
        for stage in stages
        if tracker.getStageInfo(stage)
    ]


def get_row_metrics(spark, job_group):
    """Count the rows ``read``, ``shuffled`` and ``written`` by the completed jobs in a job group."""
    counts = Counter()
    for stage in get_stage_metrics(spark, job_group):
        counts.update(
            read=stage.inputRecords(),
            shuffled=stage.shuffleWriteRecords(),
            written=stage.outputRecords(),
        )
    return counts


@contextmanager
def row_traffic(spark):
    """Yield a counter that is populated on exit with ``get_row_metrics`` for the jobs run in the block."""
    job_group, counts = uuid.uuid4().hex, Counter()
    spark.sparkContext.setJobGroup(job_group, "measured")
    try:
        yield counts
    finally:
        spark.sparkContext._jsc.clearJobGroup()
    counts.update(get_row_metrics(spark, job_group))
