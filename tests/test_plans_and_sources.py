"""Plan properties (no Python in the hot path, pruning reaches the scan) and the JSON document source."""

import json
import os

import pytest
from pyspark.sql import functions as F

from tallystream.operators import rollup
from tallystream.plans import archive, audit, events, replication
from tallystream.session import run_dir
from tallystream.sources.documents import read_documents

from .conftest import rows_of

JOBS = [events.run_daily_event_rollup, events.run_retention_report, events.run_retention_curve,
        events.run_rolling_active_users, audit.run_audit_with_names, archive.run_dormancy_trend,
        replication.run_delivery_counts, replication.run_validate_messages]


def plan_text(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_plans(spark, data_root_small, job):
    text = plan_text(job(spark, data_root_small))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in text


@pytest.fixture(scope="module")
def data_root_small():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


def test_expiry_prunes_months(spark, data_root_small):
    out = run_dir(spark, "test-prune")
    events.ingest_events(events._events(spark, data_root_small), f"{out}/v1", f"{out}/q")
    table = events.read_table(spark, f"{out}/v1", events.EVENT_TABLE)
    kept = table.where(F.col("event_month") >= rollup.month_bounds(events.REPORT_AS_OF, 30))
    text = kept._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_month" in text and "202510" in text


def test_day_export_reads_one_day(spark, data_root_small):
    accounts, changes = audit._inputs(spark, data_root_small)
    logged = audit.update_audit(spark, data_root_small, run_dir(spark, "test-day"))
    rows = audit.day_export_rows(accounts, changes, logged, audit.EXPORT_AS_OF)
    text = rows._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(change_month" in text and "202510" in text


def test_json_documents_with_a_corrupt_line(spark):
    folder = run_dir(spark, "test-json")
    os.makedirs(folder, exist_ok=True)
    # Made-up documents, one of them cut off.
    lines = [
        {"_id": "a" * 24, "user_id": 1, "event_type": "login", "event_time": "2024-01-01T00:00:00Z",
         "user_info": {"email": "x@y", "registration_date": "2023-12-01T00:00:00Z"}},
        {"_id": "b" * 24, "user_id": 2, "event_type": "view"},
    ]
    with open(f"{folder}/docs.json", "w", encoding="utf-8") as fh:
        for line in lines:
            fh.write(json.dumps(line) + "\n")
        fh.write('{"_id": "ccc", "user_id": \n')
    docs, quarantine = read_documents(spark, folder, fmt="json")
    got = sorted(rows_of(archive.archive.lift_user_info(docs)), key=str)
    assert [r[0] for r in got] == ["a" * 24, "b" * 24]
    assert got[1][3:] == (None, None, None)
    assert quarantine.count() == 1
