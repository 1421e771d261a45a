"""Range conditions, keyed decisions and statements of the database paths, without a database."""

from unittest.mock import MagicMock

import pytest

from tallystream.plans import replication
from tallystream.sources import jdbc
from tallystream.sources.tables import load

from .conftest import rows_of


@pytest.mark.parametrize("ids", [
    [], [5], [0, 1], [-9, -3, 0, 4, 2**40], list(range(1, 9)), [None, 3, 9], [-(2**63), 2**63 - 1], list(range(0, 1000, 7)),
])
@pytest.mark.parametrize("ranges", [1, 3, 8])
def test_every_row_lies_in_one_range(spark, ids, ranges):
    known = [i for i in ids if i is not None]
    conditions = jdbc.range_conditions("ID", min(known, default=None), max(known, default=None), ranges)
    assert len(conditions) == ranges
    rows = spark.createDataFrame([(i,) for i in ids], "id long")
    got = sorted(rows_of(jdbc.rows_by_range(rows, conditions)), key=lambda r: (r[0] is not None, r[0]))
    assert sorted(r[0] for r in got if r[0] is not None) == known and len(got) == len(ids)
    assert [r[1] for r in got] == sorted(r[1] for r in got)
    if len(known) >= 2 and ranges > 1:
        assert got[-1][1] == ranges > got[len(ids) - len(known)][1]


def test_the_read_uses_these_conditions(spark):
    session = MagicMock()
    session.read.jdbc.return_value.first.return_value = (0, 9)
    session.read.jdbc.return_value.columns = ["ID", "Username"]
    found = jdbc.read_in_ranges(session, "jdbc:x", "outbox", "id", 4)
    assert session.read.jdbc.call_args.kwargs["predicates"] == jdbc.range_conditions("id", 0, 9, 4)
    session.read.jdbc.return_value.toDF.assert_called_with("id", "username")
    assert found is session.read.jdbc.return_value.toDF.return_value


def test_bundled_outbox_is_read_once(spark, sf_dir):
    outbox = load(spark, sf_dir, "login_outbox")
    got = replication.run_outbox_read_ranges(spark, sf_dir)
    assert sorted(rows_of(got.drop("read_range")), key=str) == sorted(rows_of(outbox), key=str)
    assert got.select("read_range").distinct().count() == replication.READ_RANGES


def test_actions_for_offered_rows(spark):
    # Made up: id 1 is offered to many, id 2 is stored, id 3 comes once.
    offered = spark.createDataFrame([(1, n % 7, n, f"u{n}") for n in range(50)] + [(2, 0, 90, "x"), (2, 1, 91, "y"), (3, 5, 92, None)],
                                    "id long, at int, offset long, username string")
    stored = spark.createDataFrame([(2, "kept"), (9, "other")], "id long, username string")
    got = jdbc.keyed_actions(offered, stored, "id", ["at", "offset"])
    assert got.columns == [*offered.columns, "action"]
    by_offset = {r.offset: r.action for r in got.collect()}
    assert by_offset == {n: "insert" if n == 0 else "duplicate" for n in range(50)} | {90: "exists", 91: "exists", 92: "insert"}
    after = stored.select("id").union(got.where("action = 'insert'").select("id"))
    assert jdbc.keyed_actions(offered, after, "id", ["at", "offset"]).where("action <> 'exists'").count() == 0


def test_the_table_is_created_with_its_key(spark):
    session = MagicMock()
    jdbc.create_if_missing(session, "jdbc:x", "logins", jdbc.REPLICA_COLUMNS, {"user": "me"})
    sent = session.read.jdbc.call_args.kwargs["properties"]
    statement = " ".join(sent["sessionInitStatement"].split())
    assert sent["user"] == "me" and statement.startswith("CREATE TABLE IF NOT EXISTS logins ( id BIGINT NOT NULL PRIMARY KEY,")
    for column in ("username VARCHAR(100)", "event_type VARCHAR(50)", "event_time TIMESTAMP"):
        assert f"{column} NOT NULL" in statement
