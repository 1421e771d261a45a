"""The segmented replay against a plain in-order replay on random change feeds."""

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tallystream import schemas
from tallystream.operators import audit

from .conftest import rows_of

VALUES = st.sampled_from([None, "", "a", "A", "a ", "b"])
FIELD = st.one_of(st.none(), st.tuples(VALUES))  # None: not set; (v,): set to v


@st.composite
def feeds(draw):
    accounts = [(i, draw(VALUES), draw(VALUES), draw(VALUES), datetime(2025, 1, 1)) for i in range(1, 5)]
    n = draw(st.integers(min_value=0, max_value=25))
    ids = draw(st.lists(st.integers(min_value=1, max_value=200), min_size=n, max_size=n, unique=True))
    changes = []
    for cid in ids:
        row = (cid, draw(st.integers(min_value=1, max_value=6)), datetime(2025, 8, 1) + timedelta(minutes=cid),
               "app", draw(FIELD), draw(FIELD), draw(FIELD))
        changes.append(row)
        if draw(st.booleans()) and draw(st.booleans()):
            changes.append(row)  # a delivered copy
    width = draw(st.integers(min_value=1, max_value=40))
    return accounts, changes, width


def plain_replay(accounts, changes):
    state = {a[0]: {"name": a[1], "email": a[2], "role": a[3]} for a in accounts}
    rows, seen = [], set()
    for c in sorted(changes, key=lambda r: r[0]):
        if c[0] in seen or c[1] not in state:
            continue
        seen.add(c[0])
        for field, value in zip(audit.FIELDS, c[4:7]):
            if value is None:
                continue
            old, new = state[c[1]][field], value[0]
            if old != new:
                rows.append((c[1], c[0], field, old, new))
            state[c[1]][field] = new
    return [(i + 1,) + r for i, r in enumerate(rows)], state


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(feeds())
def test_replay_matches_plain_replay(spark, feed):
    accounts, changes, width = feed
    acc = spark.createDataFrame(accounts, schemas.USER_ACCOUNTS)
    ch = spark.createDataFrame(changes, schemas.ACCOUNT_CHANGES)
    expected, state = plain_replay(accounts, changes)
    got = rows_of(audit.audit_log(acc, ch, chunk_width=width).orderBy("id")
                  .select("id", "user_id", "change_id", "field_changed", "old_value", "new_value"))
    assert got == expected
    snap = {r[0]: {"name": r[1], "email": r[2], "role": r[3]} for r in rows_of(audit.snapshot(acc, ch))}
    assert snap == state
