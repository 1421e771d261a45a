"""Change-audit jobs against reference SQL over the sample tables."""

import pytest

from tallystream.plans import audit

from .conftest import assert_same

CASES = [
    ("run_audit_log_build", audit.AUDIT_LOG_BUILD_SQL, False),
    ("run_account_undo", audit.ACCOUNT_UNDO_SQL, False),
    ("run_account_versions", audit.ACCOUNT_VERSIONS_SQL, False),
    ("run_account_snapshot_apply", audit.ACCOUNT_SNAPSHOT_APPLY_SQL, False),
    ("run_accounts_as_of", audit.ACCOUNTS_AS_OF_SQL, False),
    ("run_account_field_origin", audit.ACCOUNT_FIELD_ORIGIN_SQL, False),
    ("run_linked_accounts", audit.LINKED_ACCOUNTS_SQL, False),
    ("run_audit_late_corrections", audit.AUDIT_LATE_CORRECTIONS_SQL, False),
    ("run_change_feed_check", audit.CHANGE_FEED_CHECK_SQL, False),
    ("run_audit_change_counts", audit.AUDIT_CHANGE_COUNTS_SQL, False),
    ("run_role_transitions", audit.ROLE_TRANSITIONS_SQL, False),
    ("run_latest_changes", audit.LATEST_CHANGES_SQL, True),
    ("run_audit_with_names", audit.AUDIT_WITH_NAMES_SQL, True),
    ("run_export_history_listing", audit.EXPORT_HISTORY_LISTING_SQL, True),
    ("run_audit_daily_export", audit.AUDIT_DAILY_EXPORT_SQL, True),
    ("run_audit_export_backfill", audit.AUDIT_EXPORT_BACKFILL_SQL, True),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, job, sql, ordered):
    assert_same(getattr(audit, job)(spark, sf_dir), duck, sql, ordered)
