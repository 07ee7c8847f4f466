"""Every report with a SQL statement returns exactly the statement's rows and columns, on
regular data and on the odd copy (nulls, repeated log rows, dirty names)."""

import pytest

from conftest import assert_matches_sql
from fleetfold.plans import accounts, activity, anomalies, approx, audit, content, fleet, quality, sessions
from fleetfold.sources.tables import FleetTables

MODULES = [activity, accounts, content, quality, fleet, sessions, approx, anomalies, audit]
CASES = [(m, name[:-4].lower()) for m in MODULES for name in dir(m)
         if name.endswith("_SQL") and not name.startswith("_")]


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
@pytest.mark.parametrize("root_name", ["sf01", "odd"])
def test_report_matches_sql(spark, request, module, name, root_name):
    root = request.getfixturevalue(root_name)
    df = getattr(module, name)(FleetTables(spark, root))
    assert_matches_sql(df, root, getattr(module, name.upper() + "_SQL"))


CLEAN_LOG_CASES = [(activity, "daily_active_users"), (activity, "activity_enriched"),
                   (accounts, "top_users_per_installation"), (quality, "late_rows"),
                   (quality, "orphan_references"), (sessions, "user_sessions"),
                   (audit, "copy_filter_audit"), (content, "installation_content_totals")]


def test_reports_over_the_clean_log(spark, sf01):
    """Reports pointed at the deduplicated log (skipping their own repeat removal) return
    the same rows as over the raw log."""
    from fleetfold.jobs.maintenance import write_deduplicated_log
    from fleetfold.session import new_run_dir
    dest = new_run_dir(spark, "clean")
    write_deduplicated_log(FleetTables(spark, sf01), dest)
    clean = FleetTables(spark, sf01, log_path=f"{dest}/users_actions_log_clean",
                        log_is_distinct=True)
    for module, name in CLEAN_LOG_CASES:
        assert_matches_sql(getattr(module, name)(clean), sf01, getattr(module, name.upper() + "_SQL"))
