"""Runnable form of every query and job: a function of ``(spark, root)``.

``root`` is the folder holding the landed tables (``<root>/<table>.parquet``). Read-only
queries return a lazy DataFrame. Jobs that write (copies, snapshots, exports, streams) work
in a fresh folder under the session's shared folder (``spark.checkpoint.dir``) and return
what they wrote, read back.

From a shell::

    python -m fleetfold.run research_group_summary /data/landed --show 20
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from .jobs import destination, maintenance, people, reports, snapshots
from .jobs.activity_copy import ActivityCopy, BatchedCatchup, Backfill
from .jobs.fanout import ALL_ORGANIZATIONS_SQL_TEXT, USER_OVERVIEW_SQL_TEXT, fan_out
from .jobs.landing import Landing, landed_source
from .jobs.refresh import full_refresh as run_full_refresh
from .plans import (accounts, activity, anomalies, approx, audit, catalog, content, fleet,
                    loads, models, navigation, presence, quality, sessions)
from .session import build_session, new_run_dir
from .streaming import jobs as streams
from .sources.tables import FleetTables
from .sources.versions import VersionedTable


def _t(spark: SparkSession, root: str) -> FleetTables:
    return FleetTables(spark, root)


# ---- named catalog queries -----------------------------------------------------------------

def action_catalog(spark: SparkSession, root: str) -> DataFrame:
    return catalog.action_catalog(_t(spark, root))


def installation_list(spark: SparkSession, root: str) -> DataFrame:
    return catalog.installation_list(_t(spark, root))


def organization_directory(spark: SparkSession, root: str) -> DataFrame:
    return catalog.organization_directory(_t(spark, root))


def user_directory(spark: SparkSession, root: str) -> DataFrame:
    return catalog.user_directory(_t(spark, root))


def raw_activity_since(spark: SparkSession, root: str,
                       max_id: int = catalog.RAW_ACTIVITY_MIN_ID) -> DataFrame:
    return catalog.raw_activity_since(_t(spark, root), max_id)


def entity_counts(spark: SparkSession, root: str) -> DataFrame:
    return catalog.entity_counts(_t(spark, root))


def research_group_summary(spark: SparkSession, root: str) -> DataFrame:
    return catalog.research_group_summary(_t(spark, root))


# ---- activity reports ----------------------------------------------------------------------

def activity_enriched(spark: SparkSession, root: str) -> DataFrame:
    return activity.activity_enriched(_t(spark, root))


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    return activity.daily_active_users(_t(spark, root))


def monthly_active_users(spark: SparkSession, root: str) -> DataFrame:
    return activity.monthly_active_users(_t(spark, root))


def action_usage_monthly(spark: SparkSession, root: str) -> DataFrame:
    return activity.action_usage_monthly(_t(spark, root))


def module_usage_monthly(spark: SparkSession, root: str) -> DataFrame:
    return activity.module_usage_monthly(_t(spark, root))


def organization_activity(spark: SparkSession, root: str) -> DataFrame:
    return activity.organization_activity(_t(spark, root))


def country_activity(spark: SparkSession, root: str) -> DataFrame:
    return activity.country_activity(_t(spark, root))


def activity_by_role(spark: SparkSession, root: str) -> DataFrame:
    return activity.activity_by_role(_t(spark, root))


def yearly_activity(spark: SparkSession, root: str) -> DataFrame:
    return activity.yearly_activity(_t(spark, root))


def hourly_weekday_profile(spark: SparkSession, root: str) -> DataFrame:
    return activity.hourly_weekday_profile(_t(spark, root))


def new_user_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return activity.new_user_cohort_retention(_t(spark, root))


def feature_adoption(spark: SparkSession, root: str) -> DataFrame:
    return activity.feature_adoption(_t(spark, root))


# ---- account reports -----------------------------------------------------------------------

def user_last_activity(spark: SparkSession, root: str) -> DataFrame:
    return accounts.user_last_activity(_t(spark, root))


def dormant_accounts(spark: SparkSession, root: str) -> DataFrame:
    return accounts.dormant_accounts(_t(spark, root))


def inactive_admin_accounts(spark: SparkSession, root: str) -> DataFrame:
    return accounts.inactive_admin_accounts(_t(spark, root))


def top_actions_per_installation(spark: SparkSession, root: str) -> DataFrame:
    return accounts.top_actions_per_installation(_t(spark, root))


def top_users_per_installation(spark: SparkSession, root: str) -> DataFrame:
    return accounts.top_users_per_installation(_t(spark, root))


def users_per_organization(spark: SparkSession, root: str) -> DataFrame:
    return accounts.users_per_organization(_t(spark, root))


def duplicate_usernames(spark: SparkSession, root: str) -> DataFrame:
    return accounts.duplicate_usernames(_t(spark, root))


def cross_installation_users(spark: SparkSession, root: str) -> DataFrame:
    return accounts.cross_installation_users(_t(spark, root))


def organization_name_matches(spark: SparkSession, root: str) -> DataFrame:
    return accounts.organization_name_matches(_t(spark, root))


# ---- research content reports --------------------------------------------------------------

def research_group_content_by_organization(spark: SparkSession, root: str) -> DataFrame:
    return content.research_group_content_by_organization(_t(spark, root))


def installation_content_totals(spark: SparkSession, root: str) -> DataFrame:
    return content.installation_content_totals(_t(spark, root))


def germplasm_growth_monthly(spark: SparkSession, root: str) -> DataFrame:
    return content.germplasm_growth_monthly(_t(spark, root))


def research_groups_without_owner(spark: SparkSession, root: str) -> DataFrame:
    return content.research_groups_without_owner(_t(spark, root))


def configuration_key_variants(spark: SparkSession, root: str) -> DataFrame:
    return content.configuration_key_variants(_t(spark, root))


# ---- data quality checks -------------------------------------------------------------------

def dedupe_activity_log(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Write the log without landing repeats; returns the written table."""
    written, _ = maintenance.write_deduplicated_log(
        _t(spark, root), dest or new_run_dir(spark, "dedupe_activity_log"))
    return written


def key_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.key_violations(_t(spark, root))


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    return quality.orphan_references(_t(spark, root))


def late_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_rows(_t(spark, root))


# ---- registry and cursors ------------------------------------------------------------------

def cursor_read(spark: SparkSession, root: str) -> DataFrame:
    return fleet.cursor_read(_t(spark, root))


def cursor_lookup(spark: SparkSession, root: str) -> DataFrame:
    return fleet.cursor_lookup(_t(spark, root))


def cursor_lag(spark: SparkSession, root: str) -> DataFrame:
    return fleet.cursor_lag(_t(spark, root))


def installation_health(spark: SparkSession, root: str) -> DataFrame:
    return fleet.installation_health(_t(spark, root))


def load_registry(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Validated registry; invalid entries are also written to ``<dest>/registry_rejects``."""
    return maintenance.write_rejects(fleet.load_registry(_t(spark, root)),
                                     dest or new_run_dir(spark, "load_registry"))


def registry_from_csv(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Validated entries of the registry files; invalid ones are also written to
    ``<dest>/registry_rejects``."""
    return maintenance.write_rejects(fleet.registry_from_csv(_t(spark, root).table("registry_files")),
                                     dest or new_run_dir(spark, "registry_from_csv"))


def limit_batch(spark: SparkSession, root: str) -> DataFrame:
    return fleet.limit_batch(_t(spark, root))


# ---- sessions ------------------------------------------------------------------------------

def user_sessions(spark: SparkSession, root: str) -> DataFrame:
    return sessions.user_sessions(_t(spark, root))


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    return sessions.session_summary(_t(spark, root))


def peak_online_users(spark: SparkSession, root: str) -> DataFrame:
    return presence.peak_online_users(_t(spark, root))


def automated_accounts(spark: SparkSession, root: str) -> DataFrame:
    return presence.automated_accounts(_t(spark, root))


# ---- approximate reports and the audit sample -------------------------------------------------

def approx_distinct_users_monthly(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_users_monthly(_t(spark, root))


def approx_activity_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_activity_quantiles(_t(spark, root))


def approx_top_actions(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_top_actions(_t(spark, root))


def sampled_activity_audit(spark: SparkSession, root: str) -> DataFrame:
    return approx.sampled_activity_audit(_t(spark, root))


# ---- accounts over successive loads --------------------------------------------------------------

def user_account_history(spark: SparkSession, root: str) -> DataFrame:
    return loads.user_account_history(_t(spark, root))


def activity_with_past_accounts(spark: SparkSession, root: str) -> DataFrame:
    return loads.activity_with_past_accounts(_t(spark, root))


def link_people(spark: SparkSession, root: str) -> DataFrame:
    return people.link_people(_t(spark, root))


# ---- navigation, anomalies and models --------------------------------------------------------

def action_transition_rank(spark: SparkSession, root: str) -> DataFrame:
    return navigation.action_transition_rank(_t(spark, root))


def next_action_model(spark: SparkSession, root: str) -> DataFrame:
    return navigation.next_action_model(_t(spark, root))


def daily_activity_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return anomalies.daily_activity_anomalies(_t(spark, root))


def user_activity_churn_model(spark: SparkSession, root: str) -> DataFrame:
    return models.user_activity_churn_model(_t(spark, root))


def user_segments(spark: SparkSession, root: str) -> DataFrame:
    return models.user_segments(_t(spark, root))


def activity_forecast(spark: SparkSession, root: str) -> DataFrame:
    return models.activity_forecast(_t(spark, root))


# ---- audits of the consolidation -------------------------------------------------------------

def copy_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    return audit.copy_filter_audit(_t(spark, root))


def installation_activity_share(spark: SparkSession, root: str) -> DataFrame:
    return audit.installation_activity_share(_t(spark, root))


# ---- the activity copy -----------------------------------------------------------------------

def activity_delta(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """One incremental copy run into ``dest`` (a fresh shared folder by default); returns
    the rows this run appended to the consolidated log."""
    job = ActivityCopy(_t(spark, root), dest or new_run_dir(spark, "activity_delta"))
    copied, _ = job.run()
    return copied


def backfill_installation(spark: SparkSession, root: str, installation_id: int = 2,
                          dest: str | None = None) -> DataFrame:
    """A first incremental copy, then a full recopy of one installation; returns what the
    consolidated log holds for it afterwards."""
    dest = dest or new_run_dir(spark, "backfill_installation")
    t = _t(spark, root)
    ActivityCopy(t, dest).run()
    return Backfill(t, dest).run_for(installation_id)


def batched_catchup(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Capped copy rounds until every enabled installation is caught up; returns all rows
    copied by the rounds."""
    job = BatchedCatchup(_t(spark, root), dest or new_run_dir(spark, "batched_catchup"))
    copied, _ = job.run_rounds()
    return copied


def cursor_advance(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    return maintenance.advance_cursors(_t(spark, root), dest or new_run_dir(spark, "cursor_advance"))


# ---- the destination's log -----------------------------------------------------------------------

def append_to_destination(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Append new activity to the consolidated log as earlier runs left it; returns the new rows."""
    t = _t(spark, root)
    job = destination.DestinationAppend(t, dest or new_run_dir(spark, "append_to_destination"),
                                        t.table("consolidated_log"), t.table("copy_cursors"))
    return job.run()[0]


def reconcile_consolidated_log(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    t = _t(spark, root)
    return destination.reconcile_log(t, t.table("consolidated_log"), t.table("copy_cursors"),
                                     dest or new_run_dir(spark, "reconcile_consolidated_log"))


def repair_consolidated_log(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    t = _t(spark, root)
    table = VersionedTable(spark, dest or new_run_dir(spark, "repair_consolidated_log"))
    return destination.repair_log(t, t.table("consolidated_log"), t.table("copy_cursors"), table)


# ---- landing ---------------------------------------------------------------------------------

def land_sources(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Land every table of each enabled installation; returns what landed and what failed."""
    t = _t(spark, root)
    return Landing(spark, dest or new_run_dir(spark, "land_sources")).run(t.installations, landed_source(t))


# ---- snapshots -------------------------------------------------------------------------------

def consolidate_users(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    return snapshots.consolidate_users(
        _t(spark, root), dest or new_run_dir(spark, "consolidate_users"))[0]


def consolidate_last_good_users(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    return snapshots.consolidate_last_good_users(
        _t(spark, root), dest or new_run_dir(spark, "consolidate_last_good_users"))[0]


def consolidate_organizations(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    return snapshots.consolidate_organizations(
        _t(spark, root), dest or new_run_dir(spark, "consolidate_organizations"))[0]


def refresh_action_catalog(spark: SparkSession, root: str, source: int = 1,
                           dest: str | None = None) -> DataFrame:
    return snapshots.refresh_action_catalog(
        _t(spark, root), dest or new_run_dir(spark, "refresh_action_catalog"), source)


def refresh_installations(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    return snapshots.refresh_installations(
        _t(spark, root), dest or new_run_dir(spark, "refresh_installations"))


# ---- fan-out and the scheduled refresh --------------------------------------------------------

def fan_out_query(spark: SparkSession, root: str, sql: str = USER_OVERVIEW_SQL_TEXT,
                  dest: str | None = None) -> DataFrame:
    """Run ``sql`` on every enabled installation; returns the tagged union (also exported)."""
    return fan_out(_t(spark, root), sql, dest or new_run_dir(spark, "fan_out_query")).answers


def all_organizations(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    return fan_out(_t(spark, root), ALL_ORGANIZATIONS_SQL_TEXT,
                   dest or new_run_dir(spark, "all_organizations")).answers


def export_reports(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Export the named reports together, one sheet each; returns the lines written."""
    return reports.export_reports(_t(spark, root), dest or new_run_dir(spark, "export_reports"))


def full_refresh(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Default refresh (users, organizations, activity copy); returns the audit."""
    return run_full_refresh(_t(spark, root), dest or new_run_dir(spark, "full_refresh"))


# ---- streams (run over every available file, then stop) -----------------------------------------

def activity_stream(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    return streams.ActivityStream(_t(spark, root), dest or new_run_dir(spark, "activity_stream")).run()


def streaming_dedup_copy(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    return streams.DedupCopy(_t(spark, root), dest or new_run_dir(spark, "streaming_dedup_copy")).run()


def streaming_hourly_counts(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    return streams.HourlyCounts(_t(spark, root),
                                dest or new_run_dir(spark, "streaming_hourly_counts")).run()


def streaming_daily_active_users(spark: SparkSession, root: str,
                                 dest: str | None = None) -> DataFrame:
    return streams.DailyActiveUsers(_t(spark, root),
                                    dest or new_run_dir(spark, "streaming_daily_active_users")).run()


def streaming_sessions(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    return streams.StreamSessions(_t(spark, root),
                                  dest or new_run_dir(spark, "streaming_sessions")).run()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run one fleetfold query or job.")
    parser.add_argument("name")
    parser.add_argument("root", help="folder holding <table>.parquet")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    fn = globals().get(args.name)
    if fn is None or args.name.startswith("_") or args.name == "main":
        raise SystemExit(f"unknown query {args.name!r}")
    spark = build_session()
    fn(spark, args.root).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
