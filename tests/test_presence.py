"""Users online at once, against SQL and at the edges, and accounts that scripts run."""

import datetime as dt

import pytest

from conftest import assert_matches_sql
from fleetfold.plans import presence
from fleetfold.sources.tables import FleetTables

LOG = "installation_id int, id bigint, user_id bigint, date timestamp_ntz, action_id bigint"
NOON = dt.datetime(2024, 3, 1, 12)


@pytest.mark.parametrize("root_name", ["sf01", "odd"])
def test_peak_matches_sql(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    assert_matches_sql(presence.peak_online_users(FleetTables(spark, root)), root, presence.PEAK_ONLINE_USERS_SQL)


def test_peak_at_the_edges(spark, tiny):
    half = dt.timedelta(minutes=30)
    late = dt.datetime(2024, 3, 5, 23, 50)
    rows = [(1, 1, 7, NOON, 1), (1, 2, 8, NOON + half, 1),  # both there at the last moment of the first
            (1, 3, 8, NOON + half, 1), (1, 3, 8, NOON + half, 1),  # the same user again, and a repeated row
            (2, 1, 7, NOON, 1), (2, 2, 8, NOON + half + dt.timedelta(microseconds=1), 1),  # just missed
            (3, 1, 7, late, 1), (3, 2, None, late, 1), (3, 3, 9, None, 1)]
    got = presence.peak_online_users(FleetTables(spark, tiny(users_actions_log=(rows, LOG)))).collect()
    assert sorted(map(tuple, got)) == [
        (1, NOON.date(), 2, NOON + half), (2, NOON.date(), 1, NOON),
        (3, late.date(), 1, late), (3, dt.date(2024, 3, 6), 1, dt.datetime(2024, 3, 6))]


def test_scripts_are_told_from_people(spark, tiny):
    def account(user, dates):
        return [(1, user * 100_000 + i, user, d, 1) for i, d in enumerate(dates)]
    minutes = lambda *m: [NOON + dt.timedelta(minutes=x) for x in m]
    person = minutes(*[day * 1440 + x * x for day in range(5) for x in range(20)])
    restless = minutes(*[x * 97 + x * x % 41 for x in range(60)])
    fast = [NOON + dt.timedelta(milliseconds=100 * x) for x in range(300)]
    steady = minutes(*[day * 1440 + 15 * x for day in range(5) for x in range(20)])
    rows = account(1, person) + account(2, restless) + account(3, fast) + account(4, steady) + account(5, [NOON])
    got = presence.automated_accounts(FleetTables(spark, tiny(users_actions_log=(rows, LOG)))).collect()
    assert {r.user_id: (r.signs, r.automated) for r in got} == {
        1: ([], False), 2: (["restless"], True), 3: (["fast"], True), 4: (["steady"], True), 5: ([], False)}
    assert {r.user_id: r.actions for r in got} == {1: 100, 2: 60, 3: 300, 4: 100, 5: 1}
