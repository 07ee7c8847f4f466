"""The log follows changes in any order, with repeats, stops and replays."""

import datetime as dt
import random

import pytest

from fleetfold.session import new_run_dir
from fleetfold.sources.tables import FleetTables
from fleetfold.streaming.changes import CHANGE_SCHEMA, ChangedActivity

DAY = dt.datetime(2022, 5, 1)


def test_any_order_gives_the_newest_rows(spark, tiny):
    t = FleetTables(spark, tiny(
        installations=([(1, "1"), (2, "0")], "id int, connect string"),
        users_actions=([(1, 5, 1), (1, 6, 0), (2, 5, 1)], "installation_id int, id bigint, to_display int"),
        users=([(1, 7, 3), (1, 8, 15), (1, 9, None), (2, 7, 3)], "installation_id int, id bigint, organization_id bigint")))
    chance = random.Random(4)
    changes = [(k, i, v, chance.random() < .2, chance.choice([7, 7, 7, 8, 9, None]),
                chance.choice([DAY, DAY, DAY.replace(year=2019), None]), chance.choice([5, 5, 6]))
               for k in (1, 2) for i in range(60) for v in range(chance.randint(1, 4))]
    newest = {c[:2]: c for c in sorted(changes, key=lambda c: c[2])}
    expected = sorted((i, 7, DAY, 5, k) for k, i, _, gone, user, date, action in newest.values()
                      if (k, gone, user, date, action) == (1, False, 7, DAY, 5))
    arriving = changes + changes[::7]
    chance.shuffle(arriving)
    dest, feed = new_run_dir(spark, "synced"), new_run_dir(spark, "feed")
    job = ChangedActivity(t, dest, feed, span_ids=25)
    half = len(arriving) // 2
    for part in (arriving[:half], arriving[half:]):
        spark.createDataFrame(part, CHANGE_SCHEMA).coalesce(1).write.mode("append").parquet(feed)
        job.run()
    assert expected and sorted(map(tuple, job.consolidated().collect())) == expected
    # The last batch again, as after a stop before its end was recorded.
    job.merge(spark.createDataFrame(arriving[half:], CHANGE_SCHEMA), 1)
    assert sorted(map(tuple, job.consolidated().collect())) == expected


def test_an_unpublished_batch_is_not_seen(spark, tiny, monkeypatch):
    t = FleetTables(spark, tiny(
        installations=([(1, "1")], "id int, connect string"),
        users_actions=([(1, 5, 1)], "installation_id int, id bigint, to_display int"),
        users=([(1, 7, 3)], "installation_id int, id bigint, organization_id bigint")))
    job = ChangedActivity(t, new_run_dir(spark, "synced"), "unused")
    job.merge(spark.createDataFrame([(1, 1, 1, False, 7, DAY, 5)], CHANGE_SCHEMA), 0)
    deletion = spark.createDataFrame([(1, 1, 2, True, None, None, None)], CHANGE_SCHEMA)
    with monkeypatch.context() as broken, pytest.raises(Exception):
        broken.setattr(job, "spans_path", "/dev/null/spans")  # can't be written to
        job.merge(deletion, 1)
    assert job.consolidated().count() == 1
    job.merge(deletion, 1)
    assert job.consolidated().count() == 0
