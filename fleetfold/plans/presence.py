"""Who is at work, and when: users online at once, and accounts whose rhythm is a machine's."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ..functions.columns import epoch_micros, seconds_between
from ..operators.dedupe import gather
from ..sources.tables import FleetTables
from .sessions import ACCOUNT, SESSION_GAP_SECONDS, by_account_hour, user_sessions

K = "installation_id"


def _midnight(day: Column) -> Column:
    return day.cast("timestamp_ntz")


def peak_online_users(t: FleetTables) -> DataFrame:
    """Per installation and day: the most users online at the same moment, and when first.

    A user stays online for 30 minutes after each action. That is as long as a session lasts without
    another action, so a user is online from the start of a session until 30 minutes after its end,
    and never counts twice. Presence is cut at midnight. Arrivals and departures are summed per moment,
    then counted in order, one installation's day at a time; the number online can only reach a new height when somebody arrives.
    """
    online = user_sessions(t).select(
        K, F.col("session_start").alias("since"),
        (F.col("session_end") + F.expr(f"INTERVAL {SESSION_GAP_SECONDS} SECOND")).alias("until"))
    days = online.withColumn("day", F.explode(F.sequence(F.to_date("since"), F.to_date("until"))))
    arrival = F.struct(F.greatest("since", _midnight(F.col("day"))).alias("at"), F.lit(1).alias("come"), F.lit(0).alias("go"))
    departure = F.when(F.to_date("until") == F.col("day"),
                       F.struct(F.col("until").alias("at"), F.lit(0).alias("come"), F.lit(1).alias("go")))
    moments = (days.select(K, "day", F.explode(F.array_compact(F.array(arrival, departure))).alias("e"))
               .select(K, "day", "e.*").transform(gather, [K, "day"], t.log_rows)
               .groupBy(K, "day", "at").agg(F.sum("come").alias("come"), F.sum("go").alias("go")))
    so_far = Window.partitionBy(K, "day").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = moments.withColumn("after", F.sum(F.col("come") - F.col("go")).over(so_far))
    # Who leaves at a moment is still there at that moment.
    peak = (counted.where("come > 0").groupBy(K, "day")
            .agg(F.min(F.struct((-(F.col("after") + F.col("go"))).alias("n"), "at")).alias("peak")))
    return peak.select(K, "day", (-F.col("peak.n")).cast("bigint").alias("peak_users"), F.col("peak.at").alias("peak_at"))


# At each action and each midnight: the different users with an action in the 30 minutes before.
PEAK_ONLINE_USERS_SQL = """
WITH l AS (SELECT DISTINCT installation_id, user_id, date FROM users_actions_log
           WHERE user_id IS NOT NULL AND date IS NOT NULL),
moments AS (SELECT installation_id, date AS moment FROM l
            UNION SELECT installation_id, CAST(CAST(date + INTERVAL 1800 SECOND AS DATE) AS TIMESTAMP) FROM l
                  WHERE CAST(date AS DATE) < CAST(date + INTERVAL 1800 SECOND AS DATE)),
online AS (SELECT m.installation_id, m.moment, count(DISTINCT l.user_id) AS n
           FROM moments m JOIN l ON l.installation_id = m.installation_id
                AND l.date <= m.moment AND l.date >= m.moment - INTERVAL 1800 SECOND
           GROUP BY ALL)
SELECT installation_id, CAST(moment AS DATE) AS day, n AS peak_users, moment AS peak_at FROM online
QUALIFY row_number() OVER (PARTITION BY installation_id, CAST(moment AS DATE) ORDER BY n DESC, moment) = 1
"""


# What no person does: go on for longer than this without a rest, where a rest is a pause of at least so long;
# act more often than this within a minute; or leave the same pause, to the second, this often.
REST_HOURS = 5
AWAKE_HOURS = 36
ACTIONS_PER_MINUTE = 120
STEADY_SHARE = 0.5
# An account with fewer pauses than this has no rhythm to speak of.
STEADY_PAUSES = 20


def _pause(earlier: Column, later: str) -> Column:
    """Whole seconds between two actions; null if less than one."""
    seconds = F.round(seconds_between(earlier, later)).cast("bigint")
    return F.when(seconds >= 1, seconds)


def automated_accounts(t: FleetTables) -> DataFrame:
    """Every account with activity, how restless, fast and steady it is, and whether a script runs it.

    ``longest_stretch_hours`` is the longest time without a rest, ``busiest_minute`` the most actions in
    one minute, and ``steady_share`` the share of pauses that equal the account's most common one to the
    second (pauses under a second left out, as one click may log several actions). Any of the three beyond
    what a person does makes the account ``automated``; ``signs`` names them.
    """
    keys = ACCOUNT
    # Each hour of an account becomes one row; its pauses are few, as they all lie within the hour.
    in_hour = Window.partitionBy(*keys, "_hour").orderBy("date")
    minutes = (by_account_hour(t.log, t.log_rows).withColumn("pause", _pause(F.lag("date").over(in_hour), "date"))
               .groupBy(*keys, "_hour", F.floor(epoch_micros("date") / F.lit(60_000_000)).alias("minute"))
               .agg(F.count(F.lit(1)).alias("n"), F.min("date").alias("first"), F.max("date").alias("last"),
                    F.collect_list("pause").alias("pauses")))
    hours = (minutes.groupBy(*keys, "_hour")
             .agg(F.sum("n").alias("n"), F.max("n").alias("busiest"), F.min("first").alias("first"),
                  F.max("last").alias("last"), F.flatten(F.collect_list("pauses")).alias("pauses")))
    # All else is found in an account's hours, in order.
    over = Window.partitionBy(*keys).orderBy("_hour")
    before = F.lag("last").over(over)
    rested = F.coalesce(seconds_between(before, F.col("first")) > REST_HOURS * 3600, F.lit(True))
    awake = (gather(hours, keys, t.log_rows)
             .withColumns({"pauses": F.concat("pauses", F.array(_pause(before, "first"))),
                           "since": F.when(rested, F.col("first"))})
             .withColumn("since", F.max("since").over(over.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    pauses = (awake.select(*keys, "n", "busiest", (seconds_between("since", "last") / 3600).alias("stretch"),
                           F.posexplode("pauses").alias("at", "pause"))
              .groupBy(*keys, "pause")
              .agg(F.count("pause").alias("same"), F.sum(F.when(F.col("at") == 0, F.col("n"))).alias("actions"),
                   F.max("stretch").alias("stretch"), F.max("busiest").alias("busiest")))
    seen = pauses.groupBy(*keys).agg(
        F.sum("actions").alias("actions"), F.max("stretch").alias("longest_stretch_hours"),
        F.max("busiest").alias("busiest_minute"), F.sum("same").alias("pauses"), F.max("same").alias("same")).withColumn(
        "steady_share", F.when(F.col("pauses") >= STEADY_PAUSES, F.col("same") / F.col("pauses")))
    signs = F.array_compact(F.array(F.when(F.col("longest_stretch_hours") > AWAKE_HOURS, "restless"),
                                    F.when(F.col("busiest_minute") > ACTIONS_PER_MINUTE, "fast"),
                                    F.when(F.col("steady_share") >= STEADY_SHARE, "steady")))
    return seen.withColumn("signs", signs).select(
        *keys, "actions", "longest_stretch_hours", "busiest_minute", "steady_share", "signs",
        (F.size("signs") > 0).alias("automated"))
