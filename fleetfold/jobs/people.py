"""One identity for each person who has accounts in several installations.

Names are compared without case, white space and punctuation, and longer ones may differ by one
letter. Two names differ by one letter when they are equal without the letter at one place, or when one of
them is the other without a letter. So every name is looked up by its forms that lack one letter, and
no two names are ever compared. Equal names are one name from the start, however many accounts have it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ..functions.columns import col
from ..operators.components import connected_components
from ..session import new_run_dir
from ..sources.tables import FleetTables

K = "installation_id"

#: Accounts up to this id belong to the system, not to people.
LAST_SYSTEM_ACCOUNT = 5

#: Names with fewer letters must be equal: one letter makes another name of them.
LEAST_LETTERS = 8


def letters_of(name: str | Column) -> Column:
    """The letters and digits of a name in lower case; null when there are none."""
    # Lower-casing a whole name would give a last sigma its word-end form.
    lower = F.lower(F.translate(col(name), "Σ", "σ"))
    key = F.regexp_replace(lower, r"[^\p{L}\p{N}]+", "")
    return F.when(key != "", key)


def similar_names(names: DataFrame, least: int = LEAST_LETTERS) -> DataFrame:
    """Links ``a, b`` that join all ``name``s of at least ``least`` letters that one letter tells apart."""
    long = names.where(F.char_length("name") >= least).select("name").distinct()
    shorter = (long.withColumn("place", F.explode(F.expr("sequence(1, char_length(name))")))
               .withColumn("rest", F.expr("concat(substring(name, 1, place - 1), substring(name, place + 1))")))
    # Names that are equal but for one place are as many as there are letters: a short list.
    replaced = (shorter.groupBy("rest", "place").agg(F.collect_set("name").alias("names")).where(F.size("names") > 1)
                .select(F.array_min("names").alias("a"), F.explode("names").alias("b")).where("a != b"))
    added = shorter.select(F.col("name").alias("a"), F.col("rest").alias("b")).distinct().join(
        long.withColumnRenamed("name", "b"), "b", "left_semi")
    return replaced.unionByName(added)


def link_people(t: FleetTables) -> DataFrame:
    """Every account of a person, with the person's first account and number of accounts:
    ``installation_id, user_id, person_installation_id, person_user_id, accounts``.

    System accounts and those without letters or digits in their names are left out.
    """
    folder = new_run_dir(t.spark, "people")
    (t.users.where(F.col("id") > LAST_SYSTEM_ACCOUNT).select(K, F.col("id").alias("user_id"), letters_of("name").alias("name"))
     .where(F.col("name").isNotNull()).write.parquet(f"{folder}/accounts"))
    accounts = t.spark.read.parquet(f"{folder}/accounts")
    names = accounts.groupBy("name").agg(F.min(F.struct(K, "user_id")).alias("first"), F.count(F.lit(1)).alias("n"))
    groups = connected_components(similar_names(names)).withColumnRenamed("id", "name")
    grouped = names.join(groups, "name", "left").withColumn("component", F.coalesce("component", "name"))
    people = grouped.groupBy("component").agg(F.min("first").alias("person"), F.sum("n").alias("accounts"))
    known = grouped.select("name", "component").join(people, "component")
    return accounts.join(known, "name").select(
        K, "user_id", F.col(f"person.{K}").alias("person_installation_id"),
        F.col("person.user_id").alias("person_user_id"), "accounts")
