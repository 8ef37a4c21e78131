"""Delivery measures of whole teams along the reporting lines.

Everyone reports to one person at most, so reporting lines form trees, some of
them rooted in a cycle. Both passes double the distance they look ahead in each
round: their number grows with the logarithm of the longest line, and no round
holds more than one row per employee.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators.lookup import lookup, reduce_to_last
from ordermart.session import materialize, scratch_scope

_SUMS = ["team_size", "total_orders", "delivered"]


def _cycle_heads(people: DataFrame) -> DataFrame:
    """(employeeid, head) of everyone on a cycle; head is its smallest employeeid.

    After at least as many steps up as there are people, only cycles are left.
    """
    steps, total = 1, people.count()
    ahead = people.select("employeeid", F.col("boss").alias("up"), F.col("employeeid").alias("low"))
    while steps < total and not ahead.where("up is not null").isEmpty():
        further = ahead.select(F.col("employeeid").alias("up"), F.col("up").alias("_up"), F.col("low").alias("_low"))
        ahead = materialize(lookup(ahead, further, ["up"]).select(
            "employeeid", F.col("_up").alias("up"), F.least("low", "_low").alias("low")), "lines")
        steps *= 2
    reached = ahead.where("up is not null").select(F.col("up").alias("employeeid")).distinct()
    return materialize(ahead.join(reached, "employeeid", "left_semi").select("employeeid", F.col("low").alias("head")), "cycles")


def manager_rollup(db_employees: DataFrame, db_orders: DataFrame) -> DataFrame:
    """Team size and delivery measures of each employee's team, the employee included.

    Of an employee's rows the one that landed last counts. A line ends where
    nobody, or nobody known, is named. Members of a cycle share one team.
    Orders of unknown employees belong to no team.
    """
    with scratch_scope(db_employees.sparkSession):
        listed = reduce_to_last(db_employees, "employeeid", "load_seq", ["reportsto"])
        known = listed.select(F.col("employeeid").alias("reportsto"), F.col("employeeid").alias("boss"))
        people = materialize(lookup(listed, known, ["reportsto"]).select("employeeid", "boss"), "people")
        orders = db_orders.groupBy("employeeid").agg(F.count(F.lit(1)).alias("total_orders"), F.count("shippeddate").alias("delivered"))

        heads = _cycle_heads(people)
        headed = lookup(people, heads, ["employeeid"])
        boss_heads = heads.select(F.col("employeeid").alias("boss"), F.col("head").alias("_boss_head"))
        # A cycle counts as one person from here on, who reports to nobody.
        members = materialize(lookup(lookup(headed, boss_heads, ["boss"]), orders, ["employeeid"]).select(
            "employeeid", F.coalesce("head", "employeeid").alias("person"),
            F.when(F.col("head").isNull(), F.coalesce("_boss_head", "boss")).alias("up"),
            F.lit(1).cast("long").alias("team_size"), *[F.coalesce(c, F.lit(0)).alias(c) for c in _SUMS[1:]]), "members")
        teams = members.groupBy("person").agg(F.max("up").alias("up"), *[F.sum(c).alias(c) for c in _SUMS])
        while not teams.where("up is not null").isEmpty():
            # Everyone so far sums the team nearer than some distance; add the sums of those exactly that far below.
            below = teams.where("up is not null").groupBy(F.col("up").alias("person")).agg(*[F.sum(c).alias(f"_{c}") for c in _SUMS])
            further = teams.select(F.col("person").alias("up"), F.col("up").alias("_up"))
            teams = materialize(lookup(lookup(teams, further, ["up"]), below, ["person"]).select(
                "person", F.col("_up").alias("up"), *[(F.col(c) + F.coalesce(f"_{c}", F.lit(0))).alias(c) for c in _SUMS]), "teams")
        result = lookup(members.select("employeeid", "person"), teams, ["person"])
        return materialize(result.select("employeeid", *_SUMS, (F.col("total_orders") - F.col("delivered")).alias("not_delivered")),
                           "rollup", keep=True)
