"""Player accounts that probably belong to one person.

Two texts are at most one edit apart if they are equal, if they agree once the
character at the same place is left out of both, or if one of them is the other
with a character left out.  So every text is filed under what remains of it
without each of its characters, and texts that meet there are linked.  No pair
of accounts is ever compared.

Few texts have such a neighbour, so those without a text that agrees with them in
all but a short stretch are left out first; this files a text under far fewer keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamerlake.operators.components import linked_groups
from tamerlake.session import checkpoint_dir, stored

#: Characters from one place where a text may be cut to the next.
STEP = 2


def with_likely_neighbours(values: DataFrame) -> DataFrame:
    """``values`` (node, value) without most of those that are more than one edit from all others.

    A text is filed under its start and end without the stretch between them,
    both of them whole steps long and together as long as can be for an edit at
    any place.  How many steps that are depends on the length of the longer text
    of a pair, so a text counts them for its own length and for one character
    more.  Texts shorter than two steps all stay.
    """
    length = F.length("value")
    steps = F.array_distinct(F.array(*(F.floor((length + more) / STEP).cast("int") - 1 for more in (0, 1))))
    end = F.col("steps") * STEP - F.col("start")
    filed = (
        values.select("node", "value", F.explode(F.filter(steps, lambda n: n > 0)).alias("steps"))
        .select("node", "value", "steps", F.explode(F.sequence(F.lit(0), F.col("steps") * STEP, F.lit(STEP))).alias("start"))
        .select(
            "node",
            F.xxhash64(
                "steps", "start", F.substring("value", F.lit(1), F.col("start")), F.substring("value", length - end + 1, end)
            ).alias("h"),
        )
    )
    shared = stored(filed.groupBy("h").agg(F.count("*").alias("n")).where("n > 1").select("h"), "shared-text-ends")
    likely = stored(filed.join(shared, "h", "left_semi").select("node").distinct(), "likely-neighbours")
    longer = values.where(length >= 2 * STEP).join(likely, "node", "left_semi")
    return values.where(length < 2 * STEP).unionByName(longer)


def one_edit_links(values: DataFrame) -> DataFrame:
    """Links (node, other) that connect all of ``values`` (node, value) at most one edit apart.

    Values must be distinct.  Those that meet differ in one character at one
    place, so the alphabet bounds how many there are; each is linked to one of
    them instead of to all.  The work grows with the square of a value's length.
    """
    length = F.length("value")
    values = with_likely_neighbours(values).checkpoint()
    shortened = values.filter(length > 0).select(
        "node", "value", F.explode(F.sequence(F.lit(1), length)).alias("place")
    ).select(
        "node",
        "place",
        F.concat(F.substring("value", F.lit(1), F.col("place") - 1), F.substring("value", F.col("place") + 1, length)).alias("rest"),
    )
    # Place 0 gathers a whole value and the longer ones that it remains of.
    filed = shortened.select(
        "node", F.explode(F.array("place", F.lit(0))).alias("place"), "rest", F.lit(False).alias("whole")
    ).union(values.select("node", F.lit(0), "value", F.lit(True)))
    # Two hash functions and the place tell texts apart for 96 bits and more.
    met = (
        filed.select("node", "whole", "place", F.xxhash64("rest").alias("h"), F.hash("rest").alias("g"))
        .groupBy("place", "h", "g")
        .agg(F.collect_set("node").alias("nodes"), F.max(F.when(F.col("whole"), F.col("node"))).alias("whole"))
        .filter((F.size("nodes") > 1) & ((F.col("place") > 0) | F.col("whole").isNotNull()))
    )
    centre = F.coalesce("whole", F.array_min("nodes"))
    return met.select(centre.alias("node"), F.explode("nodes").alias("other")).filter("node <> other")


def duplicate_accounts(player: DataFrame) -> DataFrame:
    """Accounts whose names or emails are at most one edit apart, directly or through others.

    Case and leading or trailing spaces don't count.  Returns ``p_id``,
    ``person_id`` (the smallest id of the person's accounts) and ``accounts``
    (how many they are); accounts linked to no other are left out.  A NULL name
    or email is like no other.
    """
    checkpoint_dir(player.sparkSession)
    links = []
    for column in ("playername", "email"):
        named = player.select("id", F.lower(F.trim(column)).alias("value")).filter("value IS NOT NULL")
        first = named.groupBy("value").agg(F.min("id").alias("node")).checkpoint()
        links.append(named.join(first, "value").filter("id <> node").select("node", F.col("id").alias("other")))
        links.append(one_edit_links(first))
    linked = linked_groups(links[0].union(links[1]).union(links[2]).union(links[3]))
    people = linked.groupBy("group").agg((F.count(F.lit(1)) + 1).alias("accounts"))
    others = linked.join(people, "group").select(F.col("node").alias("p_id"), F.col("group").alias("person_id"), "accounts")
    return people.select(F.col("group").alias("p_id"), F.col("group").alias("person_id"), "accounts").union(others)
