"""Requests that depend on each other, settled in call order, many groups at once.

A step is a request, or a player or guild that requests may meet.  Steps that
name the same player id, player name, email or guild name can influence each
other; others can't, however the log mixes them.  So steps are grouped by the
values that they share, directly or through others, and each group is replayed
in order.  A group is read as a sorted stream and never held as a whole; only
the players and guilds that it has at a time are.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamerlake.operators.components import linked_groups

#: Kinds of requests in the order in which those with the same seq are settled.
KINDS = ("signup", "rename", "deletion", "closure", "grant", "members", "profile")

SETTLED = "seq long, kind string, ok boolean, g_id long, name string"
SETTLED_ARROW = pa.schema(
    [("seq", pa.int64()), ("kind", pa.string()), ("ok", pa.bool_()), ("g_id", pa.int64()), ("name", pa.string())]
)


def _steps(rows: DataFrame, kind: str, keys: list[tuple[str, str]], **columns: str | Column) -> DataFrame:
    """Rows as steps; ``keys`` pairs what a value names with the step's column that holds it."""
    types = {"seq": "long", "p_id": "long", "name": "string", "other": "string", "g_id": "long", "rated": "boolean"}
    named = {c: columns.get(c, F.lit(None)) for c in types}
    named = {c: F.col(x) if isinstance(x, str) else x for c, x in named.items()}
    steps = rows.select(F.lit(kind).alias("kind"), *(x.cast(types[c]).alias(c) for c, x in named.items()))
    # Equal hashes of different values only put more steps in one group.
    hashed = [F.when(F.col(c).isNotNull(), F.xxhash64(F.lit(what), F.col(c).cast("string"))) for what, c in keys]
    return steps.withColumn("keys", F.array_compact(F.array(*hashed)))


PLAYER_KEYS = [("player", "p_id"), ("playername", "name"), ("email", "other")]


def signup_steps(signups: DataFrame) -> DataFrame:
    return _steps(signups, "signup", PLAYER_KEYS, seq="seq", p_id="id", name="playername", other="email")


def player_steps(player: DataFrame) -> DataFrame:
    return _steps(player, "", PLAYER_KEYS, p_id="id", name="playername", other="email")


def closure_steps(closures: DataFrame) -> DataFrame:
    return _steps(closures, "closure", PLAYER_KEYS[:1], seq="seq", p_id="p_id")


def rename_steps(renames: DataFrame) -> DataFrame:
    given = renames.dropna(subset=["old_name", "new_name"])
    return _steps(given, "rename", [("guild", "name"), ("guild", "other")], seq="seq", name="old_name", other="new_name")


def deletion_steps(deletions: DataFrame) -> DataFrame:
    return _steps(deletions.dropna(subset=["guildname"]), "deletion", [("guild", "name")], seq="seq", name="guildname")


def guild_steps(guild: DataFrame, rated: DataFrame) -> DataFrame:
    """Guilds as steps; those in ``rated`` (id) can't be deleted."""
    marked = guild.join(rated.select("id", F.lit(True).alias("rated")).distinct(), "id", "left")
    keys = [("guild", "name"), ("player", "p_id")]
    return _steps(marked, "", keys, g_id="id", name="guildname", p_id="leader", rated=F.coalesce("rated", F.lit(False)))


class Standing:
    """The players and guilds of one group as they stand between two requests."""

    def __init__(self) -> None:
        self.players: dict[int, list[tuple[str, str]]] = defaultdict(list)
        self.names, self.emails, self.leaders = Counter(), Counter(), Counter()
        self.guilds: dict[str, list[dict]] = defaultdict(list)
        self.renamed: dict[int, str] = {}

    def add(self, step: dict) -> None:
        if step["g_id"] is not None:
            self.guilds[step["name"]].append(step)
            self.leaders[step["p_id"]] += 1
        else:
            self.players[step["p_id"]].append((step["name"], step["other"]))
            self.names[step["name"]] += 1
            self.emails[step["other"]] += 1

    def signup(self, step: dict) -> bool:
        free = not (self.players.get(step["p_id"]) or self.names[step["name"]] or self.emails[step["other"]])
        if free:
            self.add(step)
        return free

    def closure(self, step: dict) -> bool:
        if self.leaders[step["p_id"]] or not self.players.get(step["p_id"]):
            return False
        for name, email in self.players.pop(step["p_id"]):
            self.names[name] -= 1
            self.emails[email] -= 1
        return True

    def rename(self, step: dict) -> bool:
        if self.guilds.get(step["other"]) or not self.guilds.get(step["name"]):
            return False
        self.guilds[step["other"]] = moved = self.guilds.pop(step["name"])
        self.renamed.update((guild["g_id"], step["other"]) for guild in moved)
        return True

    def deletion(self, step: dict) -> list[int]:
        """The ids of the deleted guilds."""
        found = self.guilds.get(step["name"], [])
        if any(guild["rated"] for guild in found):
            return []
        for guild in self.guilds.pop(step["name"], []):
            self.leaders[guild["p_id"]] -= 1
            self.renamed.pop(guild["g_id"], None)
        return [guild["g_id"] for guild in found]


def _replayed(steps: Iterator[dict]) -> Iterator[tuple]:
    """Rows of SETTLED for one group's steps in order."""
    standing = Standing()
    for step in steps:
        seq, kind = step["seq"], step["kind"]
        if not kind:
            standing.add(step)
        elif kind == "deletion":
            deleted = standing.deletion(step)
            yield seq, kind, bool(deleted), None, None
            yield from ((seq, kind, None, g_id, None) for g_id in deleted)
        else:
            yield seq, kind, getattr(standing, kind)(step), None, None
    yield from ((None, None, None, g_id, name) for g_id, name in standing.renamed.items())


def _groups_replayed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    steps = chain.from_iterable(batch.to_pylist() for batch in batches)
    settled = chain.from_iterable(_replayed(group) for _, group in groupby(steps, itemgetter("group")))
    while rows := list(islice(settled, 10_000)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), SETTLED_ARROW)], schema=SETTLED_ARROW)


def settle_steps(steps: DataFrame) -> DataFrame:
    """Replay all steps; rows are of three forms.

    ``(seq, kind, ok)`` says for each request whether it changed something,
    ``(seq, 'deletion', g_id)`` which guilds a deletion removed, and ``(g_id,
    name)`` which names guilds have in the end that were renamed.
    """
    steps = steps.withColumn("first_key", F.get("keys", F.lit(0))).checkpoint()
    links = steps.select(F.col("first_key").alias("a"), F.explode("keys").alias("b")).where("a <> b")
    groups = linked_groups(links).withColumnRenamed("node", "first_key")
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    return (
        steps.join(groups, "first_key", "left")
        .withColumn("group", F.coalesce("group", "first_key"))
        .drop("keys", "first_key")
        .repartition("group")
        .sortWithinPartitions("group", "seq", order)
        .mapInArrow(_groups_replayed, SETTLED)
        .checkpoint()
    )
