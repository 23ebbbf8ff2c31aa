"""A whole log of client requests of every kind, settled in call order.

Changes are settled first, in groups that can't influence each other
(``settling``).  Grants and lookups change nothing that others depend on.  They
are answered afterwards from the moments at which players came and went: each
takes the newest change of its player, or the number of members that its guild
has lost, up to its own place in the log.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamerlake.functions.expressions import record_string
from tamerlake.operators import requests as rq
from tamerlake.operators import settling
from tamerlake.operators.ids import assign_ids
from tamerlake.operators.running import MAX, running
from tamerlake.session import checkpoint_dir
from tamerlake.sources.tables import GameTables

#: The table of each kind of request.
REQUEST_TABLES = {
    "signup": "player_signups",
    "rename": "guild_renames",
    "deletion": "guild_deletions",
    "closure": "account_closures",
    "grant": "copy_grants",
}
LOOKUPS = "lookup_requests"


def _place(seq: str | Column, kind: str) -> Column:
    """Where a request stands in the log; requests of equal seq follow the order of their kinds."""
    seq = F.col(seq) if isinstance(seq, str) else seq
    return F.struct(seq.cast("long").alias("seq"), F.lit(settling.KINDS.index(kind)).alias("kind"))


@dataclass
class SettledLog:
    """What became of each request, and the tables after the last one."""

    outcomes: DataFrame
    player: DataFrame
    guild: DataFrame
    owned_monsters: DataFrame


def settle_changes(t: GameTables, log: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """(rows as of ``settling.settle_steps``, accepted sign-ups) for all requests that change players or guilds.

    Closures of rated players, and sign-ups that clash with a player whom no
    request can remove, fail whatever else happens; they never enter a group.
    """
    rated = t.player_ratings.select("p_id")
    closures = log["closure"].join(rated, "p_id", "left_anti").dropna(subset=["p_id"]).checkpoint()
    closing = closures.select(F.col("p_id").alias("id")).distinct()
    removable = t.player.join(closing, "id", "left_semi").checkpoint()
    signups = rq.signup_candidates(t.player.join(closing, "id", "left_anti"), log["signup"]).checkpoint()
    doubtful = rq.clashing(signups, removable, rq.SIGNUP_KEYS).union(signups.join(closing, "id", "left_semi").select("seq"))
    clear, open_signups = rq.settle_clear_signups(signups, doubtful.distinct().checkpoint())

    renames, deletions = settling.rename_steps(log["rename"]), settling.deletion_steps(log["deletion"])
    names = renames.select("name").union(renames.select("other")).union(deletions.select("name")).distinct()
    touched = t.guild.join(names, t.guild["guildname"] == names["name"], "left_semi")
    led = t.guild.join(closing, t.guild["leader"] == closing["id"], "left_semi")
    steps = [
        settling.signup_steps(open_signups),
        settling.closure_steps(closures),
        settling.player_steps(removable),
        renames,
        deletions,
        settling.guild_steps(touched.union(led).distinct(), t.guild_ratings.select(F.col("g_id").alias("id"))),
    ]
    settled = settling.settle_steps(reduce(DataFrame.unionByName, steps))
    late = settled.where("ok and kind = 'signup'").select("seq")
    return settled, clear.unionByName(open_signups.join(late, "seq", "left_semi")).checkpoint()


def _player_changes(t: GameTables, accepted: DataFrame, closed: DataFrame) -> DataFrame:
    """(id, at, player): every player's row from the start or from the sign-up on, NULL from the closure on."""
    columns = t.player.columns
    new = rq.apply_defaults(accepted)
    return (
        t.player.select("id", _place(F.lit(None), "signup").alias("at"), F.struct(*columns).alias("player"))
        .union(new.select("id", _place("seq", "signup").alias("at"), F.struct(*columns).alias("player")))
        .union(
            closed.select(
                F.col("p_id").alias("id"), _place("seq", "closure").alias("at"),
                F.lit(None).cast(t.player.select(F.struct(*columns)).schema[0].dataType).alias("player"),
            )
        )
    )


def players_at(asked: DataFrame, changes: DataFrame) -> DataFrame:
    """``asked`` (id, at) with ``player``, the row of that player at that place in the log, or NULL."""
    wanted = changes.join(asked.select("id").distinct(), "id", "left_semi")
    both = wanted.select("id", "at", F.struct("at", "player").alias("newest"), F.lit(False).alias("asks")).unionByName(
        asked.select("id", "at", "asks"), allowMissingColumns=True
    )
    known = running(both, "id", ["at", "asks"], "newest", MAX).where("asks")
    return known.select("id", "at", F.col("newest.player").alias("player"))


def members_at(asked: DataFrame, player: DataFrame, closed: DataFrame, deleted: DataFrame) -> DataFrame:
    """``asked`` (g_id, at) with ``members``, the guild's member count at that place, or -1 without any."""
    guilds = asked.select("g_id").distinct()
    members = player.select(F.col("id").alias("p_id"), F.col("guild").alias("g_id")).join(guilds, "g_id", "left_semi")
    first = members.groupBy("g_id").agg(F.count("*").alias("members"))
    leaving = members.join(closed, "p_id").select("g_id", _place("seq", "closure").alias("at"), F.lit(1).alias("left"))
    both = leaving.withColumn("asks", F.lit(False)).unionByName(asked.withColumns({"left": F.lit(0), "asks": F.lit(True)}))
    lost = running(both, "g_id", ["at", "asks"], "left").where("asks")
    gone = deleted.select("g_id", _place("seq", "deletion").alias("gone"))
    left = F.when(F.col("gone").isNull() | (F.col("at") < F.col("gone")), F.col("members") - F.col("left"))
    return lost.join(first, "g_id", "left").join(gone, "g_id", "left").select(
        "g_id", "at", F.when(left > 0, left).otherwise(-1).alias("members")
    )


def settle_log(t: GameTables, log: dict[str, DataFrame], lookups: DataFrame) -> SettledLog:
    """Settle all requests of ``log`` (by kind) and answer ``lookups`` in ascending seq.

    ``outcomes`` has ``seq``, ``request`` (the kind), ``ok`` (whether it changed
    something; NULL for lookups) and ``answer`` (NULL for changes).
    """
    checkpoint_dir(t.player.sparkSession)
    settled, accepted = settle_changes(t, log)
    closed = settled.where("ok and kind = 'closure'").select("seq").join(log["closure"].select("seq", "p_id"), "seq")
    deleted = settled.where("kind = 'deletion' and g_id is not null").select("g_id", "seq")
    names = settled.where("kind is null").select("g_id", "name")
    changes = _player_changes(t, accepted, closed).checkpoint()

    # Grants need their player at that moment; everything else about them is checked as usual.
    grants = rq.complete_grants(t.species, log["grant"])
    profiles = lookups.where("kind = 'profile'")
    asked = grants.select(F.col("p_id").alias("id"), _place("seq", "grant").alias("at")).union(
        profiles.select(F.col("p_id").alias("id"), _place("seq", "profile").alias("at"))
    )
    found = players_at(asked.withColumn("asks", F.lit(True)), changes).where("player is not null").checkpoint()
    granted = grants.join(found.where(F.col("at.kind") == settling.KINDS.index("grant")).select("at.seq"), "seq", "left_semi")

    ok = settled.where("ok").select("seq", "kind").union(granted.select("seq", F.lit("grant")))
    ok = ok.where("kind <> 'signup'").union(accepted.select("seq", F.lit("signup")))
    asked_changes = [rows.select("seq", F.lit(kind).alias("kind")) for kind, rows in log.items()]
    decided = reduce(DataFrame.union, asked_changes).join(ok.withColumn("ok", F.lit(True)), ["seq", "kind"], "left")
    decided = decided.select("seq", F.col("kind").alias("request"), F.coalesce("ok", F.lit(False)).alias("ok"), F.lit(None).cast("string").alias("answer"))

    # A guild deleted before the lookup no longer shows in its members' profiles.
    seen = found.where(F.col("at.kind") == settling.KINDS.index("profile")).select("at.seq", "player.*")
    gone = deleted.select(F.col("g_id").alias("guild"), F.col("seq").alias("gone"))
    seen = seen.join(gone, "guild", "left")
    guild = F.when(F.col("gone").isNull() | (F.col("seq") < F.col("gone")), F.col("guild"))
    texts = seen.select("seq", record_string(*(guild if c == "guild" else c for c in t.player.columns)).alias("text"))
    told = profiles.join(texts, "seq", "left").select("seq", "kind", F.coalesce("text", F.lit("")).alias("answer"))
    counted = members_at(
        lookups.where("kind = 'members'").select("g_id", _place("seq", "members").alias("at")), t.player, closed, deleted
    ).select("at.seq", F.lit("members").alias("kind"), F.col("members").cast("string").alias("answer"))
    answers = told.union(counted).select("seq", F.col("kind").alias("request"), F.lit(None).cast("boolean").alias("ok"), "answer")

    ended = closed.groupBy("p_id").agg(F.max("seq").alias("ended"))
    gone_ids = ended.select(F.col("p_id").alias("id"))

    def lasting(rows: DataFrame, player_id: str) -> DataFrame:
        """New rows whose player no later request has removed."""
        kept = rows.join(ended, rows[player_id] == ended["p_id"], "left") if player_id == "id" else rows.join(ended, "p_id", "left")
        return kept.where("ended is null or ended < seq").drop("ended")

    new_players = rq.apply_defaults(lasting(accepted, "id")).drop("seq")
    old_players = t.player.join(gone_ids, "id", "left_anti").join(gone.drop("gone").withColumn("gone", F.lit(True)), "guild", "left")
    old_players = old_players.withColumn("guild", F.when(F.col("gone").isNull(), F.col("guild"))).select(*t.player.columns)
    kept_copies = t.owned_monsters.join(ended.select("p_id"), "p_id", "left_anti").select(*t.owned_monsters.columns)
    new_copies = assign_ids(lasting(granted, "p_id"), t.owned_monsters, ["seq"]).select(*t.owned_monsters.columns)
    kept_guilds = t.guild.join(deleted, t.guild["id"] == deleted["g_id"], "left_anti")
    return SettledLog(
        decided.union(answers),
        old_players.unionByName(new_players),
        rq.with_new_names(kept_guilds, names),
        kept_copies.unionByName(new_copies),
    )
