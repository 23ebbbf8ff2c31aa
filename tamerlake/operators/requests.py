"""Batches of client requests settled in call order (``seq``), as whole-table jobs.

The game client applied each request on its own, against the tables as left by
the requests before it.  Replaying them one by one does not scale, so each job
finds out which requests can be decided together:

* Deletions and closures never enable a later request of their kind, so only the
  first request per guild name or player id can succeed: one aggregate decides
  all.
* Sign-ups and renames can depend on earlier ones.  Sign-ups that come first for
  their id, name and email are accepted together, and whatever clashes with them
  is refused, so a value that very many ask for takes one round.  What is left
  is grouped by shared values, and each group is settled in order
  (``settling``), all groups at once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamerlake.functions.expressions import valid_country_code
from tamerlake.operators.deletes import delete_rows
from tamerlake.operators.ids import assign_ids
from tamerlake.operators.settling import guild_steps, rename_steps, settle_steps, signup_steps
from tamerlake.schema import BASE_SCHEMAS
from tamerlake.session import checkpoint_dir
from tamerlake.sources.catalog import COLUMN_DEFAULTS
from tamerlake.sources.tables import GameTables

COUNTERS = ("coins", "rolls", "wins", "losses", "total_battles")
SIGNUP_KEYS = ("id", "playername", "email")


def _outcomes(requests: DataFrame, accepted_seqs: DataFrame) -> DataFrame:
    """(seq, ok) for every request; ok when its seq is in ``accepted_seqs``."""
    return requests.select("seq").join(
        accepted_seqs.select("seq", F.lit(True).alias("ok")), "seq", "left"
    ).select("seq", F.coalesce(F.col("ok"), F.lit(False)).alias("ok"))


def _materialize(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


# --------------------------------------------------------------------- sign-ups
def invalid_signups(signups: DataFrame) -> DataFrame:
    """Sign-ups whose country code fails the client's test (NULL included)."""
    return signups.filter(~valid_country_code("country_code")).select("seq", "country_code")


def apply_defaults(signups: DataFrame) -> DataFrame:
    """Sign-ups as full player rows: zero counters and no guild, nothing validated."""
    return signups.select(
        "seq",
        "id",
        "playername",
        "email",
        "country_code",
        *[F.lit(0).cast("int").alias(c) for c in COUNTERS],
        F.lit(None).cast("long").alias("guild"),
    )


def _ready(pending: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Pending rows whose seq is the smallest among pending rows sharing each key."""
    ready = pending
    for key in keys:
        first = pending.groupBy(key).agg(F.min("seq").alias("seq"))
        ready = ready.join(first, [key, "seq"], "left_semi")
    return ready


def clashing(rows: DataFrame, others: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Rows sharing at least one key value with ``others``, as a seq list."""
    hits = [
        rows.join(others.select(key).distinct(), key, "left_semi").select("seq") for key in keys
    ]
    return reduce(DataFrame.union, hits).distinct()


def settle_clear_signups(pending: DataFrame, doubtful: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Sign-ups that are surely accepted, and those still open; all others are surely refused.

    A sign-up that comes first for all its keys is accepted, and what shares a
    key with it is refused.  Rounds go on as long as they settle a good part of
    what is left.  ``doubtful`` (seq) lists sign-ups that depend on other requests.
    """
    pending = _materialize(pending)
    left = pending.count()
    accepted = pending.limit(0)
    while left:
        ready = _ready(pending, SIGNUP_KEYS)
        ready = _materialize(ready if doubtful is None else ready.join(doubtful, "seq", "left_anti"))
        accepted = accepted.unionByName(ready)
        blocked = clashing(pending, ready, SIGNUP_KEYS)
        pending = _materialize(pending.join(blocked, "seq", "left_anti"))
        before, left = left, pending.count()
        if left > 0.9 * before:
            break
    return accepted, pending


def first_come(asked: DataFrame) -> DataFrame:
    """Rows (seq and the SIGNUP_KEYS) that share no key with a row accepted before them."""
    accepted, rest = settle_clear_signups(asked)
    if rest.isEmpty():
        return accepted
    settled = settle_steps(signup_steps(rest)).where("ok").select("seq")
    return accepted.unionByName(rest.join(settled, "seq", "left_semi"))


def signup_candidates(player: DataFrame, signups: DataFrame) -> DataFrame:
    """Sign-ups with a valid country code, without NULL keys, that share no key with ``player``."""
    asked = signups.select("seq", *SIGNUP_KEYS, "country_code").dropna(subset=list(SIGNUP_KEYS))
    candidates = asked.filter(valid_country_code("country_code"))
    for key in SIGNUP_KEYS:
        candidates = candidates.join(player.select(key), key, "left_anti")
    return candidates


def settle_signups(player: DataFrame, signups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decide each sign-up in seq order.

    Accepted when the country code is valid and its id, playername and email
    are given and each differ from every existing player and every earlier
    accepted sign-up.  Returns (outcomes ``(seq, ok)``, accepted sign-ups).
    """
    checkpoint_dir(signups.sparkSession)
    accepted = first_come(signup_candidates(player, signups))
    return _outcomes(signups, accepted), accepted


def register_players(player: DataFrame, signups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply sign-ups: (outcomes, new player table = old rows + accepted players)."""
    outcomes, accepted = settle_signups(player, signups)
    new_rows = apply_defaults(accepted).drop("seq")
    return outcomes, player.unionByName(new_rows)


# ---------------------------------------------------------------------- renames
def settle_renames(guild: DataFrame, renames: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decide each rename in seq order; return (outcomes, new names ``(g_id, name)``).

    A rename fails if a current guild is named new_name, else if none is named
    old_name; otherwise every guild named old_name takes new_name.  A rename
    without either name fails.
    """
    checkpoint_dir(renames.sparkSession)
    steps = rename_steps(renames)
    names = steps.select(F.explode(F.array("name", "other")).alias("guildname")).distinct()
    touched = guild.join(names, "guildname", "left_semi")
    settled = settle_steps(steps.unionByName(guild_steps(touched, guild.select("id").limit(0))))
    return _outcomes(renames, settled.where("ok")), settled.where("name is not null").select("g_id", "name")


def rename_guilds(guild: DataFrame, renames: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply renames: (outcomes, new guild table with the final names)."""
    outcomes, changes = settle_renames(guild, renames)
    return outcomes, with_new_names(guild, changes)


def with_new_names(guild: DataFrame, changes: DataFrame) -> DataFrame:
    """The guild table after name changes ``(g_id, name)``."""
    renamed = guild.join(changes, guild["id"] == changes["g_id"], "left")
    return renamed.select("id", F.coalesce("name", "guildname").alias("guildname"), "tag", "leader")


# -------------------------------------------------------------------- deletions
def settle_guild_deletions(
    guild: DataFrame, guild_ratings: DataFrame, deletions: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Decide deletion requests; return (outcomes, ids of the deleted guilds).

    Nothing in this batch can re-create a name or remove a rating, so a name's
    first request decides it: it succeeds when some guild has the name and no
    guild of that name has a rating row.  Later requests for the name fail.
    """
    first = deletions.groupBy("guildname").agg(F.min("seq").alias("seq"))
    named = guild.select(F.col("id").alias("g_id"), "guildname")
    rated_ids = guild_ratings.select("g_id").distinct()
    rated_names = named.join(rated_ids, "g_id", "left_semi").select("guildname").distinct()
    deletable = (
        named.select("guildname").distinct().join(rated_names, "guildname", "left_anti")
    )
    accepted = first.join(deletable, "guildname", "left_semi")
    deleted_ids = named.join(accepted.select("guildname"), "guildname", "left_semi").select("g_id")
    return _outcomes(deletions, accepted), deleted_ids


def delete_guilds(
    guild: DataFrame, guild_ratings: DataFrame, player: DataFrame, deletions: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply deletions: (outcomes, new guild table, new player table).

    Members of a deleted guild keep their row with guild set to NULL.
    """
    outcomes, deleted_ids = settle_guild_deletions(guild, guild_ratings, deletions)
    _, new_guild, new_player = _delete(
        "guild", deleted_ids.select(F.col("g_id").alias("id")),
        guild=guild, guild_ratings=guild_ratings, player=player,
    )
    return outcomes, new_guild, new_player


def _delete(table: str, ids: DataFrame, **given: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Run ``delete_rows`` on the tables given; tables not given are empty."""
    spark = ids.sparkSession
    frames = {
        name: given.get(name, spark.createDataFrame([], ddl)) for name, ddl in BASE_SCHEMAS.items()
    }
    deleted, _, after = delete_rows(GameTables(**frames), table, ids)
    tables = after.as_dict()
    if table == "guild":
        return deleted, tables["guild"], tables["player"]
    return deleted, tables["player"], tables["owned_monsters"]


# --------------------------------------------------------------------- closures
def settle_account_closures(
    player: DataFrame, guild: DataFrame, player_ratings: DataFrame, closures: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Decide closure requests; return (outcomes, ids of the removed players).

    A player is removed unless they lead a guild or have a rating row.  Those
    references do not change within the batch, so a player id's first request
    decides it and later ones fail.
    """
    first = closures.groupBy("p_id").agg(F.min("seq").alias("seq"))
    known = player.select(F.col("id").alias("p_id"))
    leaders = guild.select(F.col("leader").alias("p_id"))
    rated = player_ratings.select("p_id")
    accepted = (
        first.join(known, "p_id", "left_semi")
        .join(leaders, "p_id", "left_anti")
        .join(rated, "p_id", "left_anti")
    )
    return _outcomes(closures, accepted), accepted.select("p_id")


def close_accounts(
    player: DataFrame,
    guild: DataFrame,
    player_ratings: DataFrame,
    owned_monsters: DataFrame,
    closures: DataFrame,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply closures: (outcomes, new player table, new inventory table)."""
    outcomes, removed = settle_account_closures(player, guild, player_ratings, closures)
    _, new_player, new_owned = _delete(
        "player", removed.select(F.col("p_id").alias("id")),
        player=player, guild=guild, player_ratings=player_ratings, owned_monsters=owned_monsters,
    )
    return outcomes, new_player, new_owned


# ----------------------------------------------------------------- owned copies
def complete_grants(species: DataFrame, grants: DataFrame) -> DataFrame:
    """Grants of a known species with a value for every column; omitted ones take their declared default."""
    defaults = COLUMN_DEFAULTS["owned_monsters"]
    complete = grants.select(
        "seq",
        *(
            F.when(F.array_contains("given", c), F.col(c)).otherwise(F.lit(defaults.get(c))).alias(c)
            for c in ("l_id", "p_id", "in_team", "fav")
        ),
    ).dropna()
    return complete.join(species.select(F.col("id").alias("l_id")), "l_id", "left_semi")


def grant_copies(t: GameTables, grants: DataFrame) -> DataFrame:
    """Settle requests for new owned copies that name only some of the columns.

    ``given`` lists the columns that a request sets; the others take their
    declared default, or NULL without one.  A request is refused when a value
    is NULL or the species or player is unknown.  Returns (seq, ok) and the new
    row, numbered after the existing copies; all NULL where refused.
    """
    known = complete_grants(t.species, grants).join(t.player.select(F.col("id").alias("p_id")), "p_id", "left_semi")
    copies = assign_ids(known, t.owned_monsters, ["seq"])
    return grants.select("seq").join(copies, "seq", "left").select(
        "seq", F.col("id").isNotNull().alias("ok"), "id", "l_id", "p_id", "in_team", "fav"
    )
