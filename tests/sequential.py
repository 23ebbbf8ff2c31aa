"""Brute-force, one-request-at-a-time replays used as the expected answers.

They follow the rules literally over small collected inputs, so they check the
round-based Spark jobs without sharing any of their logic.
"""

from __future__ import annotations


def is_valid_code(code) -> bool:
    return code is not None and len(code) == 3 and not any(ch.islower() for ch in code)


def replay_signups(players, signups):
    ids = {p["id"] for p in players}
    names = {p["playername"] for p in players}
    emails = {p["email"] for p in players}
    out = {}
    for r in sorted(signups, key=lambda r: r["seq"]):
        ok = (
            is_valid_code(r["country_code"])
            and r["id"] not in ids
            and r["playername"] not in names
            and r["email"] not in emails
        )
        if ok:
            ids.add(r["id"]); names.add(r["playername"]); emails.add(r["email"])
        out[r["seq"]] = ok
    return out


def replay_renames(guilds, renames):
    names = {g["id"]: g["guildname"] for g in guilds}
    out = {}
    for r in sorted(renames, key=lambda r: r["seq"]):
        current = set(names.values())
        if r["new_name"] in current or r["old_name"] not in current:
            out[r["seq"]] = False
            continue
        for gid, name in names.items():
            if name == r["old_name"]:
                names[gid] = r["new_name"]
        out[r["seq"]] = True
    return out, names


def replay_deletions(guilds, guild_ratings, players, deletions):
    alive = {g["id"]: g["guildname"] for g in guilds}
    rated = {r["g_id"] for r in guild_ratings}
    member_of = {p["id"]: p["guild"] for p in players}
    out = {}
    for r in sorted(deletions, key=lambda r: r["seq"]):
        ids = [gid for gid, name in alive.items() if name == r["guildname"]]
        if not ids or any(gid in rated for gid in ids):
            out[r["seq"]] = False
            continue
        for gid in ids:
            del alive[gid]
        for pid, g in member_of.items():
            if g in ids:
                member_of[pid] = None
        out[r["seq"]] = True
    return out, alive, member_of


def replay_closures(players, guilds, player_ratings, owned, closures):
    alive = {p["id"] for p in players}
    leaders = {g["leader"] for g in guilds}
    rated = {r["p_id"] for r in player_ratings}
    copies = {o["id"]: o["p_id"] for o in owned}
    out = {}
    for r in sorted(closures, key=lambda r: r["seq"]):
        pid = r["p_id"]
        if pid not in alive or pid in leaders or pid in rated:
            out[r["seq"]] = False
            continue
        alive.discard(pid)
        copies = {k: v for k, v in copies.items() if v != pid}
        out[r["seq"]] = True
    return out, alive, set(copies)


def replay_log(t, log, lookups):
    """Answers and outcomes {(seq, kind): value} of a mixed log, and the tables after it."""
    players = [dict(p) for p in t["player"]]
    guilds = {g["id"]: dict(g) for g in t["guild"]}
    owned = [(o["p_id"], o["l_id"]) for o in t["owned_monsters"]]
    rated, rated_guilds = {r["p_id"] for r in t["player_ratings"]}, {r["g_id"] for r in t["guild_ratings"]}
    species = {s["id"] for s in t["species"]}
    kinds = ("signup", "rename", "deletion", "closure", "grant", "members", "profile")
    steps = [(r["seq"], kinds.index(k), k, r) for k, rows in log.items() for r in rows]
    steps += [(r["seq"], kinds.index(r["kind"]), r["kind"], r) for r in lookups if r["kind"] in kinds]
    out = {}
    for seq, _, kind, r in sorted(steps, key=lambda s: s[:2]):
        named = lambda name: [i for i, g in guilds.items() if name is not None and g["guildname"] == name]
        if kind == "signup":
            keys = ("id", "playername", "email")
            ok = is_valid_code(r["country_code"]) and None not in [r[k] for k in keys]
            ok = ok and not any(p[k] == r[k] for p in players for k in keys)
            if ok:
                new = dict.fromkeys(("coins", "rolls", "wins", "losses", "total_battles"), 0)
                players.append({k: r[k] for k in (*keys, "country_code")} | new | {"guild": None})
        elif kind == "rename":
            ok = not named(r["new_name"]) and bool(named(r["old_name"])) and r["new_name"] is not None
            for i in named(r["old_name"]) if ok else ():
                guilds[i]["guildname"] = r["new_name"]
        elif kind == "deletion":
            found = named(r["guildname"])
            ok = bool(found) and not rated_guilds & set(found)
            for i in found if ok else ():
                del guilds[i]
            for p in players if ok else ():
                p["guild"] = None if p["guild"] in found else p["guild"]
        elif kind == "closure":
            known = any(p["id"] == r["p_id"] for p in players)
            ok = known and r["p_id"] not in rated and all(g["leader"] != r["p_id"] for g in guilds.values())
            if ok:
                players = [p for p in players if p["id"] != r["p_id"]]
                owned = [o for o in owned if o[0] != r["p_id"]]
        elif kind == "grant":
            row = {c: r[c] if c in (r["given"] or ()) else default for c, default in
                   (("l_id", None), ("p_id", None), ("in_team", False), ("fav", False))}
            ok = None not in row.values() and row["l_id"] in species and any(p["id"] == row["p_id"] for p in players)
            if ok:
                owned.append((row["p_id"], row["l_id"]))
        elif kind == "members":
            ok = str(sum(p["guild"] == r["g_id"] for p in players if p["guild"] is not None) or -1)
        else:
            found = [p for p in players if p["id"] == r["p_id"]]
            ok = ":".join("" if v is None else str(v) for v in found[0].values()) if found else ""
        out[seq, kind] = ok
    return out, players, guilds, owned
