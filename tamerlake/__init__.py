"""Spark jobs for a monster-collecting game's tables.

Reports, batch lookups, call-order request settlement, monthly rating
maintenance, integrity checks and streaming upserts, written as DataFrame
plans over the species, player, guild, owned-copy and rating tables.
"""
