"""Structured Streaming jobs.

Batches here are event-time ticks: a line belongs to the epoch-aligned interval containing its
arrival time, so results do not depend on how the engine cuts micro-batches, and a replay gives
the same answer. Outputs written per micro-batch are keyed by batch id and overwritten on a
replay, which makes every sink idempotent.
"""
