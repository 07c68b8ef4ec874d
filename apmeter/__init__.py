"""Spark jobs for access-point traffic records.

The package resolves users from composite ``user_id`` values, picks each
user's canonical name spelling, reconciles payments against metered traffic
in exact decimal arithmetic, derives group keys, and finds neighbouring
access points by great-circle distance without comparing all pairs.

Every operator is a function from DataFrame to DataFrame built from native
Spark expressions, so Catalyst can prune, push down and plan them freely.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "jobs"]
