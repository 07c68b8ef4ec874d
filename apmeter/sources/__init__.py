"""Readers for the project's tables."""

from apmeter.sources.binding import bind_traffic
from apmeter.sources.tables import (
    read_access_points,
    read_landing,
    read_table,
    read_tariffs,
    read_traffic,
    read_user_directory,
)

__all__ = [
    "bind_traffic",
    "read_access_points",
    "read_landing",
    "read_table",
    "read_tariffs",
    "read_traffic",
    "read_user_directory",
]
