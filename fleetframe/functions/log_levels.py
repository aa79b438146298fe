"""Log levels and the default rule for inferring a level from a message."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetframe.errors import FleetError
from fleetframe.functions.text import ColumnOrName, as_column

# Ordered from least to most verbose.
LEVELS = ("PROGRESS", "DETAILED", "DEBUG", "VERBOSE")
FALLBACK_LEVEL = "PROGRESS"
DEFAULT_THRESHOLD = "DETAILED"

# Matches a first line that introduces a command, such as "Backup command: ...".
_COMMAND_PREFIX_PATTERN = r"(?i)\A[^\n]+?command:"


def normalize_level(text: ColumnOrName) -> Column:
    """Return the uppercased text if it is a valid log level, otherwise null."""
    level = F.upper(text)
    return F.when(level.isin(*LEVELS), level)


def level_number(level: ColumnOrName) -> Column:
    """Return the level's verbosity rank, from 1 (PROGRESS) to 4 (VERBOSE)."""
    return F.array_position(F.lit(list(LEVELS)), as_column(level)).cast("int")


def levels_up_to(threshold: str) -> tuple[str, ...]:
    """Return the levels up to and including the verbosity threshold."""
    if threshold.upper() not in LEVELS:
        raise FleetError("INVALID_LOG_LEVEL", threshold)
    return LEVELS[: LEVELS.index(threshold.upper()) + 1]


def level_from_message(record: Column) -> Column:
    """Infer the default level: DEBUG for commands, DETAILED for indented lines, else PROGRESS."""
    message = record["message"]
    return (
        F.when(message.rlike(_COMMAND_PREFIX_PATTERN), "DEBUG")
        .when(message.startswith("\t"), "DETAILED")
        .otherwise(FALLBACK_LEVEL)
    )
