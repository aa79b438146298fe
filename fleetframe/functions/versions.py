"""Parse dotted product versions into four components or a single comparable number."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetframe.functions.text import ColumnOrName, or_zero

# Component weights in units of 1e-8: version 10.20.1111 maps to 10.201111.
PART_WEIGHTS = {"major": 10**8, "minor": 10**6, "build": 10**2, "revision": 1}

_VERSION_PATTERN = r"^([0-9]+)(?:\.([0-9]+)(?:\.([0-9]+)(?:\.([0-9]+))?)?)?"


def parse_version(version: ColumnOrName) -> dict[str, Column]:
    """Return the leading numeric components by name; null where missing or too large for an int."""
    return {
        name: F.regexp_extract(version, _VERSION_PATTERN, group).try_cast("int")
        for group, name in enumerate(PART_WEIGHTS, start=1)
    }


def version_number(version: ColumnOrName) -> Column:
    """Return the exact weighted sum of the components, or null if the major version is missing."""
    major, *remaining_parts = (
        part.cast("long") * PART_WEIGHTS[name]
        for name, part in parse_version(version).items()
    )
    total = sum(map(or_zero, remaining_parts), major)
    return (total.cast("decimal(18,0)") / PART_WEIGHTS["major"]).cast("decimal(18,8)")
