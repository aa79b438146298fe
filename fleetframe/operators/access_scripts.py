"""Generate the SQL scripts that recreate access to each database."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetframe.functions.text import CRLF, concat_text, collect_ordered_texts
from fleetframe.operators import access
from fleetframe.operators.access import AccessCatalogue
from fleetframe.operators.joins import union_all
from fleetframe.operators.ordered import row_number, with_running_aggregates
from fleetframe.session import cached, materialize
from fleetframe.sources.tables import DATABASE

# Script sections in dependency order: each depends only on what earlier sections create.
SECTIONS = ("principal", "membership", "grant", "owner")
BATCH_SEPARATOR = f"{CRLF}GO{CRLF}"
STATEMENTS_PER_PART = 20_000


class AccessScripts:
    """Materializes the statements for all databases once and exposes three views of them.

    With ``escaped``, statements are valid for any name. Otherwise names are inserted verbatim,
    and a name containing ``'`` or ``]`` produces an invalid statement.
    """

    def __init__(self, catalogue: AccessCatalogue, escaped: bool = False) -> None:
        with cached(
            access.with_logins(catalogue.principals, catalogue.servers)
        ) as principals:
            self._entries = materialize(_entries(principals, catalogue, escaped))

    def texts(self, statements_per_part: int = STATEMENTS_PER_PART) -> DataFrame:
        """Return each database's ``script_text``, with a GO line after every statement.

        Statements are ordered by section, then by text. To limit cell size, scripts are split into
        parts of ``statements_per_part`` statements, to be run in ``part_no`` order starting at 0.
        """
        statements = self._entries.dropna(subset="statement_text").drop("rejected")
        order_by = ["section", "statement_text"]
        numbered = with_running_aggregates(
            statements, DATABASE, order_by, position=row_number()
        )
        part_no = F.floor((F.col("position") - 1) / statements_per_part).alias(
            "part_no"
        )
        batches = collect_ordered_texts(
            "position", concat_text(F.col("statement_text"), BATCH_SEPARATOR)
        )
        script = F.array_join(batches, "").alias("script_text")
        return numbered.groupBy(*DATABASE, part_no).agg(script)

    def rejected(self) -> DataFrame:
        """Return the grants omitted because their target no longer exists, with the ``reason``."""
        return self._entries.dropna(subset="rejected").select("rejected.*")

    def summary(self) -> DataFrame:
        """Count the statements in each section and the rejected grants, per database."""
        is_statement = F.col("statement_text").isNotNull()
        section_counts = [
            F.count_if(is_statement & (F.col("section") == index)).alias(
                f"{name}_count"
            )
            for index, name in enumerate(SECTIONS)
        ]
        rejected_count = F.count("rejected").alias("rejected_count")
        return self._entries.groupBy(*DATABASE).agg(*section_counts, rejected_count)


def _entries(
    principals: DataFrame, catalogue: AccessCatalogue, escaped: bool
) -> DataFrame:
    """Return one row per ``statement_text`` or ``rejected`` grant, tagged with its section.

    ``principals`` must already have ``login_name``.
    """
    targets_principal = F.col("class_desc") == "DATABASE_PRINCIPAL"
    reason = F.when(targets_principal, "PRINCIPAL_NOT_FOUND").otherwise(
        "SECURABLE_NOT_FOUND"
    )
    rejected_grant = F.struct(
        *catalogue.permissions.columns, "principal_name", reason.alias("reason")
    )
    grants = access.resolve_grants(
        catalogue.permissions, principals, catalogue.securables, escaped
    )
    sections = [
        access.build_principal_statements(principals, escaped),
        access.memberships(principals, escaped),
        grants.withColumn(
            "rejected", F.when(F.col("statement_text").isNull(), rejected_grant)
        ),
        access.build_owner_statements(principals, escaped),
    ]
    entries = union_all(
        df.withColumn("section", F.lit(i)) for i, df in enumerate(sections)
    )
    return entries.select(*DATABASE, "section", "statement_text", "rejected")
