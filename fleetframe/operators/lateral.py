"""Lateral joins that apply a table function to every row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetframe.functions.text import ColumnOrName, strip


def apply_table_function(
    df: DataFrame, table_function: Column, outer: bool
) -> DataFrame:
    """Join each row to the rows that ``table_function`` returns for it, without a shuffle.

    The function can be any expression or UDF that returns an array of structs. A row with no
    results is kept with nulls if ``outer`` is true (OUTER APPLY), otherwise dropped (CROSS APPLY).
    """
    return df.select(
        "*", F.inline_outer(table_function) if outer else F.inline(table_function)
    )


def split_statements(sql_text: ColumnOrName) -> Column:
    """Table function that splits on semicolons into trimmed, non-empty statements numbered from 1."""
    statements = F.array_remove(F.transform(F.split(sql_text, ";"), strip), "")
    return F.transform(
        statements,
        lambda statement, index: F.struct(
            (index + 1).alias("statement_no"), statement.alias("statement_text")
        ),
    )
