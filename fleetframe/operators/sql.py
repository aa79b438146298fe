"""Run user-supplied Spark SQL and union results with different schemas."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NullType, StringType, StructField

from fleetframe.errors import FleetError
from fleetframe.functions.text import WHITESPACE, exact_column, quote_identifier
from fleetframe.sources.filesystem import HadoopFileSystem

UNNAMED_COLUMN_TEMPLATE = "(No Column Name {position})"

# Metadata key that Spark sets on columns whose name was generated from the expression.
_AUTO_GENERATED_ALIAS = "__autoGeneratedAlias"


def resolve_query_text(
    spark: SparkSession, query: str | None = None, input_file: str | None = None
) -> str:
    """Return the statement to run, preferring the file to inline text. Raise if missing or empty."""
    text = HadoopFileSystem(spark).read_text(input_file) if input_file else query
    text = (text or "").strip(WHITESPACE + ";")
    if not text:
        raise FleetError("EMPTY_QUERY", input_file or "")
    return text


def run_sql(
    spark: SparkSession,
    query: str | None = None,
    input_file: str | None = None,
    tables: Mapping[str, DataFrame] | None = None,
    parameters: dict[str, object] | None = None,
) -> DataFrame:
    """Run SQL from inline text or a file, binding ``parameters`` to its ``:name`` markers.

    A query can reference ``tables`` by name, in addition to the session catalog, and no views stay
    registered afterwards. Without ``tables`` the text may be any statement. Computed columns
    without an alias are named ``(No Column Name i)``, where ``i`` is the zero-based position.
    """
    text = resolve_query_text(spark, query, input_file)
    with temporary_views(tables or {}) as views:
        ctes = {name: f"SELECT * FROM {view}" for name, view in views.items()}
        result = spark.sql(prepend_ctes(text, ctes) if tables else text, parameters)
    return result.toDF(*column_names(result.schema))


def stack_results(results: Sequence[DataFrame]) -> DataFrame:
    """Union results with different schemas into one DataFrame.

    Columns are matched by name, case-insensitively, and keep the casing of their first occurrence.
    Missing columns are filled with nulls, and columns with conflicting types are cast to string.
    """
    output_names: dict[str, str] = {}
    types: dict[str, set[DataType]] = {}
    for field in (field for result in results for field in result.schema):
        output_names.setdefault(field.name.lower(), field.name)
        types.setdefault(field.name.lower(), set()).add(field.dataType)

    def resolve_common_type(key: str) -> DataType:
        non_null_types = {
            dtype.simpleString(): dtype for dtype in types[key] - {NullType()}
        }
        return non_null_types.popitem()[1] if len(non_null_types) == 1 else StringType()

    def align_schema(result: DataFrame) -> DataFrame:
        columns_by_key = {name.lower(): exact_column(name) for name in result.columns}
        return result.select(
            [
                columns_by_key.get(key, F.lit(None))
                .cast(resolve_common_type(key))
                .alias(name)
                for key, name in output_names.items()
            ]
        )

    return reduce(DataFrame.union, map(align_schema, results))


@contextmanager
def temporary_views(tables: Mapping[str, DataFrame]) -> Iterator[dict[str, str]]:
    """Register each table as a unique global temp view, yield the names, and drop them on exit."""
    with ExitStack() as cleanup:
        views = {}
        for name, df in tables.items():
            spark, view = df.sparkSession, f"table_{uuid.uuid4().hex}"
            # Dropping a view uncaches its plan; the no-op filter keeps the caller's plan cached.
            df.where("true").createGlobalTempView(view)
            cleanup.callback(spark.catalog.dropGlobalTempView, view)
            views[name] = f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}"
        yield views


def prepend_ctes(query: str, tables: Mapping[str, str]) -> str:
    """Prefix the query with a WITH clause that defines each entry in ``tables`` as a CTE."""
    definitions = ", ".join(
        f"{quote_identifier(name)} AS ({sql})" for name, sql in tables.items()
    )
    return f"{f'WITH {definitions} ' if tables else ''}({query}\n)"


def column_names(fields: Iterable[StructField]) -> list[str]:
    """Return the column names, using UNNAMED_COLUMN_TEMPLATE in place of auto-generated ones."""
    return [
        (
            UNNAMED_COLUMN_TEMPLATE.format(position=position)
            if _AUTO_GENERATED_ALIAS in field.metadata
            else field.name
        )
        for position, field in enumerate(fields)
    ]


def deduplicate_names(names: Sequence[str], taken: Iterable[str]) -> list[str]:
    """Append ``_2``, ``_3`` and so on to names that are duplicates or already in ``taken``."""
    used_names = {name.lower() for name in taken}
    input_names = {name.lower() for name in names}
    unique_names = []
    for name in names:
        if name.lower() in used_names:
            candidates = (f"{name}_{suffix}" for suffix in count(2))
            name = next(
                candidate
                for candidate in candidates
                if candidate.lower() not in used_names | input_names
            )
        used_names.add(name.lower())
        unique_names.append(name)
    return unique_names
