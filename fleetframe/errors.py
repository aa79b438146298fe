"""The library's exception type and helpers to format errors for logs and status tables."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.errors.exceptions.captured import UnknownException, convert_exception


class FleetError(Exception):
    """Raised when a request cannot be fulfilled. ``code`` is stable and safe to alert on."""

    def __init__(self, code: str, detail: str = "") -> None:
        super().__init__(f"{code}: {detail}" if detail else code)
        self.code = code


# Non-retryable errors caused by a query or its input data.
QUERY_ERRORS = (FleetError, PySparkException)

# Query errors plus storage and connection failures: everything one target or folder can raise.
WORK_ERRORS = (*QUERY_ERRORS, Py4JJavaError)


@contextmanager
def plain_query_errors() -> Iterator[None]:
    """Unwrap query errors nested in a Java exception and re-raise them as one of QUERY_ERRORS.

    Spark wraps the error when a subquery fails or when several stages fail concurrently.
    """
    try:
        yield
    except Py4JJavaError as error:
        cause = error.java_exception
        while (cause := cause.getCause()) is not None:
            if not isinstance(converted := convert_exception(cause), UnknownException):
                raise converted from error
        raise


def format_error(error: BaseException) -> str:
    """Return a one-line error message without query plans or stack traces."""
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.strip().partition("\n")[0] or type(error).__name__
