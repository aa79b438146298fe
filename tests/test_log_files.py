"""Tests for text log ingestion. All log lines, including the malformed ones, are synthetic."""

import re
from collections import Counter
from contextlib import suppress
from datetime import datetime
from random import Random

import pytest

from fleetframe.jobs.ingest_logs import RECORDS_TABLE, UNPARSED_LINES_TABLE, ingest_logs
from tests.comparison import rows

LINES = [
    "2025-03-09 02:30:00 [DEBUG] in the hour that some clocks skip",
    "2025-03-03 00:00:01 [PROGRESS] ",
    "2025-03-03 00:00:02 [VERBOSE]  padded\r",
    "2025-02-30 00:00:00 [DEBUG] no such day",
    "2025-03-03 24:00:00 [DEBUG] no such hour",
    "2025-03-03 00:00:00 [debug] no such level",
    "2025-03-03 00:00:00 [DEBUG]",
    "x\r2025-03-03 00:00:00 [DEBUG] within a line",
    "",
    "\té " + "long " * 200,
]


def reference_parse_log(lines):
    records, unparsed_lines = [], []
    for line_number, line in enumerate(lines, 1):
        with suppress(ValueError):
            if match := re.fullmatch(
                r"(?s)(.{19}) \[(PROGRESS|DEBUG|VERBOSE)\] (.*)", line
            ):
                logged_at = datetime.strptime(match[1], "%Y-%m-%d %H:%M:%S")
                records.append((logged_at, match[2], [match[3]]))
                continue
        if records:
            records[-1][2].append(line)
        else:
            unparsed_lines.append((line_number, line))
    return [
        (*header, "\n".join(body), len(body)) for *header, body in records
    ], unparsed_lines


@pytest.mark.parametrize("split_bytes, batch_rows", [("128m", 10_000), ("3k", 4)])
def test_ingestion_is_independent_of_partition_and_batch_size(
    spark, configure, tmp_path, split_bytes, batch_rows
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows),
        }
    )
    rng = Random(0)
    files = {
        ("a/b c+", "one/tool=a%2Fb c+/day=1/x.log"): [
            "rotated",
            "",
            *rng.choices(LINES, k=150),
        ],
        ("copy", "two/copy/x.log"): [LINES[0], *LINES[3:] * 6],
        ("copy", "two/copy/y.log"): LINES[3:] * 5,
        ("copy", "two/copy/unended.log"): LINES[:2],
    }
    expected_records, expected_unparsed = [], []
    for (tool, name), lines in files.items():
        path = tmp_path / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("\n".join(lines).encode() + b"\n" * ("unended" not in name))
        for expected, file_rows in zip(
            (expected_records, expected_unparsed), reference_parse_log(lines)
        ):
            expected += [(tool, f"file:{path}", *row) for row in file_rows]

    dataset = ingest_logs(
        spark, [f"{tmp_path}/one", f"{tmp_path}/two"], f"{tmp_path}/out"
    )

    assert Counter(rows(dataset.table(RECORDS_TABLE))) == Counter(expected_records)
    assert rows(dataset.table(UNPARSED_LINES_TABLE)) == sorted(expected_unparsed)


def test_empty_log_directory_produces_empty_tables(spark, tmp_path):
    (tmp_path / "logs").mkdir()
    dataset = ingest_logs(spark, [f"{tmp_path}/logs"], f"{tmp_path}/out")
    assert all(df.isEmpty() for df in dataset.tables().values())
