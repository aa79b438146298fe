"""Tests for tracing the lineage of database copies back to their origin."""

from datetime import datetime, timedelta
from random import Random

from fleetframe.operators.lineage import flag_leaks, trace_copy_lineage
from tests.comparison import rows

MONDAY = datetime(2025, 3, 3)


def test_lineage_matches_sequential_replay_of_copy_jobs(table):
    rng = Random(0)
    databases = [(server, name) for server in (1, 2, 3) for name in "aAb"]
    sources = [*databases, (None, "a"), (1, None), (9, "never written")]
    jobs = [
        (
            job_id,
            MONDAY + timedelta(rng.randrange(5)),
            *rng.choice(sources),
            *rng.choice(databases),
        )
        for job_id in range(200)
    ]
    jobs += [(1000 + n, MONDAY, 7, "ab"[n % 2], 7, "ba"[n % 2]) for n in range(300)]

    latest_job_by_db, lineage_by_job = {}, {}
    for job_id, _, *endpoints in sorted(jobs, key=lambda job: (job[1], job[0])):
        source = tuple(endpoints[:2])
        destination = tuple(endpoints[2:])
        *origin, hops, _ = lineage_by_job.get(
            latest_job_by_db.get(source), (job_id, *source, 0, None)
        )
        lineage_by_job[job_id] = (
            *origin,
            hops + 1,
            origin[1] == 1 and destination[0] != 1,
        )
        latest_job_by_db[destination] = job_id

    actual = flag_leaks(
        trace_copy_lineage(table("copy_jobs", *jobs)), table("servers", (1,)), "leaks"
    )
    columns = (
        "first_job_id",
        "origin_server_id",
        "origin_db",
        "hops",
        "leaks",
        "is_current",
    )
    assert rows(actual, "job_id", *columns) == [
        (job_id, *lineage, job_id in latest_job_by_db.values())
        for job_id, lineage in sorted(lineage_by_job.items())
    ]
