"""Tests for wildcard search using the n-gram name index."""

from datetime import datetime, timedelta
from fnmatch import fnmatchcase
from random import Random

import pytest

from fleetframe.operators.backups import find_recent_backups
from fleetframe.operators.name_index import find_candidate_matches
from tests.comparison import rows, sum_shuffle_metric


def test_candidates_are_limited_to_names_with_rarest_term(table):
    names = [f"srv{n}.shoe.bak" for n in range(300)] + ["srv1.shop.bak", "hope", "x"]
    names_df = table(
        "folder int, name string", *((1, name) for name in names), (2, "shop")
    )
    patterns = [["", "shop", ""], ["srv", "shop", ".bak"], ["srv29", ""], ["", "x"]]
    patterns.append(["", "found nowhere", "sho"])
    searches_df = table(
        "id int, parts array<string>, folder int", *enumerate(patterns), folder=1
    )

    candidates_df = find_candidate_matches(
        names_df, searches_df, ["folder"], "name", "parts"
    )

    assert rows(candidates_df.groupBy("id").count()) == [
        (0, 2),
        (1, 2),
        (2, 11),
        (3, 1),
    ]


def test_wildcard_search_matches_brute_force(table):
    rng, start_time = Random(0), datetime(2025, 3, 3)
    names = sorted(
        {"".join(rng.choices("abÉ.", k=rng.randint(1, 8))) for _ in range(300)}
    )
    mtimes = {
        name: start_time + timedelta(n) for n, name in enumerate(rng.sample(names, 200))
    }
    tokens = [*"aAbé.**?", "[a-b]", "aba", "bb.a"]
    masks = ["".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in range(300)]

    file_rows = (
        {"file_path": f"f\\{name}", "modified_at": time}
        for name, time in mtimes.items()
    )
    files_df = table("share_files", *file_rows)
    job_rows = ({"job_id": n, "recent_mask": mask} for n, mask in enumerate(masks))
    jobs_df = table("copy_jobs", *job_rows, use_recent=True, backup_folder="f")

    assert rows(
        find_recent_backups(jobs_df, table("servers"), files_df),
        "job_id",
        "modified_at",
    ) == [
        (
            n,
            max(
                (t for name, t in mtimes.items() if fnmatchcase(name.lower(), m)),
                default=None,
            ),
        )
        for n, m in enumerate(map(str.lower, masks))
    ]


@pytest.mark.parametrize("n_searches", [1, 200])
def test_names_are_not_shuffled_per_ngram(table, configure, monkeypatch, n_searches):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    shuffle_counts = []

    def materialize_spy(df):
        shuffle_counts.append(sum_shuffle_metric(df))
        return df.localCheckpoint()

    monkeypatch.setattr("fleetframe.operators.name_index.materialize", materialize_spy)
    names = [f"{n:03}{'x' * 60}" for n in range(999)]
    names_df = table("name string, folder int", *zip(names), folder=1)
    search_rows = ((n, ["", f"{n:03}", ""]) for n in range(n_searches))
    searches_df = table(
        "id int, parts array<string>, folder int", *search_rows, folder=1
    )

    candidates_df = find_candidate_matches(
        names_df, searches_df, ["folder"], "name", "parts"
    )

    assert rows(candidates_df, "id", "name") == list(enumerate(names[:n_searches]))
    assert sum(shuffle_counts) < 5_000
