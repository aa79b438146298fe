"""Tests for datasets, snapshots, state, file listing, compaction and the file cache."""

import os
from datetime import datetime, timedelta
from itertools import count, islice
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyarrow import fs
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from fleetframe.errors import FleetError
from fleetframe.jobs.compaction import compact_table
from fleetframe.jobs.file_cache import FileCache
from fleetframe.session import map_concurrently, get_shared_dir
from fleetframe.sources.datasets import Dataset
from fleetframe.sources.listing import list_files
from fleetframe.sources.snapshots import BackupFolder, snapshot_name
from fleetframe.sources.state import StateStore
from fleetframe.sources.tables import read_table
from fleetframe.sources.task_files import TaskFileSystems
from tests.comparison import count_jobs, get_physical_plan, rows

MONDAY = datetime(2025, 3, 3)


def failing(df):
    """Return a DataFrame with the same schema that raises an error when evaluated."""
    return df.where(F.raise_error("stopped for the test").isNull())


def test_snapshot_is_compressed_and_lossless(spark, awkward_dir, tmp_path):
    logs_df = read_table(spark, awkward_dir, "run_logs")
    name = snapshot_name("a\\b", "x[1]?", MONDAY)
    BackupFolder(spark, str(tmp_path)).write(
        name, {"logs": logs_df, "none": logs_df.limit(0)}
    )

    assert name == "a_b.x[1]?.2025-03-03-000000.FORCOPY.bak"
    stored = Dataset(spark, f"{tmp_path}/{name}").tables()
    assert stored["logs"].schema == stored["none"].schema == logs_df.schema
    assert sorted(map(repr, stored["logs"].collect())) == sorted(
        map(repr, logs_df.collect())
    )
    assert all(".zstd." in part.name for part in tmp_path.rglob("part-*"))


def test_incomplete_snapshot_is_ignored(spark, tmp_path):
    backups = BackupFolder(spark, str(tmp_path))
    backups.write("old", {"a": spark.range(1)})
    for name in ("old", "new"):
        with pytest.raises(PySparkException):
            backups.write(name, {"a": spark.range(5), "b": failing(spark.range(5))})

    assert list(backups.complete()) == ["old"]
    assert {
        name: df.count() for name, df in backups.locate("old").tables().items()
    } == {"a": 1}


def test_finds_latest_matching_snapshot(spark, tmp_path):
    backups = BackupFolder(spark, str(tmp_path))
    names = [
        "S.shop.FORCOPY.bak",
        "s.shop.1.FORCOPY.bak",
        "s.shop_test.FORCOPY.bak",
        "s.shop.bak",
    ]
    for day, name in enumerate(names):
        backups.write(name, {}, MONDAY + timedelta(day))

    assert backups.newest("s", "shop").root.endswith(names[1])
    assert backups.newest("s", "shop", mask="*.BAK").root.endswith(names[3])
    assert backups.newest("s", "shop", since=MONDAY + timedelta(1)).root.endswith(
        names[1]
    )
    assert backups.newest("s", "shop", since=MONDAY + timedelta(2)) is None


def test_only_overwritten_tables_are_superseded(spark, tmp_path):
    dataset = Dataset(spark, str(tmp_path))
    tables = {"state": spark.range(1), "output": spark.range(2)}
    first_version = dataset.publish(dataset.stage_all(tables, appended=["output"]))
    dataset.publish(dataset.stage_all(tables, appended=["output"]))

    assert {name: df.count() for name, df in dataset.tables().items()} == {
        "state": 1,
        "output": 4,
    }
    assert dataset.superseded_folders() == [
        f"{tmp_path}/{first_version.tables['state'].folder}"
    ]
    with pytest.raises(FleetError, match="PATH_EXISTS"):
        dataset.publish({}, number=first_version.number)


def test_state_survives_failed_write_and_namespaces_are_isolated(spark, tmp_path):
    store = StateStore(spark, str(tmp_path), "one")
    assert store.read("numbers") is None
    store.write("numbers", spark.range(2))
    store.update("numbers", lambda df: df.selectExpr("id + 1 AS id"))
    with pytest.raises(PySparkException):
        store.update("numbers", failing)

    assert rows(store.read("numbers")) == [(1,), (2,)]
    assert StateStore(spark, str(tmp_path), "two").read("numbers") is None
    with pytest.raises(FleetError, match="INVALID_STATE_NAME"):
        store.read("../two")


@pytest.mark.parametrize("is_reachable", [True, False], ids=["walked", "indexed"])
def test_lists_files_matching_glob(spark, tmp_path, monkeypatch, is_reachable):
    monkeypatch.setattr(
        "fleetframe.sources.listing.is_reachable", lambda path: is_reachable
    )
    root = tmp_path / "a root+[1]"
    other_root = tmp_path / "other"
    sizes = {
        "top.txt": 1,
        "é %41/deep/x+y.TXT": 2,
        "é %41/_SUCCESS": 3,
        "é %41/z.csv": 4,
    }
    for name, size in {**sizes, "../other/d/o.txt": 5, "é %41/a+b.txt": 0}.items():
        path = root / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(b"x" * size)

    files_df = list_files(spark, [str(root), f"file:{other_root}/"], "*.txt")

    assert rows(
        files_df, "size_bytes", "dataset", "file_name", "file_type", "path"
    ) == [
        (0, "é %41", "a+b.txt", "txt", f"file:{root}/é %41/a+b.txt"),
        (1, "", "top.txt", "txt", f"file:{root}/top.txt"),
        (2, "é %41", "x+y.TXT", "TXT", f"file:{root}/é %41/deep/x+y.TXT"),
        (5, "d", "o.txt", "txt", f"file:{other_root}/d/o.txt"),
    ]


def test_listing_uses_one_pass_per_level_and_reports_empty_file_mtimes(
    spark, tmp_path, monkeypatch
):
    for i in range(300):
        path = tmp_path / f"d{i % 60}" / f"_part={i % 7}" / f"{i}.txt"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.touch()
        os.utime(path, (i, i))
    (tmp_path / "d0" / "vanished").symlink_to(tmp_path / "nowhere")
    monkeypatch.delattr(type(spark.range(1)), "inputFiles")

    listings = []
    assert (
        count_jobs(spark, lambda: listings.append(list_files(spark, [str(tmp_path)])))
        <= 12
    )
    files_df = listings[0].select("depth", F.unix_seconds("modified_at"), "size_bytes")
    assert rows(files_df) == [(2, i, 0) for i in range(300)]
    with pytest.raises(FleetError, match="FOLDER_NOT_FOUND"):
        list_files(spark, [f"{tmp_path}/nowhere"])


def test_task_filesystems_list_bucket_by_s3a_uri(tmp_path, monkeypatch):
    (tmp_path / "bucket/a b/sub").mkdir(parents=True)
    (tmp_path / "bucket/a b/file").write_text("12")
    # Mock the object store with a local directory.
    stores = {
        "s3://bucket": (
            fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem()),
            "bucket",
        )
    }
    monkeypatch.setattr(fs, "FileSystem", SimpleNamespace(from_uri=stores.pop))
    filesystems = TaskFileSystems()
    assert [entry.name for entry in filesystems.entries("s3a://bucket")] == ["a b"]
    entries = sorted(entry[:3] for entry in filesystems.entries("s3a://bucket/a b"))
    assert entries == [("file", False, 2), ("sub", True, None)]


@pytest.fixture
def fragmented(spark, tmp_path):
    ids_df = spark.range(0, 6000, numPartitions=12)
    df = ids_df.selectExpr(
        "id div 2 AS n",
        "nullif(md5(string(id)), md5('1')) AS text",
        "least(id % 9, 1) AS day",
    )
    df.write.parquet(f"{tmp_path}/table", partitionBy="day")
    return f"{tmp_path}/table"


def test_compaction_preserves_rows_and_continues_after_failure(
    spark, fragmented, tmp_path
):
    expected = rows(spark.read.parquet(fragmented))
    # Add a partition with a deliberately corrupt, synthetic file.
    Path(fragmented, "day=9").mkdir()
    Path(fragmented, "day=9", "part-0.parquet").write_text("not Parquet")
    source_files = set(Path(fragmented).rglob("*"))
    target_bytes = 60_000

    report_df = compact_table(spark, fragmented, f"{tmp_path}/new", target_bytes)

    small, large, corrupt = report_df.orderBy("folder").collect()
    assert (small.files_before, small.files_after, small.error_text) == (12, 1, None)
    assert 1 < large.files_after <= -(-large.bytes_before // target_bytes)
    assert corrupt.files_after is None and corrupt.error_text
    assert rows(spark.read.parquet(f"{tmp_path}/new")) == expected
    assert all(
        part.stat().st_size <= 2 * target_bytes
        for part in tmp_path.glob("new/*/part-*")
    )
    assert set(Path(fragmented).rglob("*")) == source_files


def write_folders(root, num_partitions):
    """Write the same two file names to each partition. Every tenth has a different schema."""
    for i in range(num_partitions):
        (partition_dir := root / f"key=é+ %3A{i}").mkdir(parents=True)
        for part in range(2):
            columns = (
                {"row": [i, part], "file": ["a", None]} if i % 10 else {"x": [part]}
            )
            pq.write_table(pa.table(columns), partition_dir / f"{part}.parquet")


def contents(root):
    tables = {
        path.name: pq.read_table(path, partitioning=None) for path in root.glob("key=*")
    }
    return {name: sorted(map(str, table.to_pylist())) for name, table in tables.items()}


def test_compaction_batches_small_partitions_into_few_jobs(spark, tmp_path):
    source = tmp_path / "old"
    target = tmp_path / "new"
    write_folders(source, 200)
    assert (
        count_jobs(spark, lambda: compact_table(spark, str(source), str(target))) < 50
    )
    assert contents(target) == contents(source)
    assert len(list(target.glob("*/*.parquet"))) == len(list(target.iterdir())) == 200


@pytest.mark.parametrize("target_bytes", [2_000_000, 100_000_000])
def test_large_partitions_are_compacted_without_sorting(
    spark, tmp_path, monkeypatch, target_bytes
):
    source = f"{tmp_path}/old"
    target = f"{tmp_path}/new"
    df = spark.range(200_000).selectExpr(
        "sha2(string(id), 256) AS payload", "id % 2 AS day"
    )
    df.write.parquet(source, partitionBy="day")
    plans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        if "payload" in writer._df.columns:
            plans.append(get_physical_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    report_df = compact_table(spark, source, target, target_bytes)

    assert plans and not any("Sort [" in plan for plan in plans)
    assert report_df.where("files_after = files_planned").count() == 2
    assert all(
        part.stat().st_size <= 2 * target_bytes
        for part in tmp_path.glob("new/*/part-*")
    )
    assert (
        pq.read_table(target)
        .sort_by("payload")
        .equals(pq.read_table(source).sort_by("payload"))
    )


def test_corrupt_partition_is_isolated_in_batched_write(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("fleetframe.jobs.compaction.FOLDERS_PER_WRITE", 6)
    source = tmp_path / "old"
    target = tmp_path / "new"
    write_folders(source, 10)
    expected = contents(source)
    # Simulate a Parquet file with a valid footer but corrupt pages.
    [bad_file] = source.glob("*A3/0.parquet")
    bad_file.write_bytes(
        bad_file.read_bytes()[:4] + b"\xff" * 80 + bad_file.read_bytes()[84:]
    )

    report_df = compact_table(spark, str(source), str(target))

    assert rows(report_df.dropna(subset="error_text"), "folder") == [
        (bad_file.parent.name,)
    ]
    assert contents(target) == {
        n: table for n, table in expected.items() if n != bad_file.parent.name
    }


def test_compaction_supports_dry_run_filter_and_resume(spark, fragmented, tmp_path):
    target = tmp_path / "new"
    plan_df = compact_table(spark, fragmented, str(target), show_only=True)
    assert rows(plan_df, "files_before", "files_planned") == [(12, 1), (12, 1)]
    assert not target.exists()

    compact_table(spark, fragmented, str(target), where="folder = 'day=0'")
    [first_run_file] = target.glob("*/part-*")
    compact_table(spark, fragmented, str(target))
    assert first_run_file.exists() and len(list(target.glob("*/part-*"))) == 2


def test_map_concurrently_consumes_input_lazily(spark):
    counter = count()
    results = map_concurrently(spark, lambda n: -n, counter, look_ahead=4)
    assert list(islice(results, 3)) == [0, -1, -2]
    results.close()
    assert next(counter) == 6


def test_compacts_unpartitioned_table(spark, fragmented, tmp_path):
    report_df = compact_table(spark, f"{fragmented}/day=0", f"{tmp_path}/new")
    assert rows(report_df, "folder", "files_before", "files_after") == [("", 12, 1)]


def test_compaction_rejects_layouts_that_would_skip_files(spark, fragmented, tmp_path):
    spark.range(1).write.parquet(f"{fragmented}/day=0/extra")
    report_df = compact_table(
        spark, fragmented, f"{tmp_path}/new", where="folder = 'day=0'"
    )
    assert "UNEXPECTED_LAYOUT" in report_df.first().error_text
    with pytest.raises(FleetError, match="UNEXPECTED_LAYOUT"):
        compact_table(spark, f"{fragmented}/day=0", f"{tmp_path}/other")


@pytest.fixture
def looks(table):
    """Build requests for one remote file from (request time, modified time, text) tuples.

    Times are offsets in seconds from MONDAY.
    """

    def build_requests(*requests):
        def to_time(seconds):
            return None if seconds is None else MONDAY + timedelta(seconds=seconds)

        path = r"\\share\File"
        records = [
            (seen, path, to_time(seen), to_time(mtime), 1, text)
            for seen, mtime, text in requests
        ]
        return table("share_files", *records)

    return build_requests


def test_cache_throttles_revalidation_and_keeps_copy_when_unreachable(
    spark, looks, tmp_path
):
    cache = FileCache(spark, str(tmp_path))
    assert cache.contents().isEmpty()
    cache.serve(looks((1, None, None), (2, 0, "v1"), (3, 0, "v1")))
    cache.serve(looks((602, 9, "v2"), (603, None, None)))
    assert rows(cache.contents(), "downloads", "file_text") == [(1, "v1")]

    failing_col = F.raise_error("stopped for the test").cast("string")
    with pytest.raises(PySparkException):
        cache.serve(looks((1203, 9, "v2")).withColumn("file_text", failing_col))
    assert rows(cache.contents(), "downloads", "file_text") == [(1, "v1")]

    for _ in range(2):
        cache.serve(looks((1203, 1203, "v2")))
    assert rows(cache.contents(), "downloads", "file_text") == [(2, "v2")]


def test_cache_compaction_keeps_only_latest_copies(spark, looks, tmp_path):
    cache = FileCache(spark, str(tmp_path), max_pieces=2)
    other_df = looks((2, 0, "other")).withColumn("file_path", F.lit(r"\\share\Other"))
    cache.serve(looks((1, 0, "v1")).union(other_df))
    cache.serve(looks((1000, 999, "v2")))
    cache.serve(looks((2000, 1999, "v3")))

    assert rows(cache.contents(), "downloads", "file_text") == [(1, "other"), (3, "v3")]
    tables = Dataset(spark, str(tmp_path)).tables()
    [compacted_df] = (df for name, df in tables.items() if name != "manifest")
    assert rows(compacted_df, "file_text") == [("other",), ("v3",)]


def test_cache_redownloads_missing_copy(spark, looks, tmp_path):
    cache = FileCache(spark, str(tmp_path))
    cache.serve(looks((1, 0, "v1"), (2, 0, "v1")))
    for name, stored in Dataset(spark, str(tmp_path)).latest().tables.items():
        for part in (
            (tmp_path / stored.folder).glob("part-*") if name != "manifest" else ()
        ):
            part.unlink()

    cache.serve(looks((3, None, None), (4, 0, "v1")))

    assert rows(cache.contents(), "downloads", "last_check", "file_text") == [
        (2, None, "v1")
    ]


@pytest.mark.parametrize("configured", ["hdfs://shared/scratch", None])
def test_cluster_requires_configured_shared_dir(configured):
    checkpoint_dirs = []
    mock_context = SimpleNamespace(
        master="yarn",
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: next(iter(checkpoint_dirs), None),
    )
    mock_spark = SimpleNamespace(
        sparkContext=mock_context, conf={"spark.checkpoint.dir": configured}
    )
    if configured:
        assert get_shared_dir(mock_spark) == configured
    else:
        with pytest.raises(FleetError, match="NO_SHARED_FOLDER"):
            get_shared_dir(mock_spark)


def test_shared_dir_uses_checkpoint_dir_config(spark):
    assert get_shared_dir(spark).startswith(
        f"file:{spark.conf.get('spark.checkpoint.dir')}/"
    )
    assert get_shared_dir(spark) == get_shared_dir(spark)
