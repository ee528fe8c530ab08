"""Tests for distributed file listing of a directory tree."""

from leafmill.sources.locations import Location
from leafmill.sources.volumes import FolderVolume
from leafmill.streaming.layers import bronze_table, ingest_new_paths
from tests.comparison import assert_rows
from tests.test_job import upload
from tests.traffic import traffic


def test_listing_wide_tree_does_not_collect_file_names_to_driver(spark, tmp_path, out):
    files = {f"{i % 40}/{'n' * 200}{i}": b"x" for i in range(1_500)}
    upload(tmp_path / "volume", files)
    bronze = bronze_table(out)
    with traffic(spark) as metrics:
        ingest_new_paths(
            FolderVolume(Location(spark, str(tmp_path / "volume")), prefix=""), bronze
        )
    assert_rows(bronze.read().select("path"), [(f"/{name}",) for name in files])
    assert metrics["result_bytes"] < 100 * len(files)


def test_checkpoint_omits_uploaded_file_names_and_rerun_ingests_only_new_files(
    spark, tmp_path, out, as_if_large
):
    root = tmp_path / "volume"
    bronze = bronze_table(out)
    files = {f"{i % 35}/{i % 2}/upload{i}": b"x" for i in range(70)}
    upload(root, files | {"gone": b"x", "filled later": b""})
    volume = FolderVolume(Location(spark, str(root)), prefix="")
    volume.arrivals(seen=out / "seen")
    (root / "gone").unlink()
    for _ in range(2):
        ingest_new_paths(volume, bronze)
    assert_rows(bronze.read().select("path"), [(f"/{name}",) for name in files])
    assert bronze.batches() == [0]

    upload(root, {"0/0/upload0": b"overwritten", "filled later": b"xy"})
    ingest_new_paths(volume, bronze)
    assert_rows(bronze.read(after=0).select("path", "length"), [("/filled later", 2)])
    source_logs = [
        file.read_text()
        for file in (tmp_path / "out/progress/sources/0").glob("[0-9]*")
    ]
    assert len(source_logs) == 2 and "upload0" not in "".join(source_logs)
