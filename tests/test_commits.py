"""Tests for concurrent commits."""

from __future__ import annotations

from functools import partial
from threading import Barrier
from unittest.mock import Mock

import pytest
from py4j.protocol import Py4JJavaError

from skyledger.session import run_concurrently
from skyledger.sources import filesystem
from skyledger.sources.table import Table
from tests.support import assert_rows
from tests.test_storage import NUMBERED


def test_exactly_one_concurrent_commit_succeeds(spark, tmp_path, monkeypatch):
    barrier = Barrier(8)
    original_publish = filesystem._publish_by_link

    def publish_after_barrier(*args) -> bool:
        barrier.wait(60)
        return original_publish(*args)

    monkeypatch.setattr(filesystem, "_publish_by_link", publish_after_barrier)
    for version in range(15):
        path = tmp_path / "版本 [x]" / f"{version}.json"
        commits = (
            partial(filesystem.publish_text, spark, str(path), str(writer_id) * 9000)
            for writer_id in range(8)
        )
        succeeded = run_concurrently(spark, *commits)
        assert (
            sum(succeeded) == 1
            and path.read_text() == str(succeeded.index(True)) * 9000
        )
    assert len(list(path.parent.iterdir())) == 15


@pytest.mark.parametrize("is_free", [True, False])
@pytest.mark.parametrize("is_object_store", [True, False])
def test_remote_commit_relies_on_storage_conflict_detection(
    monkeypatch, is_object_store, is_free
):
    # The remote file system is mocked, so its behaviour here is simulated.
    mock_fs = Mock(
        getScheme=lambda: "remote",
        hasPathCapability=lambda *_: is_object_store,
        rename=lambda *_: is_free,
    )
    upload = mock_fs.createFile.return_value.must.return_value.build.return_value
    upload.close.side_effect = (
        None if is_free else Py4JJavaError("precondition failed", Mock(_target_id="0"))
    )
    mock_fs.open.return_value.readAllBytes.return_value = b"theirs"
    monkeypatch.setattr(filesystem, "_resolve", lambda *_: (mock_fs, Mock()))
    assert filesystem.publish_text(Mock(), "remote://table/1.json", "mine") is is_free
    assert upload.write.called == is_object_store != mock_fs.create.called


def test_concurrent_inserts_store_each_key_once(spark, frame, tmp_path):
    table = Table(spark, str(tmp_path), NUMBERED)

    def insert(name: str) -> int:
        return table.changing(
            lambda snapshot: snapshot.insert_absent(
                frame("name string", [(name,), ("shared",)])
            )
        ).count

    assert sorted(
        run_concurrently(spark, *(partial(insert, name) for name in "abcd"))
    ) == [1, 1, 1, 2]
    assert_rows(
        table.read().selectExpr(
            "count(*)", "count(distinct name)", "count(distinct id)"
        ),
        [(5, 5, 5)],
    )
