"""Streaming jobs end equal to their batch counterparts, across files and restarts.

Each test lands the training export as several files in arrival order, with
lines dated up to a year before earlier files' lines, and checks the streamed
result against the batch job over the whole export.
"""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
import pytest

from ratecraft.plans import cf
from ratecraft.streaming import  running
from tests.compare import assert_same
from tests.conftest import data_dir

SOURCE = "odd"


def land(folder: str, target: str, name: str, n_files: int, start: int = 0, stop: int | None = None):
    """Write export ``name`` as ``n_files`` files in stored (arrival) order; return file paths."""
    table = pq.read_table(os.path.join(folder, f"{name}.parquet"))
    out = os.path.join(target, f"{name}.parquet")
    os.makedirs(out, exist_ok=True)
    step = -(-table.num_rows // n_files)
    paths = []
    for k in range(start, n_files if stop is None else stop):
        part = table.slice(k * step, step)
        path = os.path.join(out, f"part-{k:04d}.parquet")
        pq.write_table(part, path)
        os.utime(path, (1_700_000_000 + k, 1_700_000_000 + k))
        paths.append(path)
    return paths


@pytest.fixture(scope="module")
def landed(tmp_path_factory):
    folder = data_dir(SOURCE)
    target = str(tmp_path_factory.mktemp("landed"))
    land(folder, target, "train_ratings", 4)
    land(folder, target, "val_ratings", 3)
    for name in ("business_profiles", "user_profiles"):
        shutil.copy(os.path.join(folder, f"{name}.parquet"), os.path.join(target, f"{name}.parquet"))
    return target


def test_landed_files_hold_late_lines(spark, landed):
    files = sorted(os.listdir(os.path.join(landed, "train_ratings.parquet")))
    first = pq.read_table(os.path.join(landed, "train_ratings.parquet", files[0])).column("date").to_pylist()
    later = pq.read_table(os.path.join(landed, "train_ratings.parquet", files[-1])).column("date").to_pylist()
    assert min(d for d in later if d is not None) < max(d for d in first if d is not None)


def test_running_means_equal_batch(spark, landed, scratch):
    assert_same(running.stream_item_means(spark, landed, os.path.join(scratch, "i")), cf.item_mean_rating(spark, landed).toPandas())
    assert_same(running.stream_user_means(spark, landed, os.path.join(scratch, "u")), cf.user_mean_rating(spark, landed).toPandas())


def test_daily_counts_keep_late_lines(spark, scratch):
    """Lines count however long before already-seen lines they are dated."""
    from tests.compare import duckdb_frame

    folder = data_dir(SOURCE)
    landing = os.path.join(scratch, "landing")
    land(folder, landing, "train_ratings", 5)
    got = running.stream_daily_business_counts(spark, landing, os.path.join(scratch, "d"))
    assert_same(got, duckdb_frame(folder, running.STREAM_DAILY_BUSINESS_COUNTS_SQL))
