"""Work folders come from the session's checkpoint setting and are new per run."""

from __future__ import annotations

import os

from ratecraft.session import run_dir, work_dir, written


def test_work_folder_follows_the_session(spark):
    configured = spark.conf.get("spark.checkpoint.dir", None)
    folder = work_dir(spark)
    if configured:
        assert folder == configured
    else:
        assert folder == spark.sparkContext.getCheckpointDir()
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b and a.startswith(os.path.join(folder, "ratecraft"))


def test_written_table_reads_back(spark):
    df = spark.range(5).withColumnRenamed("id", "n")
    back = written(df, "numbers")
    assert sorted(r.n for r in back.collect()) == [0, 1, 2, 3, 4]
