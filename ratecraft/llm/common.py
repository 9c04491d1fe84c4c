"""Helpers shared by the text operators."""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.sources.tables import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a data folder; a column that is missing there is an error, not a null."""
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a vocabulary file; ``folder`` defaults to the environment variable TOKENIZER_DIR.

    The driver reads the file, so executors need no copy of it.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def whole_texts(column: pa.Array) -> list[str]:
    """Texts of one Arrow batch, a null as the empty text."""
    return ["" if text is None else text for text in column.to_pylist()]


def hex_digest(column) -> F.Column:
    """Lower-case SHA-256 of a text column in UTF-8."""
    return F.sha2(column.cast("binary"), 256)


#: What this Python worker holds for the operator that ran last; workers outlive a stage.
_held: dict[tuple, object] = {}


def held_by_worker(build, *arguments):
    """``build(*arguments)``, kept for later batches until another operator of this worker needs room."""
    key = (build.__name__, *arguments)
    if key not in _held:
        _held.clear()
        _held[key] = build(*arguments)
    return _held[key]


def release_held() -> None:
    """Lets go of what earlier operators left in this Python worker."""
    _held.clear()
