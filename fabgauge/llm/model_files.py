"""Persist trained models as NumPy archives for reuse across runs, without pickling."""

import io
import posixpath
from collections.abc import Mapping

import numpy as np
from pyspark.sql import SparkSession

from fabgauge.filesystem import Folder
from fabgauge.session import qualify_path


def write_arrays(
    spark: SparkSession, path: str, arrays: Mapping[str, np.ndarray]
) -> None:
    """Atomically write named arrays to a single file."""
    directory, filename = posixpath.split(qualify_path(spark, path))
    buffer = io.BytesIO()
    np.savez(buffer, **arrays)
    Folder(directory).write(filename, buffer.getvalue())


def read_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    """Read the arrays written by `write_arrays`."""
    directory, filename = posixpath.split(qualify_path(spark, path))
    return dict(np.load(io.BytesIO(Folder(directory).read(filename))))
