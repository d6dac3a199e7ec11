"""Intermediate results, materialized as Parquet in the shared folder so that they survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from cinderline.sources.folders import Folder, get_shared_folder

_scoped_scratch_folders: ContextVar[list[Folder] | None] = ContextVar(
    "scratch_tables", default=None
)
_folder_by_df: WeakKeyDictionary[DataFrame, Folder] = WeakKeyDictionary()


def _delete_folder(folder: Folder) -> None:
    file_system, path = folder.hadoop_path()
    file_system.cancelDeleteOnExit(path)
    file_system.delete(path, True)


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write `df` to temporary Parquet files and read it back. `compression` defaults to the session's codec.

    This truncates the lineage, pins non-deterministic values and enables column pruning on later reads. The files
    are deleted when the enclosing `scratch_scope` exits or, if there is none, when the application ends.
    """
    folder = get_shared_folder(df.sparkSession).unique_child("scratch")
    df.write.parquet(folder.path, compression=compression)
    file_system, path = folder.hadoop_path()
    file_system.deleteOnExit(path)
    if (scratch_folders := _scoped_scratch_folders.get()) is not None:
        scratch_folders.append(folder)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(folder.path)
    _folder_by_df[materialized_df] = folder
    return materialized_df


def get_materialized_size(df: DataFrame) -> int | None:
    """Return the on-disk size in bytes of a DataFrame returned by `materialize`, or None for any other DataFrame."""
    if folder := _folder_by_df.get(df):
        file_system, path = folder.hadoop_path()
        return file_system.getContentSummary(path).getLength()
    return None


def drop_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing `materialize` results, which must not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if folder := _folder_by_df.pop(df, None):
            _delete_folder(folder)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the files written by `materialize` inside the block. Intended for long-running applications."""
    scratch_folders: list[Folder] = []
    token = _scoped_scratch_folders.set(scratch_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in scratch_folders:
            _delete_folder(folder)
