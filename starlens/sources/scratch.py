"""Store intermediate results in the shared checkpoint directory so they survive executor loss.

Each application writes to its own new subdirectory, which is deleted when the application exits.
"""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starlens.errors import MissingInputError
from starlens.sources.files import Folder, write_and_count

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope_folders: ContextVar[list[Folder] | None] = ContextVar(
    "made_in_scope", default=None
)
_scope_codec: ContextVar[str | None] = ContextVar("codec_in_scope", default=None)
_own_folders: dict[str, str] = {}


class Materialized(NamedTuple):
    rows: DataFrame
    size: int


def scratch_location(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    checkpoint_dir = _get_checkpoint_dir(spark)
    if checkpoint_dir not in _own_folders:
        app_dir = f"{checkpoint_dir}/starlens-{uuid4().hex}"
        Folder(spark, app_dir).create_until_exit()
        _own_folders[checkpoint_dir] = app_dir
    return f"{_own_folders[checkpoint_dir]}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> Materialized:
    """Write a DataFrame to Parquet and read it back, so it is computed only once.

    This truncates its lineage, counts its rows, and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    location = scratch_location(spark, "rows")
    if (scratch_folders := _scope_folders.get()) is not None:
        scratch_folders.append(Folder(spark, location))
    row_count = write_and_count(
        rows, location, partition_by=partition_by, codec=_scope_codec.get()
    )
    return Materialized(spark.read.schema(rows.schema).parquet(location), row_count)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame. Outside a `scratch_scope`, this is cheaper than `materialize`."""
    if _scope_folders.get() is not None:
        return materialize(rows).rows
    _get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def scratch_scope(codec: str | None = None) -> Iterator[None]:
    """Track the intermediate results created within the context and delete them on exit.

    Args:
        codec: Compression codec for these results. Defaults to the session's Parquet codec.
    """
    scratch_folders: list[Folder] = []
    folders_token = _scope_folders.set(scratch_folders)
    codec_token = _scope_codec.set(codec)
    try:
        yield
    finally:
        _scope_folders.reset(folders_token)
        _scope_codec.reset(codec_token)
        for folder in scratch_folders:
            folder.remove()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        base_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not base_dir and sc.master.partition("[")[0] != "local":
            raise MissingInputError(
                f"Set {CHECKPOINT_SETTING} to a folder that executors share"
            )
        app_dir = f"{base_dir or tempfile.gettempdir()}/starlens-{uuid4().hex}"
        Folder(spark, app_dir).create_until_exit()
        sc.setCheckpointDir(app_dir)
    return sc.getCheckpointDir()
