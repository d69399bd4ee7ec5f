"""Store intermediate results in the shared checkpoint directory so they survive executor loss."""

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from labtally.filesystem import Location, OwnLocation
from labtally.session import is_local_session

_PREFIX = "labtally"
_scope: ContextVar[OwnLocation | None] = ContextVar("scratch_scope", default=None)
_application_folders: dict[tuple[str, str], OwnLocation] = {}
_table_folders: WeakKeyDictionary[DataFrame, OwnLocation] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> Location:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return Location(spark, configured_dir)
    if not is_local_session(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix=_PREFIX))
    return Location(spark, sc.getCheckpointDir())


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path, cleaned up when the enclosing scope or application ends."""
    return _new_scratch_location(spark, label).path


def _new_scratch_location(spark: SparkSession, label: str) -> OwnLocation:
    scratch_dir = _scope.get()
    if scratch_dir is None:
        checkpoint_dir = get_checkpoint_dir(spark)
        app_key = (spark.sparkContext.applicationId, checkpoint_dir.path)
        if app_key not in _application_folders:
            _application_folders.setdefault(
                app_key, checkpoint_dir.new_temporary_folder(_PREFIX)
            )
        scratch_dir = _application_folders[app_key]
    return scratch_dir.unused_child(label)


def is_scratch(location: Location) -> bool:
    """Return whether `location` is inside any application's scratch directory."""
    return re.search(f"/{_PREFIX}-[0-9a-f]{{32}}/", location.path) is not None


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate results created inside the block on exit.

    Use this around work that writes its outputs to stored tables, so that a long-running
    application, such as a streaming job, does not accumulate scratch data.
    """
    scratch_dir = get_checkpoint_dir(spark).new_temporary_folder(_PREFIX)
    token = _scope.set(scratch_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        scratch_dir.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once into a scratch Parquet table, and return a scan of that table.

    Like a reliable checkpoint, this truncates the lineage and survives executor loss. It also
    enables column pruning and gives Spark accurate size statistics for broadcast decisions.
    """
    return _store(rows, _new_scratch_location(rows.sparkSession, "rows"))


def _store(rows: DataFrame, location: OwnLocation) -> DataFrame:
    rows.write.parquet(location.path)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(location.path)
    _table_folders[materialized_df] = location
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames from `materialize`. They must not be read again."""
    for df in dfs:
        _table_folders.pop(df).remove()


def keeps_only_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a transformation to materialize its result and delete its other scratch data."""

    @wraps(operator)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        result_dir = _new_scratch_location(rows.sparkSession, "rows")
        with scratch_scope(rows.sparkSession):
            return _store(operator(rows, *args, **kwargs), result_dir)

    return wrapper


def materialize_with_metrics(
    rows: DataFrame, **measures: Column
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and also return the named aggregates observed during the write."""
    observation = Observation()
    metric_cols = [measure.alias(name) for name, measure in measures.items()]
    return materialize(rows.observe(observation, *metric_cols)), observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `rows` and also return the row count."""
    materialized_df, metrics = materialize_with_metrics(rows, row_count=F.count("*"))
    return materialized_df, metrics["row_count"]
