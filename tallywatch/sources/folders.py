"""Shared storage utilities and materialization of intermediate DataFrames.

Intermediate results are written as Parquet under ``spark.checkpoint.dir``. Unlike cached blocks,
they survive executor loss, and Spark knows their actual size when planning the next step. A
function decorated with :func:`frees_scratch` owns the results it writes and deletes them on exit.
"""

import functools
import logging
import tempfile
import threading
import uuid
from collections.abc import Callable, Sequence
from contextlib import closing
from contextvars import ContextVar
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

log = logging.getLogger(__name__)

_FINISHED = "_FINISHED"

_setup_lock = threading.Lock()
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scratch_folders: ContextVar[dict[str, SparkSession]] = ContextVar(
    "scratch folders of the running step"
)

Step = TypeVar("Step", bound=Callable)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the cluster's shared folder, also using it for MLlib checkpoints by default.

    Only local mode may leave the folder unconfigured; it falls back to a temporary folder.
    """
    sc = spark.sparkContext
    with _setup_lock:
        folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
        if folder is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {SHARED_FOLDER_SETTING} to a folder all executors share"
                )
            folder = tempfile.mkdtemp(prefix="tallywatch-")
            fs, path = _get_fs_and_path(spark, folder)
            fs.deleteOnExit(path)
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, chosen: str | None) -> str:
    """Return the ``chosen`` output folder, or a temporary one deleted on application exit."""
    folder = chosen or create_application_folder(spark, "output")
    log.info(
        "Storing output in %s%s",
        folder,
        "" if chosen else " until the application ends",
    )
    return folder


def create_application_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty subfolder of the shared folder, to be deleted on application exit."""
    folder = _generate_folder_path(spark, purpose)
    fs, path = _get_fs_and_path(spark, folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder owned by the current :func:`frees_scratch` step, if any."""
    folder = create_application_folder(spark, "scratch")
    _scratch_folders.get({})[folder] = spark
    return folder


def frees_scratch(step: Step) -> Step:
    """Decorate a function to delete its scratch folders when it returns or raises.

    If it returns a DataFrame, the folders backing that DataFrame transfer to the calling step.
    """

    @functools.wraps(step)
    def wrapper(*args, **kwargs):
        owned_folders: dict[str, SparkSession] = {}
        token = _scratch_folders.set(owned_folders)
        result = None
        try:
            result = step(*args, **kwargs)
            return result
        finally:
            _scratch_folders.reset(token)
            referenced_names = (
                _get_input_folder_names(result)
                if owned_folders and isinstance(result, DataFrame)
                else set()
            )
            for folder, spark in owned_folders.items():
                if folder.rpartition("/")[2] in referenced_names:
                    _scratch_folders.get({})[folder] = spark
                else:
                    remove_owned_folder(spark, folder)

    return wrapper


def materialize(frame: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``frame`` to Parquet and read it back to truncate its lineage.

    The files are kept until the owning step ends, :func:`release_materialized` is called or the
    application exits.
    """
    spark = frame.sparkSession
    folder = create_scratch_folder(spark)
    frame.write.partitionBy(*partition_by).parquet(folder, mode="append")
    materialized_df = spark.read.schema(frame.schema).parquet(folder)
    _materialized_paths[materialized_df] = folder
    return materialized_df


def release_materialized(df: DataFrame) -> None:
    """Delete the files backing a :func:`materialize` result. No-op for other DataFrames."""
    folder = _materialized_paths.pop(df, None)
    if folder is not None:
        remove_owned_folder(df.sparkSession, folder)


def checkpoint_dataframe(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` for the duration of the current step.

    Unlike :func:`materialize`, this preserves partitioning and row order.
    """
    get_shared_folder(frame.sparkSession)
    checkpointed_df = frame.checkpoint()
    folder = (
        checkpointed_df._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()
    )
    _scratch_folders.get({})[folder] = frame.sparkSession
    return checkpointed_df


def remove_owned_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder that the caller created in this run."""
    fs, path = _get_fs_and_path(spark, folder)
    fs.delete(path, True)
    fs.cancelDeleteOnExit(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return a fully qualified URI, resolving relative paths against the working directory."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).toString()


def list_finished_folders(spark: SparkSession, parent: str) -> list[str]:
    """Return the sorted names of direct subfolders of ``parent`` with a completion marker."""
    fs, pattern = _get_fs_and_path(spark, f"{parent}/*/{_FINISHED}")
    markers = fs.globStatus(pattern) or []
    return sorted(marker.getPath().getParent().getName() for marker in markers)


def mark_finished(spark: SparkSession, folder: str) -> None:
    """Write a custom completion marker, since Spark's ``_SUCCESS`` marker can be disabled."""
    write_file(spark, f"{folder}/{_FINISHED}", b"")


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _get_fs_and_path(spark, location)
    return fs.exists(path)


def get_entry_sizes(spark: SparkSession, folder: str, prefix: str) -> dict[str, int]:
    """Return the size in bytes of each entry in ``folder`` whose name starts with ``prefix``."""
    fs, parent = _get_fs_and_path(spark, folder)
    paths = [status.getPath() for status in fs.listStatus(parent)]
    return {
        path.getName(): fs.getContentSummary(path).getLength()
        for path in paths
        if path.getName().startswith(prefix)
    }


def read_file(spark: SparkSession, location: str) -> bytes:
    """Read a small file into memory."""
    fs, path = _get_fs_and_path(spark, location)
    with closing(fs.open(path)) as stream:
        return bytes(stream.readAllBytes())


def write_file(spark: SparkSession, location: str, content: bytes) -> None:
    """Write or overwrite a small file atomically by renaming a completed temporary file."""
    fs, path = _get_fs_and_path(spark, location)
    _, temp_path = _get_fs_and_path(
        spark, f"{location.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    )
    with closing(fs.create(temp_path)) as stream:
        stream.write(content)
    if not fs.rename(temp_path, path):
        # On HDFS, renaming over an existing file requires the FileContext API.
        hadoop = spark._jvm.org.apache.hadoop.fs
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        file_context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
        file_context.rename(temp_path, path, options)


def _get_input_folder_names(frame: DataFrame) -> set[str]:
    """Return all folder names in the input paths that a DataFrame scans."""
    names: set[str] = set()
    leaves = frame._jdf.queryExecution().analyzed().collectLeaves()
    for leaf in map(leaves.apply, range(leaves.size())):
        if leaf.nodeName() == "LogicalRelation":
            relation = leaf.relation()
            if relation.getClass().getSimpleName() == "HadoopFsRelation":
                names.update(relation.location().rootPaths().mkString("/").split("/"))
    return names


def _generate_folder_path(spark: SparkSession, purpose: str) -> str:
    return f"{get_shared_folder(spark)}/tallywatch-{purpose}-{uuid.uuid4().hex}"


def _get_fs_and_path(spark: SparkSession, location: str):
    """Return the Hadoop FileSystem and Path for a local, HDFS or object store location."""
    # Looking up the fully qualified class name takes one JVM call instead of one per package.
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
