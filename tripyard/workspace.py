"""Scratch space shared by all executors, so that intermediate results survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession

from tripyard.errors import SettingsError
from tripyard.functions.sql import aliased_columns
from tripyard.session import scoped_settings
from tripyard.storage import Storage, escape_glob

_RUN_FOLDER_KEY = "spark.tripyard.runFolder"

# Small row groups let many tasks read a single task's output in parallel, such as the lines of a gzip file.
_STAGE_OPTIONS = {
    "parquet.block.size": 8 * 2**20,
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
}


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    spark_context = spark.sparkContext
    folder = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not spark_context.master.startswith("local"):
        raise SettingsError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    spark_context.setCheckpointDir(tempfile.mkdtemp(prefix="tripyard-"))
    return spark_context.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{spark.conf.get(_RUN_FOLDER_KEY, None) or shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_workspace(spark: SparkSession) -> Iterator[None]:
    """Delete scratch files created in the ``with`` block on exit. DataFrames that read them become unusable."""
    with Storage(spark).temporary_path(shared_folder(spark)) as folder, scoped_settings(
        spark, {_RUN_FOLDER_KEY: folder}
    ):
        yield


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to shared scratch space as Parquet and read it back, so it is computed only once."""
    spark = frame.sparkSession
    path = scratch_folder(spark, "stage")
    frame.write.options(**_STAGE_OPTIONS).parquet(path)
    return spark.read.schema(frame.schema).parquet(escape_glob(path))


def materialize_with_metrics(
    frame: DataFrame, **metric_exprs: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`materialize` and also return aggregate metrics computed in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        frame.observe(observation, *aliased_columns(**metric_exprs))
    )
    return materialized_df, observation.get
