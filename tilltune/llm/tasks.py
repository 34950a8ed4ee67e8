"""Spark session setup for operators that run Python code on executors."""

import io
from pathlib import Path
from uuid import uuid4
from weakref import WeakSet
from zipfile import ZIP_DEFLATED, ZipFile

from pyspark import SparkContext
from pyspark.sql import SparkSession

from tilltune.sources.files import write_bytes_atomically
from tilltune.sources.scratch import create_scratch_folder

_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE_DIR = Path(__file__).parents[1]
_PREPARED_CONTEXTS: WeakSet[SparkContext] = WeakSet()


def prepare_executors(spark: SparkSession) -> None:
    """Ship this package to executors once per SparkContext and cap the Arrow batch size if it is not set.

    The JVM and Python each keep several copies of their largest batch, so 10,000 documents use a lot of memory.
    """
    if spark.conf.get(_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_KEY, "6m")
    if spark.sparkContext not in _PREPARED_CONTEXTS:
        archive = io.BytesIO()
        path = f"{create_scratch_folder(spark, 'code')}/{uuid4().hex}.zip"
        with ZipFile(archive, "w", ZIP_DEFLATED) as zip_file:
            for module in _PACKAGE_DIR.rglob("*.py"):
                zip_file.writestr(
                    module.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    module.read_bytes(),
                )
        write_bytes_atomically(spark, path, archive.getvalue())
        spark.sparkContext.addPyFile(path)
        _PREPARED_CONTEXTS.add(spark.sparkContext)
