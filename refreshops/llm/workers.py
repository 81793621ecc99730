"""Set up Python workers: distribute this package to executors and limit the Arrow batch size."""

import io
from pathlib import Path
from uuid import uuid4
from weakref import WeakSet
from zipfile import ZipFile

from pyspark import SparkContext
from pyspark.sql import SparkSession

from refreshops.files import Folder
from refreshops.session import get_checkpoint_dir

# By default Spark sends 10,000 documents per batch, and both the JVM and Python retain the memory.
# This limit applies only if the session does not configure its own.
BATCH_BYTES = 4 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE_DIR = Path(__file__).parents[1]
_PREPARED_CONTEXTS: WeakSet[SparkContext] = WeakSet()


def prepare_workers() -> None:
    """Configure the active session to run this package's UDFs. Repeated calls are no-ops."""
    spark = SparkSession.active()
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    # If the package was submitted as an archive, the workers already have it.
    if spark.sparkContext not in _PREPARED_CONTEXTS and _PACKAGE_DIR.is_dir():
        _distribute_package(spark)
        _PREPARED_CONTEXTS.add(spark.sparkContext)


def _distribute_package(spark: SparkSession) -> None:
    """Distribute the zipped package via shared storage, so executors added later also get it."""
    with ZipFile(buffer := io.BytesIO(), "w") as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    shared_dir = Folder(spark, get_checkpoint_dir(spark))
    zip_path = f"{shared_dir.new_scratch()}/{_PACKAGE_DIR.name}-{uuid4().hex}.zip"
    shared_dir.create(zip_path, buffer.getvalue())
    spark.sparkContext.addPyFile(shared_dir.uri(zip_path))
