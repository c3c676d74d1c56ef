"""Make this package importable in the Python workers of any session."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

ARCHIVE = "tripstar-package.zip"


def ship(spark: SparkSession) -> None:
    """Send the package's source to the executors, once per Spark application.

    This does what ``--py-files`` does for sessions that were started without it.
    """
    context = spark.sparkContext
    if any(path.endswith(ARCHIVE) for path in context.listFiles):
        return
    package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    archive = os.path.join(tempfile.mkdtemp(prefix="tripstar-"), ARCHIVE)
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as out:
        for folder, _, names in os.walk(package):
            for name in names:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    out.write(path, os.path.relpath(path, os.path.dirname(package)))
    context.addPyFile(archive)
