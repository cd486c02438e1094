"""Make this package importable on executors.

Functions that run inside Spark tasks refer to this package, so executors
must be able to import it.  On a cluster it is usually installed on every
node or passed with ``--py-files``; ``ship_to_executors`` does the latter
from a running session.
"""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[tuple[str, str]] = set()


def ship_package(spark: SparkSession, package_dir: str) -> None:
    """Add a package folder to the session's Python path, once per session.

    The archive lies on the driver's own disk only until Spark has handed it
    out: executors fetch it from the driver, so it needs no shared folder.
    """
    key = (spark.sparkContext.applicationId, package_dir)
    if key in _SHIPPED:
        return
    name = os.path.basename(package_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix=f"{name}-"), f"{name}.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, names in os.walk(package_dir):
            for file in names:
                if file.endswith((".py", ".sql")):
                    full = os.path.join(root, file)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(key)


def ship_to_executors(spark: SparkSession) -> None:
    """Make ``tributary`` importable in this session's tasks."""
    ship_package(spark, os.path.dirname(os.path.abspath(__file__)))
