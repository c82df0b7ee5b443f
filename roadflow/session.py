"""Session helpers: shipping this package to the Python workers."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_SHIPPED_CONF = "spark.roadflow.shipped"


def ensure_importable(spark: SparkSession) -> None:
    """Make ``roadflow`` importable by Python workers, once per session.

    Operators that run Python on executors (the XML reader) need the package
    there. When it is not installed on the executors, a zip of it is added
    to the session with ``addPyFile``, which distributes it to every worker.
    """
    if spark.conf.get(_SHIPPED_CONF, "false") == "true":
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="roadflow-pkg-"), "roadflow.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(_SHIPPED_CONF, "true")
