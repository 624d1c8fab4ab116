"""Support for writing large numbers of files to a local or mounted disk.

Without its native library, which PySpark does not bundle, Hadoop spawns a ``chmod`` process for every file and
directory it creates. That costs far more than writing a small file and cannot be disabled, so these writes use
``LocalDisk.java`` as their file system. It is compiled with Spark's bundled Janino compiler, so no JDK is needed.
"""

import tempfile
from functools import cache
from importlib.resources import files
from pathlib import Path
from weakref import WeakSet
from zipfile import ZipFile

from pyspark import SparkContext, SparkFiles
from pyspark.sql import SparkSession

_FILESYSTEM_CLASS = "meteolake.LocalDisk"

_configured_sessions: WeakSet[SparkSession] = WeakSet()


def many_files_options(spark: SparkSession) -> dict[str, str]:
    """Return writer options that avoid the per-file ``chmod`` process and checksum sidecar on local disks.

    They have no effect on other file systems, and are empty if ``fs.file.impl`` is already configured.
    """
    if spark.conf.get("fs.file.impl", None) or spark._jsc.hadoopConfiguration().get(
        "fs.file.impl"
    ):
        return {}
    if spark not in _configured_sessions:
        spark.sql(f'ADD JAR "{_get_jar_uri(spark.sparkContext)}"')
        _configured_sessions.add(spark)
    return {"fs.file.impl": _FILESYSTEM_CLASS, "fs.file.impl.disable.cache": "true"}


@cache
def _get_jar_uri(context: SparkContext) -> str:
    jvm = context._jvm
    hadoop_conf = context._jsc.hadoopConfiguration()
    compiler = jvm.org.codehaus.janino.SimpleCompiler()
    compiler.cook(
        files(__package__).joinpath("LocalDisk.java").read_text(encoding="utf-8")
    )
    jar_path = Path(
        tempfile.mkdtemp(dir=SparkFiles.getRootDirectory()), "meteolake-local-disk.jar"
    )
    with ZipFile(jar_path, "w") as archive:
        archive.writestr(
            f"{_FILESYSTEM_CLASS.replace('.', '/')}.class",
            compiler.getBytecodes()[_FILESYSTEM_CLASS],
        )

    # ADD JAR exposes the class to tasks, but not to the Hadoop configuration used for job setup and commit.
    urls = context._gateway.new_array(jvm.java.net.URL, 1)
    urls[0] = jvm.java.net.URL(jar_path.as_uri())
    hadoop_conf.setClassLoader(
        jvm.java.net.URLClassLoader(urls, hadoop_conf.getClassLoader())
    )
    return jar_path.as_uri()
