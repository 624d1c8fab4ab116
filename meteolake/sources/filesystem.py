"""File system operations that Spark's readers and writers do not provide."""

from uuid import uuid4

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path points to a file."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.isFile(hadoop_path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches a glob pattern."""
    fs, hadoop_path = _resolve(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def find_data_file(spark: SparkSession, path: str) -> list[str]:
    """Return the relative path components of the first non-hidden file found, or an empty list if there is none."""
    fs, root = _resolve(spark, path)

    def find_first_file(directory) -> list[str]:
        entries = fs.listStatusIterator(directory)
        while entries.hasNext():
            entry = entries.next()
            name = entry.getPath().getName()
            if name.startswith(("_", ".")):
                continue
            if entry.isFile():
                return [name]
            if child_parts := find_first_file(entry.getPath()):
                return [name, *child_parts]
        return []

    return find_first_file(root)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of the files under a directory."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _resolve(spark, path)
    fs.create(hadoop_path, True).close()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with the scheme and authority that Spark would use."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


class WorkFolder:
    """A uniquely named working directory owned by this run. A run only deletes directories that it owns."""

    def __init__(self, spark: SparkSession, parent_dir: str, label: str):
        self._spark = spark
        self.path = f"{parent_dir.rstrip('/')}/{label}.{uuid4().hex}"

    def remove(self) -> None:
        """Delete the directory recursively."""
        fs, hadoop_path = _resolve(self._spark, self.path)
        fs.delete(hadoop_path, True)


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
