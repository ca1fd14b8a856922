"""File utilities built on the Hadoop FileSystem API, so they work on any path Spark can read."""

from collections.abc import Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def join_path(folder: str, *names: str) -> str:
    """Join ``names`` onto ``folder``, which may be a URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def create_folder(spark: SparkSession, path: str) -> str:
    """Create a folder if it is missing, and return its fully qualified URI for use in tasks."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    return fs.resolvePath(hadoop_path).toUri().toASCIIString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a small folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files in a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def find_first_data_file_name(spark: SparkSession, pattern: str) -> str | None:
    """Search the glob ``pattern`` recursively and return the first data file's name, if any.

    As in Spark, names that start with a dot or an underscore are ignored.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    for match in fs.globStatus(hadoop_path) or []:
        files = fs.listFiles(match.getPath(), True)
        while files.hasNext():
            file = files.next().getPath()
            relative_path = file.toString().removeprefix(match.getPath().toString())
            if not any(
                name.startswith((".", "_"))
                for name in [*relative_path.split("/"), file.getName()]
            ):
                return file.getName()
    return None


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


@contextmanager
def _atomic_write_path(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden temporary path, then atomically rename it to ``path`` on success."""
    parent, separator, name = path.rpartition("/")
    temp_path = f"{parent}{separator}.{name}.{uuid4().hex}.draft"
    (fs, hadoop_path), (_, temp_hadoop_path) = _resolve_hadoop_path(
        spark, path
    ), _resolve_hadoop_path(spark, temp_path)
    try:
        yield temp_path
        if fs.exists(hadoop_path) or not fs.rename(temp_hadoop_path, hadoop_path):
            raise FileExistsError(path)
    finally:
        fs.delete(temp_hadoop_path, True)


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically. Raise ``FileExistsError`` if it already exists."""
    with _atomic_write_path(spark, path) as temp_path:
        fs, hadoop_path = _resolve_hadoop_path(spark, temp_path)
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(text.encode())


def publish_parquet(df: DataFrame, folder: str) -> None:
    """Write a Parquet folder atomically. Raise ``FileExistsError`` if it already exists."""
    with _atomic_write_path(df.sparkSession, folder) as temp_path:
        df.write.parquet(temp_path)


class PathTracker:
    """Tracks the paths it allocates and deletes only those, protecting pre-existing data."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._made: set[str] = set()

    def new_folder(self, parent: str, label: str) -> str:
        """Allocate and track a unique folder path under ``parent``."""
        folder = join_path(parent, f"{label}-{uuid4().hex}")
        self._made.add(folder)
        return folder

    def new_file(self, path: str, text: str) -> None:
        """Atomically write and track a file, which must not already exist."""
        publish_text(self._spark, path, text)
        self._made.add(path)

    def remove_all_but(self, retained_paths: set[str]) -> None:
        """Delete all tracked paths except ``retained_paths`` and their parents."""
        retained_paths = retained_paths | {
            path.rpartition("/")[0] for path in retained_paths
        }
        for path in self._made - retained_paths:
            fs, hadoop_path = _resolve_hadoop_path(self._spark, path)
            fs.delete(hadoop_path, True)
            self._made.remove(path)
