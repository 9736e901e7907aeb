"""File utilities built on the Hadoop FileSystem API, so they work on any storage that Spark supports."""

from pyspark.sql import SparkSession

_HIDDEN_PREFIXES = ("_", ".")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(entry.getPath().getName() for entry in entries)


def has_data(spark: SparkSession, path: str) -> bool:
    """Return whether a directory contains anything other than marker files and hidden entries."""
    return any(
        not name.startswith(_HIDDEN_PREFIXES) for name in list_names(spark, path)
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so that equivalent paths compare equal."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the local OS path, or ``None`` if the path is not on a local or mounted file system."""
    qualified_path = qualify_path(spark, path)
    return (
        qualified_path.removeprefix("file:")
        if qualified_path.startswith("file:")
        else None
    )


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def publish_files(spark: SparkSession, staging_dir: str, target_dir: str) -> None:
    """Move data files from the staging directory to the target directory, preserving their names."""
    ensure_folder(spark, target_dir)
    for name in list_names(spark, staging_dir):
        if not name.startswith(_HIDDEN_PREFIXES):
            fs, source_path = get_fs_and_path(spark, f"{staging_dir}/{name}")
            if not fs.rename(
                source_path, get_fs_and_path(spark, f"{target_dir}/{name}")[1]
            ):
                raise OSError(
                    f"could not move {name} from {staging_dir} to {target_dir}"
                )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a short text file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a short text file."""
    return spark.read.text(path, wholetext=True).first()[0]


def get_fs_and_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
