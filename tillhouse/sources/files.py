"""Directory listings, file moves and JSON metadata files on any file system the session can access."""

import json
import re
from typing import Any

from pyspark.sql import SparkSession

# Spark ignores files and directories with these prefixes.
HIDDEN_PREFIXES = ("_", ".")

_HADOOP_PATH = "org.apache.hadoop.fs.Path"
_PARQUET_READER = "org.apache.parquet.hadoop.ParquetFileReader"


def get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, _HADOOP_PATH)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_visible_names(spark: SparkSession, path: str) -> list[str]:
    """Return sorted non-hidden entry names. A file yields its own name; a missing path yields an empty list."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(HIDDEN_PREFIXES))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing directory."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def find_first_visible_path(spark: SparkSession, path: str) -> str | None:
    """Return the first non-hidden entry's path, if any, without a full listing. A file yields its own path."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path):
        entries = fs.listStatusIterator(hadoop_path)
        while entries.hasNext():
            entry = entries.next().getPath()
            if not entry.getName().startswith(HIDDEN_PREFIXES):
                return entry.toString()
    return None


def read_parquet_column_names(spark: SparkSession, path: str) -> list[str]:
    """Read a Parquet table's column names from one file's footer and partition directories, without a Spark job."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    if fs.isDirectory(hadoop_path):
        child_path = find_first_visible_path(spark, path)
        return (
            read_parquet_column_names(spark, child_path)
            + re.findall(r"/([^/=]+)=[^/]*$", child_path)
            if child_path
            else []
        )
    footer = getattr(spark._jvm, _PARQUET_READER).readFooter(fs.getConf(), hadoop_path)
    schema = footer.getFileMetaData().getSchema()
    return list(map(schema.getFieldName, range(schema.getFieldCount())))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify ``path`` with its scheme and authority so that equivalent paths compare equal."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def move_files(spark: SparkSession, source: str, target: str) -> None:
    """Move newly written data files into ``target``, keeping existing files. A retry resumes an interrupted move."""
    fs, target_dir = get_filesystem_and_path(spark, target)
    fs.mkdirs(target_dir)
    for name in list_visible_names(spark, source):
        if not fs.rename(
            get_filesystem_and_path(spark, f"{source}/{name}")[1],
            target_dir.suffix(f"/{name}"),
        ):
            raise OSError(f"could not move {name} from {source} to {target}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, overwriting any existing file."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, note: Any) -> None:
    """Write a small value as JSON, overwriting any existing file."""
    write_bytes(spark, path, json.dumps(note).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a value written by ``write_json``, or return None if the file is missing or partially written."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()
