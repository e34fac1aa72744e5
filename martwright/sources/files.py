"""File system helpers built on the Hadoop FileSystem API, so they work with any storage that Spark can read."""

import json
from contextlib import closing

import numpy as np
from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not already exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def list_file_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the names of the entries in ``directory``, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, directory)
    entries = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    return [entry.getPath().getName() for entry in entries]


def has_file_with_suffix(spark: SparkSession, directory: str, suffix: str) -> bool:
    """Return whether any entry name in ``directory`` ends with ``suffix``, stopping at the first match."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, directory)
    entries = file_system.listStatusIterator(hadoop_path)
    while entries.hasNext():
        if entries.next().getPath().getName().endswith(suffix):
            return True
    return False


def write_json(spark: SparkSession, path: str, data: dict) -> None:
    """Write ``data`` to a single JSON file, failing if it already exists. NumPy arrays are serialized as lists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(json.dumps(data, indent=1, default=np.ndarray.tolist).encode())


def read_document(spark: SparkSession, path: str) -> dict:
    """Read a JSON file written by ``write_json``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return json.loads(stream.readAllBytes())
