"""Questions about folders, asked through Hadoop so that they work on every file system that Spark can read."""

import uuid
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.exists(hadoop_path)


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    file_system, hadoop_path = _locate(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def qualify_path(spark: SparkSession, path: str) -> tuple[str, str]:
    """Resolve ``path`` to its file system URI (``scheme://host``) and its absolute path within that file system."""
    file_system, hadoop_path = _locate(spark, path)
    uri = file_system.makeQualified(hadoop_path).toUri()
    return f"{uri.getScheme()}://{uri.getAuthority() or ''}", uri.getPath()


def list_subfolder_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a folder's direct subfolders."""
    file_system, hadoop_path = _locate(spark, path)
    return sorted(
        status.getPath().getName()
        for status in file_system.listStatus(hadoop_path)
        if status.isDirectory()
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = _locate(spark, path)
    with closing(file_system.open(hadoop_path)) as file:
        return bytes(file.readAllBytes()).decode()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Raises ``FileExistsError`` if it already exists."""
    file_system, hadoop_path = _locate(spark, path)
    temp_path = hadoop_path.suffix(f".draft-{uuid.uuid4().hex}")
    with closing(file_system.create(temp_path, False)) as file:
        file.write(text.encode())
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(
            f"Could not create {path}; another writer may have been faster"
        )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    null_columns = [
        expr(f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`")
        for field in schema
    ]
    return spark.range(0).select(*null_columns).limit(0)


def read_parquet_or_empty(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read Parquet with columns in ``schema`` order, or return an empty DataFrame if ``path`` does not exist."""
    if not exists(spark, path):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path).selectExpr(*schema.names)
