"""Readers for the delivered inputs.

Every reader keeps text as text (no type inference), so answer keys such as
``007`` and ``7`` stay distinct and IDs keep their leading zeros. Paths are
handed to Spark unchanged, so any Hadoop file system (``s3a://``, ``abfs://``,
``hdfs://``) works where it is configured.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.functions.keys import is_header_row
from panelkit.session import path_exists

RECORD_COLUMNS = ["ID", "ATTRIBUTES", "delivery_id", "line_no", "answered_at", "received_at"]
TAXONOMY_COLUMNS = ["survey_value_key", "AttributeKey", "attribute_type"]

ANSWER_RECORDS = "answer_records"
ANSWER_TAXONOMY = "answer_taxonomy"
APPEND_LINES = "append_lines"
TASK_LABELS = "task_labels"
RID_VECTORS = "rid_vectors"


def table_path(data_dir: str, name: str) -> str:
    """Location of one named Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_answer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded answer records: ID, ATTRIBUTES, delivery_id, line_no, answered_at, received_at."""
    return read_table(spark, data_dir, ANSWER_RECORDS)


def read_records(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """Read delivered record CSV files (gzip or plain) as text.

    With ``header=True`` the first line of each file names the columns. With
    ``header=False`` the first two columns are named ``ID`` and ``ATTRIBUTES``
    by position and header lines read as data are removed.
    """
    reader = spark.read.option("escape", '"').option("inferSchema", "false").option("mode", "PERMISSIVE")
    if header:
        return reader.option("header", "true").csv(path)
    schema = T.StructType([T.StructField("ID", T.StringType()), T.StructField("ATTRIBUTES", T.StringType())])
    df = reader.option("header", "false").schema(schema).csv(path)
    return df.where(~is_header_row("ID"))


def read_taxonomy(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """The answer taxonomy as three text columns.

    A CSV taxonomy is read by its header names, every column as text, and its
    ``Attribute Type`` column is renamed ``attribute_type``. A Parquet taxonomy
    keeps its stored values; extra columns are dropped in both cases.
    """
    fmt = fmt or ("csv" if path.rstrip("/").lower().endswith((".csv", ".csv.gz")) else "parquet")
    if fmt == "csv":
        df = spark.read.option("header", "true").option("inferSchema", "false").option("escape", '"').csv(path)
        if "Attribute Type" in df.columns:
            df = df.withColumnRenamed("Attribute Type", "attribute_type")
    else:
        df = spark.read.parquet(path)
    return df.select(*[F.col(c).cast("string").alias(c) for c in TAXONOMY_COLUMNS])


def read_answer_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_taxonomy(spark, table_path(data_dir, ANSWER_TAXONOMY), "parquet")


# Characters that a partition folder's name holds as % and their hexadecimal code.
IN_FOLDER_NAMES = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


def read_task_labels(spark: SparkSession, root: str, evkey: str) -> DataFrame:
    """Label rows of one task from a matrix stored as ``<root>/evkey2=<evkey>/``.

    Only that task's folder is listed and read. A task without a folder gives no rows.
    """
    schema = "rid bigint, evkey string, label int"
    folder = f"{root.rstrip('/')}/evkey2={IN_FOLDER_NAMES.sub(lambda c: f'%{ord(c[0]):02X}', evkey)}"
    if not path_exists(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder).where(F.col("evkey") == F.lit(evkey))


def read_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Embedding rows with their record id, unchanged."""
    return spark.read.parquet(path).select("rid", "bottleneck")


def read_rid_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RID_VECTORS)


def read_label_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TASK_LABELS)


def read_append_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, APPEND_LINES)


def largest_task(labels: DataFrame) -> str:
    """The evkey with the most label rows (ties to the smaller evkey)."""
    row = labels.groupBy("evkey").count().orderBy(F.desc("count"), F.asc("evkey")).limit(1).collect()
    if not row:
        raise ValueError("the label matrix is empty")
    return row[0]["evkey"]
