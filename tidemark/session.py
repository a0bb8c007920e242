"""Spark session defaults and small shared helpers.

Every job works on whatever session it is handed; `build_session` is only a
convenience for scripts and tests.  Calendar logic never depends on the
session time zone: UTC dates are derived from epoch microseconds.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MICROS_PER_DAY = 86_400_000_000


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "tidemark") -> SparkSession:
    """Session with UTC clock, AQE and skew-join handling switched on."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table `<base_dir>/<name>.parquet`."""
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(MICROS_PER_DAY)).cast("int"))


def epoch_seconds_of_date(d: Column | str) -> Column:
    """Seconds since 1970-01-01 UTC of a date's midnight."""
    c = F.col(d) if isinstance(d, str) else d
    return F.unix_date(c).cast("bigint") * F.lit(86_400)


def checkpoint_dir(spark: SparkSession) -> str:
    """Shared checkpoint folder named by the cluster (`spark.checkpoint.dir`).

    Only a local session without that setting gets a private folder, so
    tests and single-machine runs work; a cluster session must name one.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return conf
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-ckpt-"))
    return spark.sparkContext.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """Path of a fresh folder under the checkpoint folder for a job's written tables.

    Only the path is made up here; Spark creates the folder when it writes,
    on whatever file system the checkpoint folder lies.
    """
    return f"{checkpoint_dir(spark).rstrip('/')}/tables/{name}/run-{uuid.uuid4().hex}"


def store(df: DataFrame, name: str) -> DataFrame:
    """Write a step's result once to the shared folder and read it back.

    Later steps start from the files, so lost executors cost only their own
    tasks, and Spark knows the table's true size when it plans joins.
    """
    path = work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SIMPLE_TYPES = {
    "bigint": T.LongType(), "int": T.IntegerType(), "double": T.DoubleType(), "string": T.StringType(),
    "timestamp": T.TimestampType(), "date": T.DateType(), "boolean": T.BooleanType(),
}


def flat_schema(ddl: str) -> T.StructType:
    """StructType of a flat "name type, name type" list, built without a session."""
    fields = []
    for part in ddl.split(","):
        name, typ = part.split()
        fields.append(T.StructField(name, _SIMPLE_TYPES[typ.lower()]))
    return T.StructType(fields)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)
