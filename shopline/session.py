"""Session settings and shared-storage helpers.

Jobs that write snapshots or cut lineage use the folder the cluster names in
`spark.checkpoint.dir`.  Only a local session without that setting gets a
private scratch folder, so unit tests and single-machine runs work too.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK = 2_000_000

DEFAULT_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "shopline",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when `path` exists on whatever file system it names."""
    hpath, fs = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when `path` exists and is a folder."""
    hpath, fs = _hadoop_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and snapshots.

    Reads the session's checkpoint folder.  When none is set and Spark runs in
    local mode, a fresh local folder is created and registered; a cluster
    session without the setting is an error, since a machine-local folder
    would not be visible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir() or conf
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shopline-"))
    return sc.getCheckpointDir()


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A folder that does not exist yet, under the shared folder, for one run of `job`."""
    return f"{shared_dir(spark).rstrip('/')}/{job}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise `df` in the shared checkpoint folder and return the reliable copy."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write `df` as Parquet in the shared folder and return it read back.

    Like `cut_lineage`, but compressed and by column, for intermediate tables of many rows.  The shuffle files behind `df`
    are of no more use then; Spark deletes them once the driver's JVM has collected its garbage, which otherwise may not
    happen for as long as a job runs.
    """
    path = new_output_dir(df.sparkSession, job)
    df.write.parquet(path)
    df.sparkSession.sparkContext._jvm.System.gc()
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    table._stored_path = path
    return table


def dealt(df: DataFrame, *columns: str) -> DataFrame:
    """`df` dealt by a hash of `columns` over as many tasks as its rows need.

    For aggregates by these columns that hardly shrink the data.  They follow in the same stage, and no task holds much
    more than ROWS_PER_TASK groups, whatever the size of the stored files and however well they compress.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(parts, -(-df.count() // ROWS_PER_TASK)), *columns)


def discard(table: DataFrame) -> None:
    """Delete the files of a table that `stored` returned, once nothing reads it any more."""
    hpath, fs = _hadoop_path(table.sparkSession, table._stored_path)
    fs.delete(hpath, True)
