"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "loanlens",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution switched on.

    On a cluster leave ``master`` unset so that spark-submit decides; the
    shuffle partition count should then be sized to the data (roughly one
    partition per 128-256 MB of shuffled data).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that write tables, checkpoints or streaming state put them below this
    folder, which a cluster must place on shared storage. Only a local-mode
    session without the setting gets a fresh folder of its own, because there
    the driver and the executors share one machine.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at shared storage (for example "
            "an object-store or HDFS folder) before running jobs that write tables")
    root = tempfile.mkdtemp(prefix="loanlens-")
    spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path below the checkpoint root for one job run.

    The path does not exist yet; writers create it. Nothing else is ever written
    there, so a job may overwrite inside it freely.
    """
    root = checkpoint_root(spark)
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def reliable_checkpoint(df):
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage.

    Used where several branches of a plan must see exactly the same rows
    (for example a range-partitioned table whose partition ids are used as
    ordered buckets). Lost executors then re-read the stored files instead of
    recomputing, so the rows cannot change between branches or retries.
    """
    spark = df.sparkSession
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return df.checkpoint(eager=True)


def store(df, name: str):
    """Write ``df`` once as Parquet to a fresh work folder and read it back.

    Later steps then share one result and read only the columns they need, a
    lost executor re-reads files instead of recomputing, and Spark knows the
    table's size when it plans joins.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
