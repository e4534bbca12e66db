"""Reading the parquet tables of a data folder, in batch or as a stream, and finding shared storage."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tunelens.sources.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` inside ``tables_dir`` (one ``<name>.parquet`` file or folder per table)."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Reads one table under its declared schema; filters and projections reach the parquet scan."""
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))


def read_tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, name) for name in names]


def stream_table(
    spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Reads the table ``name`` as a stream of files arriving under ``path``.

    ``path`` is either a landing folder that receives new parquet files, or a folder of tables,
    in which case only ``<name>.parquet`` is streamed. Rows keep the order of the files.
    """
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def table_stream_path(tables_dir: str, name: str) -> str:
    """A glob that a file stream source accepts for the single table ``name`` of a tables folder."""
    return f"{tables_dir.rstrip('/')}/{{{name}}}.parquet"


def storage_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, kept tables and job outputs.

    It is the folder the session names in ``spark.checkpoint.dir``. A local session without that
    setting gets a fresh temporary folder, registered as its checkpoint folder; a cluster session
    without it uses a folder beside its tables in the warehouse, which all its machines share.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current.rstrip("/")
        if not sc.master.startswith("local"):
            return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/tunelens-runs"
        root = tempfile.mkdtemp(prefix="tunelens-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared storage root."""
    return f"{storage_root(spark)}/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to a new folder under the shared storage root and read back."""
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def name_run(spark: SparkSession, name: str, path: str, kind: str = "parquet") -> None:
    """Makes the catalog view ``name`` show the files of a finished run, in place of an earlier run's."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {kind}.`{path}`")


def publish(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` as the newest run of the table ``name``; returns the written rows.

    ``name`` is a view in the session's catalog that the next run replaces in one step, so a reader sees
    one whole run. The files of earlier runs stay until their owner removes them: a reader that began
    before the switch can finish.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    name_run(spark, name, path)
    return spark.read.schema(df.schema).parquet(path)
