"""Parquet table sources and sinks.

A *root* is a folder holding one ``<name>.parquet`` table per input.  Readers
take the root as an argument; nothing here names a particular data folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from saletide.session import shared_dir


class MissingInputs(FileNotFoundError):
    """Raised before any work when inputs are absent; names every one of them."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.getFileStatus(hpath).isDirectory())


def require_inputs(spark: SparkSession, root: str, names) -> None:
    """Fail once, naming every missing table, before any job starts."""
    missing = [n for n in names if not path_exists(spark, table_path(root, n))]
    if missing:
        raise MissingInputs("missing input tables under %s: %s" % (root, ", ".join(missing)))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, names) -> dict[str, DataFrame]:
    """Scan the named tables after checking that all of them exist."""
    require_inputs(spark, root, names)
    return {n: read_table(spark, root, n) for n in names}


def write_table(df: DataFrame, path: str) -> None:
    """Overwrite a Parquet table."""
    df.write.mode("overwrite").parquet(path)


def write_csv(df: DataFrame, path: str, skip_empty: bool = False) -> bool:
    """Write CSV with a header; arrays and structs go through JSON text.

    With ``skip_empty`` nothing is written when the frame has no rows.
    Returns whether a file set was written.
    """
    from pyspark.sql import functions as F
    from pyspark.sql.types import ArrayType, MapType, StructType

    if skip_empty and df.isEmpty():
        return False
    cols = [F.to_json(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, (ArrayType, MapType, StructType)) else F.col(f.name)
            for f in df.schema.fields]
    (df.select(*cols).write.mode("overwrite")
       .option("header", True).option("escape", '"')
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    return True


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV files with a header, from any origin, as the columns of ``schema`` (a DDL string).

    Arrays, maps and structs are read from JSON text, as ``write_csv`` writes them.  Texts may
    hold quotes and line breaks.  Columns are found by name, in any order; others are
    ignored.  Fails on a missing column and on a value that its type can't hold.
    """
    from pyspark.sql import functions as F
    from pyspark.sql.types import ArrayType, MapType, StructType

    fields = StructType.fromDDL(schema).fields
    rows = spark.read.csv(path, header=True, escape='"', multiLine=True)
    return rows.select(*[F.from_json(f"`{f.name}`", f.dataType, {"mode": "FAILFAST"}).alias(f.name)
                         if isinstance(f.dataType, (ArrayType, MapType, StructType)) else F.col(f"`{f.name}`").cast(f.dataType).alias(f.name)
                         for f in fields])


CURRENT = "current.txt"


def publish_version(spark: SparkSession, version: str, path: str) -> None:
    """Make the complete table ``version``, a folder in ``path``, what readers of ``path`` get.

    One small file names the current version; it is replaced in a single step, so
    readers find the old table or the new one, whenever the job stops.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    hadoop = jvm.org.apache.hadoop.fs
    fs, pointer = _fs(spark, f"{path}/{CURRENT}")
    written = hadoop.Path(f"{path}/_next-{uuid.uuid4().hex}")
    out = fs.create(written)
    out.write(bytearray(version.encode()))
    out.close()
    options = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 1)
    options[0] = getattr(hadoop, "Options$Rename").OVERWRITE
    hadoop.FileContext.getFileContext(fs.getUri(), conf).rename(fs.makeQualified(written), fs.makeQualified(pointer), options)


def publish(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new version of the table at ``path``, switch readers over and return it."""
    version = f"version-{uuid.uuid4().hex}"
    df.write.parquet(f"{path}/{version}")
    publish_version(df.sparkSession, version, path)
    return df.sparkSession.read.parquet(f"{path}/{version}")


def output_path(spark: SparkSession, name: str) -> str:
    """Where jobs that aren't told otherwise publish the table ``name``: in the cluster's shared folder."""
    return f"{shared_dir(spark, 'tables')}/{name}"


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The current version of a published table."""
    return spark.read.parquet(f"{path}/{spark.read.text(f'{path}/{CURRENT}').first()[0]}")


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job created earlier in the same run."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
