"""Small-file I/O and listings for any Hadoop file system (local, HDFS, object stores)."""

from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

# A file is considered unchanged as long as these metadata columns are unchanged.
FILE_VERSION_COLS = ("path", "length", "modificationTime")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def read_binary_files(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """Recursively load one row per non-empty file. `content` is read only when selected."""
    options = {"recursiveFileLookup": True, "pathGlobFilter": pattern}
    return spark.read.load(str(path), "binaryFile", **options)


def get_input_file_uris(files_df: DataFrame) -> DataFrame:
    """Return the `uri` of each input file of `files_df`, keeping the listing in the JVM."""
    spark = files_df.sparkSession
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        files_df._jdf.inputFiles()
    )
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, string_encoder).toDF(), spark
    ).toDF("uri")


def compute_fingerprint(files_df: DataFrame) -> int | None:
    """Hash the metadata of a `read_binary_files` listing to detect added, removed or changed files."""
    return files_df.agg(bit_xor(xxhash64(*FILE_VERSION_COLS))).first()[0]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write or overwrite a small text file, creating parent directories as needed."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
