"""Basic file operations for any file system that Spark can write to."""

import uuid

from pyspark.sql import DataFrame, SparkSession


class HadoopFiles:
    """Wrapper around the Hadoop FileSystem API for small marker files and directory listings."""

    def __init__(self, spark: SparkSession):
        self._settings = spark.sparkContext._jsc.hadoopConfiguration()
        self._path_class = spark.sparkContext._jvm.org.apache.hadoop.fs.Path

    def locate(self, path: str):
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self.locate(path)
        return fs.exists(hadoop_path)

    def is_folder(self, path: str) -> bool:
        fs, hadoop_path = self.locate(path)
        return fs.getFileStatus(hadoop_path).isDirectory()

    def names_in(self, directory: str) -> list[str]:
        fs, hadoop_path = self.locate(directory)
        if not fs.exists(hadoop_path):
            return []
        return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]

    def uri_of(self, path: str) -> str:
        fs, hadoop_path = self.locate(path)
        return fs.makeQualified(hadoop_path).toUri().toASCIIString()

    def make_folder(self, directory: str) -> None:
        fs, hadoop_path = self.locate(directory)
        fs.mkdirs(hadoop_path)

    def rename(self, path: str, new_path: str) -> None:
        fs, hadoop_path = self.locate(path)
        if not fs.rename(hadoop_path, self._path_class(new_path)):
            raise OSError(f"{path} could not be renamed to {new_path}.")

    def read_text(self, path: str) -> str:
        """Return the contents of a small file, or an empty string if it does not exist."""
        fs, hadoop_path = self.locate(path)
        if not fs.exists(hadoop_path):
            return ""
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        fs, hadoop_path = self.locate(path)
        stream = fs.create(hadoop_path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


def get_input_files(scan_df: DataFrame) -> list[str]:
    """Return the URIs of ``scan_df.inputFiles()``, fetched from the JVM in one call instead of one per file."""
    array_seq = (
        scan_df.sparkSession.sparkContext._jvm.scala.collection.immutable.ArraySeq
    )
    joined_uris = array_seq.unsafeWrapArray(scan_df._jdf.inputFiles()).mkString("\n")
    return joined_uris.split("\n") if joined_uris else []


class StagingFolder:
    """A staging directory with a unique random name. Only the run that created it can remove it."""

    def __init__(self, files: HadoopFiles, parent_dir: str):
        self.path = f"{parent_dir}/{uuid.uuid4().hex}"
        self._system, self._location = files.locate(self.path)

    def remove(self) -> None:
        self._system.delete(self._location, True)
