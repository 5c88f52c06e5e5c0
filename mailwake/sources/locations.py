"""Path utilities for any file system Spark is configured for: local, HDFS or an object store."""

import re
import shutil
from collections.abc import Iterator, Sequence
from contextlib import closing
from functools import cached_property
from itertools import accumulate

import pyarrow as pa
from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


class Location:
    """A file or directory, accessed through the Hadoop FileSystem API using the session's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        child = Location(self.spark, f"{self.path}/{name}")
        child.file_system = self.file_system
        return child

    @cached_property
    def hadoop_path(self) -> JavaObject:
        return self._hadoop("fs.Path")(self.path)

    @cached_property
    def file_system(self) -> JavaObject:
        return self.hadoop_path.getFileSystem(
            self.spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @cached_property
    def uri(self) -> str:
        """The fully qualified path, including its scheme."""
        return self.file_system.makeQualified(self.hadoop_path).toString()

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def make_folder(self) -> None:
        self.file_system.mkdirs(self.hadoop_path)

    def names(self) -> list[str]:
        """Return sorted entry names, excluding hidden ones that Spark ignores. A missing directory has no entries."""
        if not self.exists():
            return []
        names = self._ends_of(self.file_system.listStatus(self.hadoop_path), levels=1)
        return [name for name in names if not name.startswith(("_", "."))]

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths, relative to this directory, that match a glob pattern such as ``a=*/b=*``."""
        escaped_root = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path)
        statuses = self.file_system.globStatus(
            self._hadoop("fs.Path")(f"{escaped_root}/{pattern}")
        )
        return self._ends_of(statuses, levels=pattern.count("/") + 1)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self.file_system.getContentSummary(self.hadoop_path).getLength()

    def read_text(self) -> str:
        with closing(self.file_system.open(self.hadoop_path)) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, text: str) -> None:
        """Write a small text file. Fails if the file already exists."""
        with closing(self.file_system.create(self.hadoop_path, False)) as stream:
            stream.write(text.encode())

    def move_to(self, target: "Location", replace: bool = False) -> None:
        """Rename atomically. Fails if ``target`` exists, unless it is a file and ``replace`` is set."""
        rename_enum = self._hadoop("fs.Options$Rename")
        options = self._array(
            "fs.Options$Rename",
            [rename_enum.OVERWRITE if replace else rename_enum.NONE],
        )
        context = self._hadoop("fs.FileContext").getFileContext(
            self.file_system.getUri(), self.file_system.getConf()
        )
        context.rename(self.hadoop_path, target.hadoop_path, options)

    def rename(self, target: "Location") -> None:
        """Rename to a path that is known not to exist. This is much cheaper than :meth:`move_to`."""
        if not self.file_system.rename(self.hadoop_path, target.hadoop_path):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def remove(self) -> None:
        """Recursively delete this path. Callers must only delete paths they created."""
        self.file_system.delete(self.hadoop_path, True)

    def join_parts(self, part_files: Sequence["Location"]) -> None:
        """Concatenate part files from the same directory into this file. The parts may be deleted in the process.

        HDFS concatenates the blocks without moving data. On a mounted file system, Spark tasks copy each part to its
        byte offset in parallel. Other stores support neither approach and raise ``ValueError``.
        """
        if self.file_system.hasPathCapability(
            self.hadoop_path, "fs.capability.paths.concat"
        ):
            source_paths = self._array(
                "fs.Path", [file.hadoop_path for file in part_files if file.size()]
            )
            self.write_text("")
            self.file_system.concat(self.hadoop_path, source_paths)
        elif self.file_system.getUri().getScheme() == "file":
            self._copy_in_tasks(part_files)
        else:
            raise ValueError(
                f"a single file needs HDFS or a mounted file system, which {self.path} is not on"
            )

    def _copy_in_tasks(self, part_files: Sequence["Location"]) -> None:
        target_path = self._mounted_path()
        source_paths = [file._mounted_path() for file in part_files]
        offsets = list(accumulate((file.size() for file in part_files), initial=0))
        with open(target_path, "xb") as target_file:
            target_file.truncate(offsets[-1])

        def copy_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for index in batch["id"].tolist():
                    with open(source_paths[index], "rb") as part, open(
                        target_path, "r+b"
                    ) as output:
                        output.seek(offsets[index])
                        shutil.copyfileobj(part, output)
                yield batch

        self.spark.range(len(part_files)).mapInArrow(
            copy_parts, "id long"
        ).write.format("noop").mode("overwrite").save()

    def _ends_of(self, statuses: JavaObject, levels: int) -> list[str]:
        """Return the last ``levels`` components of each path, sorted.

        Paths are fetched from the JVM as a single string, which is far cheaper than one Py4J call per path.
        """
        paths = self._hadoop("fs.FileUtil").stat2Paths(statuses)
        joined_paths = (
            getattr(self.spark._jvm, "scala.collection.mutable.ArraySeq")
            .make(paths)
            .mkString("\0")
        )
        return sorted(
            "/".join(path.split("/")[-levels:])
            for path in joined_paths.split("\0")
            if path
        )

    def _mounted_path(self) -> str:
        return self.file_system.makeQualified(self.hadoop_path).toUri().getPath()

    def _array(self, class_name: str, items: Sequence[JavaObject]) -> JavaObject:
        array = self.spark.sparkContext._gateway.new_array(
            self._hadoop(class_name), len(items)
        )
        array[:] = items
        return array

    def _hadoop(self, class_name: str) -> JavaClass:
        return getattr(self.spark._jvm, f"org.apache.hadoop.{class_name}")
