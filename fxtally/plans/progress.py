"""Small JSON progress records kept next to a job's tables, written atomically."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


class Progress:
    """A JSON document at `path`, read and replaced through the Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._path = jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(self._conf)

    def read(self) -> dict:
        if not self._fs.exists(self._path):
            return {}
        stream = self._fs.open(self._path)
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
        finally:
            stream.close()
        return json.loads("\n".join(lines)) if lines else {}

    def write(self, doc: dict, replace: bool = True) -> None:
        """Put `doc` in place of the record; without `replace`, only if there is none yet."""
        if not replace and self._fs.exists(self._path):
            return
        parent = self._path.getParent()
        self._fs.mkdirs(parent)
        tmp = self._jvm.org.apache.hadoop.fs.Path(f"{parent.toString()}/.{self._path.getName()}.{uuid.uuid4().hex}")
        out = self._fs.create(tmp, True)
        try:
            out.write(bytearray(json.dumps(doc, sort_keys=True).encode("utf-8")))
        finally:
            out.close()
        rename = self._jvm.org.apache.hadoop.fs.Options.Rename
        overwrite = self._spark.sparkContext._gateway.new_array(rename, 1)
        overwrite[0] = rename.OVERWRITE
        self._jvm.org.apache.hadoop.fs.FileContext.getFileContext(self._path.toUri(), self._conf).rename(
            tmp, self._path, overwrite
        )


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
