"""Claims decide which of several overlapping runs does a piece of work.

A claim is a small file, created only if it doesn't exist yet, so exactly one run gets it. It
holds the name of its run, which takes up its own claims again when it is repeated. A claim
older than ``PATIENCE`` whose work was never done is left to others: the next attempt is again
a file that only one run can create.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import itertools
import time
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

#: How long a run may take from its claim to the end of its work.
PATIENCE = dt.timedelta(hours=1)


class Claims:
    """Claims of one run, kept as files in ``folder`` on any file system that Spark can reach."""

    def __init__(self, spark: SparkSession, folder: str, run: str):
        self.jvm = spark._jvm
        self.folder = self.jvm.org.apache.hadoop.fs.Path(folder)
        self.files = self.folder.getFileSystem(spark._jsc.hadoopConfiguration())
        self.files.mkdirs(self.folder)
        # Hadoop tests first whether a local file exists and creates it later, Python in one step.
        local = self.files.getUri().getScheme() == "file"
        self.local_folder = self.folder.toUri().getPath() if local else None
        self.run = run

    def _path(self, name: str):
        return self.jvm.org.apache.hadoop.fs.Path(self.folder, name)

    def _create(self, name: str) -> bool:
        """Creates the file unless it exists, in one step."""
        if self.local_folder is not None:
            try:
                with open(f"{self.local_folder}/{name}", "x", encoding="utf-8") as file:
                    file.write(self.run)
                return True
            except FileExistsError:
                return False
        path = self._path(name)
        try:
            out = self.files.create(path, False)
        except Py4JJavaError:
            if self.files.exists(path):
                return False
            raise
        try:
            out.write(bytearray(self.run, "utf-8"))
        finally:
            out.close()
        return True

    def _owner(self, name: str) -> str:
        source = self.files.open(self._path(name))
        try:
            return self.jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
        finally:
            source.close()

    def take(self, work: Iterable[object]) -> bool:
        """Whether this run is the one to do ``work``, a key of any values."""
        key = hashlib.sha256(repr([*map(str, work)]).encode()).hexdigest()
        for attempt in itertools.count():
            name = f"{key}-{attempt}"
            if self._create(name) or self._owner(name) == self.run:
                return True
            age = time.time() - self.files.getFileStatus(self._path(name)).getModificationTime() / 1000
            if age < PATIENCE.total_seconds():
                return False

    def take_all(self, work: list[tuple]) -> list[tuple]:
        """Those of many keys that this run is to do; remote files are created side by side."""
        with ThreadPoolExecutor(16) as pool:
            return [key for key, taken in zip(work, pool.map(self.take, work)) if taken]
