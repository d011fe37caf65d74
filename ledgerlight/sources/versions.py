"""Versions of saved results: writers fill a new folder, and readers switch to it in one step.

A root folder holds ``versions/<number>.json`` files.  The highest number is the
current version; its contents say which folders hold the data.  A version is
published by renaming a finished file, so a stopped writer leaves the earlier version
whole.  Folders that no version uses any more stay until storage rules expire them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class Versions:
    """The numbered versions below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs

    def _path(self, name: str = ""):
        return self._hadoop.Path(f"{self.root}/versions/{name}" if name else f"{self.root}/versions")

    def latest(self) -> tuple[int, dict]:
        """Number and contents of the current version; 0 and nothing before the first."""
        folder = self._path()
        files = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not files.exists(folder):
            return 0, {}
        names = [f.getPath().getName() for f in files.listStatus(folder)]
        number = max((int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit()), default=0)
        if not number:
            return 0, {}
        return number, json.loads(self.spark.read.text(f"{self.root}/versions/{number}.json", wholetext=True).first()[0])

    def commit(self, after: int, contents: dict) -> None:
        """Publish the version that follows number ``after``; raises ``RuntimeError`` if another writer was first."""
        context, gateway = self.spark.sparkContext, self.spark.sparkContext._gateway
        conf = context._jsc.hadoopConfiguration()
        draft, final = self._path(f"{uuid.uuid4().hex}.draft"), self._path(f"{after + 1}.json")
        out = draft.getFileSystem(conf).create(draft, False)
        out.write(bytearray(json.dumps(contents).encode()))
        out.close()
        keep_existing = gateway.new_array(getattr(self._hadoop, "Options$Rename"), 0)
        try:
            self._hadoop.FileContext.getFileContext(draft.toUri(), conf).rename(draft, final, keep_existing)
        except Exception as error:
            if isinstance(error, PySparkException) or "FileAlreadyExists" in str(error):
                raise RuntimeError(f"{self.root}: another writer published version {after + 1}") from error
            raise


def fingerprint(rows: DataFrame) -> str:
    """A text that changes with the rows of a table, repeats included, but not with their order."""
    # The hash skips nulls, so their places are hashed too.
    columns = [rows[f"`{c}`"] for c in rows.columns]
    code = F.xxhash64(*columns, *(c.isNull() for c in columns))
    total = rows.agg(F.count("*"), F.sum(code.cast("decimal(38,0)")), F.bit_xor(F.xxhash64(code, F.lit(1)))).first()
    return ":".join(map(str, total))


def current_or_new(spark: SparkSession, root: str, made_from: str, write: Callable[[str], None], renew: bool = False) -> str:
    """The folder of the current version if it was ``made_from`` the same, else of a new version that ``write`` fills.

    With ``renew`` a new version is made in any case.  Of two writers at the same time, the later one stays current.
    """
    versions = Versions(spark, root)
    number, contents = versions.latest()
    if not renew and contents.get("made_from") == made_from:
        return contents["folder"]
    folder = f"{versions.root}/data/{uuid.uuid4().hex}"
    write(folder)
    while True:
        try:
            versions.commit(number, {"made_from": made_from, "folder": folder})
            return folder
        except RuntimeError:
            newer, _ = versions.latest()
            if newer == number:
                raise
            number = newer
