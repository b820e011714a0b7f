"""Point-in-time file listing of a date-partitioned table, for reading selected partitions."""

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterable
from datetime import date
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import regexp_extract, unix_millis
from pyspark.sql.types import StructType

from farebox.session import create_small_df

Day = date | None

# Doesn't match the null partition, whose directory name has a placeholder instead of a date.
_EVENT_DATE_PATH_PATTERN = r"/event_date=(\d+-\d\d-\d\d)/[^/]*$"


class Snapshot:
    """Captures the current input files of ``rows``. Later commits and rewrites don't affect its results.

    If the table exposes only some of the rows in its files, pass the file schema as ``stored`` and the table's
    predicate as ``row_filter``.
    """

    def __init__(
        self,
        rows: DataFrame,
        stored: StructType | None = None,
        row_filter: Column | None = None,
    ):
        self._rows = rows
        self._stored = stored or rows.schema
        self._shown = row_filter
        self.files: dict[Day, list[str]] = defaultdict(list)
        # Fetch the listing as a single string: one Py4J call per file is slow for large tables.
        listing = rows.sparkSession._jvm.scala.Predef.genericWrapArray(
            rows._jdf.inputFiles()
        ).mkString("\n")
        for path in sorted(map(unquote, filter(None, listing.split("\n")))):
            date_match = re.search(_EVENT_DATE_PATH_PATTERN, path)
            self.files[date_match and date.fromisoformat(date_match[1])].append(path)

    def stamps(self) -> dict[str, list[int]]:
        """Return the size and modification time of each file that still exists, without opening any files."""
        paths = {
            _strip_scheme_and_authority(path): path
            for paths in self.files.values()
            for path in paths
        }
        if not paths:
            return {}
        parent_dirs = {path.rpartition("/")[0] for path in paths.values()}
        listing_df = self._rows.sparkSession.read.load(
            escape_glob_paths(parent_dirs), "binaryFile", recursiveFileLookup=True
        )
        metadata_rows = listing_df.select(
            "path", "length", unix_millis("modificationTime")
        ).collect()
        return {
            snapshot_path: stats
            for path, *stats in metadata_rows
            if (snapshot_path := paths.get(_strip_scheme_and_authority(path)))
        }

    def versions(self) -> dict[Day, str]:
        """Return a hash of the file paths, sizes and modification times for each date partition."""
        file_stats = self.stamps()
        return {
            day: digest([(path, file_stats.get(path)) for path in paths])
            for day, paths in self.files.items()
        }

    def read(self, days: Iterable[Day]) -> DataFrame:
        spark = self._rows.sparkSession
        paths = [path for day in days for path in self.files.get(day, ())]
        if not paths:
            return create_small_df(spark, [], self._rows.schema.toDDL())
        stored_df = (
            spark.read.schema(self._stored)
            .option("recursiveFileLookup", True)
            .parquet(*escape_glob_paths(paths))
        )
        event_date = regexp_extract(
            "_metadata.file_path", _EVENT_DATE_PATH_PATTERN, 1
        ).try_cast("date")
        dated_df = stored_df.withColumn("event_date", event_date)
        return (
            dated_df if self._shown is None else dated_df.where(self._shown)
        ).select(self._rows.columns)


def digest(values: list) -> str:
    return hashlib.sha256(repr(values).encode()).hexdigest()


def _strip_scheme_and_authority(path: str) -> str:
    """Strip the prefix, which Spark formats inconsistently. The rest is not a URI, so ``#`` and ``?`` are literal."""
    return re.sub(r"^[^/]*:(//[^/]*)?", "", path)


def escape_glob_paths(paths: Iterable[str]) -> list[str]:
    """Escape glob metacharacters, because Spark treats input paths as glob patterns."""
    return [re.sub(r"[{}\[\]*?\\]", r"\\\g<0>", path) for path in paths]
