"""Versioned, file-based storage for the tables, exports and reports that jobs produce.

Each write goes to a new folder and is then committed with a small, numbered marker file.
Readers use the latest marker, so an interrupted job leaves the previous version current.
When a version is superseded, any of its folders written by this run are deleted. Folders from earlier
runs are never deleted, only reported for manual cleanup. Each output supports one writer at a time.
"""

import hashlib
import logging
import re
from bisect import bisect_left
from collections.abc import Callable, Container, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import count
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from understudy.sources.csv_files import read_csv, write_csv
from understudy.sources.data_model import Config
from understudy.sources.files import HadoopFileSystem
from understudy.sources.run_log import RunLog

# Pipeline stages from raw data to shareable table, plus "pregen" for model-generated text.
STAGES = ("raw", "input", "synth", "aug_synth", "pregen")

# Name prefixes of database system tables, which are excluded from listings.
SYSTEM_PREFIXES = ("pg_", "sql_")

VALID_NAME = re.compile(r"[^\W_][\w.-]*")

PART_PREFIX = "data-"

logger = logging.getLogger(__name__)

# Data to write. Pass a callable if building the DataFrame triggers work that a restarted job should skip.
DataFrameSource = DataFrame | Callable[[], DataFrame]


def compute_recipe_hash(*inputs: Any) -> str:
    """Hash the input fingerprints and parameters that determine an output."""
    return hashlib.sha256(repr(inputs).encode()).hexdigest()


@dataclass(frozen=True)
class Version:
    """A committed version of an output. ``parts`` maps each data folder to its recipe (idempotency key)."""

    number: int
    parts: dict[str, str | None]
    details: dict[str, Any] = field(default_factory=dict)

    @property
    def folder(self) -> str:
        """The folder that this version added."""
        return next(reversed(self.parts))

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.details["schema"])


class VersionedOutput:
    """A table, export or report and its version history."""

    def __init__(
        self, spark: SparkSession, fs: HadoopFileSystem, root: str, area: str, name: str
    ):
        if not all(VALID_NAME.fullmatch(segment) for segment in name.split("/")):
            raise ValueError(f"{name!r} cannot name an output")
        self.spark = spark
        self.files = fs
        self.area = area
        self.name = name
        self.folder = f"{root}/{area}/{name}"

    def latest(self) -> Version | None:
        """Return the latest committed version, or None if there is none.

        Streams can write many markers. They are numbered consecutively, so the last is found by binary search.
        """

        def is_missing(number: int) -> bool:
            return not self.files.exists(self._marker(number))

        upper_bound = next(filter(is_missing, (2**power for power in count())))
        latest_number = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        if not latest_number:
            return None
        marker = latest_marker = self.files.read_json(self._marker(latest_number))
        parts = marker["parts"]
        while marker.get("after"):
            marker = self.files.read_json(self._marker(marker["after"]))
            parts = marker["parts"] | parts
        return Version(latest_number, parts, latest_marker["details"])

    def _marker(self, number: int) -> str:
        return f"{self.folder}/versions/{number:09d}.json"

    def current(self) -> Version:
        version = self.latest()
        if version is None:
            raise LookupError(f"there is no {self.name!r} in {self.area!r}")
        return version

    def parts(self) -> dict[str, str | None]:
        version = self.latest()
        return version.parts if version else {}

    def require_absent(self) -> None:
        if self.latest():
            raise FileExistsError(
                f"{self.name!r} already exists in {self.area!r}; allow overwriting to replace it"
            )

    def is_made_by(self, recipe: str) -> bool:
        return list(self.parts().values()) == [recipe]

    def publish(
        self,
        write_fn: Callable[[str], dict[str, Any] | None],
        recipe: str | None = None,
        append: bool = False,
    ) -> Version:
        """Call ``write_fn`` with a new folder, then commit that folder as an overwrite or an append.

        ``recipe`` is an idempotency key: the write is a no-op if it has already been applied, so a restarted
        job skips completed steps. The return value of ``write_fn`` is stored as the version's details.
        """
        previous = self.latest() or Version(0, {})
        recipes = list(previous.parts.values())
        if recipe is not None and (
            recipe in recipes if append else recipes == [recipe]
        ):
            return previous
        folder = self.files.new_folder(f"{self.folder}/{PART_PREFIX}")
        try:
            details = write_fn(folder) or {}
        except Exception:
            self.files.discard(folder)
            raise
        return self._announce(
            previous, (previous.parts if append else {}) | {folder: recipe}, details
        )

    def _announce(
        self, previous: Version, parts: dict[str, str | None], details: dict[str, Any]
    ) -> Version:
        """Commit a version by writing the next marker, then clean up superseded folders.

        A marker lists only the last ``k`` of ``n`` parts, where ``k`` is the largest power of two dividing ``n``,
        and links to the marker for the preceding parts. Resolving all parts takes about log ``n`` marker reads.
        """
        number = previous.number + 1
        n_listed = len(parts) & -len(parts)
        listed_parts = dict(list(parts.items())[-n_listed:])
        parent = number - n_listed if n_listed < len(parts) else None
        self.files.write_json(
            self._marker(number),
            {"parts": listed_parts, "after": parent, "details": details},
        )
        for folder in self._superseded(previous.parts, parts):
            if not self.files.discard(folder):
                logger.warning(
                    "%s is replaced but still holds its rows, as an earlier run wrote it; delete it",
                    folder,
                )
        return Version(number, parts, details)

    def stale_folders(self) -> list[str]:
        """List unreferenced folders from superseded or uncommitted versions left by earlier runs."""
        return self._superseded(
            (f"{self.folder}/{name}" for name in self.files.names_in(self.folder)),
            self.parts(),
        )

    def _superseded(
        self, folders: Iterable[str], current_parts: Container[str]
    ) -> list[str]:
        prefix = f"{self.folder}/{PART_PREFIX}"
        return [
            folder
            for folder in folders
            if folder.startswith(prefix) and folder not in current_parts
        ]

    def write(
        self,
        source: DataFrameSource,
        recipe: str | None = None,
        append: bool = False,
        form: str = "parquet",
    ) -> Version:
        """Write ``source`` as ``parquet``, ``json`` (JSON Lines) or ``csv``."""

        def write_files(folder: str) -> dict[str, Any]:
            df = source if isinstance(source, DataFrame) else source()
            if (
                append
                and (existing := self.latest())
                and existing.schema.simpleString() != df.schema.simpleString()
            ):
                raise ValueError(
                    f"{self.name!r} has other columns than the rows to append"
                )
            if form == "csv":
                write_csv(df, folder)
            else:
                df.write.save(folder, form)
            return {"form": form, "schema": df.schema.jsonValue()}

        return self.publish(write_files, recipe, append)

    def write_document(
        self, file_name: str, text: str, recipe: str | None = None
    ) -> Version:
        return self.publish(
            lambda folder: self.files.write_text(f"{folder}/{file_name}", text), recipe
        )

    def attach(self, path: str) -> Version:
        """Register external Parquet files as this table's contents without copying them."""
        path = self.files.absolute(path)
        self.files.disown(path)
        details = {
            "form": "parquet",
            "schema": self.spark.read.parquet(path).schema.jsonValue(),
        }
        return self._announce(self.latest() or Version(0, {}), {path: None}, details)

    def read(self, parts: Sequence[str] = ()) -> DataFrame:
        """Read the current version, optionally restricted to the folders in ``parts``."""
        version = self.current()
        paths = list(parts or version.parts)
        if version.details["form"] == "csv":
            return read_csv(self.spark, paths, version.schema)
        return self.spark.read.load(paths, version.details["form"], version.schema)

    def read_document(self, file_name: str) -> str:
        return self.files.read_text(f"{self.current().folder}/{file_name}")

    def size_bytes(self) -> int:
        return sum(map(self.files.size_bytes, self.current().parts))

    def fingerprint(self) -> str:
        """Return a hash that changes whenever the content does. Only attached files can be modified in place."""
        parts = list(self.current().parts)
        attached_paths = [path for path in parts if not path.startswith(self.folder)]
        return compute_recipe_hash(
            parts, self.files.fingerprint(attached_paths) if attached_paths else None
        )


class Warehouse:
    """Access to the stages, exports, reports and run log under one root folder."""

    def __init__(self, spark: SparkSession, root: str, config: Config = Config()):
        self.spark, self.config = spark, config
        self.files = HadoopFileSystem(spark)
        self.root = self.files.absolute(root)
        self.log = RunLog(spark, self.files, f"{self.root}/log")

    def table(self, stage: str, name: str) -> VersionedOutput:
        if stage not in STAGES:
            raise ValueError(
                f"unknown stage {stage!r}; choose from {', '.join(STAGES)}"
            )
        return self._output(stage, name)

    def tables(self, stage: str) -> list[VersionedOutput]:
        """List the tables in a stage that have a committed version."""
        names = [
            name
            for name in self.files.names_in(f"{self.root}/{stage}")
            if not name.startswith(SYSTEM_PREFIXES)
        ]
        return [
            table
            for table in (self.table(stage, name) for name in names)
            if table.latest()
        ]

    def stale_folders(self) -> list[str]:
        """List the stale folders of every table, description, export, report and quarantine, except attached ones."""

        def walk_outputs(area: str, prefix: str = "") -> Iterator[VersionedOutput]:
            for name in self.files.names_in(f"{self.root}/{area}/{prefix}"):
                if prefix and name == "versions":
                    yield self._output(area, prefix.rstrip("/"))
                elif VALID_NAME.fullmatch(name) and not (
                    prefix and name.startswith(PART_PREFIX)
                ):
                    yield from walk_outputs(area, f"{prefix}{name}/")

        areas = (*STAGES, "descriptions", "exports", "quarantine", "reports")
        outputs = [output for area in areas for output in walk_outputs(area)]
        attached_paths = {
            part
            for output in outputs
            for part in output.parts()
            if not part.startswith(f"{output.folder}/")
        }
        folders = (folder for output in outputs for folder in output.stale_folders())
        return [
            folder
            for folder in folders
            if not any(part.startswith(folder) for part in attached_paths)
        ]

    def description(self, name: str) -> VersionedOutput:
        return self._output("descriptions", name)

    def export(self, name: str) -> VersionedOutput:
        return self._output("exports", name)

    def quarantine(self, name: str) -> VersionedOutput:
        return self._output("quarantine", name)

    def report(self, name: str) -> VersionedOutput:
        return self._output("reports", name)

    def stream_folder(self, name: str) -> str:
        """Return the checkpoint location for a streaming job."""
        return self._output("streams", name).folder

    def _output(self, area: str, name: str) -> VersionedOutput:
        return VersionedOutput(self.spark, self.files, self.root, area, name)
