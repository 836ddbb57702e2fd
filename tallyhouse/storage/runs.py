"""Manage an output folder shared by multiple runs and partitioned by run id.

    <output>/<part>/run_id=20260701_020000/    one folder per published part
    <output>/_runs/20260701_020000/            markers for the run's rules and released parts

Part writes are atomic and idempotent, so restarting a run with the same id writes only the missing
parts and never affects another run. As its final step, a job releases (commits) its parts together.
Only released parts are visible to readers.
"""

from collections.abc import Callable
from dataclasses import asdict, dataclass, fields
from datetime import UTC, datetime, timedelta
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.rules import DEFAULT_RULES, Rules
from tallyhouse.storage import files
from tallyhouse.storage.workspace import resolve_output_folder

RUN_ID_FORMAT = "%Y%m%d_%H%M%S"

_REGISTRY_DIR = "_runs"
_RELEASED_PREFIX = "released="


@dataclass(frozen=True)
class Run:
    """A single run's data and metadata within an output folder."""

    spark: SparkSession
    output_dir: str
    run_id: str
    rules: Rules

    @classmethod
    def start(
        cls,
        spark: SparkSession,
        output_dir: str | None,
        run_id: str | None,
        rules: Rules = DEFAULT_RULES,
    ) -> Self:
        """Start a run, or resume a previous attempt at `run_id` that used identical rules."""
        output_dir = resolve_output_folder(spark, output_dir)
        run_id = (
            _validate_run_id(run_id) if run_id else _reserve_run_id(spark, output_dir)
        )
        run = cls(spark, output_dir, run_id, rules)
        saved_rules = _read_saved_rules(spark, output_dir, run_id)
        for name, value in saved_rules.items():
            if getattr(Rules(**saved_rules), name) != getattr(rules, name):
                raise ValueError(f"run {run_id} was started with {name} {value}")
        for name, value in asdict(rules).items():
            if name not in saved_rules:
                files.make_folder(spark, run._record(f"{name}={value}"))
        return run

    def release(self, *parts: str) -> None:
        """Commit the given parts, making them visible to readers, including the run history."""
        files.make_folder(self.spark, self._record(_RELEASED_PREFIX + ",".join(parts)))

    def has_released(self, *parts: str) -> bool:
        markers = _read_markers(
            self.spark, self.output_dir, self.run_id, _RELEASED_PREFIX
        )
        return set(parts) <= {part for marker in markers for part in marker.split(",")}

    def path(self, part: str) -> str:
        return files.join_path(self.output_dir, part, f"run_id={self.run_id}")

    def save(self, part: str, df: DataFrame) -> DataFrame:
        """Write a part as Parquet unless it already exists, and return the stored rows."""
        return files.write_table_once(df, self.path(part))

    def save_with(self, part: str, write_fn: Callable[[str], None]) -> None:
        """Write a part in a custom format; `write_fn` receives the folder path to create."""
        files.write_once(self.spark, self.path(part), write_fn)

    def read(self, part: str) -> DataFrame:
        return self.spark.read.parquet(self.path(part))

    def _record(self, *names: str) -> str:
        return files.join_path(self.output_dir, _REGISTRY_DIR, self.run_id, *names)


def list_finished_runs(spark: SparkSession, output_dir: str, part: str) -> list[Run]:
    """List the runs in an output folder that have released the given part, oldest first."""
    runs = [
        Run(
            spark,
            str(output_dir),
            run_id,
            Rules(**_read_saved_rules(spark, output_dir, run_id)),
        )
        for run_id in files.list_names(
            spark, files.join_path(output_dir, _REGISTRY_DIR)
        )
    ]
    return [run for run in runs if run.has_released(part)]


def read_published(
    spark: SparkSession,
    output_dir: str,
    part: str,
    file_format: str = "parquet",
    **options: object,
) -> DataFrame:
    """Read a part from every run that has released it, with a `run_id` column."""
    paths = [run.path(part) for run in list_finished_runs(spark, output_dir, part)]
    if not paths:
        raise FileNotFoundError(
            f"no finished run in {output_dir} has a part named {part}"
        )
    df = spark.read.load(
        paths, file_format, basePath=files.join_path(output_dir, part), **options
    )
    return df.withColumn("run_id", F.col("run_id").cast("string"))


def _read_markers(
    spark: SparkSession, output_dir: str, run_id: str, prefix: str
) -> list[str]:
    """Read markers by prefix. They are names of empty folders, so cannot be partially written."""
    names = files.list_names(spark, files.join_path(output_dir, _REGISTRY_DIR, run_id))
    return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]


def _read_saved_rules(
    spark: SparkSession, output_dir: str, run_id: str
) -> dict[str, str | bool]:
    markers = dict(
        name.partition("=")[::2]
        for name in _read_markers(spark, output_dir, run_id, "")
    )
    return {
        rule.name: (
            markers[rule.name] == "True" if rule.type is bool else markers[rule.name]
        )
        for rule in fields(Rules)
        if rule.name in markers
    }


def _validate_run_id(run_id: str) -> str:
    if datetime.strptime(run_id, RUN_ID_FORMAT).strftime(RUN_ID_FORMAT) != run_id:
        raise ValueError(f"run id {run_id!r} is not of the form YYYYMMDD_HHMMSS")
    return run_id


def _reserve_run_id(spark: SparkSession, output_dir: str) -> str:
    """Reserve a run id based on the current UTC time, advancing one second on each collision."""
    timestamp = datetime.now(UTC)
    while True:
        run_id = timestamp.strftime(RUN_ID_FORMAT)
        if files.claim_folder(
            spark, files.join_path(output_dir, _REGISTRY_DIR, run_id)
        ):
            return run_id
        timestamp += timedelta(seconds=1)
