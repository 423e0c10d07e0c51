"""Bulk renames of files and directories, applied as if simultaneous and resumable from a journal.

All requests are first validated against the current tree, and the resulting plan is persisted.
Chains and cycles of any length then take two passes. The first stages, inside the journal, every
source that is another request's target. The second moves each entry to its target, which is free
by then. Both passes are idempotent, since the file system state shows which moves are complete.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kvflow.functions import paths
from kvflow.operators.joins import salted_join
from kvflow.session import (
    for_each_row,
    materialize,
    materialize_with_metrics,
    release,
    temporary_tables,
)
from kvflow.sources import filesystem, globs
from kvflow.sources.filesystem import FILE, SUCCESS_MARKER
from kvflow.sources.listing import (
    find_nearest_entries,
    home_directory_column,
    stat_paths,
    resolve_root,
)

RENAMED = "renamed"
TARGET_EXISTS = "target_exists"

# File systems limit the entries per directory, so staged entries are hashed into several buckets.
ENTRIES_PER_LOT = 100_000

_PLAN = "source string, target string, outcome string, root string, slot string"


def rename_paths(
    requests: DataFrame, journal: str, root: str | None = None
) -> DataFrame:
    """Rename each row's ``source`` to its ``target``, and return :meth:`RenameJournal.outcomes`.

    Paths are resolved under ``root``. ``journal`` must be a new folder on the same file system.
    Nothing is overwritten and no data is copied; missing parent directories of a target are
    created. Use :func:`resume_renames` to complete an interrupted run.
    """
    return RenameJournal.begin(requests, journal, root).finish()


def resume_renames(spark: SparkSession, journal: str) -> DataFrame:
    """Complete any remaining renames in ``journal`` and return the outcomes of all requests."""
    folder = filesystem.qualify(spark, journal).rstrip("/")
    if not filesystem.is_directory(f"{folder}/plan"):
        raise FileNotFoundError(f"There is no journal of renames at {folder}")
    return RenameJournal(spark, folder).finish()


@dataclass(frozen=True)
class RenameJournal:
    """A folder holding the ``plan``, the staged entries, and a ``_SUCCESS`` marker once complete."""

    spark: SparkSession
    folder: str

    @classmethod
    def begin(
        cls, requests: DataFrame, journal: str, root: str | None = None
    ) -> RenameJournal:
        """Validate the requests and persist the plan without renaming anything yet."""
        spark = requests.sparkSession
        folder = filesystem.qualify(spark, journal).rstrip("/")
        root = resolve_root(spark, root)
        if not filesystem.supports_atomic_rename(folder):
            raise OSError(f"The store of {folder} cannot rename without copying")
        with filesystem.new_folder(
            folder, marker=False
        ) as temp_dir, temporary_tables():
            plan, metrics = materialize_with_metrics(
                _validate_requests(requests, root, folder),
                parked=F.count_if("is_wanted"),
            )
            num_buckets = metrics["parked"] // ENTRIES_PER_LOT + 1
            slot = F.concat_ws(
                "/", F.pmod(F.hash("source"), F.lit(num_buckets)), F.sha2("source", 256)
            )
            extra_columns = {
                "root": F.lit(root),
                "slot": F.when(F.col("is_wanted"), slot),
            }
            plan.withColumns(extra_columns).drop("is_wanted").write.parquet(
                f"{temp_dir}/plan"
            )
            for bucket in range(num_buckets):
                filesystem.make_folder(f"{temp_dir}/parking/{bucket}")
        return cls(spark, folder)

    def outcomes(self) -> DataFrame:
        """Return each distinct request as an absolute ``source`` and ``target``, with its ``outcome``.

        The outcome is "renamed", or else the first of these rejection reasons that applies:

        - "invalid": a path is null, empty or the root, or it is or contains the journal.
        - "missing_source": the source does not exist.
        - "bad_target": the target is under a file or under the source, or has an invalid name.
        - "target_exists": the target is an existing file or directory that is not being renamed.
        - "conflict": another request has the same source or the same target, or refers to an
          ancestor directory of either.
        """
        return self._plan().select("source", "target", "outcome")

    def vacate(self) -> None:
        """Move sources that are also rename targets to the staging directory.

        The pass commits by renaming the staging directory. This marks it as complete and fences
        off zombie task attempts, which could otherwise stage entries later renamed to those paths.
        """
        staging_dir = filesystem.qualify(self.spark, f"{self.folder}/parking")

        def stage_source(source: str, slot: str) -> None:
            if filesystem.status(f"{staging_dir}/{slot}") is None:
                filesystem.move(source, f"{staging_dir}/{slot}", make_parents=False)

        if filesystem.is_directory(staging_dir):
            self._for_each(
                F.col("slot").isNotNull(),
                stage_source,
                F.concat("root", "source"),
                "slot",
            )
            filesystem.move(staging_dir, f"{self.folder}/parked")

    def finish(self) -> DataFrame:
        """Run all remaining steps and return the :meth:`outcomes`."""

        def move_to_target(current_path: str, target: str) -> None:
            if filesystem.status(current_path):
                filesystem.move(current_path, target)
            elif filesystem.status(target) is None:
                raise FileNotFoundError(
                    f"{current_path} has gone since its rename was planned"
                )

        if not filesystem.is_complete(filesystem.qualify(self.spark, self.folder)):
            self.vacate()
            staged_path = F.concat(F.lit(f"{self.folder}/parked/"), "slot")
            current_path = F.coalesce(staged_path, F.concat("root", "source"))
            self._for_each(
                F.col("outcome") == RENAMED,
                move_to_target,
                current_path,
                F.concat("root", "target"),
            )
            filesystem.write_bytes(f"{self.folder}/{SUCCESS_MARKER}", b"")
        return self.outcomes()

    def _plan(self) -> DataFrame:
        return self.spark.read.schema(_PLAN).parquet(
            globs.escape(f"{self.folder}/plan")
        )

    def _for_each(self, condition: Column, action, *columns: Column | str) -> None:
        for_each_row(
            _repartition_requests(self._plan().where(condition)).select(*columns),
            action,
        )


def _repartition_requests(requests: DataFrame) -> DataFrame:
    """Repartition for parallelism: request rows are small, but each blocks on file system I/O."""
    return requests.repartition(requests.sparkSession.sparkContext.defaultParallelism)


def _validate_requests(requests: DataFrame, root: str, journal: str) -> DataFrame:
    """Return ``source``, ``target``, ``outcome`` and ``is_wanted`` (the source is also a target)."""
    plan = materialize(_validate_individually(requests, root, journal))

    # First reject requests whose target will never be freed, so that they cause no conflicts.
    freed_paths = (
        _filter_pending(plan)
        .selectExpr("source AS target", "true AS is_leaving")
        .distinct()
    )
    plan = salted_join(plan, freed_paths, "target", spread_by="source", how="left")
    is_blocked = F.col("is_taken") & F.col("is_leaving").isNull()
    plan = materialize(_reject_where(plan, is_blocked, TARGET_EXISTS))

    conflicts = _find_conflicts(_filter_pending(plan)).withColumn(
        "clashes", F.lit(True)
    )
    plan = plan.join(conflicts, ["source", "target"], "left")
    plan = materialize(_reject_where(plan, F.col("clashes"), "conflict"))

    accepted = _find_unblocked(_filter_pending(plan))
    target_paths = accepted.selectExpr("target AS source", "true AS is_wanted")
    accepted = accepted.join(target_paths, "source", "left").fillna(False, "is_wanted")
    plan = plan.join(accepted, ["source", "target"], "left")
    plan = _reject_where(plan, F.col("is_wanted").isNull(), TARGET_EXISTS).fillna(
        RENAMED, "outcome"
    )
    return plan.select("source", "target", "outcome", "is_wanted")


def _filter_pending(plan: DataFrame) -> DataFrame:
    return plan.where(F.col("outcome").isNull())


def _reject_where(plan: DataFrame, condition: Column, outcome: str) -> DataFrame:
    return plan.withColumn("outcome", F.coalesce("outcome", F.when(condition, outcome)))


def _validate_individually(requests: DataFrame, root: str, journal: str) -> DataFrame:
    """Validate each request in isolation, and flag existing targets with ``is_taken``."""
    source = F.col("source")
    target = F.col("target")
    home = home_directory_column(requests.sparkSession, root)
    resolved = requests.select(
        paths.resolve_path(source, home), paths.resolve_path(target, home)
    )
    deduplicated = _repartition_requests(resolved.toDF("source", "target").distinct())
    sources = stat_paths(deduplicated, source, root).select(
        "source", "target", "exists"
    )

    def is_invalid(path: Column) -> Column:
        contains_journal = F.lit(f"{journal}/").startswith(
            F.concat(F.lit(root), path, F.lit("/"))
        )
        return path.isNull() | (path == "/") | contains_journal

    target_exists = F.col("depth").eqNullSafe(0)
    has_invalid_parent = (F.col("kind") == FILE) | paths.is_descendant(target, source)
    outcome = (
        F.when(is_invalid(source) | is_invalid(target), "invalid")
        .when(~F.col("exists"), "missing_source")
        .when(
            ~target_exists & (has_invalid_parent | ~paths.is_valid_path(target)),
            "bad_target",
        )
    )
    return find_nearest_entries(sources, target, root).select(
        "source", "target", outcome.alias("outcome"), target_exists.alias("is_taken")
    )


def _find_conflicts(requests: DataFrame) -> DataFrame:
    """Return requests with a duplicate source or target, or a path nested under a requested path."""
    request_paths = requests.select(
        F.struct("source", "target").alias("request"),
        F.posexplode(F.array("source", "target")).alias("role", "own"),
    )
    role_counts = F.array(*(F.count_if(F.col("role") == role) for role in (0, 1)))
    path_counts = request_paths.groupBy(F.col("own").alias("path")).agg(
        role_counts.alias("uses")
    )
    with_ancestors = request_paths.withColumn(
        "path", F.explode(paths.path_and_ancestors(F.col("own")))
    )
    return (
        salted_join(with_ancestors, path_counts, "path", spread_by="request")
        .where((F.col("path") != F.col("own")) | (F.col("uses")[F.col("role")] > 1))
        .select("request.*")
        .distinct()
    )


def _find_unblocked(requests: DataFrame) -> DataFrame:
    """Return the requests whose dependency chain ends in a free target or forms a cycle.

    Uses pointer jumping: each request points to the one it depends on, or to itself if its target
    is free. Each iteration drops requests with dangling pointers and doubles the distance covered
    by the rest, so a chain of length n takes O(log n) iterations.
    """
    pointer = (
        F.when(F.col("is_taken"), F.col("target"))
        .otherwise(F.col("source"))
        .alias("ahead")
    )
    edges = requests.select("source", "target", pointer)
    remaining, metrics = materialize_with_metrics(edges, n=F.count("*"))
    while True:
        next_edges = remaining.join(
            remaining.selectExpr("source AS ahead", "ahead AS further"), "ahead"
        )
        next_edges = next_edges.selectExpr("source", "target", "further AS ahead")
        previous, previous_metrics = remaining, metrics
        remaining, metrics = materialize_with_metrics(next_edges, n=F.count("*"))
        release(previous)
        if metrics == previous_metrics:
            return remaining.select("source", "target")
