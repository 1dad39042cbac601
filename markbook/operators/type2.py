"""Set-based SCD Type 2 maintenance from snapshot files, with one row per version.

The result is equivalent to applying the rows sequentially, with each file applied atomically. A
row whose tracked values differ from its key's current version closes that version and inserts a
new one. A file is rejected if it would close a version before its start date or insert an invalid one.

Whether a file is rejected depends on which earlier files were rejected. To avoid a job per file,
each iteration validates all files against the previous iteration's rejections. A file's status is
final once all earlier statuses are, so the iterations converge to the sequential result: in one
iteration if all files are valid, and usually in two otherwise. Later iterations replay only keys
for which a file whose status changed inserts a version. Stored keys absent from the batch are skipped.

To mitigate key skew, each key's rows are split into segments by file and block of line IDs. Only
boundary rows are compared across segments, so no single task processes all rows of a hot key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from markbook.functions.conditions import first_matching_label
from markbook.functions.dates import OPEN_END_DATE
from markbook.operators.keys import fill_missing_keys
from markbook.operators.ordered import block_index, preceding_rows_window
from markbook.schemas import LOAD_ORDER
from markbook.scratch import materialize_and_measure


@dataclass(frozen=True)
class Scd2Config:
    """Keys and change-tracking rules for an SCD Type 2 dimension.

    Attributes:
        natural_key: The column that all versions of an entity share.
        surrogate_key: The column that identifies one version.
        tracked: The columns in which a change creates a new version.
        faults: Error conditions, keyed by name, that prevent a row from creating a version.
    """

    natural_key: str
    surrogate_key: str
    tracked: Sequence[str]
    faults: Mapping[str, Column]


class Scd2Changes(NamedTuple):
    """The changes produced by applying snapshot files to an SCD Type 2 dimension.

    Attributes:
        versions: Full rows of the inserted or closed versions, in the dimension's schema.
        files: One row per file that makes changes or is rejected: `file_id`, `versions_inserted`,
            `versions_closed`, and the `fault` and `fault_line_id` of its first invalid row.
    """

    versions: DataFrame
    files: DataFrame


def apply_snapshots(
    history: DataFrame, snapshots: DataFrame, versioning: Scd2Config
) -> Scd2Changes:
    """Compute the SCD Type 2 changes for a batch of snapshot rows.

    Args:
        history: The stored versions, with `valid_from`, `valid_to` and `is_current`.
        snapshots: Rows with `file_id`, `line_id`, the dimension's attributes and `valid_from` (the effective date).
        versioning: The dimension's keys and rules.
    """
    key = versioning.surrogate_key
    changes, errors = _validate_until_stable(
        _find_candidate_versions(history, snapshots, versioning), versioning
    )
    changes = fill_missing_keys(
        changes.select(key, *snapshots.columns, "_next_start", "_closes"),
        history,
        key,
        LOAD_ORDER,
    )
    validity_cols = {
        "valid_to": F.coalesce("_next_start", F.lit(OPEN_END_DATE)),
        "is_current": F.isnull("_next_start"),
    }
    file_summary = (
        changes.filter("is_new")
        .select("file_id", "_closes")
        .unionByName(errors.select(*LOAD_ORDER, "fault"), allowMissingColumns=True)
        .groupBy("file_id")
        .agg(
            F.count("_closes").alias("versions_inserted"),
            F.count_if("_closes").alias("versions_closed"),
            F.min_by("fault", "line_id").alias("fault"),
            F.min("line_id").alias("fault_line_id"),
        )
    )
    return Scd2Changes(
        changes.withColumns(validity_cols).select(*history.columns), file_summary
    )


def _find_candidate_versions(
    history: DataFrame, snapshots: DataFrame, versioning: Scd2Config
) -> DataFrame:
    """Return snapshot rows that may create a version, plus the stored current versions of their keys.

    Within a segment, a consecutive duplicate never creates a version and a changed row always does,
    so only the first two and the last deduplicated rows affect other segments. These boundary rows
    share the null `_scope` and sort after the stored version, which has a null `file_id`. All other
    rows are scoped to their own segment.
    """
    key = versioning.natural_key
    tracked_values = F.struct(*versioning.tracked)
    segment_cols = ["file_id", "_block"]
    segment_window = Window.partitionBy(key, *segment_cols).orderBy("line_id")
    window_cols = {
        "_place": F.row_number().over(segment_window),
        "_previous_day": F.lag("valid_from").over(segment_window),
        "_next_day": F.lead("valid_from").over(segment_window),
    }
    current_versions = history.filter("is_current").drop("valid_to", "is_current")
    matched_versions = current_versions.join(
        snapshots.select(key).distinct(), key, "left_semi"
    )
    return (
        snapshots.withColumn("_block", block_index("line_id"))
        .repartition(key, *segment_cols)
        .withColumn(
            "_repeats",
            tracked_values.eqNullSafe(F.lag(tracked_values).over(segment_window)),
        )
        .filter("NOT _repeats")
        .withColumns(window_cols)
        .withColumn(
            "_scope",
            F.when(
                F.expr("_place > 2 AND _next_day IS NOT NULL"), F.struct(*segment_cols)
            ),
        )
        .drop("_block", "_repeats")
        .unionByName(matched_versions, allowMissingColumns=True)
    )


def _validate_until_stable(
    candidates: DataFrame, versioning: Scd2Config
) -> tuple[DataFrame, DataFrame]:
    """Revalidate until the invalid files match the files that the iteration assumed were rejected.

    Returns the inserted or closed versions, each with its `_next_start` and `_closes` flag, and the
    invalid rows. Only the IDs of invalid files are collected to the driver.
    """
    key = versioning.natural_key
    invalid_file_ids = F.collect_set(F.when(F.isnotnull("fault"), F.col("file_id")))
    rejected_ids: set[int] = set()
    # The first iteration also materializes the candidates for reuse, as the rows with a null `_refused`.
    first_pass = _replay(candidates, rejected_ids, versioning).unionByName(
        candidates, allowMissingColumns=True
    )
    validated, metrics = materialize_and_measure(
        first_pass, "judged-versions", faulty=invalid_file_ids
    )
    candidates = validated.filter("_refused IS NULL").select(*candidates.columns)
    seen_versions = validated.filter("_refused IS NOT NULL")
    changes = validated.filter("NOT _refused AND fault IS NULL")
    while changed_ids := rejected_ids.symmetric_difference(metrics["faulty"]):
        rejected_ids = set(metrics["faulty"])
        affected_keys = seen_versions.filter(
            F.col("file_id").isin(changed_ids) & F.isnull("_scope")
        ).select(key)
        unchanged_errors = validated.filter("fault IS NOT NULL").join(
            affected_keys, key, "left_anti"
        )
        replayed = _replay(
            candidates.join(affected_keys, key, "left_semi"), rejected_ids, versioning
        )
        validated, metrics = materialize_and_measure(
            replayed.unionByName(unchanged_errors),
            "judged-versions",
            faulty=invalid_file_ids,
        )
        seen_versions = seen_versions.unionByName(validated)
        changes = changes.join(affected_keys, key, "left_anti").unionByName(
            validated.filter("NOT _refused AND fault IS NULL")
        )
    return changes, validated.filter("fault IS NOT NULL")


def _replay(
    candidates: DataFrame, refused: set[int], versioning: Scd2Config
) -> DataFrame:
    """Return the versions each file would insert or close, treating earlier files in `refused` as rejected."""
    partition_cols = [versioning.natural_key, "_scope"]
    load_window = Window.partitionBy(*partition_cols).orderBy(*LOAD_ORDER)
    same_file = F.lag("file_id").over(load_window) == F.col("file_id")

    def get_previous(value: Column) -> Column:
        """Return the previous row's value, skipping rejected files other than the current one."""
        last_accepted = F.last(
            F.when(~F.col("_refused"), value), ignorenulls=True
        ).over(preceding_rows_window(partition_cols, LOAD_ORDER))
        return F.when(same_file, F.lag(value).over(load_window)).otherwise(
            last_accepted
        )

    tracked_values = F.struct(*versioning.tracked)
    valid_from = F.col("valid_from")
    row_num = F.col("_place")
    previous_start = F.when(row_num > 2, F.col("_previous_day")).otherwise(
        get_previous(valid_from)
    )
    error = F.when(
        row_num.isNotNull(),
        first_matching_label(
            {"backdated_change": valid_from < previous_start, **versioning.faults}
        ),
    )
    next_accepted_start = F.lead(valid_from).over(
        Window.partitionBy(*partition_cols, "_refused").orderBy(*LOAD_ORDER)
    )
    return (
        candidates.withColumn(
            "_refused", F.coalesce(F.col("file_id").isin(refused), F.lit(False))
        )
        .withColumn(
            "_is_version",
            (row_num > 1) | ~tracked_values.eqNullSafe(get_previous(tracked_values)),
        )
        .filter("_is_version")
        .withColumns({"fault": error, "_closes": previous_start.isNotNull()})
        .withColumn("_next_start", F.coalesce("_next_day", next_accepted_start))
        .filter("file_id IS NOT NULL OR _next_start IS NOT NULL")
    )
