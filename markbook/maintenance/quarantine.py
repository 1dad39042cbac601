"""Quarantine rejected rows with a reason instead of dropping them silently.

The quarantine tables are append-only: each run adds rows with its own `quarantined_at` timestamp.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markbook.functions.conditions import all_not_null, first_matching_label
from markbook.functions.dates import term_key
from markbook.loading.grades import UNRESOLVED_REASONS, unresolved_lines
from markbook.loading.loaders import read_dimensions
from markbook.loading.lookups import FOREIGN_KEYS, Dimensions
from markbook.operators.joins import splittable_join
from markbook.operators.keys import stored_keys
from markbook.operators.ordered import mark_first
from markbook.quality.rules import satisfies_value_rules
from markbook.schemas import FACT_GRADES, GRADE_FEED, Columns
from markbook.scratch import materialize
from markbook.warehouse.store import Update

QUARANTINED_FACTS: Columns = {
    **FACT_GRADES,
    "outcome": "string",
    "quarantined_at": "timestamp",
}
QUARANTINED_LINES: Columns = {
    "line_id": "bigint",
    "file_id": "bigint",
    **dict.fromkeys(GRADE_FEED.fields, "string"),
    **dict.fromkeys(UNRESOLVED_REASONS, "boolean"),
    "quarantined_at": "timestamp",
}


def quarantine_unresolved(update: Update, grade_lines: DataFrame) -> int:
    """Append the raw lines that a load would drop to `quarantined_lines` and return the row count."""
    update.create("quarantined_lines", QUARANTINED_LINES, staging=True)
    unresolved = unresolved_lines(grade_lines, read_dimensions(update))
    return update.append(
        "quarantined_lines", unresolved.withColumn("quarantined_at", F.lit(update.now))
    )


def promote_staged(update: Update, staged: DataFrame) -> DataFrame:
    """Append new, valid staged facts to `fact_grades` and the rest to `quarantined_facts`. Return all outcomes."""
    outcomes = materialize(
        staged_outcomes(staged, update.table("fact_grades"), read_dimensions(update)),
        "staged-outcomes",
    )
    is_inserted = F.col("outcome") == "inserted"
    update.append(
        "fact_grades",
        outcomes.filter(is_inserted).withColumn("term_sk", term_key("exam_date_sk")),
    )
    update.create("quarantined_facts", QUARANTINED_FACTS, staging=True)
    update.append(
        "quarantined_facts",
        outcomes.filter(~is_inserted).withColumn("quarantined_at", F.lit(update.now)),
    )
    return outcomes


def staged_outcomes(
    staged: DataFrame, existing: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Label each staged fact with an `outcome`: its first failed check, otherwise inserted or duplicate.

    Valid rows are deduplicated by `grade_id`, keeping the earliest loaded. The other columns break ties.
    """
    joined = staged
    for key, key_values in {
        **dimensions.key_values(),
        "grade_id": stored_keys(staged, existing, "grade_id"),
    }.items():
        joined = splittable_join(
            joined, key_values.withColumn(f"found_{key}", F.lit(True)), [key], "left"
        )
    rejection_rules = {
        "null_value": ~all_not_null(FACT_GRADES),
        "illegal_value": ~satisfies_value_rules(*FACT_GRADES),
        "unknown_key": ~all_not_null(f"found_{key}" for key in FOREIGN_KEYS),
        "already_stored": F.col("found_grade_id"),
    }
    validated = joined.select(
        *FACT_GRADES, first_matching_label(rejection_rules).alias("fault")
    )
    order_by = [
        "loaded_at",
        *(column for column in FACT_GRADES if column not in ("grade_id", "loaded_at")),
    ]
    outcome = F.coalesce(
        "fault", F.when(F.col("is_first"), "inserted").otherwise("duplicate")
    )
    return mark_first(validated, ["grade_id", "fault"], order_by, "is_first").select(
        *FACT_GRADES, outcome.alias("outcome")
    )
