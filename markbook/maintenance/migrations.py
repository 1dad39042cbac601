"""Schema migrations that upgrade a populated warehouse in place, each applied once and in order."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import functions as F

from markbook.functions.dates import term_key
from markbook.schemas import DIM_TERM, Columns
from markbook.sources.calendar import build_dim_term
from markbook.warehouse.store import Update, Warehouse

SCHEMA_HISTORY: Columns = {
    "version": "int",
    "description": "string",
    "applied_at": "timestamp",
}


class Migration(NamedTuple):
    """An upgrade from one schema version to the next."""

    description: str
    apply: Callable[[Update], None]


def _add_term_dimension(update: Update) -> None:
    dates, facts = update.tables("dim_date", "fact_grades")
    update.create("dim_term", DIM_TERM)
    update.append(
        "dim_term",
        build_dim_term(dates.select("date_sk").union(facts.select("exam_date_sk"))),
    )


def _add_term_key_to_facts(update: Update) -> None:
    update.add_column(
        "fact_grades", "term_sk", DIM_TERM["term_sk"], term_key("exam_date_sk")
    )


# A migration's version is its 1-based position in this list. Append new migrations at the end.
MIGRATIONS = (
    Migration(
        "Add dim_term for the calendar and all stored exams", _add_term_dimension
    ),
    Migration("Key every fact to its term", _add_term_key_to_facts),
)


def migrate(
    warehouse: Warehouse, migrations: Sequence[Migration] = MIGRATIONS
) -> list[str]:
    """Apply the migrations not yet recorded in `schema_history` and return their descriptions.

    Each migration commits atomically with its history entry, so a rerun resumes from the one that failed.
    """
    snapshot = warehouse.snapshot()
    current_version = (
        snapshot.table("schema_history").count() if "schema_history" in snapshot else 0
    )
    for version, (description, apply) in enumerate(
        migrations[current_version:], current_version + 1
    ):
        with warehouse.update() as update:
            apply(update)
            entry = update.spark.range(0, 1, 1, 1).select(
                F.lit(version), F.lit(description), F.lit(update.now)
            )
            update.create("schema_history", SCHEMA_HISTORY, staging=True)
            update.append("schema_history", entry.toDF(*SCHEMA_HISTORY))
    return [migration.description for migration in migrations[current_version:]]
