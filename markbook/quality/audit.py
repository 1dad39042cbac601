"""Audit all star schema constraints in a single report."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markbook.functions.conditions import all_not_null
from markbook.loading.lookups import FOREIGN_KEYS, Dimensions
from markbook.quality.constraints import current_violations, validity_violations
from markbook.quality.rules import UNIQUE_COLUMNS, VALUE_RULES, satisfies_value_rules


def audit_star(facts: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return one row per table and rule, with a `violations` count and a `passed` flag.

    Fact values and foreign keys are checked in a single scan. Only the fact IDs are scanned again, because
    counting them together with the foreign keys would defeat partial aggregation before the shuffle.
    """
    students = dimensions.dim_student
    results = [
        _count_fact_violations(facts, dimensions),
        _count_violations(
            "dim_student",
            validity_violations(students),
            {"no overlapping versions": F.count("*")},
        ),
        _count_violations(
            "dim_student",
            current_violations(students),
            {"one current version": F.count("*")},
        ),
    ]
    for table, df in dimensions._asdict().items():
        violation_counts = {
            rule: F.count_if(condition)
            for rule, condition in _row_violation_conditions(df).items()
        }
        results.append(_count_violations(table, df, violation_counts))
    for table, df in {**dimensions._asdict(), "fact_grades": facts}.items():
        duplicate_counts = {
            f"unique {name}": F.count(name) - F.count_distinct(name)
            for name in UNIQUE_COLUMNS[table]
        }
        results.append(_count_violations(table, df, duplicate_counts))
    return reduce(DataFrame.union, results).withColumn(
        "passed", F.col("violations") == 0
    )


def _row_violation_conditions(df: DataFrame) -> dict[str, Column]:
    """Map each row-level rule to a condition that is true when the rule is violated."""
    value_violations = {
        f"legal {name}": ~satisfies_value_rules(name)
        for name in df.columns
        if name in VALUE_RULES
    }
    return {"no nulls": ~all_not_null(df.columns), **value_violations}


def _count_fact_violations(facts: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Count violations per rule via an anti-join on dimension keys. Row-level violations get an unmatched dummy key."""
    keys_by_rule = {
        rule: F.when(condition, 0)
        for rule, condition in _row_violation_conditions(facts).items()
    }
    keys_by_rule |= {f"known {key}": F.col(key) for key in FOREIGN_KEYS}
    dimension_keys = [
        keys_df.select(
            F.lit(f"known {key}").alias("rule"), F.col(key).cast("bigint").alias("key")
        )
        for key, keys_df in dimensions.key_values().items()
    ]
    unmatched_df = (
        facts.select(
            *(key.cast("bigint").alias(rule) for rule, key in keys_by_rule.items())
        )
        .unpivot([], list(keys_by_rule), "rule", "key")
        .filter("key IS NOT NULL")
        .groupBy("rule", "key")
        .count()
        .join(reduce(DataFrame.union, dimension_keys), ["rule", "key"], "left_anti")
    )
    count_exprs = {
        rule: F.sum(F.when(F.col("rule") == rule, F.col("count")))
        for rule in keys_by_rule
    }
    return _count_violations("fact_grades", unmatched_df, count_exprs)


def _count_violations(
    table: str, df: DataFrame, count_exprs: Mapping[str, Column]
) -> DataFrame:
    """Evaluate each rule's aggregate in a single pass and return one row per rule."""
    return (
        df.select(
            *(F.zeroifnull(expr).alias(rule) for rule, expr in count_exprs.items())
        )
        .unpivot([], list(count_exprs), "rule", "violations")
        .select(F.lit(table).alias("table_name"), "rule", "violations")
    )
