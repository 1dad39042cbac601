"""Detection of likely duplicate student registrations.

Two current registrations match if birth date and gender are equal and their trimmed, lowercased
names have an edit distance of at most one. Exact matches are first grouped into one name variant
(`spelling`), so fuzzy matching processes a single row for any number of exact duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markbook.functions.students import normalized_full_name
from markbook.operators.components import connected_components
from markbook.operators.joins import splittable_join
from markbook.operators.near_match import find_one_edit_pairs
from markbook.scratch import materialize

BLOCKING_KEYS = ("birth_date", "gender")
NAME_VARIANT_KEYS = [*BLOCKING_KEYS, "name"]

_CODES_PER_SALT = 256


def find_duplicate_pairs(students: DataFrame) -> DataFrame:
    """Return each matching pair of student codes once, with its `name_distance` (0 or 1).

    Name variants with many student codes are salted to spread pair generation across tasks.
    """
    registrations = _select_match_attributes(students)
    variants = _spellings(registrations).withColumn(
        "salts", F.ceil(F.col("codes") / _CODES_PER_SALT).cast("int")
    )
    exact_matches = variants.filter("codes > 1").selectExpr(
        "spelling AS id_a", "spelling AS id_b", "0 AS name_distance"
    )
    matches = exact_matches.union(
        _find_similar_names(variants).withColumn("name_distance", F.lit(1))
    )

    members = registrations.join(variants, NAME_VARIANT_KEYS)
    members_a = members.selectExpr(
        "spelling AS id_a",
        "pmod(hash(student_code), salts) AS salt",
        "student_code AS one",
    )
    members_b = members.selectExpr(
        "spelling AS id_b", "student_code AS other", "birth_date"
    )
    return (
        matches.join(variants.selectExpr("spelling AS id_a", "salts"), "id_a")
        .join(members_b, "id_b")
        .withColumn("salt", F.explode(F.sequence(F.lit(0), F.col("salts") - 1)))
        .join(members_a, ["id_a", "salt"])
        .filter("name_distance = 1 OR one < other")
        .selectExpr(
            "least(one, other) AS code_a",
            "greatest(one, other) AS code_b",
            "birth_date",
            "name_distance",
        )
    )


def find_duplicate_groups(students: DataFrame) -> DataFrame:
    """Return each matched student code with the smallest code and the size of its connected component."""
    registrations = _select_match_attributes(students)
    variants = _spellings(registrations)
    components = connected_components(_find_similar_names(variants)).withColumnRenamed(
        "node", "spelling"
    )
    grouped = variants.join(components, "spelling", "left").withColumn(
        "master_code", F.coalesce("root", "spelling")
    )
    group_sizes = (
        grouped.groupBy("master_code")
        .agg(F.sum("codes").alias("group_size"))
        .filter("group_size > 1")
    )
    return (
        splittable_join(grouped, group_sizes, ["master_code"])
        .join(registrations, NAME_VARIANT_KEYS)
        .select("student_code", "master_code", "group_size")
    )


def _select_match_attributes(students: DataFrame) -> DataFrame:
    return students.filter("is_current").select(
        "student_code", *BLOCKING_KEYS, normalized_full_name().alias("name")
    )


def _spellings(registrations: DataFrame) -> DataFrame:
    """Return one row per name variant, with its smallest student code (`spelling`) and code count (`codes`)."""
    by_variant = registrations.groupBy(*NAME_VARIANT_KEYS)
    return materialize(
        by_variant.agg(
            F.min("student_code").alias("spelling"), F.count("*").alias("codes")
        ),
        "names",
    )


def _find_similar_names(variants: DataFrame) -> DataFrame:
    return find_one_edit_pairs(variants, "spelling", "name", BLOCKING_KEYS)
