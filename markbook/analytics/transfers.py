"""Student transfers between schools and analysis of the resulting graph.

A student's main school in an academic year is the one where they took the most exams. A transfer
is a change of main school between two consecutive years.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from markbook.functions.dates import academic_year
from markbook.functions.measures import percentage
from markbook.operators.communities import detect_communities
from markbook.operators.joins import splittable_join
from markbook.operators.page_rank import page_rank
from markbook.operators.totals import aggregate_student_totals, with_academic_start_year
from markbook.scratch import materialize


def transfer_flows(
    facts: DataFrame, students: DataFrame, schools: DataFrame
) -> DataFrame:
    """Count transfers per school pair and arrival year, with their share of the source school's students."""
    transitions = materialize(
        _count_yearly_transitions(facts, students, schools), "yearly-paths"
    )
    enrolled_counts = transitions.groupBy("source", "first_year").agg(
        F.sum("student_count").alias("enrolled")
    )
    return (
        transitions.filter("source != target")
        .join(enrolled_counts, ["source", "first_year"])
        .select(
            F.col("source.school_code").alias("from_school"),
            F.col("target.school_code").alias("to_school"),
            academic_year(F.col("first_year") + 1).alias("academic_year"),
            "student_count",
            percentage(F.col("student_count"), F.col("enrolled")).alias("share_pct"),
        )
    )


def transfer_pagerank(
    facts: DataFrame, students: DataFrame, schools: DataFrame
) -> DataFrame:
    """Return each school's inbound and outbound transfer counts and its PageRank, scaled to a mean of 1."""
    edges = _build_transfer_edges(facts, students, schools)
    nodes = schools.selectExpr("school_sk AS node", "school_code")
    transfer_counts = (
        edges.selectExpr("target AS node", "weight AS arrived", "0L AS departed")
        .union(edges.selectExpr("source", "0L", "weight"))
        .groupBy("node")
        .agg(
            F.sum("arrived").alias("transfers_in"),
            F.sum("departed").alias("transfers_out"),
        )
    )
    return (
        nodes.join(page_rank(nodes, edges), "node")
        .join(transfer_counts, "node", "left")
        .fillna(0, ["transfers_in", "transfers_out"])
        .select("school_code", "transfers_in", "transfers_out", "score")
    )


def detect_catchment_areas(
    facts: DataFrame, students: DataFrame, schools: DataFrame
) -> DataFrame:
    """Assign each school a `catchment`: its transfer graph community, labelled by the smallest school code.

    The other columns describe the catchment: its school count, the transfers originating in it, and the
    count and percentage of those that stay within it. A school with no transfers forms its own catchment.
    """
    edges = _build_transfer_edges(facts, students, schools)
    nodes = schools.selectExpr("school_sk AS node", "school_code")
    members = materialize(
        nodes.join(detect_communities(nodes, edges), "node"), "catchments"
    )
    flows = (
        edges.join(members.selectExpr("node AS source", "community"), "source")
        .join(
            members.selectExpr("node AS target", "community AS destination"), "target"
        )
        .selectExpr(
            "community", "weight", "if(community = destination, weight, 0) AS contained"
        )
    )
    catchment_stats = (
        members.unionByName(flows, allowMissingColumns=True)
        .groupBy("community")
        .agg(
            F.min("school_code").alias("catchment"),
            F.count("school_code").alias("school_count"),
            F.zeroifnull(F.sum("weight")).alias("transfer_count"),
            F.zeroifnull(F.sum("contained")).alias("internal_transfers"),
        )
        .withColumn(
            "internal_pct",
            percentage(F.col("internal_transfers"), F.col("transfer_count")),
        )
    )
    return splittable_join(members, catchment_stats, ["community"]).drop(
        "community", "node"
    )


def _count_yearly_transitions(
    facts: DataFrame, students: DataFrame, schools: DataFrame
) -> DataFrame:
    """Count students by year, main school (`source`) and next year's main school (`target`, null if none)."""
    main_school = F.min_by(
        F.struct("school_code", "school_sk"),
        F.struct(-F.col("exam_count"), "school_code"),
    )
    window = Window.partitionBy("student_code").orderBy("first_year")
    is_active_next_year = F.lead("first_year").over(window) == F.col("first_year") + 1
    return (
        aggregate_student_totals(
            with_academic_start_year(facts), students, "school_sk", "first_year"
        )
        .join(schools, "school_sk")
        .groupBy("student_code", "first_year")
        .agg(main_school.alias("source"))
        .withColumn(
            "target", F.when(is_active_next_year, F.lead("source").over(window))
        )
        .groupBy("first_year", "source", "target")
        .agg(F.count("*").alias("student_count"))
    )


def _build_transfer_edges(
    facts: DataFrame, students: DataFrame, schools: DataFrame
) -> DataFrame:
    edges = (
        _count_yearly_transitions(facts, students, schools)
        .selectExpr(
            "source.school_sk AS source", "target.school_sk AS target", "student_count"
        )
        .filter("source != target")
        .groupBy("source", "target")
        .agg(F.sum("student_count").alias("weight"))
    )
    return materialize(edges, "transfer-links")
