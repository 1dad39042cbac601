"""Synthetic test documents and edge-case inputs that every operator must handle."""

from __future__ import annotations

import random
import string
import tracemalloc
from collections.abc import Callable, Iterable
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that the operators use for their own intermediate columns.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "id",
    "row_key",
    "node",
    "block",
    "order",
    "offset",
    "guess",
    "similarity",
    "odd.name",
)


def words(count: int, seed: int, alphabet: str = string.ascii_lowercase) -> list[str]:
    """Generate random words, with almost no overlap between seeds."""
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]


def random_text(
    word_count: int, seed: int, alphabet: str = string.ascii_lowercase
) -> str:
    return " ".join(words(word_count, seed, alphabet))


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame of long and string columns with at most three partitions."""
    arrow_types = {"long": pa.int64(), "string": pa.string()}
    arrow_schema = pa.schema(
        [
            (name, arrow_types[data_type])
            for name, data_type in map(str.split, schema.split(","))
        ]
    )
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table).coalesce(3)


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def preserves_conflicting_columns(rows: Iterable) -> bool:
    return all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)


def stored(data_dir: str, table_name: str) -> list[dict]:
    """Read a Parquet table from `data_dir` without Spark."""
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def uses_python_workers(rows: DataFrame) -> bool:
    plan = rows._jdf.queryExecution().executedPlan().toString()
    return any(
        node in plan for node in ("EvalPython", "InArrow", "InPandas", "ExistingRDD")
    )


def measure_peak_memory(func: Callable[..., Any], *args: Any) -> tuple[Any, int]:
    """Call `func` and return its result and peak Python memory usage in bytes."""
    tracemalloc.start()
    try:
        return func(*args), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if right not in components[left]:
            components[left] |= components[right]
            components.update(dict.fromkeys(components[right], components[left]))
    return {node: min(component) for node, component in components.items()}
