"""Sharding by weighted rendezvous hashing over regions, racks and shards (based on CRUSH; Weil et al., 2006).

Each key is routed down the tree. At each level, every child draws an exponential arrival time from a hash
of the key and its own name, with a rate equal to its weight, and the child with the minimum time is selected.
Selection is therefore proportional to weight, and changing a shard's weight moves rows only into, out of or
within the subtrees that contain it.

A shard may be planned but out of service. Its ancestors then use the arrival time of their earliest
in-service shard. The exponential distribution is memoryless, so the proportions stay exact, and enabling
or disabling a shard moves rows only to or from that shard, never between the others.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from markbook.llm.rows import MAX_BROADCAST_ROWS

_LEVEL_TABLE_TYPE = "array<array<struct<name: string, weight: double, place: int>>>"


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree. The weight of a rack or region is the sum of its shards' weights."""

    number: int
    region: str
    rack: str
    weight: float = 1.0
    in_service: bool = True


def build_uniform_layout(
    count: int, racks_per_region: int = 3, shards_per_rack: int = 4
) -> list[Shard]:
    """Build `count` equally weighted shards numbered from 0, padding the last region with out-of-service shards.

    For any count, adding one shard therefore moves rows only into the new shard.
    """
    region_size = racks_per_region * shards_per_rack
    return [
        Shard(
            number,
            f"region-{number // region_size}",
            f"rack-{number // shards_per_rack}",
            1.0,
            number < count,
        )
        for number in range(math.ceil(count / region_size) * region_size)
    ]


def shard_for_key(key: Column, layout: Sequence[Shard]) -> Column:
    """Return the shard number for a key. Keys are cast to string, and null is a valid key."""
    if not any(shard.in_service for shard in layout) or any(
        shard.weight <= 0 for shard in layout
    ):
        raise ValueError("A layout needs positive weights and a shard in service.")
    if len({shard.number for shard in layout}) < len(layout):
        raise ValueError("Shard numbers must be unique.")
    key = key.cast("string")
    level, index = [_Subtree((), tuple(layout))], F.lit(0)
    for _ in ("region", "rack", "shard"):
        level, index = _select_child(key, level, index)
    return _nested_literal([leaf.shards[0].number for leaf in level], "array<int>")[
        index
    ]


def assign_shards(
    df: DataFrame,
    layout: Sequence[Shard],
    key: str = "doc_id",
    tie_breakers: Sequence[str] = (),
    blocks_per_shard: int = 1024,
) -> DataFrame:
    """Add `shard` and `slot`, a consecutive zero-based position in the shard's pseudo-random order.

    A slot is the row's index within its hash block plus the sizes of the preceding blocks, so no task sorts a
    whole shard. Rows with the same key, including null, share a shard and get distinct slots; `tie_breakers`
    determine their order and distribute them across blocks. Empty input gives empty output. Existing `shard`
    and `slot` columns are replaced, and all other columns are preserved.
    """
    df = df.drop("shard", "slot")
    assigned = df.select(
        F.struct("*").alias("row"),
        F.struct(key, *tie_breakers).alias("order"),
        shard_for_key(F.col(key), layout).alias("shard"),
        F.pmod(F.xxhash64(key, *tie_breakers), F.lit(blocks_per_shard)).alias("block"),
    )
    preceding_blocks = (
        Window.partitionBy("shard")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        assigned.groupBy("shard", "block")
        .count()
        .select(
            "shard",
            "block",
            F.zeroifnull(F.sum("count").over(preceding_blocks)).alias("offset"),
        )
    )
    if len(layout) * blocks_per_shard <= MAX_BROADCAST_ROWS:
        offsets = F.broadcast(offsets)
    row_number = F.row_number().over(
        Window.partitionBy("shard", "block").orderBy("order")
    )
    slot = F.col("offset") + row_number - 1
    return assigned.join(offsets, ["shard", "block"]).select(
        "row.*", "shard", slot.alias("slot")
    )


def write_shards(
    sharded: DataFrame, output_dir: str, slots_per_file: int = 100_000
) -> None:
    """Write `assign_shards` output to a new directory as Parquet files, partitioned by shard and sorted by slot."""
    (
        sharded.repartition("shard", F.floor(F.col("slot") / slots_per_file))
        .sortWithinPartitions("shard", "slot")
        .write.option("maxRecordsPerFile", slots_per_file)
        .partitionBy("shard")
        .parquet(output_dir)
    )


@dataclass(frozen=True)
class _Subtree:
    path: tuple[str | int, ...]
    shards: tuple[Shard, ...]

    @property
    def name(self) -> str:
        return json.dumps(self.path)

    @property
    def weight(self) -> float:
        return math.fsum(shard.weight for shard in self.shards)

    @property
    def serves(self) -> bool:
        return any(shard.in_service for shard in self.shards)

    @property
    def has_vacancy(self) -> bool:
        return not all(shard.in_service for shard in self.shards)

    def children(self) -> list[_Subtree]:
        groups = defaultdict(list)
        for shard in self.shards:
            groups[
                (shard.region, shard.rack, shard.number)[: len(self.path) + 1]
            ].append(shard)
        return [_Subtree(path, tuple(groups[path])) for path in sorted(groups)]


def _select_child(
    key: Column, parents: list[_Subtree], parent_index: Column
) -> tuple[list[_Subtree], Column]:
    """Return the next tree level and the index within it of the child selected under `parents[parent_index]`."""
    level, table = [], []
    for subtree in parents:
        active_children = [child for child in subtree.children() if child.serves]
        indexed = enumerate(active_children, len(level))
        table.append(
            [
                {"name": child.name, "weight": child.weight, "place": index}
                for index, child in indexed
            ]
        )
        level += active_children

    def draw_arrival_time(child: Column) -> Column:
        delays = (
            F.when(child["place"] == i, _out_of_service_delay(key, node))
            for i, node in enumerate(level)
            if node.has_vacancy
        )
        arrival_time = _exponential_draw(
            key, child["name"], child["weight"]
        ) + F.coalesce(*delays, F.lit(0.0))
        return F.struct(arrival_time.alias("time"), child["place"].alias("place"))

    return (
        level,
        F.array_min(
            F.transform(
                _nested_literal(table, _LEVEL_TABLE_TYPE)[parent_index],
                draw_arrival_time,
            )
        )["place"],
    )


def _out_of_service_delay(key: Column, subtree: _Subtree) -> Column:
    """Return the arrival time of a subtree's earliest in-service shard minus that of its earliest planned shard."""
    if not subtree.has_vacancy:
        return F.lit(0.0)
    draws = [
        (child, _exponential_draw(key, F.lit(child.name), F.lit(child.weight)))
        for child in subtree.children()
    ]
    in_service_times = [
        draw + _out_of_service_delay(key, child)
        for child, draw in draws
        if child.serves
    ]
    return F.array_min(F.array(in_service_times)) - F.array_min(
        F.array([draw for _, draw in draws])
    )


def _exponential_draw(key: Column, name: Column, weight: Column) -> Column:
    uniform = (F.shiftrightunsigned(F.xxhash64(key, name), 12) + 0.5) / float(1 << 52)
    return -F.log(uniform) / weight


def _nested_literal(value: list, schema: str) -> Column:
    """Build a nested literal as a single expression, regardless of the number of shards."""
    return F.from_json(F.lit(json.dumps(value)), schema)
