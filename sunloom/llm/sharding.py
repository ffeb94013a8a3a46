"""Sharding by weighted rendezvous hashing over regions, racks and shards, using only built-in expressions.

Each row is routed down the tree. At each level, every child gets an exponentially distributed score from
a hash of the row's key and the child's name, with its weight as the rate, and the lowest score wins. This selects
children in proportion to their weights, and rows move only into or out of a subtree whose weight has changed.

A location may be unassigned. A subtree with unassigned locations is penalised by the gap between the lowest
score of its occupied children and the lowest of all its children. As a result, adding a shard moves a
proportional share of every other shard's rows into it, and removing a shard moves only that shard's rows.
"""

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    floor,
    from_json,
    lit,
    log,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)

from sunloom.functions.draws import DEFAULT_SEED
from sunloom.llm.frames import with_hash_ordered_offsets
from sunloom.storage.workspace import save_table

_LEVELS = 3
_CHILDREN_SCHEMA = (
    "array<array<struct<node: int, name: string, weight: double, occupied: boolean>>>"
)

Path = tuple[str, ...]


@dataclass(frozen=True)
class ShardLocation:
    """A leaf of the tree, with its (region, rack, name) path, assigned shard if any, and weight."""

    path: Path
    shard: int | None
    weight: float = 1.0


class ShardTree:
    """A hierarchy of shard locations, grouped by rack and region.

    The weight of a rack or region is the sum of its locations' weights, unless ``pinned`` overrides it
    for that path. Changes below a pinned node do not move rows into or out of its subtree.
    """

    def __init__(
        self,
        locations: Sequence[ShardLocation],
        pinned: Mapping[Path, float] | None = None,
        seed: int = DEFAULT_SEED,
    ):
        self.places, self.seed = tuple(locations), seed
        self._below: dict[Path, list[ShardLocation]] = defaultdict(list)
        for location in self.places:
            for depth in range(_LEVELS + 1):
                self._below[location.path[:depth]].append(location)
        self._weights = {
            path: sum(location.weight for location in leaves)
            for path, leaves in self._below.items()
        }
        self._weights |= pinned or {}
        self._numbers = {path: node_id for node_id, path in enumerate(self._below)}
        if any(
            len(location.path) != _LEVELS or len(self._below[location.path]) > 1
            for location in self.places
        ):
            raise ValueError(
                "every place needs a path of its own: region, rack and name"
            )
        if (
            all(location.shard is None for location in self.places)
            or min(self._weights.values()) <= 0
        ):
            raise ValueError("a tree needs a shard, and positive weights")

    @classmethod
    def regular(
        cls, n_shards: int, racks_per_region: int = 2, shards_per_rack: int = 4
    ) -> "ShardTree":
        """Build a tree of equally weighted shards, numbered from 0, filling racks and regions in order."""
        shards_per_region = racks_per_region * shards_per_rack
        location_ids = range(-(-n_shards // shards_per_region) * shards_per_region)
        paths = [
            (
                f"region-{n // shards_per_region}",
                f"rack-{n // shards_per_rack}",
                f"place-{n}",
            )
            for n in location_ids
        ]
        return cls(
            [
                ShardLocation(path, n if n < n_shards else None)
                for n, path in enumerate(paths)
            ]
        )

    def shard_of(self, key: Column) -> Column:
        """Return the shard for a key. The result depends only on the key and the tree; null is a valid key."""
        children = self._children_table()

        def compute_score(child: Column) -> Column:
            uniform = (
                shiftrightunsigned(xxhash64(lit(self.seed), key, child["name"]), 12)
                + 0.5
            ) / 2**52
            return -log(uniform) / child.weight

        def select_child(node: Column, depth: int) -> Column:
            occupied = F.filter(children[node], lambda child: child.occupied)
            return array_min(
                transform(occupied, lambda child: build_candidate(child, depth + 1))
            )

        def build_candidate(child: Column, depth: int) -> Column:
            penalties = [
                when(child.node == node, compute_penalty(lit(node), depth))
                for node in self._partly_vacant(depth)
            ]
            return struct(
                (compute_score(child) + coalesce(*penalties, lit(0.0))).alias("time"),
                child.node.alias("node"),
            )

        def compute_penalty(node: Column, depth: int) -> Column:
            return select_child(node, depth).time - array_min(
                transform(children[node], compute_score)
            )

        node = lit(self._numbers[()])
        for depth in range(_LEVELS):
            node = select_child(node, depth).node
        return _nested_literal(
            [leaves[0].shard for leaves in self._below.values()], "array<int>"
        )[node]

    def _children_table(self) -> Column:
        """Build a lookup table of each node's children, indexed by node id."""
        table = [[] for _ in self._numbers]
        for path, node_id in self._numbers.items():
            if path:
                occupied = any(
                    location.shard is not None for location in self._below[path]
                )
                child = {
                    "node": node_id,
                    "name": "/".join(path),
                    "weight": self._weights[path],
                    "occupied": occupied,
                }
                table[self._numbers[path[:-1]]].append(child)
        return _nested_literal(table, _CHILDREN_SCHEMA)

    def _partly_vacant(self, depth: int) -> list[int]:
        return [
            self._numbers[path]
            for path, leaves in self._below.items()
            if len(path) == depth
            and len({location.shard is None for location in leaves}) == 2
        ]


def _nested_literal(value: list, schema: str) -> Column:
    """Build a nested literal that stays a single node in the query plan, regardless of tree size."""
    return from_json(lit(json.dumps(value)), schema)


def assign_shards(
    df: DataFrame, tree: ShardTree, key: str = "doc_id", row_id: str = "doc_id"
) -> DataFrame:
    """Add ``shard`` and ``slot`` columns, replacing any existing columns with those names.

    ``key`` is the shard key, so "text" would co-locate identical texts. Slots are contiguous 0-based row
    numbers within a shard, ordered by a seeded hash of ``row_id``; no task sorts an entire shard or key. Null
    keys and ids are valid, and rows with the same key and id get adjacent slots. Texts may be null,
    empty or of any length. Empty input produces empty output.
    """
    sharded = df.withColumn("shard", tree.shard_of(col(key)))
    sort_key = xxhash64(lit(tree.seed), col(row_id))
    return with_hash_ordered_offsets(sharded, "shard", sort_key, lit(1), "slot")


def write_shards(
    sharded: DataFrame, output_dir: str, rows_per_part: int = 100_000
) -> DataFrame:
    """Write sharded rows as Parquet, partitioned into ``shard=N`` directories, and return the table read back.

    Multiple tasks write each shard in parallel, each handling sorted ranges of ``rows_per_part`` slots.
    """
    repartitioned = sharded.repartition("shard", floor(col("slot") / rows_per_part))
    return save_table(
        repartitioned.sortWithinPartitions("shard", "slot"),
        output_dir,
        partition_by="shard",
    )
