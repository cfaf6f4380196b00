"""A merge-on-read Parquet table whose upsert cost scales with the update size, not the table size.

Each update is a numbered directory, ROOT/NNNNNNNNNN-delta, committed by Spark's _SUCCESS marker.
Keyed tables read each key's row from the newest directory that contains it, and are periodically compacted
into a snapshot. Append-only tables use tiered compaction, merging deltas into packs and packs into larger
packs, so the live directory count and write amplification grow logarithmically with the number of updates.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.plans.ordering import latest_per_key
from staylens.sources import files

DELTA, SNAPSHOT = 0, math.inf
TIER_NAMES = {DELTA: "delta", SNAPSHOT: "snapshot"}
# Maximum number of keys pushed down to a scan as an IN list.
MAX_IN_LIST_KEYS = 200


class Part(NamedTuple):
    """A directory that supersedes lower-tier parts up to its number. Snapshots also supersede older snapshots."""

    number: int
    tier: float

    @classmethod
    def named(cls, name: str) -> "Part":
        number, suffix = name.split("-")
        tiers_by_name = {tier_name: tier for tier, tier_name in TIER_NAMES.items()}
        return cls(
            int(number),
            (
                tiers_by_name[suffix]
                if suffix in tiers_by_name
                else int(suffix.removeprefix("pack"))
            ),
        )

    @property
    def name(self) -> str:
        return f"{self.number:010d}-{TIER_NAMES.get(self.tier, f'pack{self.tier}')}"


def build_pushdown_filter(df: DataFrame, column: str) -> Column:
    """Build an IN or range predicate for Parquet pushdown that covers every non-null `column` value in `df`."""
    values_df = df.select(column).dropna()
    distinct_values = [
        row[0] for row in values_df.distinct().take(MAX_IN_LIST_KEYS + 1)
    ]
    if len(distinct_values) <= MAX_IN_LIST_KEYS:
        return F.col(column).isin(distinct_values)
    return F.col(column).between(*values_df.agg(F.min(column), F.max(column)).first())


@dataclass(frozen=True)
class UpsertTable:
    """A single-writer table stored under `root`. Without a `key`, it is append-only.

    Compacted parts are sorted by `clustered_by`, or else by the key, so filters on those columns skip most files.
    """

    spark: SparkSession
    root: str
    schema: str
    key: Sequence[str] = ()
    deltas_per_snapshot: int = 32
    clustered_by: Sequence[str] = ()
    _written: set[str] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    def _folder(self, part: Part) -> str:
        return f"{self.root}/{part.name}"

    def _parts(self) -> list[Part]:
        markers = files.glob_paths(self.spark, f"{self.root}/[0-9]*-*/_SUCCESS")
        return sorted(Part.named(marker.split("/")[-2]) for marker in markers)

    def live(self) -> list[Part]:
        """Return the parts that have not been superseded, newest first."""
        live_parts: list[Part] = []
        for part in reversed(self._parts()):
            if not live_parts or SNAPSHOT > live_parts[-1].tier <= part.tier:
                live_parts.append(part)
        return live_parts

    def _load(self, parts: list[Part]) -> DataFrame:
        return self.spark.read.schema(f"{self.schema}, _update bigint").parquet(
            *map(self._folder, parts)
        )

    def _store(self, df: DataFrame, part: Part) -> None:
        versioned_df = df.withColumn("_update", F.lit(part.number).cast("long"))
        versioned_df.write.mode("overwrite").parquet(self._folder(part))
        self._written.add(self._folder(part))

    def _clustered(self, df: DataFrame) -> DataFrame:
        sort_cols = self.clustered_by or self.key
        return df.orderBy(*sort_cols) if sort_cols else df.hint("rebalance")

    def last_update(self) -> int:
        """Return the number of the last committed update, or -1 if there is none."""
        return max((part.number for part in self._parts()), default=-1)

    def start(self, df: DataFrame) -> None:
        """Write the initial snapshot as update 0, unless the table already exists."""
        if self.last_update() < 0:
            self._store(self._clustered(df), Part(0, SNAPSHOT))

    def upsert(self, df: DataFrame, update_number: int | None = None) -> None:
        """Write rows with unique keys as the given update (by default the next one), then compact if needed.

        An update number that is already committed is skipped, so replaying a batch is idempotent.
        """
        last_committed = self.last_update()
        update_number = last_committed + 1 if update_number is None else update_number
        if update_number > last_committed:
            self._store(df, Part(update_number, DELTA))
        tier, compaction_threshold = DELTA, max(self.deltas_per_snapshot, 2)
        while (
            len(tier_parts := [part for part in self.live() if part.tier == tier])
            >= compaction_threshold
        ):
            if tier == DELTA:
                self._retire()
            tier = SNAPSHOT if self.key else tier + 1
            compacted_df = self.read() if self.key else self._load(tier_parts)
            self._store(self._clustered(compacted_df), Part(tier_parts[0].number, tier))

    def _retire(self) -> None:
        """Delete superseded parts written by this instance. Readers have had one compaction cycle to finish."""
        for part_dir in self._written.intersection(self.superseded()):
            fs, hadoop_path = files.resolve_hadoop_path(self.spark, part_dir)
            fs.delete(hadoop_path, True)
            self._written.remove(part_dir)

    def read(self) -> DataFrame:
        """Return the current rows. Only the deltas are sorted; the snapshot is anti-joined on their keys."""
        live_parts = self.live()
        df = self._load([part for part in live_parts if part.tier == SNAPSHOT])
        if incremental_parts := [part for part in live_parts if part.tier < SNAPSHOT]:
            updates_df = self._load(incremental_parts)
            if self.key:
                df = df.join(updates_df.select(*self.key), list(self.key), "left_anti")
                updates_df = latest_per_key(updates_df, self.key, ["_update"])
            df = updates_df.unionByName(df)
        return df.drop("_update")

    def superseded(self) -> list[str]:
        """Return the directories of superseded parts. Those from earlier runs are left to a retention job."""
        live_parts = self.live()
        return [self._folder(part) for part in self._parts() if part not in live_parts]
