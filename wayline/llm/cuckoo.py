"""Sharded cuckoo filters (Fan et al., 2014) for membership tests on 128-bit keys, with support for deletion.

There are no false negatives, and the false positive rate is about 1 in 10,000. A key consists of two columns: `high`
determines the shard, and `low` determines the bucket and the 16-bit fingerprint.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.operators.frames import collect_aggregates
from wayline.sources.scratch import stage

KEY_COLUMNS = ["high", "low"]
BROADCAST_BYTES = 32 * 2**20

_SLOTS_PER_BUCKET = 4
_INITIAL_LOAD_FACTOR = 0.75
_MAX_KICKS = 500
_MIN_SHARDS = 64
_KEYS_PER_SHARD = 2**20
_SHARD_SCHEMA = "shard long, n_keys long, slots binary"


class CuckooFilter:
    """A single-shard filter with four fingerprints per bucket, where 0 marks an empty slot. Methods take key arrays."""

    def __init__(self, slots: bytes | bytearray):
        self.table = np.frombuffer(slots, "<u2").reshape(-1, _SLOTS_PER_BUCKET)

    @classmethod
    def of(cls, keys: np.ndarray) -> "CuckooFilter":
        """Build a filter from distinct keys, leaving spare capacity for later inserts."""
        n_buckets = (
            1
            << int(len(keys) / (_SLOTS_PER_BUCKET * _INITIAL_LOAD_FACTOR)).bit_length()
        )
        while not (
            cuckoo_filter := cls(bytearray(2 * _SLOTS_PER_BUCKET * n_buckets))
        ).insert(keys):
            n_buckets *= 2
        return cuckoo_filter

    def contains(self, keys: np.ndarray) -> np.ndarray:
        buckets, fingerprints = self._home(keys)
        return (
            self._holds(buckets, fingerprints)
            | self._holds(self._other(buckets, fingerprints), fingerprints)
        ).any(axis=1)

    def insert(self, keys: np.ndarray) -> bool:
        """Insert keys. Return False if the filter overflowed and must be rebuilt."""
        buckets, fingerprints = self._home(keys)
        rng = np.random.default_rng(0)
        for _ in range(_MAX_KICKS):
            if not len(fingerprints):
                break
            unique_buckets, first_idx = np.unique(buckets, return_index=True)
            is_empty = self.table[unique_buckets] == 0
            slot = np.where(
                is_empty.any(axis=1),
                is_empty.argmax(axis=1),
                rng.integers(_SLOTS_PER_BUCKET, size=len(unique_buckets)),
            )
            self.table[unique_buckets, slot], fingerprints[first_idx] = (
                fingerprints[first_idx],
                self.table[unique_buckets, slot],
            )
            buckets[first_idx] = self._other(unique_buckets, fingerprints[first_idx])
            buckets = buckets[fingerprints != 0]
            fingerprints = fingerprints[fingerprints != 0]
        return not len(fingerprints)

    def delete(self, keys: np.ndarray) -> None:
        """Delete previously inserted keys. Deleting a non-member could remove another key's fingerprint."""
        buckets, fingerprints = self._home(keys)
        while len(fingerprints):
            buckets = np.where(
                self._holds(buckets, fingerprints).any(axis=1),
                buckets,
                self._other(buckets, fingerprints),
            )
            unique_buckets, first_idx = np.unique(buckets, return_index=True)
            self.table[
                unique_buckets,
                self._holds(unique_buckets, fingerprints[first_idx]).argmax(axis=1),
            ] = 0
            buckets = np.delete(buckets, first_idx)
            fingerprints = np.delete(fingerprints, first_idx)

    def _home(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (keys >> 16) % len(self.table), np.maximum(keys.astype(np.uint16), 1)

    def _other(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return (buckets ^ (fingerprints.astype(np.int64) * 0x9E3779B1 >> 12 | 1)) % len(
            self.table
        )

    def _holds(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return self.table[buckets] == fingerprints[:, None]


@dataclass(frozen=True)
class ShardedFilter:
    """Cuckoo filters stored as rows of `shard`, `n_keys` and `slots`. A shard without a row is empty."""

    shards: DataFrame
    n_shards: int

    @classmethod
    def of(cls, members: DataFrame) -> "ShardedFilter":
        """Build filters from distinct keys, with enough shards for each to stay small until the key count doubles."""
        n_shards = max(_MIN_SHARDS, 2 * members.count() // _KEYS_PER_SHARD)
        return cls(stage(_build_shards(_assign_shards(members, n_shards))), n_shards)

    def updated(self, changes: DataFrame, members: DataFrame) -> "ShardedFilter":
        """Return a new filter with `changes` applied: insert the keys where `added` is true and delete the rest.

        `members` is the exact key set after the changes. It is read only to rebuild shards that exceed their capacity.
        """
        cogrouped = (
            _assign_shards(changes, self.n_shards)
            .groupBy("shard")
            .cogroup(self.shards.groupBy("shard"))
        )
        new_shards = stage(cogrouped.applyInArrow(_apply_shard_changes, _SHARD_SCHEMA))
        stats = collect_aggregates(
            new_shards,
            n_keys="coalesce(sum(n_keys), 0)",
            n_full="count_if(slots IS NULL)",
        )
        if stats["n_keys"] > self.n_shards * _KEYS_PER_SHARD:
            return ShardedFilter.of(members)
        if stats["n_full"]:
            rebuild_keys = _assign_shards(members, self.n_shards).join(
                new_shards.filter("slots IS NULL"), "shard", "left_semi"
            )
            new_shards = new_shards.filter("slots IS NOT NULL").union(
                stage(_build_shards(rebuild_keys))
            )
        return ShardedFilter(new_shards, self.n_shards)

    def screen(
        self, df: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
    ) -> DataFrame:
        """Return the rows whose key may be in the set.

        Filters totalling at most `broadcast_bytes` are broadcast to avoid shuffling the rows. Otherwise, the
        distinct keys are cogrouped with their shard, salted to bound the group size.
        """
        # Stage first: keys straight from a Python UDF would need a second worker per task, which executors keep alive.
        df = stage(df)
        if (
            collect_aggregates(self.shards, n_bytes="coalesce(sum(length(slots)), 0)")[
                "n_bytes"
            ]
            <= broadcast_bytes
        ):
            return self._screen_in_place(df)
        n_salts = df.count() // (self.n_shards * _KEYS_PER_SHARD) + 1
        salted_keys = (
            df.select(*KEY_COLUMNS)
            .distinct()
            .selectExpr("*", f"pmod(low, {n_salts}) AS portion")
        )
        probe_keys = _assign_shards(salted_keys, self.n_shards)
        replicated_shards = self.shards.selectExpr(
            "*", f"explode(sequence(0L, {n_salts - 1}L)) AS portion"
        )
        cogrouped = probe_keys.groupBy("shard", "portion").cogroup(
            replicated_shards.groupBy("shard", "portion")
        )
        return df.join(
            cogrouped.applyInArrow(_probe_shard, "high long, low long"),
            KEY_COLUMNS,
            "left_semi",
        )

    def _screen_in_place(self, df: DataFrame) -> DataFrame:
        n_shards = self.n_shards
        broadcast_shards = df.sparkSession.sparkContext.broadcast(
            {row.shard: row.slots for row in self.shards.collect()}
        )

        @F.arrow_udf("boolean")
        def might_contain(high: pa.Array, low: pa.Array) -> pa.Array:
            shard_ids = high.to_numpy() % n_shards
            keys = low.to_numpy()
            found = np.zeros(len(low), bool)
            for shard_id, slots in broadcast_shards.value.items():
                indices = np.flatnonzero(shard_ids == shard_id)
                found[indices] = CuckooFilter(slots).contains(keys[indices])
            return pa.array(found)

        return df.filter(might_contain(*KEY_COLUMNS))


def _assign_shards(keys: DataFrame, n_shards: int) -> DataFrame:
    return keys.selectExpr("*", f"pmod(high, {n_shards}) AS shard")


def _build_shards(sharded_keys: DataFrame) -> DataFrame:
    def build_shard(keys: pa.Table) -> pa.Table:
        return _build_shard_row(
            keys, len(keys), CuckooFilter.of(keys["low"].to_numpy()).table.tobytes()
        )

    return (
        sharded_keys.select("shard", "low")
        .groupBy("shard")
        .applyInArrow(build_shard, _SHARD_SCHEMA)
    )


def _apply_shard_changes(changes: pa.Table, stored: pa.Table) -> pa.Table:
    """Apply inserts and deletes to one shard and return its row, with null `slots` if it must be rebuilt."""
    if not len(changes):
        return stored
    if not len(stored):
        return _build_shard_row(changes, len(changes), None)
    keys = changes["low"].to_numpy()
    is_insert = changes["added"].to_numpy()
    shard = CuckooFilter(bytearray(stored["slots"][0].as_py()))
    shard.delete(keys[~is_insert])
    n_keys = stored["n_keys"][0].as_py() + is_insert.sum() - (~is_insert).sum()
    return _build_shard_row(
        changes,
        n_keys,
        shard.table.tobytes() if shard.insert(keys[is_insert]) else None,
    )


def _probe_shard(asked: pa.Table, stored: pa.Table) -> pa.Table:
    if not len(stored) or not len(asked):
        return asked.select(KEY_COLUMNS).slice(0, 0)
    return asked.select(KEY_COLUMNS).filter(
        CuckooFilter(stored["slots"][0].as_py()).contains(asked["low"].to_numpy())
    )


def _build_shard_row(keys: pa.Table, n_keys: int, slots: bytes | None) -> pa.Table:
    return pa.table(
        {
            "shard": keys["shard"][:1],
            "n_keys": [n_keys],
            "slots": pa.array([slots], pa.binary()),
        }
    )
