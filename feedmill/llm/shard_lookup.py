"""Distributed key counting and lookup against a sharded count filter, which never has to fit on one machine.

Each batch of texts sends each shard its distinct fingerprints, sorted and delta-encoded at about three bytes each.
The same record both counts a fingerprint and requests its level. Responses preserve request order, so they can omit
the fingerprints.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from feedmill.llm.buckets import BucketShuffle
from feedmill.llm.count_filter import FINGERPRINT_DTYPE, CountFilter, get_shard_index
from feedmill.llm.texts import find_run_starts


@dataclass(frozen=True)
class ShardLookup:
    n_shards: int
    n_batches: int = 1

    @property
    def to_shards(self) -> BucketShuffle:
        return BucketShuffle(
            self.n_shards,
            (
                ("batch", "<i8"),
                ("first", "?"),
                ("count", "<u4"),
                ("gap", FINGERPRINT_DTYPE.str),
            ),
        )

    @property
    def to_batches(self) -> BucketShuffle:
        return BucketShuffle(
            self.n_batches, (("batch", "<i8"), ("shard", "<u4"), ("level", "u1"))
        )

    def addresses(self, keys: np.ndarray) -> np.ndarray:
        """Pack each key's shard index and fingerprint into a 64-bit address."""
        return (
            get_shard_index(keys, self.n_shards).astype(np.uint64) << 32
            | keys & 0xFFFFFFFF
        )

    def ask(
        self, batch_id: int, addresses: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        """Build request packets for :attr:`to_shards`. Addresses must be distinct and in ascending order."""
        shards = addresses >> 32
        fingerprints = addresses.astype(FINGERPRINT_DTYPE)
        is_first = np.zeros(len(addresses), bool)
        is_first[find_run_starts(shards)] = True
        deltas = np.where(
            is_first, fingerprints, fingerprints - np.roll(fingerprints, 1)
        )
        return self.to_shards.pack(
            shards, batch=batch_id, first=is_first, count=counts, gap=deltas
        )

    def answer(self, requests: np.ndarray, shard: CountFilter) -> pa.RecordBatch:
        """Build response packets for :attr:`to_batches` from the requests received by one shard."""
        levels = shard.levels(decode_fingerprints(requests).astype(np.uint64))
        batch_ids = requests["batch"]
        return self.to_batches.pack(
            batch_ids % self.n_batches,
            batch=batch_ids,
            shard=requests["bucket"],
            level=levels,
        )


def decode_fingerprints(requests: np.ndarray) -> np.ndarray:
    """Decode the fingerprints that :meth:`ShardLookup.ask` delta-encoded."""
    prefix_sums = np.cumsum(requests["gap"], dtype=FINGERPRINT_DTYPE)
    run_starts = np.flatnonzero(requests["first"])
    return prefix_sums - (prefix_sums[run_starts] - requests["gap"][run_starts]).repeat(
        np.diff(run_starts, append=len(requests))
    )


def decode_levels(responses: np.ndarray, batch_id: int) -> np.ndarray:
    """Return the levels requested by one batch, in address order."""
    in_batch = responses["batch"] == batch_id
    return responses["level"][in_batch][
        np.argsort(responses["shard"][in_batch], kind="stable")
    ]


def map_levels_to_addresses(levels: np.ndarray, addresses: np.ndarray) -> np.ndarray:
    """Return the level of each address, given the levels of the distinct addresses in ascending address order."""
    order = np.argsort(addresses)
    address_levels = np.empty(len(addresses), np.uint8)
    sorted_addresses = addresses[order]
    dense_ranks = np.zeros(len(addresses), np.uint32)
    np.cumsum(
        sorted_addresses[1:] != sorted_addresses[:-1],
        dtype=np.uint32,
        out=dense_ranks[1:],
    )
    address_levels[order] = levels[dense_ranks]
    return address_levels
