"""Hamming distance self-join of 64-bit fingerprints, using the generalised pigeonhole principle.

The bits are split into m parts, each with a threshold of at least -1, such that the thresholds sum
to ``distance - m + 1``. Any fingerprint within the distance is then within the threshold on at
least one part; parts with threshold -1 are skipped. Thresholds are chosen per fingerprint by
dynamic programming on estimated candidate counts, which avoids parts with low selectivity.
See Qin et al., "GPH: Similarity Search in Hamming Space" (2018). The estimates affect only
performance, not results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.plans.scratch import materialize

FINGERPRINT_BITS = 64
HISTOGRAM_BITS = 11
ROWS_PER_SHARD = 1024

BitGroup = Sequence[int]


def find_hamming_pairs(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Return each pair ``(high, low)`` that differs in at most ``distance`` bits, exactly once.

    ``fingerprints`` must be materialized, with distinct values in the ``fingerprint`` column. To
    limit skew, index buckets larger than ``ROWS_PER_SHARD`` are sharded, and every shard is probed.
    """
    if not 0 <= distance < FINGERPRINT_BITS:
        raise ValueError(f"the distance must be from 0 to {FINGERPRINT_BITS - 1}")
    count = fingerprints.count()
    cooccurrences = _aggregate_counts(
        fingerprints, _count_bit_cooccurrences, (FINGERPRINT_BITS, FINGERPRINT_BITS)
    )
    parts = group_bits(cooccurrences, count, _part_count(count, distance))
    shape = (sum(len(_split_bit_group(part)) for part in parts), 1 << HISTOGRAM_BITS)
    histograms = _aggregate_counts(
        fingerprints, lambda values: _build_histograms(values, parts), shape
    )

    @F.arrow_udf("array<int>")
    def choose_thresholds(values: pa.Array) -> pa.Array:
        costs = estimate_costs(values.to_numpy(), parts, histograms, distance)
        thresholds = allocate_thresholds(costs).astype(np.int32)
        offsets = np.arange(0, thresholds.size + 1, len(parts))
        return pa.ListArray.from_arrays(offsets, thresholds.ravel())

    high, low = F.col("high"), F.col("low")
    masks = _long_array_literal([_build_bitmask(part) for part in parts])
    index = fingerprints.select(
        F.col("fingerprint").alias("low"), F.posexplode(masks).alias("part", "mask")
    ).select("low", "part", low.bitwiseAND(F.col("mask")).alias("key"))
    probes = _generate_probe_keys(
        fingerprints.select("fingerprint", choose_thresholds("fingerprint")),
        parts,
        distance,
    )

    shard_count = F.ceil(F.count("*") / ROWS_PER_SHARD).alias("shards")
    skewed_buckets = materialize(
        index.groupBy("part", "key").agg(shard_count).filter(F.col("shards") > 1)
    )
    index, probes = (
        df.join(skewed_buckets, ["part", "key"], "left").fillna(1, "shards")
        for df in (index, probes)
    )
    index = index.select(
        "low", "part", "key", F.pmod(F.xxhash64(low), "shards").alias("shard")
    )
    probes = probes.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    )

    diff_bits = high.bitwiseXOR(low)
    is_match = (high > low) & (F.bit_count(diff_bits) <= distance)
    for earlier_part in range(len(parts) - 1):
        exceeds_threshold = (
            F.bit_count(diff_bits.bitwiseAND(masks[earlier_part]))
            > F.col("thresholds")[earlier_part]
        )
        is_match &= (F.col("part") <= earlier_part) | exceeds_threshold
    return (
        probes.join(index, ["part", "key", "shard"])
        .filter(is_match)
        .select("high", "low")
    )


def group_bits(
    cooccurrences: np.ndarray, count: int, part_count: int
) -> list[BitGroup]:
    """Split the bits into evenly sized parts, greedily adding the most correlated unassigned bit.

    With correlated bits in one part, a fingerprint's key tends to be frequent in that part and
    rare in the others, which uneven thresholds can exploit.
    """
    joint_probs = cooccurrences / max(count, 1)
    bit_probs = np.diag(joint_probs)
    stddev = np.sqrt(bit_probs * (1 - bit_probs)) + 1e-9
    correlation = np.abs(joint_probs - np.outer(bit_probs, bit_probs)) / np.outer(
        stddev, stddev
    )
    unassigned = list(range(FINGERPRINT_BITS))
    parts = []
    for size in map(len, np.array_split(unassigned, part_count)):
        part: list[int] = []
        while len(part) < size:
            affinity = correlation[np.ix_(unassigned, part or unassigned)].sum(axis=1)
            part.append(unassigned.pop(int(affinity.argmax())))
        parts.append(part)
    return parts


def estimate_costs(
    values: np.ndarray, parts: Sequence[BitGroup], histograms: np.ndarray, distance: int
) -> np.ndarray:
    """Return key lookups plus expected candidates, indexed by ``[part, threshold + 1, value]``.

    Each chunk of a part has an exact histogram, and the chunks are assumed to be independent.
    """
    count = max(histograms[0].sum(), 1)
    distributions = iter(histograms / count)
    costs = np.zeros((len(parts), distance + 2, len(values)))
    for part_index, part in enumerate(parts):
        part_probs = np.eye(distance + 1, 1)
        for chunk in _split_bit_group(part):
            chunk_probs = _histogram_mass_by_distance(
                next(distributions), len(chunk), distance
            )[:, _extract_bits(values, chunk)]
            part_probs = np.array(
                [
                    sum(part_probs[e] * chunk_probs[d - e] for e in range(d + 1))
                    for d in range(distance + 1)
                ]
            )
        lookups = np.array([[comb(len(part), d)] for d in range(distance + 1)], float)
        costs[part_index, 1:] = np.cumsum(lookups + count * part_probs, axis=0)
    return costs


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return minimum-cost thresholds under the pigeonhole constraint, indexed by ``[value, part]``.

    A part with threshold t uses t + 1 units, and the units must sum to distance + 1.
    ``min_costs[u]`` is the minimum cost of allocating u units to the parts processed so far.
    """
    part_count, option_count, value_count = costs.shape
    min_costs, backpointers = costs[0], []
    for cost in costs[1:]:
        splits = [
            min_costs[units::-1] + cost[: units + 1] for units in range(option_count)
        ]
        backpointers.append(np.array([split.argmin(axis=0) for split in splits]))
        min_costs = np.array([split.min(axis=0) for split in splits])
    units = np.empty((value_count, part_count), np.int64)
    remaining = np.full(value_count, option_count - 1)
    for part in range(part_count - 1, 0, -1):
        units[:, part] = backpointers[part - 1][remaining, np.arange(value_count)]
        remaining -= units[:, part]
    units[:, 0] = remaining
    return units - 1


def _part_count(count: int, distance: int) -> int:
    """Return the number of parts with the lowest estimated cost for ``count`` random fingerprints."""

    def estimate_search_cost(part_count: int) -> float:
        width = FINGERPRINT_BITS // part_count
        radii = [
            len(units) for units in np.array_split(range(distance + 1), part_count)
        ]
        lookups = sum(comb(width, flips) for radius in radii for flips in range(radius))
        return lookups * (1 + count / 2**width)

    return min(range(1, distance + 2), key=estimate_search_cost)


def _generate_probe_keys(
    queries: DataFrame, parts: Sequence[BitGroup], distance: int
) -> DataFrame:
    """Generate every key within the threshold for each searched part of a fingerprint.

    Each step flips one more bit, in a fixed order within the part, so no key is generated twice.
    """
    masks = _long_array_literal([_build_bitmask(part) for part in parts])
    bit_masks = F.array(
        *(
            _long_array_literal([_build_bitmask([bit]) for bit in part])
            for part in parts
        )
    )[F.col("part")]
    probes = (
        queries.toDF("high", "thresholds")
        .select("*", F.posexplode("thresholds").alias("part", "threshold"))
        .filter(F.col("threshold") >= 0)
        .withColumns(
            {
                "key": F.col("high").bitwiseAND(masks[F.col("part")]),
                "last": F.size(bit_masks),
            }
        )
    )
    for flips in range(distance):
        upper_bound = F.when(
            F.col("threshold") > flips, F.greatest("last", F.lit(0))
        ).otherwise(0)
        probes = probes.withColumn(
            "last", F.explode(F.sequence(F.lit(-1), upper_bound - 1))
        )
        flip_mask = F.coalesce(F.get(bit_masks, "last"), F.lit(0))
        probes = probes.withColumn("key", F.col("key").bitwiseXOR(flip_mask))
    return probes.select("high", "thresholds", "part", "key")


def _aggregate_counts(
    fingerprints: DataFrame,
    count_fn: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum the fixed-``shape`` count matrices from ``count_fn`` over all fingerprint batches."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.int64)
        for batch in batches:
            counts += count_fn(batch["fingerprint"].to_numpy())
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "n": counts.ravel()[cells]})

    partial_counts = fingerprints.select("fingerprint").mapInArrow(
        count_partition, "cell long, n long"
    )
    total = np.zeros(shape)
    for cell, n in partial_counts.groupBy("cell").sum("n").collect():
        total.flat[cell] = n
    return total


def _count_bit_cooccurrences(values: np.ndarray) -> np.ndarray:
    bits = (values[:, None] >> np.arange(FINGERPRINT_BITS) & 1).astype(float)
    return (bits.T @ bits).astype(np.int64)


def _build_histograms(values: np.ndarray, parts: Sequence[BitGroup]) -> np.ndarray:
    keys = (
        _extract_bits(values, chunk)
        for part in parts
        for chunk in _split_bit_group(part)
    )
    return np.array([np.bincount(key, minlength=1 << HISTOGRAM_BITS) for key in keys])


def _split_bit_group(part: BitGroup) -> list[BitGroup]:
    return [
        part[start : start + HISTOGRAM_BITS]
        for start in range(0, len(part), HISTOGRAM_BITS)
    ]


def _extract_bits(values: np.ndarray, bits: BitGroup) -> np.ndarray:
    return sum((values >> bit & 1) << position for position, bit in enumerate(bits))


def _histogram_mass_by_distance(
    histogram: np.ndarray, width: int, distance: int
) -> np.ndarray:
    """Return the histogram mass at Hamming distance d from each key, indexed by ``[d, key]``."""
    keys = np.arange(len(histogram))
    mass = np.zeros((distance + 1, len(histogram)))
    for flips in range(distance + 1):
        for bits in combinations(range(width), flips):
            mass[flips] += histogram[keys ^ _build_bitmask(bits)]
    return mass


def _build_bitmask(bits: BitGroup) -> int:
    """Return a signed 64-bit integer with only the given bits set."""
    return sum(-(1 << bit) if bit == FINGERPRINT_BITS - 1 else 1 << bit for bit in bits)


def _long_array_literal(values: Sequence[int]) -> Column:
    return F.expr(f"array({', '.join(f'{value}L' for value in values)})")
