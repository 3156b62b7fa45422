"""Compute corpus-wide frequencies for the keys of each text, such as shingle hashes.

Joining on exploded keys would shuffle one row per word and cause skew on hot keys. Instead, texts
are hash-partitioned into *home groups* of a few megabytes. Each group pre-aggregates its keys and
sends the partial counts, packed in arrays, to the *buckets* that sum them. Only totals for repeated
keys are returned. Even for a hot key, a bucket receives at most one count per home group.

With very many buckets, each packed row would hold a single key. In that case, rows go through an
intermediate aggregation stage of *relays*. Each relay serves sqrt(n) home groups and sqrt(n)
buckets, so packed rows still hold dozens of keys at 100 TB.
"""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.llm.arrays import list_column, sizes_to_offsets, find_run_boundaries
from ringledger.llm.texts import slices

# Upper bounds on the average text size per home group and the average key count per home group or bucket.
HOME_BYTES = 4 << 20
KEYS_PER_GROUP = 1 << 19

# Up to this many buckets, packed rows hold enough keys to skip the relay stage.
DIRECT_BUCKETS = 1 << 15

# A key's address is its bucket plus a 32-bit fingerprint. Buckets receive fingerprints; relays receive addresses.
_PACKS = "home int, bucket int, keys array<int>, counts array<int>"
_RELAYED_PACKS = "home int, bucket int, keys array<long>, counts array<int>"
_ROW_BYTES = 32
_MAX_COUNT = np.iinfo(np.int32).max

CountLookup = Callable[[np.ndarray], np.ndarray]


def map_with_counts(
    texts_df: DataFrame,
    dedup_columns: Sequence[str],
    extract_keys: Callable[[pa.RecordBatch], np.ndarray],
    map_batch: Callable[[pa.RecordBatch, CountLookup], pa.RecordBatch],
    schema: str,
    bytes_per_key: float,
) -> DataFrame:
    """Count keys across all texts, then apply `map_batch` with those counts to produce rows of `schema`.

    Both callbacks receive batches of `texts_df` deduplicated on `dedup_columns`, with the original row
    count in `copies`. `extract_keys` returns uniformly distributed 64-bit keys, about one per
    `bytes_per_key` bytes of text. `map_batch` also receives a function to look up those keys' counts.

    A key's count is consistent across batches. About one key in ten thousand is overcounted because
    its 32-bit fingerprint collides with another in its bucket. Keys are never undercounted, up to 2^31.
    """
    total_bytes = (
        texts_df.agg(
            F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + _ROW_BYTES)
        ).first()[0]
        or 0
    )
    parallelism = texts_df.sparkSession.sparkContext.defaultParallelism
    num_buckets = max(
        parallelism, math.ceil(total_bytes / bytes_per_key / KEYS_PER_GROUP)
    )
    num_homes = max(num_buckets, math.ceil(total_bytes / HOME_BYTES))
    span = math.ceil(math.sqrt(num_buckets)) if num_buckets > DIRECT_BUCKETS else 1

    def to_addresses(keys: np.ndarray) -> np.ndarray:
        return ((keys >> 32) * num_buckets >> 32 << 32 | keys & 0xFFFFFFFF).view(
            np.int64
        )

    def compute_partial_counts(home: pa.Table) -> pa.Table:
        addresses = np.sort(
            np.concatenate(
                [to_addresses(extract_keys(batch)) for batch in _parts(home)]
            )
        )
        run_bounds = find_run_boundaries(addresses)
        return _build_count_requests(
            home["home"][0].as_py(),
            addresses[run_bounds[:-1]],
            np.diff(run_bounds),
            span,
        )

    def map_home_group(home: pa.Table, responses: pa.Table) -> pa.Table:
        lookup = _build_count_lookup(responses)
        return pa.Table.from_batches(
            [
                map_batch(batch, lambda keys: lookup(to_addresses(keys)))
                for batch in _parts(home)
            ]
        )

    first_value_exprs = [
        F.first(name).alias(name)
        for name in texts_df.columns
        if name not in dedup_columns
    ]
    home_groups = (
        texts_df.withColumn(
            "home", F.pmod(F.xxhash64(*dedup_columns), F.lit(num_homes)).cast("int")
        )
        .repartition("home")
        .groupBy("home", *dedup_columns)
        .agg(*first_value_exprs, F.count("*").alias("copies"))
        .groupBy("home")
    )
    if span > 1:
        responses_df = _count_via_relays(
            home_groups.applyInArrow(compute_partial_counts, _RELAYED_PACKS), span
        )
    else:
        responses_df = _count_via_buckets(
            home_groups.applyInArrow(compute_partial_counts, _PACKS)
        )
    return home_groups.cogroup(responses_df.groupBy("home")).applyInArrow(
        map_home_group, schema
    )


def _count_via_buckets(requests_df: DataFrame) -> DataFrame:
    """Sum the partial counts of single-bucket requests and return the responses."""

    def sum_partial_counts(requests: pa.Table) -> pa.Table:
        _, fingerprints, counts = _unpack(requests)
        entries = np.sort(
            fingerprints.astype(np.int64) << 32 | np.arange(len(fingerprints))
        )
        order = entries & 0xFFFFFFFF
        run_bounds = find_run_boundaries(entries >> 32)
        totals = np.empty_like(counts)
        totals[order] = np.repeat(
            np.add.reduceat(counts[order], run_bounds[:-1]), np.diff(run_bounds)
        )
        return _build_count_responses(requests, totals)

    return requests_df.groupBy("bucket").applyInArrow(sum_partial_counts, _PACKS)


def _count_via_relays(requests_df: DataFrame, span: int) -> DataFrame:
    """Return responses to requests that each cover `span` buckets, pre-aggregating `span` home groups per relay."""

    def merge_requests(requests: pa.Table) -> pa.Table:
        _, addresses, counts = _unpack(requests)
        distinct, inverse = np.unique(addresses, return_inverse=True)
        return _build_count_requests(
            requests["district"][0].as_py(),
            distinct,
            np.bincount(inverse, counts),
            span=1,
        )

    def route_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
        return _build_count_responses(
            requests, _build_count_lookup(responses)(_unpack(requests)[1])
        )

    relays = requests_df.withColumn(
        "district", F.floor(F.col("home") / span).cast("int")
    ).groupBy("district", "bucket")
    totals_df = _count_via_buckets(relays.applyInArrow(merge_requests, _PACKS))
    relay_totals = totals_df.withColumn(
        "region", F.floor(F.col("bucket") / span).cast("int")
    ).groupBy("home", "region")
    return relays.cogroup(relay_totals).applyInArrow(route_responses, _RELAYED_PACKS)


def _build_count_requests(
    home: int, addresses: np.ndarray, counts: np.ndarray, span: int
) -> pa.Table:
    """Split sorted addresses and their counts into one packed request row per `span` buckets."""
    destinations = (addresses >> 32) // span
    offsets = find_run_boundaries(destinations)
    keys = addresses if span > 1 else addresses.astype(np.int32)
    return _pack(
        np.full(len(offsets) - 1, home),
        destinations[offsets[:-1]],
        offsets,
        keys,
        counts,
    )


def _build_count_responses(requests: pa.Table, totals: np.ndarray) -> pa.Table:
    """Replace the partial counts in each request with totals, dropping keys that occur only once."""
    sizes, keys, _ = _unpack(requests)
    repeated = np.flatnonzero(totals > 1)
    offsets = np.searchsorted(repeated, sizes_to_offsets(sizes))
    routing_columns = requests["home"].to_numpy(), requests["bucket"].to_numpy()
    return _pack(*routing_columns, offsets, keys[repeated], totals[repeated]).filter(
        np.diff(offsets) > 0
    )


def _build_count_lookup(responses: pa.Table) -> CountLookup:
    """Return a function that maps previously requested addresses to their total counts."""
    responses = responses.sort_by("bucket")
    sizes, keys, totals = _unpack(responses)
    if keys.dtype == np.int32:
        keys = np.repeat(
            responses["bucket"].to_numpy().astype(np.int64), sizes
        ) << 32 | keys.view(np.uint32)
    sorted_addresses, totals = np.append(keys, np.iinfo(np.int64).max), np.append(
        totals, 0
    )

    def lookup_totals(addresses: np.ndarray) -> np.ndarray:
        order = np.argsort(addresses)
        indices = np.empty_like(order)
        indices[order] = np.searchsorted(sorted_addresses, addresses[order])
        return np.where(sorted_addresses[indices] == addresses, totals[indices], 1)

    return lookup_totals


def _pack(
    homes: np.ndarray,
    buckets: np.ndarray,
    offsets: np.ndarray,
    keys: np.ndarray,
    counts: np.ndarray,
) -> pa.Table:
    keys = list_column(offsets, keys)
    counts = list_column(offsets, np.minimum(counts, _MAX_COUNT).astype(np.int32))
    homes = homes.astype(np.int32)
    buckets = buckets.astype(np.int32)
    return pa.table({"home": homes, "bucket": buckets, "keys": keys, "counts": counts})


def _unpack(packed_rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    keys, counts = (
        pc.list_flatten(packed_rows[name]).to_numpy() for name in ("keys", "counts")
    )
    return (
        pc.list_value_length(packed_rows["keys"]).to_numpy(),
        keys,
        counts.astype(np.int64),
    )


def _parts(home: pa.Table) -> list[pa.RecordBatch]:
    return [batch_slice for batch in home.to_batches() for batch_slice in slices(batch)]
