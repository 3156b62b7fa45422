"""Exact Jaccard similarity self-join of documents on word shingles, tiled by set size.

1. Documents with identical shingle sets are deduplicated into one set with a copy count.
2. Sets are partitioned into *blocks* of bounded size, each within one band of set sizes.
3. Two blocks form a *tile* only if they pass the length filter and share one of their sets' rarest
   shingles. Prefix filtering guarantees that no link is missed, and boilerplate creates no tiles.
4. Within a tile, hashed bitmaps give an upper bound on each pair's overlap (Sandes, Teodoro and Melo,
   "Bitmap filter", 2017). The remaining candidates are verified by intersecting their sorted arrays.

A tile returns one row per set, never per pair. Shingles are compared by their 64-bit hashes.

Counting links requires every tile, but finding components does not. A few tiles per block identify
large clusters of connected sets (the `clan` column), and comparisons within a cluster are skipped.
"""

import hashlib
import math
from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.llm.arrays import (
    expand_ranges,
    list_column,
    mix64,
    sizes_to_offsets,
    find_run_boundaries,
    compute_rolling_hashes,
)
from ringledger.llm.corpus_counts import CountLookup, map_with_counts
from ringledger.llm.tables import (
    DOCUMENT_KEY,
    MISSING_ID,
    Documents,
    make_batch_builder,
    read_table,
)
from ringledger.llm.texts import WORD, TextBatch, Words
from ringledger.operators.components import connected_components
from ringledger.operators.skew import lookup_join, shuffle_partitions
from ringledger.storage.workspace import Store, interim_tables, materialize

# A block is replicated to each of its tiles. Once a family has enough tiles to keep all tasks busy, the
# block size therefore increases instead of the block count, by a factor of up to BLOCK_GROWTH.
BLOCK_SHINGLES, BLOCK_GROWTH = 1 << 17, 8

# Per-set overhead in shingles when sizing a block, which bounds the number of tiny sets per block.
_SET_OVERHEAD = 256
_BYTES_PER_WORD = 6
_CROWDED_TILE = 16
# Minimum block count for a bucket (`shelf`) to be pre-clustered, and the fan-out of its block tree.
_CROWDED_SHELF, _FAN_OUT = 8, 16
_NO_CLAN = 0

_SETS = "doc long, variant long, copies long, n_shingles long, digest binary, family long, prefix array<long>, "
_SETS += "shingles binary"
_NODE = "struct<doc: long, variant: long>"
_LINKS = f"node {_NODE}, root {_NODE}, partners long"

_FindLinks = Callable[[DataFrame, Fraction, int, Store], DataFrame]


def jaccard_join(
    documents: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    A shingle is `words` consecutive words, with A to Z lower-cased; a shorter text is one shingle.
    Adds `n_shingles`, `component_id` (the smallest `doc_id` in the connected component), `n_links` (the
    number of other rows linked directly) and `is_first`, which is true for one document per component.

    Null texts and texts without words have no shingles or links. Duplicate rows are linked to each
    other and get the same result. Null ids sort last. Empty input returns no rows.
    """
    docs = Documents(documents)
    first_key = F.coalesce("first", F.struct(*DOCUMENT_KEY))
    return docs.result(
        docs.joined(
            _cluster_documents(
                docs.texts, words, threshold, block_shingles, _find_all_links
            )
        ),
        "n_shingles",
        F.nullif(first_key["doc"], F.lit(MISSING_ID)).alias("component_id"),
        "n_links",
        (first_key == F.struct(*DOCUMENT_KEY)).alias("is_first"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Keep the row with the smallest id in each `jaccard_join` component. Duplicate rows are kept once.

    Links are not counted, so the cost of a large near-duplicate cluster grows only with its size.
    """
    docs = Documents(documents)
    clusters = _cluster_documents(
        docs.texts, words, threshold, block_shingles, _find_spanning_links
    )
    duplicates = clusters.filter(F.col("first") != F.struct(*DOCUMENT_KEY))
    return docs.result(
        docs.rows.dropDuplicates(list(DOCUMENT_KEY)).join(
            duplicates, list(DOCUMENT_KEY), "anti"
        )
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component and link count, at 85% similarity of four-word shingles."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return jaccard_join(documents, words=4, threshold=0.85).select(
        "doc_id", "n_shingles", "component_id", "n_links"
    )


def _cluster_documents(
    texts: DataFrame,
    words: int,
    threshold: float,
    block_shingles: int,
    find_links: _FindLinks,
) -> DataFrame:
    """Return each document's `n_shingles`, `n_links` found, and component's `first` key (may be null for singletons)."""
    if words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need at least one word, and the threshold must be above 0 and at most 1"
        )
    similarity = Fraction(threshold).limit_denominator(1_000_000)
    with interim_tables(texts.sparkSession) as store:
        profiles = store(_build_shingle_profiles(texts, words, similarity))
        sets = store(_deduplicate_shingle_sets(profiles, similarity))
        components = _summarise_components(
            sets, find_links(sets, similarity, block_shingles, store), store
        )
        # Replace null digests with a per-document hash to avoid skew on the join key.
        salted = profiles.withColumn(
            "digest",
            F.coalesce(
                "digest", F.xxhash64(*DOCUMENT_KEY).cast("string").cast("binary")
            ),
        )
        duplicate_count = F.when(
            F.col("n_shingles") > 0, F.col("copies") - 1
        ).otherwise(0)
        n_links = F.coalesce("n_links", duplicate_count).alias("n_links")
        return materialize(
            salted.join(components, "digest", "left").select(
                *DOCUMENT_KEY, "n_shingles", "first", n_links
            )
        )


def _shingle_sets(batch: pa.RecordBatch, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = Words(TextBatch(batch["text"], lower_case=True))
    # Zero-pad each text so that one shorter than `width` still produces a full shingle.
    starts = words.offsets + (width - 1) * np.arange(len(words.offsets))
    padded = np.zeros(starts[-1], np.uint64)
    padded[expand_ranges(starts[:-1], words.counts)[1]] = words.hashes()
    shingles = mix64(compute_rolling_hashes(padded, width))
    ends = starts[:-1] + np.maximum(words.window_counts(width), words.counts > 0)
    sorted_hashes = (
        np.sort(shingles[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    )
    return [hashes[find_run_boundaries(hashes)[:-1]] for hashes in sorted_hashes]


def _build_shingle_profiles(
    texts: DataFrame, width: int, similarity: Fraction
) -> DataFrame:
    """Build one shingle profile per document. Documents that cannot have a link get only `n_shingles`.

    Shingles are ordered by the magnitude of their corpus frequency, then by hash. Linked sets must
    share one of their first `size - ceil(similarity * size) + 1` shingles; `prefix` holds those that
    also occur elsewhere. `family` is a prefix shingle that near duplicates usually agree on.
    """
    build_batch = make_batch_builder(_SETS)

    def build_profiles(
        batch: pa.RecordBatch, lookup_counts: CountLookup
    ) -> pa.RecordBatch:
        sets = _shingle_sets(batch, width)
        sizes = np.array([len(shingles) for shingles in sets])
        offsets = sizes_to_offsets(sizes)
        magnitudes = np.frexp(lookup_counts(np.concatenate(sets)))[1].astype(np.int8)
        prefix_sizes = (
            sizes + (-sizes * similarity.numerator // similarity.denominator) + 1
        )
        unique_counts = np.diff(sizes_to_offsets(magnitudes == 1)[offsets])
        shared_counts = np.where(
            sizes > 0, np.maximum(prefix_sizes - unique_counts, 0), 0
        )
        digests, families, shingle_bytes = ([None] * len(sets) for _ in range(3))
        prefixes = [np.empty(0, np.int64)]
        for row in np.flatnonzero(shared_counts):
            row_magnitudes = magnitudes[offsets[row] : offsets[row + 1]]
            prefix_indices = np.argsort(row_magnitudes, kind="stable")[
                unique_counts[row] : prefix_sizes[row]
            ]
            prefixes.append(sets[row].view(np.int64)[prefix_indices])
            families[row] = prefixes[-1][row_magnitudes[prefix_indices].argmax()]
            shingle_bytes[row] = sets[row].tobytes()
            digests[row] = hashlib.blake2b(shingle_bytes[row], digest_size=24).digest()
        prefix = list_column(sizes_to_offsets(shared_counts), np.concatenate(prefixes))
        return build_batch(
            batch["doc"],
            batch["variant"],
            batch["copies"],
            sizes,
            digests,
            families,
            prefix,
            shingle_bytes,
        )

    def extract_shingles(batch: pa.RecordBatch) -> np.ndarray:
        return np.concatenate(_shingle_sets(batch, width))

    return map_with_counts(
        texts, DOCUMENT_KEY, extract_shingles, build_profiles, _SETS, _BYTES_PER_WORD
    )


def _deduplicate_shingle_sets(profiles: DataFrame, similarity: Fraction) -> DataFrame:
    """Return one unclustered `node` per distinct candidate set, bucketed by family and size band (`shelf`)."""
    first_values = [
        F.first(name).alias(name)
        for name in ("n_shingles", "family", "prefix", "shingles")
    ]
    size_band = F.floor(F.log("n_shingles") / math.log(max(1 / similarity, 1.05)))
    return (
        profiles.filter(F.isnotnull("digest"))
        .groupBy("digest")
        .agg(
            F.min(F.struct(*DOCUMENT_KEY)).alias("node"),
            F.sum("copies").alias("copies"),
            *first_values,
        )
        .withColumns(
            {"shelf": F.xxhash64("family", size_band), "clan": F.lit(_NO_CLAN)}
        )
    )


def _find_all_links(
    sets: DataFrame, similarity: Fraction, block_shingles: int, store: Store
) -> DataFrame:
    """Find all links except those within a known cluster (`clan`), in the output format of `_link_tiles`."""
    blocks = store(_build_blocks(_with_salt_counts(sets, block_shingles, BLOCK_GROWTH)))
    return store(
        _link_tiles(
            _tiles(blocks, _find_candidate_block_pairs(blocks, similarity), store),
            similarity,
        )
    )


def _find_spanning_links(
    sets: DataFrame, similarity: Fraction, block_shingles: int, store: Store
) -> DataFrame:
    """Find a subset of links that spans every connected component.

    Each block of a hot bucket (`shelf`) is a small random sample of it. The first pass compares a block
    only with its parent, and root blocks with each other. Connected sets that fill at least one block
    become a cluster (`clan`), whose internal pairs the second pass skips.
    """
    blocks = store(
        _build_blocks(
            _with_salt_counts(sets, block_shingles, growth=1).filter(
                F.col("salts") >= _CROWDED_SHELF
            )
        )
    )
    if blocks.isEmpty():
        return _find_all_links(sets, similarity, block_shingles, store)
    tree_edges = blocks.filter("block != parent").select("parent", "block")
    pairs = _find_candidate_block_pairs(
        blocks.filter("block = parent"), similarity
    ).union(tree_edges)
    initial_links = store(_link_tiles(_tiles(blocks, pairs, store), similarity))

    members = store(
        sets.join(_find_components(initial_links), "node").select(
            "node", "n_shingles", "shelf", "component"
        )
    )
    large_components = (
        members.groupBy("shelf", "component")
        .agg(_block_count(block_shingles).alias("filled"))
        .filter("filled >= 1")
    )
    clusters = lookup_join(
        members, large_components, ["shelf", "component"], "semi"
    ).select("node", F.xxhash64("component"))
    clustered_sets = (
        sets.drop("clan")
        .join(store(clusters.toDF("node", "clan")), "node", "left")
        .fillna({"clan": _NO_CLAN})
    )
    rebucketed_sets = clustered_sets.withColumn("shelf", F.xxhash64("shelf", "clan"))
    return initial_links.union(
        _find_all_links(rebucketed_sets, similarity, block_shingles, store)
    )


def _block_count(block_shingles: int) -> Column:
    """Return an aggregate expression for the fractional number of blocks that a group's sets fill."""
    return F.sum(F.col("n_shingles") + _SET_OVERHEAD) / block_shingles


def _with_salt_counts(sets: DataFrame, block_shingles: int, growth: int) -> DataFrame:
    """Add `salts`, the number of blocks needed for each set's bucket, or null if one block is enough."""
    block_count = _block_count(block_shingles)
    target_blocks = F.lit(2 * math.sqrt(shuffle_partitions(sets.sparkSession)))
    salts = F.ceil(
        F.greatest(F.least(block_count, target_blocks), block_count / growth)
    ).alias("salts")
    return lookup_join(
        sets, sets.groupBy("shelf").agg(salts).filter("salts > 1"), ["shelf"]
    )


def _build_blocks(salted: DataFrame) -> DataFrame:
    """Group each bucket's sets into blocks of bounded size. The blocks form a tree whose root is its own `parent`."""
    salt = F.pmod(F.xxhash64("digest"), F.col("salts"))
    block = F.xxhash64("shelf", salt)
    parent = F.xxhash64("shelf", F.floor(salt / _FAN_OUT))
    return salted.groupBy(block.alias("block"), "clan").agg(
        F.min(parent).alias("parent"),
        F.min("n_shingles").alias("smallest"),
        F.max("n_shingles").alias("largest"),
        F.count("*").alias("size"),
        F.array_distinct(F.flatten(F.collect_list("prefix"))).alias("prefix"),
        F.collect_list(F.struct("node", "copies", "shingles")).alias("sets"),
    )


def _find_candidate_block_pairs(blocks: DataFrame, similarity: Fraction) -> DataFrame:
    """Find block pairs (`one`, `other`) that pass the prefix and length filters and are not in the same cluster."""
    postings = blocks.select(
        F.explode("prefix").alias("shingle"),
        "clan",
        F.struct("block", "smallest", "largest"),
    )
    left, right = F.col("one"), F.col("other")
    larger_size = F.greatest(left.smallest, right.smallest)
    smaller_size = F.least(left.largest, right.largest)
    return (
        postings.toDF("shingle", "own_clan", "one")
        # Join to each shingle's clusters before their blocks, so intra-cluster pairs are never generated.
        .join(postings.select("shingle", "clan").distinct(), "shingle")
        .filter((F.col("clan") == _NO_CLAN) | (F.col("clan") != F.col("own_clan")))
        .join(postings.toDF("shingle", "clan", "other"), ["shingle", "clan"])
        .filter(
            (left.block < right.block)
            & (
                smaller_size * similarity.denominator
                >= larger_size * similarity.numerator
            )
        )
        .select(left.block.alias("one"), right.block.alias("other"))
        .distinct()
    )


def _tiles(blocks: DataFrame, pairs: DataFrame, store: Store) -> DataFrame:
    """Return the `left` and `right` sets of each block pair, plus self-join tiles (null `right`) for unclustered blocks.

    A block in n tiles is replicated across sqrt(n) salts (`lanes`), so no single task handles all its pairs.
    """
    pairs = store(pairs)
    endpoints = pairs.select(F.explode(F.array("one", "other")).alias("block"))
    hot_blocks = store(
        endpoints.groupBy("block")
        .agg(F.floor(F.sqrt(F.count("*"))).alias("lanes"))
        .filter("lanes > 1")
    )
    salt_count = F.coalesce("lanes", F.lit(1))
    replicas = blocks.join(hot_blocks, "block", "left").select(
        "block", F.explode(F.sequence(F.lit(0), salt_count - 1)), "sets"
    )
    for side in ("one", "other"):
        salt = F.pmod(F.xxhash64(F.lit(side), "one", "other"), salt_count)
        pairs = (
            pairs.join(hot_blocks.toDF(side, "lanes"), side, "left")
            .withColumn(f"{side}_lane", salt)
            .drop("lanes")
        )
    # Tiles are CPU-intensive for their size, so fix the partition count to prevent AQE from coalescing them.
    # Force a sort-merge join: near duplicates compress so well that their blocks look small enough to broadcast.
    num_partitions = shuffle_partitions(blocks.sparkSession)
    for side, sets_column in (("one", "left"), ("other", "right")):
        join_keys = [side, f"{side}_lane"]
        pairs = pairs.repartition(num_partitions, *join_keys).join(
            replicas.toDF(*join_keys, sets_column).hint("merge"), join_keys
        )
    self_join_tiles = blocks.filter(
        (F.col("size") > 1) & (F.col("clan") == _NO_CLAN)
    ).select(F.col("sets").alias("left"))
    return pairs.select("left", "right").unionByName(
        self_join_tiles, allowMissingColumns=True
    )


def _link_tiles(tiles: DataFrame, similarity: Fraction) -> DataFrame:
    """Return one row per tile and linked `node`, with its smallest reachable node and linked row count in that tile."""
    build_batch = make_batch_builder(_LINKS)

    def link_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = []
            for left, right in zip(batch["left"], batch["right"]):
                sets = left.as_py() + (right.as_py() or [])
                nodes = [tuple(member["node"].values()) for member in sets]
                copies = np.array([member["copies"] for member in sets])
                shingles = [
                    np.frombuffer(member["shingles"], np.uint64) for member in sets
                ]
                sort_order = sorted(range(len(sets)), key=nodes.__getitem__)
                roots, link_counts = np.argsort(sort_order), np.zeros(
                    len(sets), np.int64
                )
                for i, matches in _iter_similar_pairs(shingles, len(left), similarity):
                    link_counts[i] += copies[matches].sum()
                    link_counts[matches] += copies[i]
                    if (roots[matches] != roots[i]).any():
                        merged_roots = np.union1d(roots[matches], roots[i])
                        roots[np.isin(roots, merged_roots)] = merged_roots[0]
                links += [
                    (nodes[i], nodes[sort_order[roots[i]]], link_counts[i])
                    for i in np.flatnonzero(link_counts)
                ]
            if links:
                yield build_batch(*zip(*links))

    return tiles.mapInArrow(link_batches, _LINKS)


def _iter_similar_pairs(
    sets: list[np.ndarray], num_left: int, similarity: Fraction
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (index, matching indices), joining the first `num_left` sets to the rest, or self-joining if none remain."""
    sizes = np.array([len(shingles) for shingles in sets])
    sets = _diff_from_majority(sets) if len(sets) >= _CROWDED_TILE else sets
    bitmaps = bitmap_signatures(sets)
    flat_shingles = np.concatenate(sets)
    counts = np.array([len(shingles) for shingles in sets])
    offsets = sizes_to_offsets(counts)
    for i in range(num_left):
        right_start = num_left if num_left < len(sets) else i + 1
        size_sums = sizes[i] + sizes[right_start:]
        required_overlap = -(
            -size_sums
            * similarity.numerator
            // (similarity.numerator + similarity.denominator)
        )
        max_overlap = (
            size_sums
            - np.bitwise_count(bitmaps[:, right_start:] ^ bitmaps[:, i, None]).sum(
                axis=0, dtype=np.int32
            )
            >> 1
        )
        is_candidate = (
            np.minimum(max_overlap, np.minimum(sizes[i], sizes[right_start:]))
            >= required_overlap
        )
        # Two sets close enough to the majority set match even if their differences from it are disjoint.
        is_match = size_sums - counts[i] - counts[right_start:] >= 2 * required_overlap
        if len(unverified := np.flatnonzero(is_candidate & ~is_match)):
            candidates = right_start + unverified
            set_indices, positions = expand_ranges(
                offsets[candidates], counts[candidates]
            )
            right_shingles = flat_shingles[positions]
            is_shared = (
                sets[i].take(np.searchsorted(sets[i], right_shingles), mode="clip")
                == right_shingles
                if counts[i]
                else []
            )
            diff_sizes = (
                counts[i]
                + counts[candidates]
                - 2 * np.bincount(set_indices[is_shared], minlength=len(candidates))
            )
            is_match[unverified] = (
                size_sums[unverified] - diff_sizes >= 2 * required_overlap[unverified]
            )
        if is_match.any():
            yield i, right_start + np.flatnonzero(is_match)


def _diff_from_majority(sets: list[np.ndarray]) -> list[np.ndarray]:
    """Return each set's symmetric difference from the majority set.

    This preserves pairwise symmetric differences while making near-duplicate sets much smaller.
    """
    shingles, frequencies = np.unique(np.concatenate(sets), return_counts=True)
    majority_set = shingles[2 * frequencies > len(sets)]
    return [
        np.setxor1d(shingle_set, majority_set, assume_unique=True)
        for shingle_set in sets
    ]


def bitmap_signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Build one bitmap per set, as a column of 64-bit words in which each member sets the bit it hashes to.

    Each bit that differs between two bitmaps implies a member that is in only one of the two sets.
    """
    sizes = [len(members) for members in sets]
    bits = np.zeros((len(sets), max(64, 2 << max(sizes).bit_length())), bool)
    bits[
        np.repeat(np.arange(len(sets)), sizes),
        np.concatenate(sets) & (bits.shape[1] - 1),
    ] = True
    return np.packbits(bits, axis=1).view(np.uint64).T.copy()


def _find_components(links: DataFrame) -> DataFrame:
    return connected_components(links.selectExpr("node AS a", "root AS b"))


def _summarise_components(sets: DataFrame, links: DataFrame, store: Store) -> DataFrame:
    """Return, for each `digest`, the `first` document of its component and the `n_links` of each of its rows."""
    node_attributes = (
        sets.select("node", "digest", (F.col("copies") - 1).alias("partners"))
        .unionByName(links.drop("root"), allowMissingColumns=True)
        .unionByName(_find_components(links), allowMissingColumns=True)
    )
    members = store(
        node_attributes.groupBy("node").agg(
            F.max("digest").alias("digest"),
            F.sum("partners").alias("n_links"),
            F.coalesce(F.max("component"), "node").alias("component"),
        )
    )
    representatives = members.groupBy("component").agg(F.min("node").alias("first"))
    return lookup_join(members, representatives, ["component"], "inner").select(
        "digest", "first", "n_links"
    )


NEAR_DUPLICATE_COMPONENTS_SQL = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '{WORD}') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS total FROM split
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ')
        OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS shingle
    FROM words QUALIFY place <= greatest(total - 3, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), overlap AS (
    SELECT one.doc_id, other.doc_id AS partner, count(*) AS common
    FROM shingles one JOIN shingles other ON one.shingle = other.shingle AND one.doc_id <> other.doc_id GROUP BY ALL
), links AS (
    SELECT overlap.doc_id, partner FROM overlap JOIN sizes one USING (doc_id) JOIN sizes other ON other.doc_id = partner
    WHERE 100 * common >= 85 * (one.size + other.size - common)
), reach AS (
    SELECT doc_id, doc_id AS reached FROM sizes
    UNION SELECT reach.doc_id, partner FROM reach JOIN links ON links.doc_id = reached
)
SELECT doc_id, size AS n_shingles, (SELECT min(reached) FROM reach WHERE reach.doc_id = sizes.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
"""
