"""Mix sources to target weights using balanced sampling.

A source upsampled by a factor of 1.3 contributes every document once, and a second time with
probability 0.3. Independent draws would miss the target due to sampling variance. The cube method (Deville and
Tillé, Biometrika 2004) instead runs a random walk on the inclusion probabilities that preserves
the expected word and document counts, until nearly all are 0 or 1 (the flight phase). The remaining
probabilities are rounded to minimise the balancing error (the landing phase).

To scale to any source size, the flight phase runs on bounded blocks and pools undecided units for the next pass.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.llm.tables import DOCUMENT_KEY, Documents, OperatorInput, read_table
from ringledger.llm.texts import WORD
from ringledger.operators.ordered import with_row_number
from ringledger.operators.relational import union_tables
from ringledger.operators.skew import lookup_join
from ringledger.storage.workspace import Store, interim_tables, materialize

BLOCK_DOCUMENTS = 4096

# The flight phase leaves at most this many documents undecided. The landing phase enumerates all their roundings.
LANDING_DOCUMENTS = 14

Weights = Mapping[str | None, float] | Sequence[float]

_SAMPLING_UNIT_COLUMNS = ["stratum", *DOCUMENT_KEY]


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_repeats: int = 2,
    seed: int = 0,
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Compute how many `copies` of each document to include in the mix.

    Allocates `budget` times the total word count across sources by `weights`: either a mapping from `source`
    to weight (unlisted sources get 0), or a sequence cycled over the sources in code-point order. Each source
    is capped at `max_repeats` times its word count, and the excess is redistributed by weight. Adds the
    document's `size` in words, its source's `source_size` and `target`, its `copies`, and the sampled word
    count (`taken`). The result is deterministic for given rows and seed, regardless of order or partitioning.

    Null text has no words. A null source is its own stratum and sorts last. A source with no words
    contributes nothing. Duplicate rows each count and get the same number of copies. IDs may be null or
    non-unique. Empty input returns no rows.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(weight_values) < 0
        or budget < 0
        or block_documents < 2 * LANDING_DOCUMENTS
    ):
        raise ValueError(
            f"give weights and a budget of 0 or more, and blocks of {2 * LANDING_DOCUMENTS} or more"
        )
    operator_input = Documents(documents, source="source")
    stratified_df = operator_input.rows.withColumn(
        "stratum", _stratum_key(F.col("source"))
    )
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    with interim_tables(documents.sparkSession) as store:
        units_df = store(
            stratified_df.groupBy(
                *_SAMPLING_UNIT_COLUMNS, word_count.alias("size")
            ).agg(F.count("*").alias("rows"))
        )
        aggregations = [
            F.sum(F.col("size") * F.col("rows")).alias("source_size"),
            F.count("*").alias("units"),
        ]
        sources_df = store(
            _with_source_weights(
                store(units_df.groupBy("stratum").agg(*aggregations)), weights
            )
        )
        target = F.least(
            F.col("weight") * _solve_words_per_weight(sources_df, budget, max_repeats),
            _source_capacity(max_repeats),
        )
        n_blocks = F.ceil(F.col("units") / block_documents)
        targets_df = sources_df.select(
            "stratum", "source_size", target.alias("target"), n_blocks.alias("blocks")
        )
        expected_copies = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
        plan_df = lookup_join(units_df, targets_df, ["stratum"], "inner").withColumn(
            "copies", expected_copies
        )
        rounded_df = _balanced_rounding(
            plan_df, seed, block_documents // LANDING_DOCUMENTS, store
        )
        rounded_df = materialize(
            rounded_df.select(
                *_SAMPLING_UNIT_COLUMNS,
                "size",
                "source_size",
                "target",
                F.col("copies").cast("long"),
            )
        )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return operator_input.result(
        stratified_df.join(rounded_df, _SAMPLING_UNIT_COLUMNS),
        "size",
        "source_size",
        "target",
        sampled_words,
        "copies",
    )


def apply_mix(plan_df: DataFrame) -> DataFrame:
    """Explode each row from `plan_mix` into `copies` rows, numbered from 1 in the `copy` column."""
    operator_input = OperatorInput(plan_df, copies="copies")
    exploded_df = operator_input.rows.filter("copies > 0").withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    )
    return operator_input.result(exploded_df, "copy")


def standard_mix(documents: DataFrame) -> DataFrame:
    """Run `plan_mix` with a budget of 1.5 times the corpus, weights of 5, 2 and 1, and at most two copies each."""
    return plan_mix(documents, weights=(5, 2, 1), budget=1.5, max_repeats=2)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count under the standard mix, with its source's size and target."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "source"
    )
    return standard_mix(documents).select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def run_flight_phase(
    probs: np.ndarray, totals: np.ndarray, rng: np.random.Generator, until: int
) -> np.ndarray:
    """Move all but `until` (2 or more) probabilities to 0 or 1, preserving `probs @ totals` and each expected value.

    `totals` holds two balancing variables, so any three units have a direction that preserves both sums. Each
    vectorised step moves every triple as far as possible forward or backward, deciding at least one of its units.
    """
    probs = probs.copy()
    while len(undecided := np.flatnonzero((probs > 0) & (probs < 1))) > until:
        triples = undecided[
            : 3 * min(len(undecided) // 3, len(undecided) - until)
        ].reshape(-1, 3)
        doc_counts = totals[triples, 0]
        word_counts = totals[triples, 1]
        direction = np.cross(doc_counts, word_counts)
        # Three units of equal size have only one independent constraint, so their cross product is zero.
        is_degenerate = ~direction.any(axis=1)
        direction[is_degenerate, :2] = doc_counts[is_degenerate, 1::-1] * [1, -1]
        current = probs[triples]
        with np.errstate(divide="ignore"):
            max_forward = (
                np.where(direction > 0, 1 - current, current) / np.abs(direction)
            ).min(axis=1)
            max_backward = (
                np.where(direction > 0, current, 1 - current) / np.abs(direction)
            ).min(axis=1)
        steps = np.where(
            rng.random(len(triples)) * (max_forward + max_backward) < max_backward,
            max_forward,
            -max_backward,
        )
        updated = current + steps[:, None] * direction
        probs[triples] = np.where(
            np.abs(updated - np.round(updated)) < 1e-9, np.round(updated), updated
        )
    return probs


def run_landing_phase(probs: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Round the undecided probabilities to minimise word count error and, secondarily, document count error."""
    undecided = np.flatnonzero((probs > 0) & (probs < 1))
    roundings = np.arange(1 << len(undecided))[:, None] >> np.arange(len(undecided)) & 1
    doc_errors, word_errors = np.abs(
        (roundings - probs[undecided]) @ totals[undecided]
    ).T
    # An error of one document costs as much as a word count error of 1/20 of the mean document length.
    costs = np.hypot(
        doc_errors * totals[:, 1].sum() / totals[:, 0].sum() / 20, word_errors
    )
    probs = probs.copy()
    probs[undecided] = roundings[np.argmin(np.round(costs, 6))]
    return probs


def _stratum_key(source: Column) -> Column:
    """Build a non-null string join key that preserves the source sort order, with nulls last."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit("null"))


def _source_capacity(max_repeats: int) -> Column:
    return F.col("source_size") * max_repeats


def _with_source_weights(sources_df: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        stratum_keys = F.array(*(_stratum_key(F.lit(name)) for name in weights))
        weight_map = F.map_from_arrays(
            stratum_keys, F.lit([float(weight) for weight in weights.values()])
        )
        return sources_df.withColumn(
            "weight", F.coalesce(F.try_element_at(weight_map, "stratum"), F.lit(0.0))
        )
    ranked_df = with_row_number(
        sources_df.withColumn("all", F.lit(0)), ["all"], ["stratum"], "rank"
    )
    weight_index = ((F.col("rank") - 1) % len(weights)).cast("int")
    return ranked_df.withColumn(
        "weight", F.lit([float(weight) for weight in weights])[weight_index]
    )


def _solve_words_per_weight(
    sources_df: DataFrame, budget: float, max_repeats: int
) -> float:
    """Solve for words per unit of weight by water-filling, until uncapped sources absorb the remaining budget."""
    level = 0.0
    while True:
        is_capped = _source_capacity(max_repeats) <= F.col("weight") * level
        total_words, capped_words, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, _source_capacity(max_repeats)).otherwise(0)),
            # Sum as decimals so that the result does not depend on summation order.
            F.sum(F.when(~is_capped, F.col("weight").cast("decimal(38, 18)"))),
        ).first()
        if (
            not uncapped_weight
            or (
                next_level := (budget * total_words - capped_words)
                / float(uncapped_weight)
            )
            <= level
        ):
            return level
        level = next_level


def _balanced_rounding(
    units_df: DataFrame, seed: int, merge_factor: int, store: Store
) -> DataFrame:
    """Round each unit's expected `copies`. A source's landing phase runs once it is reduced to a single block."""

    def sample_block(block: pa.Table) -> pa.Table:
        # Sort so that triples have similar sizes. This leaves larger units for the landing phase, widening its range.
        block = block.sort_by([("size", "ascending"), ("draw", "ascending")])
        copies, row_counts, sizes = (
            block[name].to_numpy() for name in ("copies", "rows", "size")
        )
        totals = np.column_stack([row_counts, row_counts * sizes]).astype(float)
        rng = np.random.default_rng(block["draw"].to_numpy().view(np.uint64).sum())
        probs = run_flight_phase(copies % 1, totals, rng, LANDING_DOCUMENTS)
        if block["blocks"][0].as_py() == 1:
            probs = run_landing_phase(probs, totals)
        return block.set_column(
            block.schema.get_field_index("copies"),
            "copies",
            pa.array(copies // 1 + probs),
        )

    pass_results = []
    is_rounded = F.col("copies") % 1 == 0
    while not pass_results or not units_df.isEmpty():
        hashed_df = units_df.withColumn(
            "draw",
            F.xxhash64(F.lit(seed), F.lit(len(pass_results)), *_SAMPLING_UNIT_COLUMNS),
        )
        blocks_df = hashed_df.withColumn("block", F.pmod("draw", F.col("blocks")))
        sampled_df = store(
            blocks_df.groupBy("stratum", "block").applyInArrow(
                sample_block, blocks_df.schema.toNullable()
            )
        )
        pass_results.append(sampled_df.filter(is_rounded))
        units_df = sampled_df.filter(~is_rounded).withColumn(
            "blocks", F.ceil(F.col("blocks") / merge_factor)
        )
    return union_tables(pass_results, pass_results[0].columns)
