"""Rule-based quality filtering at the document and host level.

If most of a host's pages fail a rule, its remaining pages are likely to be low quality too.
Failure rates from small samples are unreliable, so each host's rate is shrunk towards
a beta prior fitted across all hosts. Only built-in Spark functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.llm.tables import OperatorInput, evaluate_once, read_table
from ringledger.llm.texts import SPACE, WORD
from ringledger.operators.skew import lookup_join
from ringledger.storage.workspace import materialize

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# A document that fails any of these is dropped. By default, other rules only affect its host's failure rate.
BASE_RULES = ("too_short", "repetitive")

# Minimum and maximum prior strength, as a pseudo-count of documents. The maximum applies when sampling
# noise explains all variance between hosts, and still lets a large host's own data outweigh the prior.
PRIOR_STRENGTHS = (2.0, 1000.0)

_SYMBOL_PATTERN = "[#*$%&|<>]"


@dataclass(frozen=True)
class QualityRules:
    """Rule thresholds, and the smoothed failure rate above which a host is rejected.

    `also_fatal` lists rules, in addition to the base rules, that drop a document regardless of its host.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_symbol_percent: int = 10
    max_dup_line_percent: int = 30
    mean_word_length: tuple[int, int] = (2, 12)
    max_host_failure_rate: float = 0.5
    also_fatal: tuple[str, ...] = ()

    def failures(self) -> dict[str, Column]:
        """Map each rule name to its failure condition on the metric columns."""
        n_words = F.col("n_words")
        word_chars = F.col("word_chars")
        min_length, max_length = self.mean_word_length
        return {
            "too_short": n_words < self.min_words,
            "repetitive": 100 * F.col("n_repeat_words")
            > self.max_repeat_percent * n_words,
            "symbols": 100 * F.col("n_symbols") > self.max_symbol_percent * word_chars,
            "duplicate_lines": 100 * F.col("n_dup_lines")
            > self.max_dup_line_percent * F.col("n_lines"),
            "word_length": ~word_chars.between(
                min_length * n_words, max_length * n_words
            ),
        }


def judge_quality(
    documents: DataFrame,
    host: str = "source",
    rules: QualityRules = QualityRules(),
    keep_text: bool = True,
) -> DataFrame:
    """Add the `METRIC_COLUMNS` for each `text`, its failed rules, its host's status and a `kept` flag.

    A document is kept unless it fails a base rule (`base_failed`) or another fatal rule, or its host
    is rejected (`host_rejected`, based on the smoothed `host_failure_rate`). Metrics are computed once and
    materialized; `keep_text=False` omits the text from both the materialized table and the result.

    Null text has no words and fails `too_short`. Documents with a null host skip the host check and are
    filtered only by the base and other fatal rules. Duplicate rows each count. Empty input returns no rows.
    """
    operator_input = OperatorInput(documents, text="text", host=host)
    metrics_df = _compute_quality_metrics(operator_input.rows, rules)
    if not keep_text:
        metrics_df = metrics_df.withColumn("text", F.lit(None).cast("string"))
    metrics_df = materialize(metrics_df)
    aggregations = [
        F.count("*").alias("documents"),
        F.count_if(F.size("failed_rules") > 0).alias("failures"),
    ]
    host_stats_df = materialize(
        metrics_df.filter(F.isnotnull("host")).groupBy("host").agg(*aggregations)
    )
    alpha, beta = fit_beta_prior(host_stats_df)
    smoothed_rate = (F.col("failures") + alpha) / (F.col("documents") + alpha + beta)
    scored_df = lookup_join(
        metrics_df,
        host_stats_df.select("host", smoothed_rate.alias("host_failure_rate")),
        ["host"],
    )

    base_failed = F.arrays_overlap("failed_rules", F.lit(list(BASE_RULES)))
    has_fatal_failure = F.arrays_overlap(
        "failed_rules", F.lit([*BASE_RULES, *rules.also_fatal])
    )
    host_rejected = F.coalesce(
        F.col("host_failure_rate") > rules.max_host_failure_rate, F.lit(False)
    )
    status_columns = [
        base_failed.alias("base_failed"),
        (~has_fatal_failure & ~host_rejected).alias("kept"),
    ]
    reason_columns = [
        "failed_rules",
        "host_failure_rate",
        host_rejected.alias("host_rejected"),
    ]
    result_df = operator_input.result(
        scored_df, *METRIC_COLUMNS, *status_columns, *reason_columns
    )
    return result_df if keep_text else result_df.drop("text")


def drop_low_quality(
    documents: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that pass `judge_quality`, with their columns unchanged."""
    operator_input = OperatorInput(documents, text="text", host=host)
    return operator_input.result(
        judge_quality(operator_input.rows, "host", rules).filter("kept")
    )


def fit_beta_prior(host_stats_df: DataFrame) -> tuple[float, float]:
    """Fit a beta prior (alpha, beta) to per-host `documents` and `failures` counts by the method of moments.

    Hosts are weighted equally so that a large host cannot dominate the prior, and sampling variance is
    subtracted (Kleinman, "Proportions with extraneous variance", JASA 1973).
    """
    rate = F.col("failures") / F.col("documents")
    mean, variance, sampling_noise = host_stats_df.agg(
        F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("documents"))
    ).first()
    min_strength, max_strength = PRIOR_STRENGTHS
    if variance is None or sampling_noise == 1 or mean in (0, 1):
        return min_strength / 2, min_strength / 2
    correlation = (variance / (mean * (1 - mean)) - sampling_noise) / (
        1 - sampling_noise
    )
    strength = (
        min(max(1 / correlation - 1, min_strength), max_strength)
        if correlation > 0
        else max_strength
    )
    # Round so that the result does not depend on floating-point summation order across tasks.
    return round(mean * strength, 6), round((1 - mean) * strength, 6)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and `kept` flag, using `source` as the host."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "source"
    )
    return judge_quality(documents, keep_text=False).drop("source")


def _compute_quality_metrics(df: DataFrame, rules: QualityRules) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    tokenised_df = df.withColumns(
        {"words": F.array_remove(F.split(text, SPACE), ""), "lines": lines}
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("words"), rules.repeat_window),
    }
    metrics_df = tokenised_df.select(
        *df.columns, *(count.cast("long").alias(name) for name, count in counts.items())
    )
    failed_rules = [
        F.when(condition, F.lit(name)) for name, condition in rules.failures().items()
    ]
    return metrics_df.withColumn(
        "failed_rules", F.array_compact(F.array(*failed_rules))
    )


def _count_repeated_words(words: Column, ngram_size: int) -> Column:
    """Count the words covered by duplicate n-grams. The n-grams are only sorted if two of them share a hash."""
    ngram_count = F.size(words) - (ngram_size - 1)
    starts = F.sequence(F.lit(1), ngram_count)
    hashes = F.transform(
        starts, lambda start: F.xxhash64(F.slice(words, start, ngram_size))
    )

    def build_ngram(start: Column) -> Column:
        return F.struct(
            F.array_join(F.slice(words, start, ngram_size), " ").alias("text"),
            start.alias("start"),
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram.text == F.get(sorted_ngrams, i - 1).text) | (
                ngram.text == F.get(sorted_ngrams, i + 1).text
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(duplicate_starts: Column) -> Column:
        increments = F.transform(
            duplicate_starts,
            lambda start, i: F.least(
                F.lit(ngram_size), start - F.get(duplicate_starts, i - 1)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    exact_count = evaluate_once(
        evaluate_once(
            F.sort_array(F.transform(starts, build_ngram)), find_duplicate_starts
        ),
        count_covered_words,
    )
    return (
        F.when(ngram_count < 2, 0)
        .when(F.size(F.array_distinct(hashes)) == ngram_count, 0)
        .otherwise(exact_count)
    )


QUALITY_MEASURES_SQL = rf"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '{WORD}') AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10)) IF regexp_matches(line, '{WORD}')] AS lines
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place,
           list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS words
    FROM words
), repeats AS (
    SELECT doc_id, place FROM windows WHERE len(words) = 8 QUALIFY count(*) OVER (PARTITION BY doc_id, words) > 1
), coverage AS (
    SELECT doc_id, count(DISTINCT place) AS repeated
    FROM (SELECT doc_id, unnest(range(place, place + 8)) AS place FROM repeats) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '{SPACE}', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '{_SYMBOL_PATTERN}')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeated, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN coverage USING (doc_id)
"""
