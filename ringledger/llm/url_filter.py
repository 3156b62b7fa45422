"""URL filtering: allow or block pages using manual rules first, then a learned tree of path templates.

Each host's paths form a tree whose segments are generalised in two steps. Numbers and rare values
become wildcards. Then sibling branches with similar rates of bad labels are merged, as in
`/{de..en}/{n}`. A template is rejected if its smoothed bad rate is high. All depths are handled
in the same few aggregations, using only built-in Spark functions.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ringledger.llm.tables import OperatorInput, read_table
from ringledger.operators.relational import sum_columns
from ringledger.operators.skew import lookup_join
from ringledger.storage.workspace import Store, interim_tables, materialize


class Rule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, matching paths that start with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


SITE_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


@dataclass(frozen=True)
class TreeSettings:
    """Settings for building and classifying path templates.

    A segment keeps its name if at least `min_pages` pages of its host have it at that depth. Merging a
    branch or rejecting a template requires at least `min_labels` labelled pages. Branches within `max_z`
    standard errors of the pooled sibling rate are merged; outliers are merged if their rates round to the
    same multiple of `rate_step`. A template's rate is smoothed towards its host's rate, and the host's
    towards the global rate, with a pseudocount of `smoothing`. Rates of `max_bad_rate` or more are rejected.
    """

    min_pages: int = 5
    min_labels: int = 5
    max_z: float = 3.0
    rate_step: float = 0.25
    smoothing: float = 5.0
    max_bad_rate: float = 0.7


_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_COUNT_COLUMNS = ("labelled", "bad")
# Hashes of the host and of host plus path shape. Segment rows carry these, so cost stays linear in path length.
_LEAF_KEY = ("site", "leaf")


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    label_col: str = "is_bad",
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Assign each `url` an `allow` or `block` verdict from the longest matching rule, falling back to its template.

    The tree is trained on the rule verdicts and, where no rule matches, on the boolean column `label_col`,
    which is null for unlabelled pages. Adds `host` (with A-Z lower-cased), `path`, `rule`, `verdict`,
    the path's `template`, and that template's smoothed `bad_rate`.

    A URL that is null or lacks `://` gets an empty host and path. Templates with too few labels are
    allowed. Ties between rules of equal length go to the longer host, then to `block`.
    Duplicate rows are counted separately. Empty input returns no rows.
    """
    source = OperatorInput(pages, url="url", label=label_col)
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _URL_PATTERN, group)
        for group in (1, 2)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    parsed = source.rows.withColumns({"host": host, "path": path})
    shape = F.regexp_replace("path", "[0-9]+", "{n}")
    hashes = {
        "site": F.xxhash64("host"),
        "leaf": F.unhex(F.sha2(F.concat("host", "shape"), 256)),
    }
    with_rules = materialize(
        parsed.withColumns({"fitting": _match_longest_rule(rules), "shape": shape})
    ).withColumns(hashes)
    is_bad = F.coalesce(
        F.col("fitting.verdict") == "block", F.col("label").cast("boolean")
    )
    agg_exprs = [
        F.count("*").alias("pages"),
        F.count(is_bad).alias("labelled"),
        F.count_if(is_bad).alias("bad"),
    ]
    with interim_tables(pages.sparkSession) as store:
        shapes = store(with_rules.groupBy(*_LEAF_KEY, "shape").agg(*agg_exprs))
        path_tree = store(_build_path_tree(shapes, settings))
        templates = store(
            _build_templates(
                path_tree, store(_merge_similar_branches(path_tree, settings, store))
            )
        )
        classified = materialize(_classify_templates(templates, settings))
    verdict = F.coalesce(
        "fitting.verdict", F.when(F.col("rejected"), "block").otherwise("allow")
    ).alias("verdict")
    joined = lookup_join(with_rules, classified, _LEAF_KEY)
    return source.result(
        joined, "host", "path", "fitting.rule", verdict, "template", "bad_rate"
    )


def looks_like_spam(html: Column) -> Column:
    """Return a weak spam label: true if symbols and exclamation marks exceed 10% of a page's visible text."""
    visible_text = F.regexp_replace(
        html, r"(?is)<(script|style)\b.*?(?:</\1|\z)|<[^<>]*+>|&#?\w++;", ""
    )
    return (
        F.try_divide(
            F.regexp_count(visible_text, F.lit("[#*$%|!]")), F.length(visible_text)
        )
        > 0.1
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using the site rules, falling back to its path template's spam rate."""
    is_bad = looks_like_spam(F.col("html")).alias("is_bad")
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", is_bad)
    return filter_urls(pages, SITE_RULES).drop("url", "is_bad")


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    candidates = [
        F.when(
            F.concat(F.lit("."), "host").endswith(f".{rule.host}")
            & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
        )
    ]
    return F.coalesce(
        *reversed(candidates), F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _build_path_tree(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return one row per segment of each path shape, with its `name` (or a wildcard) and `node` and `parent` hashes."""
    exploded = F.posexplode(F.split("shape", "/")).alias("depth", "segment")
    segments = shapes.select(*_LEAF_KEY, "pages", *_COUNT_COLUMNS, exploded)
    segment_key = ["site", "depth", "segment"]
    common_segments = (
        segments.groupBy(*segment_key)
        .agg((F.sum("pages") >= settings.min_pages).alias("common"))
        .filter("common")
    )
    name = F.when(
        F.col("common") | (F.col("segment") == ""), F.col("segment")
    ).otherwise("*")
    named = lookup_join(segments, common_segments, segment_key).withColumn("name", name)
    segment_hash = F.xxhash64("site", "depth", "name")
    prefix_window = (
        Window.partitionBy("leaf")
        .orderBy("depth")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    node = (
        F.bit_xor(segment_hash)
        .over(prefix_window)
        .bitwiseXOR(F.col("site"))
        .alias("node")
    )
    return named.select(*_LEAF_KEY, *_COUNT_COLUMNS, "depth", "name", node).withColumn(
        "parent", segment_hash.bitwiseXOR(F.col("node"))
    )


def _merge_similar_branches(
    path_tree: DataFrame, settings: TreeSettings, store: Store
) -> DataFrame:
    """Return the `merged_name` of each `node` that has statistically similar siblings."""
    nodes = path_tree.groupBy("parent", "node", "name").agg(
        *sum_columns(*_COUNT_COLUMNS)
    )
    nodes = nodes.filter(
        (F.col("labelled") >= settings.min_labels) & (F.col("name") != "")
    )
    parent_rates = nodes.groupBy("parent").agg(
        F.try_divide(F.sum("bad"), F.sum("labelled")).alias("usual")
    )
    rate = F.try_divide("bad", "labelled")
    pooled_rate = F.col("usual")
    is_outlier = F.col("labelled") * (
        rate - pooled_rate
    ) ** 2 > settings.max_z**2 * pooled_rate * (1 - pooled_rate)
    rate_bucket = (
        F.when(is_outlier, F.round(rate / settings.rate_step))
        .otherwise(-1)
        .alias("kind")
    )
    bucketed = store(
        lookup_join(nodes, parent_rates, ["parent"], keys_from=path_tree).select(
            "parent", rate_bucket, "node", "name"
        )
    )
    merged_name = F.format_string("{%s..%s}", F.min("name"), F.max("name")).alias(
        "merged_name"
    )
    groups = (
        bucketed.groupBy("parent", "kind")
        .agg(merged_name, F.count("*").alias("branches"))
        .filter("branches > 1")
    )
    return lookup_join(bucketed, groups, ["parent", "kind"], "inner").select(
        "node", "merged_name"
    )


def _build_templates(path_tree: DataFrame, merged_names: DataFrame) -> DataFrame:
    renamed = lookup_join(path_tree, merged_names, ["node"]).withColumn(
        "name", F.coalesce("merged_name", "name")
    )
    return renamed.groupBy(*_LEAF_KEY, *_COUNT_COLUMNS).agg(
        F.array_join(_collect_by_depth("name"), "/").alias("template")
    )


def _classify_templates(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return each path shape's `template` with its `bad_rate` and `rejected` flag."""

    def smooth_rate(prior: Column | float) -> Column:
        return F.try_divide(
            F.sum("bad") + settings.smoothing * prior,
            F.sum("labelled") + settings.smoothing,
        )

    global_rate = (
        shapes.agg(F.try_divide(F.sum("bad"), F.sum("labelled"))).first()[0] or 0.0
    )
    host_rates = shapes.groupBy("site").agg(smooth_rate(global_rate).alias("host_rate"))
    bad_rate = smooth_rate(F.max("host_rate"))
    is_rejected = (F.sum("labelled") >= settings.min_labels) & (
        bad_rate >= settings.max_bad_rate
    )
    verdicts = (
        lookup_join(shapes, host_rates, ["site"])
        .groupBy("site", "template")
        .agg(bad_rate.alias("bad_rate"), is_rejected.alias("rejected"))
    )
    return lookup_join(shapes.drop(*_COUNT_COLUMNS), verdicts, ["site", "template"])


def _collect_by_depth(column: str) -> Column:
    return F.sort_array(F.collect_list(F.struct("depth", column)))[column]


URL_RULES_SQL = r"""
WITH parsed AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path, translate(
        regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS host
    FROM pages
), rules(domain, prefix) AS (
    VALUES ('com', '/'), ('example.com', '/en/'), ('www.example.com', '/en/'), ('net', '/es/'), ('net', '/fr/')
)
SELECT page_id, host, path, arg_max(domain || prefix, length(domain || prefix)) AS rule
FROM parsed LEFT JOIN rules ON (host = domain OR ends_with(host, '.' || domain)) AND starts_with(path, prefix)
GROUP BY ALL
"""
