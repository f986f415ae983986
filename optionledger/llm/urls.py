"""URL filtering with explicit rules, falling back to path templates learned per host."""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    get,
    isnotnull,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    translate,
    try_divide,
    when,
)

from optionledger.llm.tables import checkpoint_and_clean_shuffle
from optionledger.operators.joins import lookup

ALLOW, BLOCK = "allow", "block"

# Matches page identifiers in a path segment: UUIDs, long hexadecimal strings and numbers.
_IDENTIFIER = r"\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}|\p{XDigit}{16,}|\d+"
_COUNT_COLUMNS = ("pages", "labelled", "bad")


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A verdict is {ALLOW} or {BLOCK}, not {self.verdict}")

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class TemplateTree:
    """Builds a tree of path templates top-down for each host and scores the templates.

    Identifiers within a segment become `#`, and a segment with fewer than `min_pages` pages
    becomes `*`. Siblings with at least `min_labels` labels are grouped by majority class, good or
    bad. Each group's anchor is the sibling with the most labels. Siblings whose bad-page rate is
    within `z` standard errors of the anchor's are merged with it as `~name` and share one subtree.
    At depth `levels`, the rest of the path is treated as a single segment.

    A template's purity is its bad-page rate, smoothed towards its host's rate with `smoothing`
    pseudocounts. The host's rate is smoothed towards the global rate in the same way. Templates
    with a purity of at least `reject_at` are rejected.
    """

    min_pages: int = 5
    min_labels: int = 5
    z: float = 1.96
    levels: int = 8
    smoothing: float = 4.0
    reject_at: float = 0.7

    def fit(self, urls: DataFrame) -> DataFrame:
        """Return `template`, `purity` and `rejected` for each `host` and path `shape`.

        `urls` has `host`, `shape` and `quality` (0 = bad, 1 = good, anything else = unlabelled).
        """
        paths = checkpoint_and_clean_shuffle(
            urls.groupBy("host", "shape")
            .agg(
                count("*").alias("pages"),
                count_if(col("quality").isin(0, 1)).alias("labelled"),
                count_if(col("quality") == 0).alias("bad"),
            )
            .withColumn("template", lit(""))
        )
        segments = split("shape", "/", self.levels + 1)
        for level in range(1, paths.agg(F.max(size(segments))).first()[0] or 0):
            paths = paths.withColumn("segment", get(segments, level))
            branches = self._branches(paths.filter(isnotnull("segment")))
            paths = checkpoint_and_clean_shuffle(
                lookup(paths, branches, ["host", "template", "segment"])
                .withColumn("template", concat_ws("/", "template", "branch"))
                .drop("segment", "branch")
            )
        scored_paths = lookup(
            paths.drop(*_COUNT_COLUMNS), self._purities(paths), ["host", "template"]
        )
        return scored_paths.withColumn("rejected", col("purity") >= self.reject_at)

    def _branches(self, paths: DataFrame) -> DataFrame:
        """Assign each `segment` to a `branch` of its parent `template`."""
        labelled = col("labelled")
        bad = col("bad")
        anchor = col("anchor")
        is_rare = (col("pages") < self.min_pages) & (col("segment") != "")
        nodes = _summed(paths, "host", "template", "segment").withColumn(
            "mostly_bad",
            when(~is_rare & (labelled >= self.min_labels), 2 * bad > labelled),
        )
        group_keys = ["host", "template", "mostly_bad"]
        anchors = nodes.groupBy(*group_keys).agg(
            F.max(struct(labelled, "segment", bad)).alias("anchor")
        )

        pooled_rate = try_divide(bad + anchor.bad, labelled + anchor.labelled)
        rate_diff = try_divide(bad, labelled) - try_divide(anchor.bad, anchor.labelled)
        pooled_var = pooled_rate * (1 - pooled_rate)
        diff_var = try_divide(pooled_var, labelled) + try_divide(
            pooled_var, anchor.labelled
        )
        branch = (
            when(is_rare, "*")
            .when(
                rate_diff * rate_diff <= self.z**2 * diff_var,
                concat(lit("~"), anchor.segment),
            )
            .otherwise(regexp_replace("segment", r"^[*~\\]", r"\\$0"))
        )
        return lookup(nodes, anchors, group_keys).select(
            *group_keys[:2], "segment", branch.alias("branch")
        )

    def _purities(self, paths: DataFrame) -> DataFrame:
        def smooth_bad_rate(prior: Column) -> Column:
            rate = try_divide(
                col("bad") + self.smoothing * prior, col("labelled") + self.smoothing
            )
            return coalesce(rate, prior)

        # A zero prior prevents a corpus with very few labels from being rejected entirely.
        global_rate = _summed(paths).select(smooth_bad_rate(lit(0.0))).first()[0]
        hosts = _summed(paths, "host").select(
            "host", smooth_bad_rate(lit(global_rate)).alias("prior")
        )
        templates = lookup(_summed(paths, "host", "template"), hosts, ["host"])
        return templates.select(
            "host", "template", smooth_bad_rate(col("prior")).alias("purity")
        )


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule] = (), tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict`, `template` and `purity` for each row.

    `pages` has `page_id`, `url` and a nullable `quality` label; other columns are ignored.
    The host runs from the first `://` to the next `/`, `?` or `#`, with A-Z lower-cased, and the
    path from there to a `?` or `#`. Both are empty for a URL that is null or has no `://`.

    The longest matching rule applies, with ties going to block rules. If no rule matches, a page
    is blocked when its template is rejected, which requires labels. Rows are not deduplicated.
    """
    host, path = (
        coalesce(regexp_extract("url", "://([^/?#]*)([^?#]*)", group), lit(""))
        for group in (1, 2)
    )
    urls = pages.select(
        "page_id",
        translate(host, ascii_uppercase, ascii_lowercase).alias("host"),
        path.alias("path"),
        regexp_replace(path, _IDENTIFIER, "#").alias("shape"),
        "quality",
    )
    template_verdict = when(col("rejected"), BLOCK).otherwise(ALLOW)
    return (
        lookup(urls.drop("quality"), tree.fit(urls), ["host", "shape"])
        .withColumn("decided", _match_rule(rules))
        .withColumn("verdict", coalesce("decided.verdict", template_verdict))
        .select(
            "page_id", "host", "path", "decided.rule", "verdict", "template", "purity"
        )
    )


def _match_rule(rules: Sequence[Rule]) -> Column:
    dotted_host = concat(lit("."), "host")
    rule_matches = [
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            struct(lit(str(rule)).alias("rule"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(str(rule)), rule.verdict != BLOCK)
        )
    ]
    return coalesce(
        *rule_matches, lit(None).cast("struct<rule:string, verdict:string>")
    )


def _summed(paths: DataFrame, *keys: str) -> DataFrame:
    return paths.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    )
