"""Classify pages as allowed or blocked by URL alone, using only built-in SQL functions.

Explicit rules take precedence. URLs that match no rule are classified by gradient-boosted trees on lexical features
(length, depth, digits, entropy and parameters) and on how often URLs with the same suffixes were labelled bad. Unless
the rules are passed as a DataFrame, classification needs no shuffle, so it is unaffected by host skew.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.functions.columns import with_columns_evaluated_once
from tideline.functions.paths import extension
from tideline.functions.text import ascii_lower
from tideline.llm.boosted_trees import BoostedTrees, BoostingParams
from tideline.llm.url_lists import ALLOW, BLOCK, match_url_rules
from tideline.operators.joins import lookup
from tideline.sources.staging import stage

# Keywords common in the hostnames of gambling, pornography, pharmacy spam, advertising and piracy sites.
BLOCKED_HOST_KEYWORDS = frozenset(
    "ads adserver adult bets betting casino escort gambling pills poker porn slots spam viagra warez xxx".split()
)

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_SUFFIXES = ("top_level", "domain", "site", "file_type")
_NUM_FOLDS = 5


@dataclass(frozen=True)
class UrlRule:
    """A rule matching URLs on `host` or any of its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        host_suffix = ascii_lower(F.lit(f".{self.host}"))
        return F.concat(F.lit("."), host).endswith(host_suffix) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlModel:
    """A trained URL classifier.

    `suffixes` holds the `good` and `bad` training URL counts per hashed `suffix`, with at most four rows per URL.
    """

    trees: BoostedTrees
    suffixes: DataFrame


def train_url_model(
    labelled: DataFrame,
    max_rows: int = 50_000,
    boosting: BoostingParams = BoostingParams(),
) -> UrlModel:
    """Train on at most `max_rows` rows of `labelled`, which has columns `url` and `label` (1 to block, 0 to allow).

    Rows are sampled by URL hash, so the model does not depend on row order. Rows with nulls and duplicate rows are
    dropped; a URL with both labels counts once per label. Empty input yields a model that allows every URL.
    Training uses out-of-fold suffix counts to avoid target leakage.
    """
    examples = (
        labelled.select("url", (F.col("label").cast("int") != 0).alias("is_bad"))
        .dropna()
        .distinct()
    )
    sampled_urls = examples.orderBy(F.xxhash64("url"), "url", "is_bad").limit(max_rows)
    sample = stage(
        _with_url_features(
            sampled_urls.withColumn("fold", F.pmod(F.hash("url"), _NUM_FOLDS))
        ).drop("url", "host", "path")
    )

    suffix_labels = sample.select(
        "is_bad", "fold", F.explode(F.array(*_SUFFIXES)).alias("suffix")
    )
    count_aggs = F.count_if(~F.col("is_bad")).alias("good"), F.count_if("is_bad").alias(
        "bad"
    )
    other_folds = F.explode(
        F.array_remove(F.lit(list(range(_NUM_FOLDS))), F.col("fold"))
    )
    out_of_fold_counts = (
        suffix_labels.withColumn("fold", other_folds)
        .groupBy("suffix", "fold")
        .agg(*count_aggs)
    )

    features = _with_suffix_statistics(sample, out_of_fold_counts, "fold").drop("fold")
    feature_names = [name for name in features.columns if name != "is_bad"]
    rows = np.array(
        sorted(features.select("is_bad", *feature_names).collect()), float
    ).reshape(-1, 1 + len(feature_names))
    return UrlModel(
        boosting.fit(feature_names, rows[:, 1:], rows[:, 0]),
        stage(suffix_labels.groupBy("suffix").agg(*count_aggs)),
    )


def label_by_host_keywords(
    pages: DataFrame, keywords: Collection[str] = BLOCKED_HOST_KEYWORDS
) -> DataFrame:
    """Generate weak labels for an unlabelled crawl: 1 if any host token is in `keywords`, else 0.

    The keywords are not model features. The trees learn other traits of these hosts, so they generalize to hosts that
    the list misses.
    """
    host_tokens = F.split(url_host(F.col("url")), "[^a-z]+")
    return pages.select(
        "url",
        F.arrays_overlap(host_tokens, F.lit(sorted(keywords)))
        .cast("int")
        .alias("label"),
    )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] | DataFrame = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add `host`, `path`, the name of the matching `rule`, the model's `block_score` from 0 to 1, and the `verdict`.

    The longest matching rule applies; ties go to the longer host, then to a block rule. If no rule matches, a score of
    at least `threshold` blocks the URL. A `url` that is null, empty or lacks `://` gets an empty host and path and is
    scored normally. Long URLs are not truncated. Rows are classified independently, so duplicates are preserved and
    empty input gives empty output. Input columns pass through unless replaced by one of the five added columns.

    Pass large rule lists as a DataFrame with the schema `match_url_rules` expects. This requires a join on `pages`, so
    drop wide columns first.
    """
    enriched = _with_suffix_statistics(
        _with_url_features(pages.select(F.struct("*").alias("page"), "url")),
        model.suffixes,
    )
    if isinstance(rules, DataFrame):
        enriched = lookup(
            enriched,
            stage(match_url_rules(_parse_urls(pages.select("url")), rules)),
            ["host", "path"],
        )
        enriched = with_columns_evaluated_once(
            enriched, block_score=model.trees.probability()
        )
    else:
        enriched = with_columns_evaluated_once(
            enriched,
            ruling=_best_matching_rule(rules),
            block_score=model.trees.probability(),
        )

    model_verdict = F.when(F.col("block_score") >= threshold, BLOCK).otherwise(ALLOW)
    added_columns = {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": F.col("ruling")[0],
        "block_score": F.col("block_score"),
        "verdict": F.coalesce(F.col("ruling")[1], model_verdict),
    }
    passthrough_columns = (
        F.col("page")[name].alias(name)
        for name in pages.columns
        if name.lower() not in added_columns
    )
    return enriched.select(
        *passthrough_columns,
        *(value.alias(name) for name, value in added_columns.items()),
    )


def url_host(url: Column) -> Column:
    """Extract the text from the first `://` up to a `/`, `?` or `#`, ASCII-lowercased; empty if there is no `://`."""
    return ascii_lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1))


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Return the lexical features of a URL. Lengths are in code points and entropies in bits per character."""

    def count_chars(text: Column, characters: str) -> Column:
        return F.length(text) - F.length(F.translate(text, characters, ""))

    def digit_ratio(text: Column) -> Column:
        return count_chars(text, "0123456789") / F.greatest(F.length(text), F.lit(1))

    query = F.regexp_extract(url, r"\A[^?#]*+\?([^#]*)", 1)
    return {
        "url_length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "query_length": F.length(query),
        "host_depth": F.regexp_count(host, F.lit("[^.]+")),
        "path_depth": F.regexp_count(path, F.lit("[^/]+")),
        "host_hyphens": count_chars(host, "-"),
        "odd_marks": count_chars(F.concat(host, path), "@:%~_="),
        "url_digit_ratio": digit_ratio(url),
        "host_digit_ratio": digit_ratio(host),
        "url_entropy": _entropy(url),
        "host_entropy": _entropy(host),
        "parameters": F.regexp_count(query, F.lit("[^&]+")),
        "parameter_values": F.regexp_count(query, F.lit("=[^&]+")),
    }


def _best_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the name and verdict of the highest-priority rule matching a row's `host` and `path`, or null if none."""
    ranked_rules = sorted(
        rules,
        key=lambda rule: (len(rule.name), len(rule.host), rule.verdict == BLOCK),
        reverse=True,
    )
    matches = (
        F.when(
            rule.fits(F.col("host"), F.col("path")), F.lit([rule.name, rule.verdict])
        )
        for rule in ranked_rules
    )
    return F.coalesce(*matches, F.lit(None).cast("array<string>"))


def _entropy(text: Column) -> Column:
    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - F.length(F.replace(text, character)) / F.length(text)
        return acc - probability * F.log2(probability)

    return F.aggregate(
        F.array_except(F.split(text, ""), F.lit([""])), F.lit(0.0), add_entropy_term
    )


def _parse_urls(urls: DataFrame) -> DataFrame:
    url = F.col("url")
    sanitized = urls.withColumn("url", F.make_valid_utf8(F.coalesce(url, F.lit(""))))
    return sanitized.withColumns(
        {
            "host": url_host(url),
            "path": F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2),
        }
    )


def _with_url_features(urls: DataFrame) -> DataFrame:
    """Add `host`, `path`, the `lexical_features`, and a hash of each of the URL's suffixes."""
    url = F.col("url")
    host = F.col("host")
    path = F.col("path")
    suffixes = (
        *(F.substring_index(host, ".", -depth) for depth in (1, 2, 3)),
        extension(path),
    )
    suffix_hashes = {
        name: F.xxhash64(F.lit(name), suffix)
        for name, suffix in zip(_SUFFIXES, suffixes)
    }
    return with_columns_evaluated_once(
        _parse_urls(urls), **lexical_features(url, host, path), **suffix_hashes
    )


def _with_suffix_statistics(
    urls: DataFrame, counts: DataFrame, *extra_join_keys: str
) -> DataFrame:
    """Target-encode each suffix as the smoothed log odds that its URLs are bad, plus its training URL count."""
    for name in _SUFFIXES:
        statistics = counts.selectExpr(
            f"suffix AS {name}",
            *extra_join_keys,
            f"ln((bad + 1) / (good + 1)) AS {name}_odds",
            f"good + bad AS {name}_urls",
        )
        urls = urls.join(
            F.broadcast(statistics), [name, *extra_join_keys], "left"
        ).drop(name)
    return urls.fillna(
        0, [f"{name}_{metric}" for name in _SUFFIXES for metric in ("odds", "urls")]
    )
