"""Match URLs against allowlists and blocklists of any size, using only built-in SQL functions.

Each URL is joined on every suffix of its host, then on one path prefix per distinct path length in that host's rules.
Both are equi-joins, which avoids a Cartesian product for hosts with many pages and many rules.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.functions.text import ascii_lower
from tideline.operators.joins import skew_join, bloom_prefilter
from tideline.sources.staging import stage, stage_with_metrics

ALLOW, BLOCK = "allow", "block"


def match_url_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each distinct `host` and `path` in `urls` that matches a rule, with its name and verdict as `ruling`.

    `rules` has columns `verdict`, `host` and `path`. A null path is treated as empty, a rule without a host matches
    nothing, and duplicate rules have no effect. The longest matching rule applies; ties go to the longer host, then to
    a block rule.
    """
    rules, (max_depth, invalid_verdict_count) = stage_with_metrics(
        rules.select(
            "verdict",
            ascii_lower(F.col("host")).alias("site"),
            F.coalesce("path", F.lit("")).alias("start"),
        ),
        F.coalesce(F.max(F.regexp_count("site", F.lit(r"\."))), F.lit(0)) + 1,
        F.count("*") - F.count_if(F.col("verdict").isin(ALLOW, BLOCK)),
    )
    if invalid_verdict_count:
        raise ValueError(
            f"{invalid_verdict_count} rules have a verdict other than {ALLOW} or {BLOCK}"
        )
    prefix_lengths = stage(
        rules.groupBy("site").agg(F.collect_set(F.length("start")).alias("lengths"))
    )

    depths = F.sequence(
        F.lit(1), F.least(F.regexp_count("host", F.lit(r"\.")) + 1, F.lit(max_depth))
    )
    host_suffixes = urls.select("host", "path", F.explode(depths).alias("depth"))
    host_suffixes = host_suffixes.selectExpr(
        "host", "path", "substring_index(host, '.', -depth) AS site"
    )
    candidates = skew_join(
        bloom_prefilter(host_suffixes, prefix_lengths, ["site"]).distinct(),
        prefix_lengths,
        ["site"],
    )
    candidates = candidates.selectExpr(
        "host", "path", "site", "explode(lengths) AS size"
    ).where("size <= length(path)")
    matches = skew_join(
        candidates.withColumn("start", F.left("path", "size")), rules, ["site", "start"]
    )

    rule_name = F.concat("site", "start")
    priority = F.struct(
        F.length(rule_name), F.length("site"), F.col("verdict") == BLOCK
    )
    return matches.groupBy("host", "path").agg(
        F.max_by(F.array(rule_name, "verdict"), priority).alias("ruling")
    )
