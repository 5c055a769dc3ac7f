"""Allow or block pages by URL rule, falling back to their host's trust scores in the link graph."""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmosaic.functions.expressions import double, exprs, first_match
from tripmosaic.llm.corpus import ascii_lower
from tripmosaic.llm.host_rank import host_scores
from tripmosaic.operators.joins import lookup_join
from tripmosaic.sources.scratch import materialise, scratch_scope

# Keywords that indicate gambling, pharma, adult, spam and advertising sites. Matched as whole words in hostnames.
BLOCKED_WORDS = (
    *("casino", "poker", "bets", "betting"),
    *("pills", "viagra"),
    *("adult", "porn", "xxx"),
    *("spam", "ads", "adserver"),
)

URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"
# Also match comments and scripts, so that links inside them are skipped.
ANCHOR_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|(a\s[^<>]*+))"
)
HREF_HOST_PATTERN = r"""(?i)\shref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s]+)"""
NOFOLLOW_PATTERN = r"""(?i)\srel\s*=\s*["']?[\w ]*\b(?:nofollow|ugc|sponsored)\b"""


class UrlRule(NamedTuple):
    """A rule matching the prefix ``path`` on ``host`` and its subdomains. ``verdict`` is allow or block."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def extract_host(url: Column) -> Column:
    """Return the text between the first ``://`` and the path, ASCII lower-cased, or an empty string if absent."""
    return ascii_lower(
        F.regexp_extract(F.coalesce(url, F.lit("")), URL_PARTS_PATTERN, 1)
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return the (source, target) hosts of absolute links, excluding nofollow, ugc and sponsored links."""
    anchor_tags = F.explode(F.regexp_extract_all("html", F.lit(ANCHOR_TAG_PATTERN), 1))
    return (
        pages.select(extract_host(F.col("url")).alias("source"), "html")
        .select("source", anchor_tags.alias("tag"))
        .filter(F.col("tag").contains("//") & ~F.col("tag").rlike(NOFOLLOW_PATTERN))
        .select(
            "source",
            ascii_lower(F.regexp_extract("tag", HREF_HOST_PATTERN, 1)).alias("target"),
        )
        .filter("source != '' AND target != ''")
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    blocked_words: Sequence[str] = BLOCKED_WORDS,
    min_distrust: float = 0.25,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust`` for every row.

    The longest matching rule applies, with ties broken by list order. Unmatched pages inherit their host's
    verdict. A host is a trusted seed if rules allow most of its pages, and a blocked seed if they block most
    or, if neither holds, its name contains one of the ``blocked_words``. Any other host is blocked if its
    distrust exceeds both its trust and ``min_distrust``. Scores are scaled to average about 1 per host.

    A URL that is null or lacks ``://`` has an empty host and path, and is allowed by default.
    Null HTML has no links. Duplicate rows are preserved, and other columns are ignored.
    """
    path = F.regexp_extract(F.coalesce("url", F.lit("")), URL_PARTS_PATTERN, 2)
    urls_df = pages.select(
        "page_id", extract_host(F.col("url")).alias("host"), path.alias("path")
    )
    rule_matches_df = materialise(
        urls_df.withColumn("fit", _longest_matching_rule(rules))
    )
    with scratch_scope(pages.sparkSession) as materialise_result:
        hosts_df = materialise(_label_seed_hosts(rule_matches_df, blocked_words))
        host_count = hosts_df.count()
        scaled_score_exprs = (
            f"coalesce({score}, 0) * {host_count} AS {score}"
            for score in ("trust", "distrust")
        )
        scores_df = materialise_result(
            hosts_df.join(
                host_scores(extract_host_links(pages), hosts_df), "host", "left"
            ).selectExpr("host", "is_trust", *scaled_score_exprs)
        )
    is_allowed = (
        f"coalesce(is_trust, distrust <= greatest(trust, {double(min_distrust)}))"
    )
    verdict_expr = (
        f"coalesce(fit.verdict, if({is_allowed}, 'allow', 'block')) AS verdict"
    )
    return lookup_join(rule_matches_df, scores_df, ["host"], host_count).selectExpr(
        "page_id", "host", "path", "fit.rule", verdict_expr, "trust", "distrust"
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    dotted_host = F.concat(F.lit("."), "host")
    match_exprs = (
        F.when(
            dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    )
    return F.coalesce(
        *match_exprs, F.lit(None).cast("struct<rule string, verdict string>")
    )


def _label_seed_hosts(
    rule_matches_df: DataFrame, blocked_words: Sequence[str]
) -> DataFrame:
    """Return one row per ``host``; ``is_trust`` is true for trusted seeds, false for blocked seeds, else null."""
    has_majority = "2 * count_if(fit.verdict = '{}') > count(*)".format
    rule_label = first_match(
        [(has_majority("allow"), "true"), (has_majority("block"), "false")]
    )
    keyword_pattern = "|".join(map(re.escape, blocked_words)) or "(?!)"
    keyword_label = F.when(
        F.col("host").rlike(f"(?<![a-z])(?:{keyword_pattern})(?![a-z])"), False
    )
    hosts_df = rule_matches_df.groupBy("host").agg(*exprs(f"{rule_label} AS is_trust"))
    return hosts_df.withColumn("is_trust", F.coalesce("is_trust", keyword_label))
