"""Parse URLs and match them against host and path rules, using Spark expressions."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.llm.text import ascii_lower, null_to_empty

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """Matches URLs on `host` or any subdomain whose path starts with `path`. `host` must be lowercase."""

    verdict: str
    host: str
    path: str = "/"


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, between the first `://` and `/`, `?`, `#` or the end. Empty without `://`."""
    return ascii_lower(F.regexp_extract(url, _HOST_AND_PATH, 1))


def extract_path(url: Column) -> Column:
    """Extract the path, between the host and `?`, `#` or the end. Empty without `://`."""
    return F.regexp_extract(url, _HOST_AND_PATH, 2)


def with_rule_verdicts(pages: DataFrame, rules: Iterable[UrlRule]) -> DataFrame:
    """Add or replace `host`, `path`, and the longest matching `rule` with its `verdict`, both null if none matches.

    Among rules of equal length, block rules take precedence. A null `url` has an empty host and path.
    """
    host, path = F.col("host"), F.col("path")
    best_match = F.when(F.lit(False), F.array(F.lit(""), F.lit("")))
    for rule in sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
    ):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        best_match = best_match.when(
            is_match, F.array(F.lit(rule.host + rule.path), F.lit(rule.verdict))
        )
    parsed = pages.withColumns(
        {
            "host": extract_host(null_to_empty("url")),
            "path": extract_path(null_to_empty("url")),
        }
    )
    return parsed.withColumns({"rule": best_match[0], "verdict": best_match[1]})
