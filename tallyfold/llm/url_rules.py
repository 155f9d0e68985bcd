"""Longest-match lookup of allow and block rules for URLs, for rule lists of any size.

Each address is first joined on its host suffixes to get the rule path lengths for those hosts, then on its own path
prefixes of those lengths. Both steps are equi-joins, so a host with a million rules and a third of all pages costs no
more than any other.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.operators.joins import lookup
from tallyfold.sources.storage import ScratchStore

ALLOW, BLOCK = "allow", "block"


class Rule(NamedTuple):
    """An allow or block rule for URLs on a host or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str


def lower_ascii(host: Column | str) -> Column:
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def match_longest_rules(
    addresses: DataFrame, rules: Sequence[Rule] | DataFrame, store: ScratchStore
) -> DataFrame:
    """Return the longest matching rule as (address, rule, ruling), given distinct (address, host, path) rows.

    If `rules` is a DataFrame, it must have the columns of `Rule`. Ties on length go to the rule with the longer host,
    and a rule listed with both verdicts blocks. A null rule path is treated as empty, and rules with a null host or an
    unknown verdict are ignored. Unmatched addresses are omitted, so an empty rule list gives an empty result.
    """
    if not isinstance(rules, DataFrame):
        rules = addresses.sparkSession.createDataFrame(
            list(rules), "verdict string, host string, path string"
        )
    normalized_rules = store(
        rules.filter(F.col("host").isNotNull() & F.col("verdict").isin(ALLOW, BLOCK))
        .groupBy(
            lower_ascii("host").alias("suffix"),
            F.coalesce("path", F.lit("")).alias("prefix"),
        )
        .agg(F.max("verdict").alias("ruling"))
    )
    path_lengths = store(
        normalized_rules.groupBy("suffix").agg(
            F.collect_set(F.length("prefix")).alias("lengths")
        )
    )
    max_labels = path_lengths.agg(F.max(_count_host_labels("suffix"))).first()[0] or 1

    depths = F.sequence(
        F.lit(1), F.least(_count_host_labels("host"), F.lit(max_labels))
    )
    suffixes = F.transform(
        depths,
        lambda depth: F.call_function(
            "substring_index", F.col("host"), F.lit("."), -depth
        ),
    )
    valid_lengths = F.filter("lengths", lambda length: length <= F.length("path"))
    prefixes = F.transform(valid_lengths, lambda length: F.left("path", length))
    host_matches = lookup(
        addresses.select("address", "path", F.explode(suffixes).alias("suffix")),
        path_lengths,
        "suffix",
    )
    candidates = host_matches.select(
        "address", "suffix", F.explode(prefixes).alias("prefix")
    )

    rule = F.concat("suffix", "prefix")
    longest_match = F.max_by(
        F.struct(rule.alias("rule"), "ruling"),
        F.struct(F.length(rule), F.length("suffix")),
    )
    matches = lookup(candidates, normalized_rules, ["suffix", "prefix"])
    return (
        matches.groupBy("address")
        .agg(longest_match.alias("longest"))
        .select("address", "longest.*")
    )


def _count_host_labels(host_col: str) -> Column:
    return F.size(F.split(host_col, r"\."))
