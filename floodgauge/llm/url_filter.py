"""Allow or block URLs using host and path rules.

Rules are stored in a :mod:`floodgauge.llm.digest_array`, so millions of rules use no heap memory
and the pages are never shuffled. Each URL is expanded into the few rule keys that could match it,
and all keys in a batch are looked up at once.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    left,
    lit,
    regexp_extract,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
)

from floodgauge.llm.digest_array import DigestArray, build_digest_array

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class CompiledRules:
    """A ``verdicts`` lookup, with the rules' maximum host label count and distinct path lengths."""

    verdicts: DigestArray
    max_labels: int
    path_lengths: list[int]


def compile_rules(rules: DataFrame) -> CompiledRules:
    """Compile a DataFrame of rules (``host``, ``path``, ``verdict``) for lookup.

    A null or empty path matches every URL on the host; any other path must start with a slash.
    Rules without a host are ignored, and any verdict other than ``allow`` blocks. If rules for the
    same host and path conflict, the blocking rule takes precedence.
    """
    rules = rules.filter(col("host") != "").select(
        _ascii_lower(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
        when(col("verdict") == ALLOW, ALLOW).otherwise(BLOCK).alias("verdict"),
    )
    max_labels, path_lengths, num_malformed = rules.agg(
        F.max(size(split("host", r"\."))),
        sort_array(collect_set(F.length("path"))),
        count_if(col("host").contains("/") | col("path").rlike("^[^/]")),
    ).first()
    if num_malformed:
        raise ValueError(
            f"{num_malformed} rules have a slash in the host or none before the path"
        )
    rules_by_key = rules.groupBy(concat("host", "path").alias("key"))
    verdicts = build_digest_array(rules_by_key.agg(F.max("verdict").alias("value")))
    return CompiledRules(verdicts, max_labels or 1, path_lengths)


def apply_url_rules(
    pages: DataFrame, rules: CompiledRules, default: str = ALLOW
) -> DataFrame:
    """Add the ``host`` and ``path`` of each row's ``url``, the matched ``rule`` and a ``verdict``.

    The host follows the first ``://`` and its ASCII letters are lowercased. A URL that is null or
    lacks that separator has an empty host and path. A rule matches its host and all subdomains if
    its path is a prefix of the URL's path. The longest rule takes precedence, with ties broken by
    the longer host. If no rule matches, ``rule`` is null and the verdict is ``default``. Existing
    columns with these four names are replaced.
    """

    @arrow_udf("struct<rule: string, verdict: string>")
    def match_rule_udf(candidates: pa.Array) -> pa.Array:
        keys, digests = candidates.flatten().flatten()
        verdicts = rules.verdicts.look_up(digests.to_numpy(), keys)
        match_indices = pc.indices_nonzero(verdicts.is_valid()).to_numpy()
        key_lengths = pc.utf8_length(keys.take(match_indices)).to_numpy()
        match_indices = match_indices[np.argsort(-key_lengths, kind="stable")]
        row_indices = pc.list_parent_indices(candidates).to_numpy()[match_indices]
        matched_rows, first_positions = np.unique(row_indices, return_index=True)
        best_indices = np.full(len(candidates), -1)
        best_indices[matched_rows] = match_indices[first_positions]
        rule_verdicts = pa.StructArray.from_arrays(
            [keys, verdicts], ["rule", "verdict"]
        )
        return rule_verdicts.take(pa.array(best_indices, mask=best_indices < 0))

    url = coalesce("url", lit(""))
    url_columns = {
        "host": _ascii_lower(regexp_extract(url, _HOST_AND_PATH, 1)),
        "path": regexp_extract(url, _HOST_AND_PATH, 2),
    }
    result_columns = {
        "rule": col("rule.rule"),
        "verdict": coalesce("rule.verdict", lit(default)),
    }
    evaluated_df = pages.withColumns(url_columns).withColumn(
        "rule", match_rule_udf(_candidate_rule_keys(rules))
    )
    return evaluated_df.withColumns(result_columns)


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _candidate_rule_keys(rules: CompiledRules) -> Column:
    """Return the ``key`` and ``digest`` of each rule that could match a URL, longest host first."""
    host_suffixes = [
        substring_index("host", ".", -num_labels)
        for num_labels in range(rules.max_labels, 0, -1)
    ]
    prefix_lengths = lit(rules.path_lengths).cast("array<int>")
    prefix_lengths = F.filter(prefix_lengths, lambda length: length <= F.length("path"))

    def build_host_keys(host: Column) -> Column:
        return transform(
            prefix_lengths, lambda length: concat(host, left("path", length))
        )

    keys = array_distinct(concat(*map(build_host_keys, host_suffixes)))
    return transform(
        keys, lambda k: struct(k.alias("key"), xxhash64(k).alias("digest"))
    )
