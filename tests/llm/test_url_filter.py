"""Tests for URL filter verdicts against a brute-force reference. All URLs are synthetic."""

import functools
import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from floodgauge.llm import digest_array, url_filter
from tests.compare import rows
from tests.llm.corpora import sort_nulls_first

RULES_SCHEMA = "host string, path string, verdict string"


def _reference_verdict(url: str | None, rules: list[tuple]) -> tuple:
    url_match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = url_match.groups() if url_match else ("", "")
    host = host.encode().lower().decode()
    matching_rules = [
        (
            len(host_suffix + path_prefix),
            len(host_suffix),
            verdict,
            host_suffix + path_prefix,
        )
        for host_suffix, path_prefix, verdict in rules
        if f".{host}".endswith(f".{host_suffix}") and path.startswith(path_prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("block", None))
    return url, host, path, rule, verdict


def test_longest_matching_rule_takes_precedence(spark, monkeypatch):
    build_with_small_parts = functools.partial(
        digest_array.build_digest_array, part_bytes=300
    )
    monkeypatch.setattr(url_filter, "build_digest_array", build_with_small_parts)
    rng = random.Random(2)
    hosts = ["test", "a.test", "b.a.test", "ba.test", "é.test", "c.b.a.test", "example"]
    paths = ["", "/", "/e", "/en/", "/en/é", "/EN/"]
    rule_keys = rng.choices(list(itertools.product(hosts[:-2], paths)), k=25)
    rules = [(*rule_key, rng.choice(["allow", "block"])) for rule_key in rule_keys]
    urls = [
        "".join(url)
        for url in itertools.product(["x://"], hosts, paths, ["", "?/en/", "#/"])
    ]
    urls += [
        None,
        None,
        "",
        "a.test/en/",
        "://",
        "x://É.A.TEST/en/\n",
        "x://a.test:80/?u=y://test",
    ]
    urls += ["x://" + "a." * 20_000 + "test/en/" + "é" * 50_000]

    rules_df = spark.createDataFrame(
        [*rules, (None, "/", "allow")], RULES_SCHEMA
    ).coalesce(2)
    pages_df = spark.createDataFrame(
        [(url, 1, 2) for url in urls], "url string, rule int, host int"
    )
    verdicts_df = url_filter.apply_url_rules(
        pages_df.coalesce(2), url_filter.compile_rules(rules_df), "block"
    )
    expected = sort_nulls_first(_reference_verdict(url, rules) for url in urls)
    assert rows(verdicts_df, "url", "host", "path", "rule", "verdict") == expected


def test_digest_collisions_are_resolved_by_key():
    entries = pa.record_batch({"digest": [-5, 7, 7, 7, 9], "key": list("abcde")})
    indices = digest_array.lookup_digests(
        entries, np.array([7, 7, 7, -5, 10, 9]), pa.array(list("dbxaea"))
    )
    assert indices.tolist() == [3, 1, -1, 0, -1, -1]


def test_default_verdict_applies_without_rules(spark):
    rules = url_filter.compile_rules(spark.sql("SELECT '' host, '' path, '' verdict"))
    verdicts_df = url_filter.apply_url_rules(
        spark.sql("SELECT 'x://a.test/' url"), rules
    )
    assert rows(verdicts_df, "rule", "verdict") == [(None, "allow")]


def test_rejects_rule_path_without_leading_slash(spark):
    with pytest.raises(ValueError, match="1 rules"):
        url_filter.compile_rules(
            spark.sql("SELECT 'test' host, 'en' path, 'block' verdict")
        )
