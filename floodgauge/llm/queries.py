"""Queries that run each operator with its production parameters on a full corpus table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    substring_index,
    transform,
)

from floodgauge.llm import (
    decontamination,
    line_dedup,
    packing,
    secret_scan,
    sharding,
    simhash,
    toxicity,
    url_filter,
    warc,
)
from floodgauge.llm.corpus import is_held_out, read_corpus_table, resolve_tokenizer_path
from floodgauge.llm.documents import to_hex64
from floodgauge.session import work_folder

SHARDS = range(64)

# The crawl policy, as (host, path, verdict).
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]

# DuckDB equivalent of url_verdicts.
URL_VERDICTS_SQL = """
WITH rules(host, path, verdict) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'),
           ('www.example.com', '/en/', 'allow'), ('net', '/es/', 'block'), ('net', '/fr/', 'block')
), urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT u.page_id, u.host, u.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM urls u
LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY rank() OVER (PARTITION BY u.page_id ORDER BY length(r.host || r.path) DESC) = 1
"""


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return each page's record metadata."""
    archive_dir = work_folder(spark, "archives")
    warc.write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    records = warc.read_archives(spark, archive_dir, payloads=False).records
    return warc.resolve_revisits(records).select(
        "page_id",
        "payload_bytes",
        substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per pattern, a digest of those matches, and all spans."""

    def count_matches(kind: str) -> Column:
        return size(F.filter("spans", lambda span: span["kind"] == kind)).cast("bigint")

    def serialize_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    pattern_spans = F.filter(
        "spans", lambda span: span["kind"] != secret_scan.RANDOM_KIND
    )
    return secret_scan.scan_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in secret_scan.PATTERNS),
        sha2(serialize_spans(pattern_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (3-word shingles) and group (links of Hamming distance <= 3)."""
    groups = simhash.near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", to_hex64(col("fingerprint")))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into 2,048-token sequences and return the position of each piece."""
    return packing_layout(_read_documents(spark, data_dir))


def packing_layout(docs: DataFrame) -> DataFrame:
    """Return the packed pieces of ``docs``, with the token IDs replaced by their checksum."""
    pieces = packing.tokenize_and_split(docs, resolve_tokenizer_path())
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def packed_tokens(docs: DataFrame) -> DataFrame:
    """Return the packed pieces of ``docs``, including the token ``ids`` and their checksum."""
    packed = packing.pack_pieces(
        packing.tokenize_and_split(docs, resolve_tokenizer_path())
    )
    return packed.withColumn("ids_crc32", crc32("ids"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and list the matching items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return decontamination.find_leaks(_read_documents(spark, data_dir), benchmark)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents into 64 shards, and read them back with their slot and shard."""
    return sharding.write_shards(
        _read_documents(spark, data_dir), work_folder(spark, "shards"), SHARDS
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict under the crawl policy. URLs that match no rule are allowed."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = read_corpus_table(spark, data_dir, "pages")
    verdicts = url_filter.apply_url_rules(pages, url_filter.compile_rules(rules))
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    return toxicity.score(
        _read_documents(spark, data_dir), train_toxicity_model(spark, data_dir)
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the corpus labels, excluding the held-out set."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return toxicity.train(_read_documents(spark, data_dir), labels)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines that are at least 80% similar to an earlier line."""
    return line_dedup.dedup_lines(_read_documents(spark, data_dir))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")
