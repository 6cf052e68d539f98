"""Tests for WARC round trips and corruption recovery. All pages and corruption are synthetic."""

import base64
import gzip
import hashlib
import io
import random
import zlib
from itertools import accumulate

import pytest

from floodgauge.llm import gzip_member, warc
from floodgauge.llm.warc_format import Gap, Record, encode_record, recover_records
from tests.compare import rows
from tests.llm.corpora import sort_nulls_first, generate_text

PAGES_SCHEMA = "page_id bigint, url string, html string, original string"


def _make_warc_record(record_id: int, payload: bytes, compress: bool) -> bytes:
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": record_id,
        "WARC-Date": "2025-01-01",
    }
    return encode_record(headers, payload, compress)


def _salvage_records(content: bytes, limit: int = 1 << 20) -> list:
    return list(recover_records(io.BytesIO(content), len(content), limit))


@pytest.mark.parametrize("compress", [True, False])
def test_round_trip_preserves_pages(spark, tmp_path, compress):
    nested_record = _make_warc_record(1, b"inner", compress=False).decode()
    bodies = [
        None,
        "",
        "é😀\r\n\r\n",
        "é😀\r\n\r\n",
        nested_record,
        generate_text(1, 200_000),
    ]
    pages = [
        (9 - n, f"http://a.example/{n}", body, "x") for n, body in enumerate(bodies)
    ]
    pages += [
        pages[3],
        (None, None, nested_record, "x"),
        (0, "http://a/\r\n\r\nWARC/1.0", "z", None),
    ]
    archive_dir = str(tmp_path / "the archives")
    pages_df = spark.createDataFrame(pages, PAGES_SCHEMA).coalesce(1)
    files_df = warc.write_archives(
        pages_df, archive_dir, compress=compress, file_bytes=1500
    )
    (tmp_path / "the archives" / "left-over.warc").write_bytes(nested_record.encode())
    recovered = warc.read_archives(spark, archive_dir)

    revisit_targets = {9: 8, 7: 6, None: 5}
    expected = []
    for page_id, _, html, _ in pages:
        payload = (html or "").encode()
        digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type = "revisit" if page_id in revisit_targets else "response"
        expected.append(
            (
                page_id,
                record_type,
                revisit_targets.get(page_id),
                payload,
                len(payload),
                digest,
            )
        )
    columns = [
        "page_id",
        "record_type",
        "refers_to",
        "payload",
        "payload_bytes",
        "payload_digest",
    ]
    assert rows(warc.resolve_revisits(recovered.records), *columns) == sort_nulls_first(
        expected
    )
    assert recovered.records.count() == len(pages) and files_df.count() > 1
    assert rows(recovered.gaps) == []
    with pytest.raises(FileExistsError):
        warc.write_archives(pages_df, archive_dir)


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages = [(n, "u", html, None) for n, html in enumerate(["ab", "ab", "aé", "aé"])]
    warc.write_archives(
        spark.createDataFrame(pages, PAGES_SCHEMA), f"{tmp_path}/a", min_revisit_bytes=3
    )
    actual = rows(
        warc.read_archives(spark, f"{tmp_path}/a").records, "page_id", "record_type"
    )
    assert [record_type for _, record_type in actual] == ["response"] * 3 + ["revisit"]


@pytest.mark.parametrize("compress", [True, False])
def test_recovers_all_records_outside_corrupted_range(compress):
    rng = random.Random(5)
    payloads = [generate_text(n, rng.choice([0, 5, 3000])).encode() for n in range(8)]
    records = [
        _make_warc_record(n, payload, compress) for n, payload in enumerate(payloads)
    ]
    end_offsets = list(accumulate(map(len, records)))
    archive = b"".join(records)
    for _ in range(300):
        start = rng.choice(
            [rng.randrange(len(archive)), rng.choice(end_offsets[:-1]) + 30]
        )
        end = start + rng.choice([0, 1, 40, 2000])
        junk = rng.choice([b"", rng.randbytes(9), b"\x1f\x8b\x08", b"WARC/1.1\r\nx"])
        corrupted = archive[:start] + junk + archive[end:]
        results = _salvage_records(corrupted)

        recovered = [item.payload for item in results if isinstance(item, Record)]
        bounds = zip(payloads, [0, *end_offsets], end_offsets)
        intact = [
            payload
            for payload, record_start, record_end in bounds
            if record_end <= start or record_start >= end
        ]
        assert all(
            recovered.count(payload) >= intact.count(payload) for payload in intact
        )
        assert set(recovered) <= set(payloads)
        assert [0, *(item.end for item in results)] == [
            *(item.start for item in results),
            len(corrupted),
        ]


def test_gap_reports_reason_for_each_validation_failure():
    uncompressed = _make_warc_record(1, b"hello", False)
    compressed = _make_warc_record(1, b"hello", True)
    content_by_reason = {
        "digest mismatch": uncompressed.replace(b"hello", b"jello"),
        "wrong length": uncompressed.replace(b"Length: 5", b"Length: 4"),
        "missing header": uncompressed.replace(b"WARC-Date", b"WARC-Gate"),
        "malformed header": uncompressed.replace(b"Length: 5", b"Length: -5"),
        "truncated": compressed[:-3],
        "corrupt gzip member": compressed[:-8] + bytes(8),
        "no record start": gzip.compress(b""),
        "too large": _make_warc_record(1, bytes(2000), True),
    }
    for reason, content in content_by_reason.items():
        assert _salvage_records(content, limit=1000) == [Gap(0, len(content), reason)]


def test_reports_gaps_in_externally_written_archives(spark, tmp_path):
    first, second = (
        _make_warc_record(n, b"page %d" % n, compress=False) for n in (1, 2)
    )
    (tmp_path / "a b.warc").write_bytes(first + b"junk" + second)
    (tmp_path / "one-member.warc.gz").write_bytes(gzip.compress(first + second))
    recovered = warc.read_archives(spark, str(tmp_path))
    assert rows(recovered.records, "payload") == [(b"page 1",)] * 2 + [(b"page 2",)] * 2
    expected_gap = (len(first), len(first) + 4, "no record start")
    assert rows(recovered.gaps, "start", "end", "reason") == [expected_gap]


def test_size_limit_applies_per_record_within_gzip_member(monkeypatch):
    monkeypatch.setattr(gzip_member, "_BLOCK_BYTES", 5000)
    payloads = [generate_text(n, 30_000 if n == 7 else 500).encode() for n in range(40)]
    member = gzip.compress(
        b"".join(_make_warc_record(n, body, False) for n, body in enumerate(payloads))
    )
    results = _salvage_records(member, limit=10_000)
    assert [item[-1] for item in results] == [*payloads[:7], "too large", *payloads[8:]]


@pytest.mark.parametrize("level", [0, 6])
@pytest.mark.parametrize("junk", [b"", b"\xff" * 50])
def test_recovers_records_preceding_corruption_in_gzip_member(monkeypatch, level, junk):
    monkeypatch.setattr(gzip_member, "_BLOCK_BYTES", 5000)
    payloads = [generate_text(n, 500).encode() for n in range(30)]
    records = [
        _make_warc_record(n, payload, False) for n, payload in enumerate(payloads)
    ]
    member = gzip.compress(b"".join(records), level)
    for truncate_at in [*range(100, len(member), 1777), len(member) - 3]:
        decompressed_size = len(
            zlib.decompressobj(wbits=31).decompress(member[:truncate_at])
        )
        intact_count = sum(
            end <= decompressed_size for end in accumulate(map(len, records))
        )
        results = _salvage_records(
            member[:truncate_at] + junk + _make_warc_record(99, b"next", True)
        )
        recovered = [item.payload for item in results if isinstance(item, Record)]
        assert recovered == [*payloads[:intact_count], b"next"]
        assert any(isinstance(item, Gap) for item in results)
