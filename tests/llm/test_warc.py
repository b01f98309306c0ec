"""Test that WARC archives round-trip exactly and each indexed record decompresses independently."""

import gzip
import hashlib
import json
import random
from pathlib import Path

import pytest

from rowtide.llm.warc import extract_pages, write_archives
from rowtide.llm.warc_members import normalise_archives, read_index, read_records
from tests.helpers import (
    START,
    assert_same_rows,
    collect_dicts,
    get_executed_plan,
    collect_rows,
)
from tests.llm.helpers import create_df, generate_prose

PAGE_SCHEMA = "page_id long, url string, html string, digest int"


def round_trip(spark, folder, rows):
    source_dir = str(folder / "whole files")
    seekable_dir = str(folder / "seekable files")
    write_archives(
        create_df(spark, [(*row, 7) for row in rows], PAGE_SCHEMA), source_dir, START
    )
    normalise_archives(spark, source_dir, seekable_dir)
    return extract_pages(read_records(read_index(spark, seekable_dir)))


def test_pages_round_trip_with_revisit_records(spark, tmp_path):
    # Synthetic payload that mimics a WARC record boundary.
    fake_boundary = "é\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" * 9
    cases = [
        (5, fake_boundary, 3),
        (3, fake_boundary, None),
        (3, fake_boundary, None),
        (9, fake_boundary, 3),
        (None, fake_boundary, None),
        (10, "é" * 50, None),
        (11, "é" * 50, 10),
        (12, "x" * 99, None),
        (13, "x" * 99, None),
        (14, None, None),
        (15, "", None),
        (16, generate_prose(1, 400_000), None),
    ]
    urls = {
        5: (None, "about:blank"),
        9: ("http://a.invalid/ \r\nX", "http://a.invalid/%20%0D%0AX"),
    }
    rows, expected = [], []
    for page_id, html, original_id in cases:
        input_url, stored_url = urls.get(page_id, ["http://b.invalid/ü"] * 2)
        payload = (html or "").encode()
        record_fields = (
            ("revisit", original_id, None)
            if original_id
            else ("response", None, html or "")
        )
        rows.append((page_id, input_url, html))
        expected.append(
            (
                page_id,
                stored_url,
                *record_fields,
                len(payload),
                hashlib.sha256(payload).hexdigest(),
            )
        )
    assert_same_rows(round_trip(spark, tmp_path, rows), expected)


def test_reading_pages_does_not_refetch_records(spark, tmp_path):
    pages_df = round_trip(
        spark, tmp_path, [(n, None, generate_prose(1, 50)) for n in range(2)]
    )
    assert "MapInArrow" not in get_executed_plan(pages_df)


def test_empty_input_returns_no_records(spark, tmp_path):
    assert collect_rows(round_trip(spark, tmp_path, [])) == []


def test_normalise_preserves_records_as_gzip_members_and_reports_corruption(
    spark, tmp_path
):
    blocks = [b"", b"\r\n\r\n", random.Random(1).randbytes(3_000_000), b"last"]
    header = b"WARC/1.0\r\nwarc-type: resource\r\nContent-Length: %d\r\n\r\n"
    records = [header % len(block) + block + b"\r\n\r\n" for block in blocks]
    stream = gzip.compress(b"".join(records), 1)
    # The last three are corrupted on purpose.
    sources = {
        "whole": (stream, 4),
        "members": (b"".join(map(gzip.compress, records[:2])), 2),
        "cut": (stream[:2_000_000], 2),
        "garbled": (gzip.compress(records[0] + b"junk\r\n"), 1),
        "plain": (records[0], 0),
    }
    (tmp_path / "in").mkdir()
    for name, (data, _) in sources.items():
        (tmp_path / "in" / f"{name}.warc.gz").write_bytes(data)
    folders = str(tmp_path / "in"), str(tmp_path / "out")
    manifest = collect_dicts(normalise_archives(spark, *folders))
    assert len(manifest) == len(sources)
    for entry in manifest:
        name, archive = Path(entry["source"]).name.split(".")[0], Path.from_uri(
            entry["archive"]
        )
        index = map(json.loads, Path(f"{archive}.idx").read_text().splitlines())
        members = [archive.read_bytes()[e["offset"] :][: e["length"]] for e in index]
        assert list(map(gzip.decompress, members)) == records[: sources[name][1]]
        assert entry["n_records"] == len(members)
        assert (entry["damage"] is None) == (name in ("whole", "members"))

    last_record_df = read_records(
        read_index(spark, folders[1]).filter("offset > 1000000")
    )
    assert collect_rows(last_record_df.select("payload")) == [(b"last",)]
    with pytest.raises(FileExistsError):
        normalise_archives(spark, *folders)
