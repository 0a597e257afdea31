import gzip
import io
import json
import random
import zlib

import pytest

from panelspark.llm import warc
from panelspark.llm.warc import (
    normalise_archives,
    read_archives,
    read_index,
    write_archives,
)
from panelspark.llm.warc_format import CorruptArchiveError, format_record, read_records
from tests.llm.support import create_documents_df, with_clashing_columns
from tests.support import assert_rows_equal, collect_rows

SCHEMA = "page_id long, url string, html string"


def make_warc_records(count):
    rng = random.Random(count)
    blocks = [rng.randbytes(rng.randrange(500)) for _ in range(count)] + [
        b"",
        b"\r\n\r\nWARC/1.1\r\n" * 200_000,
    ]
    return [
        format_record({"WARC-Type": "resource", "WARC-Record-ID": f"<urn:{i}>"}, block)
        for i, block in enumerate(blocks)
    ]


def test_each_record_is_a_gzip_member_at_its_indexed_offset(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(warc, "SPLIT_BYTES", 2000)
    sources = {
        "a b/crawl%41.warc.gz": make_warc_records(40),
        "other/crawl%41.warc.gz": make_warc_records(3),
    }
    for name, records in sources.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True)
        (tmp_path / "in" / name).write_bytes(
            gzip.compress(b"".join(records[:-1])) + gzip.compress(records[-1])
        )
    output_dir = tmp_path / "new é folder"

    report = (
        normalise_archives(spark, str(tmp_path / "in"), str(output_dir))
        .orderBy("source")
        .collect()
    )

    for row, records in zip(report, sources.values(), strict=True):
        data = (output_dir / row.archive).read_bytes()
        index = map(
            json.loads,
            (output_dir / f"{row.archive}.index.jsonl").read_text().splitlines(),
        )
        assert [
            zlib.decompress(data[entry["offset"] :][: entry["length"]], 31)
            for entry in index
        ] == records
        assert (gzip.decompress(data), row.n_records, row.error) == (
            b"".join(records),
            len(records),
            None,
        )
    assert read_archives(spark, str(output_dir)).count() == 47
    selected_df = read_archives(
        spark,
        str(output_dir),
        read_index(spark, str(output_dir)).where("record_id = '<urn:17>'"),
    )
    assert [row.warc_fields["warc-record-id"] for row in selected_df.collect()] == [
        "<urn:17>"
    ]
    with pytest.raises(FileExistsError):
        normalise_archives(spark, str(tmp_path / "in"), str(output_dir))


def test_corruption_is_reported_and_preceding_records_are_preserved(spark, tmp_path):
    # Synthetic archives, deliberately corrupted for this test.
    valid_archive = gzip.compress(b"".join(make_warc_records(2000)[:-1]))
    (tmp_path / "cut.warc.gz").write_bytes(valid_archive[: len(valid_archive) // 2])
    (tmp_path / "text.warc.gz").write_bytes(b"not gzip at all")

    truncated, non_gzip = (
        normalise_archives(spark, str(tmp_path), f"{tmp_path}-out")
        .orderBy("source")
        .collect()
    )

    assert (
        truncated.error
        and non_gzip.error
        and 500 < truncated.n_records < 1100
        and non_gzip.n_records == 0
    )
    assert read_archives(spark, f"{tmp_path}-out").count() == truncated.n_records


@pytest.mark.parametrize(
    "data",
    [
        b"junk",
        b"WARC/1.0\r\nA: b",
        b"WARC/1.0\r\n\r\n",
        b"WARC/1.0\nContent-Length: 5\n\nab",
    ],
)
def test_malformed_record_raises_corrupt_archive_error(data):
    with pytest.raises(CorruptArchiveError):
        [list(record.chunks) for record in read_records(io.BytesIO(data))]


def test_pages_round_trip_and_duplicates_become_revisit_records(spark, tmp_path):
    dedup_html = "é" * 50
    short_html = "x" * 99
    long_html = "<p>\r\n\r\n😀</p>" * 300_000
    responses = [
        (1, "u1", dedup_html),
        (1, "u1", dedup_html),
        (4, None, short_html),
        (5, "u5", short_html),
        (6, "u6", None),
    ]
    responses += [(7, "u7", ""), (8, "u8", long_html), (None, "no-id", "alone")]
    revisits = [
        (3, "u3", dedup_html),
        (2, "u\r\nWARC-Type: forged", dedup_html),
        (None, "u0", dedup_html),
    ]

    pages = with_clashing_columns(
        create_documents_df(spark, revisits + responses, SCHEMA)
    ).repartition(3)
    write_archives(pages, f"{tmp_path}/whole")
    normalise_archives(spark, f"{tmp_path}/whole", f"{tmp_path}/indexed")

    field_names = [
        "type",
        "page-id",
        "target-uri",
        "refers-to-page-id",
        "record-id",
        "refers-to",
    ]
    records_df = read_archives(spark, f"{tmp_path}/indexed")
    records_df = records_df.select(
        *(records_df.warc_fields[f"warc-{name}"].alias(name) for name in field_names),
        "payload",
    )
    expected = [
        ("response", id_ and str(id_), url, None, (html or "").encode())
        for id_, url, html in responses
    ]
    expected += [
        ("revisit", id_ and str(id_), url.replace("\r\n", "%0D%0A"), "1", b"")
        for id_, url, _ in revisits
    ]
    assert_rows_equal(records_df.drop("record-id", "refers-to"), expected)
    ids = collect_rows(records_df.select("page-id", "record-id", "refers-to"))
    assert {refers_to for *_, refers_to in ids if refers_to} == {
        record_id for page_id, record_id, _ in ids if page_id == "1"
    }
    for archive in (tmp_path / "whole").iterdir():
        decompressor = zlib.decompressobj(31)
        assert (
            decompressor.decompress(archive.read_bytes())
            and decompressor.eof
            and not decompressor.unused_data
        )


def test_empty_input_writes_no_archives(spark, tmp_path):
    assert (
        write_archives(
            create_documents_df(spark, [], SCHEMA), f"{tmp_path}/whole"
        ).count()
        == 0
    )
    assert (
        normalise_archives(spark, f"{tmp_path}/whole", f"{tmp_path}/indexed").count()
        == 0
    )
    assert read_archives(spark, f"{tmp_path}/indexed").count() == 0
