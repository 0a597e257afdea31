import base64
import bz2
import gzip
import hashlib
import lzma
import random
import re
import zlib
from urllib.parse import quote, quote_plus

import numpy as np
import pytest

from panelspark.llm import decoding
from panelspark.llm.queries import document_secrets
from panelspark.llm.secret_scan import (
    DECODING_BUDGET,
    PATTERNS,
    find_secrets,
    redact_secrets,
    scan_secrets,
)
from tests.llm.support import create_documents_df, generate_text, with_clashing_columns
from tests.support import assert_rows_equal, collect_rows

# All credentials in this file are fake test values.
SECRET = "password=Made/Up+42"
ACCESS_KEY = "AKIA" + "MADEUP0123456789"


def b64_encode(data):
    return base64.b64encode(data.encode() if isinstance(data, str) else data).decode()


def percent_encode(text):
    return "".join(f"%{byte:02X}" for byte in text.encode())


def scan(text, budget=DECODING_BUDGET):
    return [tuple(finding) for finding in find_secrets(text, PATTERNS, budget)]


def reference_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        (m.start(), 0, m.end())
        for m in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    spans += [
        (m.start(), 1, m.end())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        (m.start(), 2, m.end())
        for m in re.finditer("[0-9a-f]+", text)
        if len(m[0]) >= 24
    ]
    return [
        f"{('assign', 'access', 'hex')[kind]}:{start}:{end}"
        for start, kind, end in sorted(spans)
    ]


@pytest.mark.parametrize(
    ("hidden", "encodings"),
    [
        (ACCESS_KEY, ()),
        (percent_encode(ACCESS_KEY), ("url",)),
        (quote(percent_encode(ACCESS_KEY)), ("url", "url")),
        ("".join(f"\\u{ord(c):04x}" for c in ACCESS_KEY), ("unicode",)),
        ("".join(f"&#{ord(c)};" for c in ACCESS_KEY), ("unicode",)),
        ("".join(chr(ord(c) + 0xFEE0) for c in ACCESS_KEY), ("unicode",)),
        ("\N{ZERO WIDTH SPACE}".join(ACCESS_KEY), ("unicode",)),
        (b64_encode(ACCESS_KEY), ("base64",)),
        (b64_encode(b64_encode(b64_encode(ACCESS_KEY))), ("base64",) * 3),
        (b64_encode(percent_encode(ACCESS_KEY)), ("base64", "url")),
        (percent_encode(b64_encode(ACCESS_KEY)), ("url", "base64")),
        *(
            (
                b64_encode(codec.compress(ACCESS_KEY.encode() * 3)),
                ("base64", "compressed"),
            )
            for codec in (gzip, zlib, bz2)
        ),
        (
            b64_encode(gzip.compress(lzma.compress(ACCESS_KEY.encode() * 9))),
            ("base64", "compressed", "compressed"),
        ),
    ],
    ids=lambda value: "-".join(value) if isinstance(value, tuple) else "",
)
def test_encoded_secret_maps_to_source_span(hidden, encodings):
    assert scan(f"😀 é\n {hidden} end") == [("access", 5, 5 + len(hidden), encodings)]


def test_assignment_finding_covers_only_the_value():
    text = quote_plus('token = "Made/Up+42"')

    assert [text[start:end] for _, start, end, _ in scan(text)] == [
        quote_plus("Made/Up+42")
    ]


def test_secret_in_line_wrapped_base64_has_narrow_span():
    text = base64.encodebytes(
        f"{generate_text(0, 300)} {ACCESS_KEY} {generate_text(1, 300)}".encode(
            "utf-16-le"
        )
    ).decode()

    ((kind, start, end, encodings),) = scan(text)

    assert (kind, encodings) == ("access", ("base64", "unicode"))
    assert end - start < 60 and [
        finding[0] for finding in scan(text[start:end].replace("\n", ""))
    ] == ["access"]


@pytest.mark.parametrize("width", [4, 15, 30, 40, 64, 76])
@pytest.mark.parametrize("line_break", ["\n", "\n    ", " \r\n\t"])
def test_base64_lines_are_joined_at_any_width_and_indentation(width, line_break):
    for offset in range(228):
        encoded = b64_encode(f"{'.' * offset}{ACCESS_KEY}{'.' * 60}")
        text = "data: |" + "".join(
            line_break + encoded[i : i + width] for i in range(0, len(encoded), width)
        )

        ((kind, start, end, _),) = scan(text)

        assert kind == "access"
        assert (
            "".join(text[start:end].split())
            == encoded[offset * 4 // 3 : (offset + 19) * 4 // 3 + 2]
        )


def test_base64_values_on_adjacent_lines_have_separate_spans():
    value = b64_encode(ACCESS_KEY + "X")
    text = f"  {value}\n  {value}"

    assert [text[start:end] for _, start, end, _ in scan(text)].count(value) == 2


def test_base64_is_detected_after_prefix_and_at_every_occurrence():
    assert [
        finding[0]
        for finding in scan(
            f"https://example.org/ab/{b64_encode(SECRET)} and {b64_encode(SECRET)}"
        )
    ] == ["assign"] * 2


def test_nested_encodings_are_decoded_to_any_depth():
    assert scan("token%" + "25" * 200 + "3Dmadeup42")[-1][3] == ("url",) * 201


def test_cyclic_decoding_terminates(monkeypatch):
    def swap_case(layer, remaining_budget):
        yield "swap", (layer.text.swapcase(), np.arange(3), np.arange(3))

    monkeypatch.setattr(decoding, "_decodings", swap_case)

    assert [layer.text for layer in decoding.layers("abc", 10**9)] == ["abc", "ABC"]


def test_decompression_bomb_is_reported_without_suppressing_other_findings():
    bomb = b64_encode(bz2.compress(b" " * 5_000_000))

    findings = scan(
        f"{bomb} {b64_encode(gzip.compress(SECRET.encode()))}", budget=100_000
    )

    assert [finding[0] for finding in findings] == ["opaque", "assign"] and findings[0][
        1:3
    ] == (0, len(bomb))


@pytest.mark.parametrize("codec", [gzip, bz2, lzma])
def test_payload_exceeding_budget_is_fully_scanned(codec):
    filler = "".join(f"line {number // 50} of a long log\n" for number in range(40_000))
    nested = b64_encode(gzip.compress(SECRET.encode()))
    payload = b64_encode(codec.compress(f"{filler}{ACCESS_KEY}\n{nested}".encode()))

    assert scan(payload, budget=100_000) == [
        ("assign", 0, len(payload), ("base64", "compressed") * 2),
        ("access", 0, len(payload), ("base64", "compressed")),
    ]


def test_nested_stream_is_detected_across_window_boundaries():
    inner = b64_encode(gzip.compress(f"{generate_text(0, 2000)} {ACCESS_KEY}".encode()))

    for offset in range(20_000, 140_000, len(inner) // 2):
        text = b64_encode(
            gzip.compress(f"{' ' * offset}{inner}{' ' * 100_000}".encode())
        )
        layers = list(decoding.layers(text, 70_000))

        assert any(ACCESS_KEY in layer.text for layer in layers)
        assert all(
            len(layer.text) <= 70_000 and not layer.is_too_large for layer in layers
        )


def test_nested_stream_larger_than_window_is_reported_as_opaque():
    inner = gzip.compress(b" " * 300_000, compresslevel=0)

    assert [
        finding[0] for finding in scan(b64_encode(gzip.compress(inner)), budget=100_000)
    ] == ["opaque"]


def test_nested_base64_alignments_do_not_exhaust_budget():
    text = f"{generate_text(0, 5000)} {ACCESS_KEY}"
    for _ in range(6):
        text = b64_encode(text)

    assert [(finding[0], finding[3]) for finding in scan(text, budget=1000)] == [
        ("access", ("base64",) * 6)
    ]


def test_nested_decompression_bomb_is_reported_as_opaque():
    bomb = b64_encode(gzip.compress(gzip.compress(b" " * 20_000_000)))

    assert [finding[:3] for finding in scan(bomb, budget=100_000)] == [
        ("opaque", 0, len(bomb))
    ]


def test_digest_columns_match_regex_reference(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "token",
        "API_KEY",
        "to\u212aen",
        "Passwd'",
        ': "',
        "ab",
        "AKIA",
        "Z" * 8,
        "0f" * 6,
        *" =😀\n",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(300)] + [
        None,
        "",
        f"{generate_text(0, 200_000)} {SECRET}",
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, b64_encode(SECRET))]
    with_clashing_columns(create_documents_df(spark, rows)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    result = document_secrets(spark, str(tmp_path))

    def reference_digests(text):
        joined_spans = ",".join(reference_spans(text or ""))
        return (
            *map(joined_spans.count, ("assign", "access", "hex")),
            hashlib.sha256(joined_spans.encode()).hexdigest(),
        )

    assert_rows_equal(
        result.drop("spans"), [(id_, *reference_digests(text)) for id_, text in rows]
    )
    spans = dict(collect_rows(result.select("doc_id", "spans")))
    assert all(
        set(reference_spans(text or "")) <= set(spans[id_].split(","))
        for id_, text in rows
    )
    assert spans[None] == f"assign:0:{len(b64_encode(SECRET))}"


def test_assignment_in_spans_column_starts_at_key(spark, tmp_path):
    texts = [f'😀 Token = "{"0f" * 12}"', "password=short", f"api_key:{ACCESS_KEY}"]
    create_documents_df(spark, list(enumerate(texts))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    result = document_secrets(spark, str(tmp_path)).select(
        "doc_id", "spans", "base_sha256"
    )

    expected_spans = ["assign:2:35,hex:11:35", "", "assign:0:28,access:8:28"]
    assert_rows_equal(
        result,
        [
            (id_, spans, hashlib.sha256(spans.encode()).hexdigest())
            for id_, spans in enumerate(expected_spans)
        ],
    )


def test_redaction_masks_secrets_and_preserves_other_data(spark):
    texts = [
        f"a {SECRET} b {b64_encode(ACCESS_KEY)}.",
        f"token: {'0f' * 16}",
        "clean",
        "",
        None,
    ]
    rows = [(doc_id, text, -1) for doc_id, text in enumerate(texts)]
    docs = with_clashing_columns(
        create_documents_df(spark, rows, "doc_id long, text string, n_chars long")
    )

    redacted_df = redact_secrets(docs)

    assert redacted_df.dtypes == docs.dtypes
    assert (
        redacted_df.drop("text", "n_chars").collect()
        == docs.drop("text", "n_chars").collect()
    )
    masked_rows = [
        (0, "a password=[SECRET] b [SECRET].", 31),
        (1, "token: [SECRET]", 15),
    ]
    assert_rows_equal(
        redacted_df.select("doc_id", "text", "n_chars"), masked_rows + rows[2:]
    )
    assert scan_secrets(redacted_df).where("size(findings) > 0").count() == 0
    assert (
        redact_secrets(docs.limit(0)).collect()
        == scan_secrets(docs.limit(0)).collect()
        == []
    )
