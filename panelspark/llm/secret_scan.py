"""Detect credentials in documents, including those nested in URL, Unicode, base64 or compression layers.

Each layer produced by ``decoding`` is scanned like the original text, and its matches are mapped back to the
document characters that encode them. The scan takes one pass with no shuffle.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from panelspark.llm.columns import quoted_col, sanitize_text
from panelspark.llm.decoding import layers

# Decompressed text is scanned in windows of this many characters, plus a multiple of the document length.
DECODING_BUDGET = 16 << 20
BUDGET_PER_CHARACTER = 8

# Finding kind for a span that cannot be fully decoded. It could contain anything, so it is treated as a secret.
OPAQUE = "opaque"
MASK = "[SECRET]"


@dataclass(frozen=True)
class SecretPattern:
    """A detection pattern for one kind of secret.

    The secret is the last capture group, or the full match if there is none, and needs ``min_length`` characters.
    A finding spans only the secret, unless ``whole_match`` is set to include context such as ``password=``.
    """

    kind: str
    regex: re.Pattern
    min_length: int = 1
    whole_match: bool = False

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        for match in self.regex.finditer(text):
            start, end = match.span(match.lastindex or 0)
            if end - start >= self.min_length:
                yield match.span() if self.whole_match else (start, end)


PATTERNS = (
    SecretPattern(
        "assign",
        re.compile(
            r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
        ),
        min_length=6,
    ),
    SecretPattern("access", re.compile(r"AKIA[A-Z0-9]{16,}")),
    SecretPattern("hex", re.compile(r"[0-9a-f]{24,}")),
)


class Finding(NamedTuple):
    kind: str
    start: int
    end: int
    encodings: Sequence[str]


def find_secrets(
    text: str, patterns: Sequence[SecretPattern], budget: int
) -> list[Finding]:
    """Return deduplicated findings from all layers, sorted by start offset, then pattern order, then end offset."""
    kinds = [*(pattern.kind for pattern in patterns), OPAQUE]
    matches = {}
    for layer in layers(text, budget + BUDGET_PER_CHARACTER * len(text)):
        spans = [(len(patterns), 0, 1)] if layer.is_too_large else []
        for rank, pattern in enumerate(patterns):
            spans += [(rank, start, end) for start, end in pattern.spans(layer.text)]
        for rank, *span in spans:
            start, end = layer.origin(*span)
            matches[start, rank, end] = min(
                matches.get((start, rank, end), layer.encodings),
                layer.encodings,
                key=len,
            )
    return [
        Finding(kinds[rank], start, end, encodings)
        for (start, rank, end), encodings in sorted(matches.items())
    ]


def scan_secrets(
    docs: DataFrame,
    patterns: Sequence[SecretPattern] = PATTERNS,
    budget: int = DECODING_BUDGET,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Scan documents for secrets and return each input row's id and ``findings``.

    A finding has a ``kind``, ``start`` and exclusive ``end`` offsets in document code points, and its
    ``encodings``, outermost first. Within a layer, matches of the same kind are leftmost and non-overlapping.

    Texts are scanned in full, with no limit on nesting depth. A stream that decompresses to more than ``budget``
    characters plus eight times the text length is scanned in overlapping windows. Only decompression bombs and
    large streams that cannot be fully decompressed are reported as ``opaque``. Null or empty text has no
    findings. Rows are scanned independently, so null ids, duplicate ids and duplicate rows do not affect the
    result. Other columns are ignored regardless of name, and empty input produces empty output.
    """
    return_type = DataType.fromDDL(
        "array<struct<kind string, start long, end long, encodings array<string>>>"
    )
    arrow_type = to_arrow_type(return_type)

    @F.arrow_udf(return_type)
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_secrets(text.as_py(), patterns, budget) for text in texts], arrow_type
        )

    return docs.select(
        quoted_col(id_column), scan(sanitize_text(text_column)).alias("findings")
    )


def redact_secrets(
    docs: DataFrame,
    patterns: Sequence[SecretPattern] = PATTERNS,
    budget: int = DECODING_BUDGET,
    text_column: str = "text",
    length_column: str = "n_chars",
) -> DataFrame:
    """Replace each span that ``scan_secrets`` finds with ``MASK``, merging overlapping spans.

    All rows and columns are preserved, regardless of column name. Rows without findings are unchanged, so null
    text stays null. For redacted rows, ``length_column`` is recomputed if it exists.
    """

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        strings = (text.as_py() for text in texts)
        return pa.array(
            [
                _mask_findings(text, find_secrets(text, patterns, budget))
                for text in strings
            ],
            pa.string(),
        )

    masked_df = docs.select(
        F.struct("*").alias("row"), redact(sanitize_text(text_column)).alias("masked")
    )
    updates = {text_column: F.col("masked"), length_column: F.length("masked")}
    columns = {field.name: F.col("row")[field.name] for field in docs.schema}
    for name in updates.keys() & columns.keys():
        columns[name] = F.coalesce(
            updates[name].cast(docs.schema[name].dataType), columns[name]
        )
    return masked_df.select(*(value.alias(name) for name, value in columns.items()))


def _mask_findings(text: str, findings: Sequence[Finding]) -> str | None:
    """Return the masked text, or None if there are no findings, to avoid serializing clean text back to the JVM."""
    parts, cursor = [], 0
    for finding in findings:
        if finding.start >= cursor:
            parts += [text[cursor : finding.start], MASK]
        cursor = max(cursor, finding.end)
    return "".join(parts) + text[cursor:] if findings else None
