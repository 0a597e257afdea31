"""Recursively decode nested encodings in a text, tracking the source offsets of every decoded character.

Decoded bytes are represented as the characters U+0000 to U+00FF (Latin-1), so that every layer is a string and
the same patterns and decoders apply to all layers.
"""

import base64
import bz2
import hashlib
import lzma
import re
import zlib
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

# The shortest secret, including its key, is 12 bytes, which encode to 16 Base64 characters.
_MIN_BASE64_CHARS = 16
# A run spans lines of any width and indentation that may form one value. A piece is a part of a run that may be a
# separate value.
_BASE64_RUN = re.compile(
    r"(?<![\w+/-])[\w+/-]++(?:(?:[ \t]*+\r?\n[ \t]*+[\w+/-]++)++|(?<=[\w+/-]{16}))={0,2}",
    re.ASCII,
)
_BASE64_PIECE = re.compile(
    r"[\w+/-]{16,}+(?:(?<=[\w+/-]{60})\r?\n[\w+/-]++)*+={0,2}", re.ASCII
)
_PLAIN_WORD = re.compile(r".[a-z_-]*")
_PERCENT_ESCAPE = re.compile(r"%[0-9A-Fa-f]{2}")
_FORM_ESCAPE = re.compile(r"%[0-9A-Fa-f]{2}|\+")
_UNICODE_ESCAPE_START = re.compile("[\\\\&\x00\u200b-\u200d\u2060\ufeff\uff01-\uff5e]")
_UNICODE_ESCAPE = re.compile(
    r"""(?P<hex> \\x[0-9A-Fa-f]{2} | \\u[0-9A-Fa-f]{4} | \\U[0-9A-Fa-f]{8} | \\u\{[0-9A-Fa-f]{1,6}\}
               | &\#[xX][0-9A-Fa-f]{1,6}; )
      | &\#(?P<decimal>[0-9]{1,7});
      | \\(?P<quoted>["'/\\])
      | (?P<full_width>[\uff01-\uff5e])
      | [\x00\u200b-\u200d\u2060\ufeff]+""",
    re.VERBOSE,
)
# Magic bytes of gzip, zlib, bzip2 and xz streams.
_COMPRESSION_MAGIC = re.compile(
    "(?P<deflate>\x1f\x8b\x08|x[\x01^\x9c\xda])|(?P<bzip2>BZh[1-9]1AY&SY)|(?P<xz>\xfd7zXZ\x00)"
)
_DECOMPRESSORS = {
    "deflate": lambda: zlib.decompressobj(zlib.MAX_WBITS | 32),
    "bzip2": bz2.BZ2Decompressor,
    "xz": lzma.LZMADecompressor,
}
_INPUT_CHUNK_BYTES = 1 << 10
_OUTPUT_CHUNK_BYTES = 1 << 20
_MIN_WINDOW_SIZE = 1 << 16
# Upper bound on decoded size per input byte for Base64 nested to any depth, across all alignments and interpretations.
_BUDGET_PER_DECOMPRESSED_BYTE = 64

# The highest ratio gzip or zlib can reach. A stream that exceeds it and is also large is a decompression bomb.
MAX_COMPRESSION_RATIO = 1032

# Decoder output: the decoded text and, for each character, the indices of its first and last input character.
DecodedText = tuple[str, np.ndarray, np.ndarray]


class _CompressedStream(NamedTuple):
    """Compressed ``data`` at offset ``start`` of a layer. ``size`` is the decompressed size (a lower bound for bombs)."""

    kind: str
    data: memoryview
    start: int
    size: int
    is_complete: bool
    is_bomb: bool


@dataclass(frozen=True)
class DecodedLayer:
    """Text obtained by decoding ``encodings``, outermost first. ``is_too_large`` marks a layer that was not fully read.

    ``starts`` and ``ends`` are offsets into the original text, or into the decompressed window the layer comes from.
    In the latter case, the whole layer maps to the span of the outermost ``stream``, and ``expansion`` is the
    cumulative compression ratio.
    """

    text: str
    starts: np.ndarray
    ends: np.ndarray
    encodings: tuple[str, ...] = ()
    is_too_large: bool = False
    stream: tuple[int, int] | None = None
    expansion: float = 1.0

    def origin(self, start: int, end: int) -> tuple[int, int]:
        """Map a span of this layer to the span of the original text it was decoded from."""
        return self.stream or (int(self.starts[start]), int(self.ends[end - 1]))


def layers(text: str, budget: int) -> Iterator[DecodedLayer]:
    """Yield the original text, followed by every layer that can be recursively decoded from it.

    Layers are deduplicated by content and origin. This breaks cycles, such as an archive that contains itself, and
    merges equivalent paths, such as two kinds of escapes decoded in either order.

    A stream that decompresses to more than ``budget`` characters is yielded in windows of that size with 50% overlap.
    Decompression bombs are skipped: all streams above ``MAX_COMPRESSION_RATIO`` share one ``budget`` per text.
    """
    stack = [_RecursiveDecoder(text, budget).unwrap(_make_root_layer(text))]
    while stack:
        item = next(stack[-1], None)
        if item is None:
            stack.pop()
        elif isinstance(item, DecodedLayer):
            yield item
        else:
            stack.append(item)


class _RecursiveDecoder:
    """Decoder for a single text that tracks visited layers and the remaining decoding budget.

    Its generators yield layers and nested iterators, which the caller must exhaust before resuming. This keeps only
    one window per stream in memory, and the nesting depth of streams is not bound by the recursion limit.
    """

    def __init__(self, text: str, budget: int):
        self._window = max(budget, _MIN_WINDOW_SIZE)
        self._room_for_bombs = budget
        self._room = budget + MAX_COMPRESSION_RATIO * len(text)
        self._seen: set[tuple[bytes, tuple[int, int]]] = set()
        self._is_new(text, (0, len(text)))

    def unwrap(
        self, root: DecodedLayer, overlap_start: int = 0
    ) -> Iterator[DecodedLayer | Iterator]:
        """Decode layers breadth-first. ``overlap_start`` is the offset in this window where the next begins, if any."""
        worklist = deque([root])
        while worklist:
            layer = worklist.popleft()
            yield layer
            for encoding, result in _decodings(layer, lambda: self._room_for_bombs):
                encodings = (*layer.encodings, encoding)
                if isinstance(result, _CompressedStream):
                    yield self._unwrap_stream(layer, result, encodings, overlap_start)
                    continue
                decoded, first_indices, last_indices = result
                origin = (
                    layer.origin(first_indices[0], last_indices[-1] + 1)
                    if decoded
                    else None
                )
                if origin is None or not self._is_new(decoded, origin):
                    continue
                if len(decoded) > self._room:
                    yield _make_oversized_layer(origin, encodings)
                else:
                    self._room -= len(decoded)
                    starts = layer.starts[first_indices]
                    ends = layer.ends[last_indices]
                    worklist.append(
                        replace(
                            layer,
                            text=decoded,
                            starts=starts,
                            ends=ends,
                            encodings=encodings,
                        )
                    )

    def _unwrap_stream(
        self,
        layer: DecodedLayer,
        stream: _CompressedStream,
        encodings: tuple[str, ...],
        overlap_start: int,
    ) -> Iterator[DecodedLayer | Iterator]:
        stop = stream.start + len(stream.data)
        origin = layer.origin(stream.start, stop)
        expansion = layer.expansion * stream.size / len(stream.data)
        # A truncated stream may have unread content if it is large, or if no window of its parent stream fully contains it.
        spans_windows = (
            layer.starts[stream.start] < overlap_start
            and layer.ends[stop - 1] > 1.5 * overlap_start
        )
        if stream.is_bomb or (
            not stream.is_complete and (spans_windows or stream.size > self._window)
        ):
            yield _make_oversized_layer(origin, encodings)
        if stream.is_bomb:
            self._room_for_bombs //= 2
            return
        if expansion > MAX_COMPRESSION_RATIO:
            self._room_for_bombs -= stream.size
        self._room += _BUDGET_PER_DECOMPRESSED_BYTE * stream.size
        for text, next_start in _iter_sliding_windows(stream, self._window):
            if self._is_new(text, origin):
                root = replace(
                    _make_root_layer(text),
                    encodings=encodings,
                    stream=origin,
                    expansion=expansion,
                )
                yield self.unwrap(root, next_start)

    def _is_new(self, text: str, origin: tuple[int, int]) -> bool:
        key = hashlib.sha256(text.encode("utf-8", "surrogatepass")).digest(), origin
        is_new = key not in self._seen
        self._seen.add(key)
        return is_new


def _make_root_layer(text: str) -> DecodedLayer:
    offsets = np.arange(len(text) + 1, dtype=np.int32)
    return DecodedLayer(text, offsets[:-1], offsets[1:])


def _make_oversized_layer(
    origin: tuple[int, int], encodings: tuple[str, ...]
) -> DecodedLayer:
    return DecodedLayer(
        "\ufffd",
        np.array(origin[:1]),
        np.array(origin[1:]),
        encodings,
        is_too_large=True,
    )


def _decodings(
    layer: DecodedLayer, get_bomb_budget: Callable[[], int]
) -> Iterator[tuple[str, DecodedText | _CompressedStream]]:
    text = layer.text
    yield from (
        ("url", result)
        for result in _unescape(
            text, _PERCENT_ESCAPE, _PERCENT_ESCAPE, _decode_url_escape
        )
    )
    yield from (
        ("url", result)
        for result in _unescape(text, _PERCENT_ESCAPE, _FORM_ESCAPE, _decode_url_escape)
    )
    yield from (
        ("unicode", result)
        for result in _unescape(
            text, _UNICODE_ESCAPE_START, _UNICODE_ESCAPE, _decode_unicode_escape
        )
    )
    yield from (("base64", result) for result in _decode_base64_runs(text))
    if layer.encodings:
        yield from (
            ("compressed", stream)
            for stream in _find_compressed_streams(
                text, MAX_COMPRESSION_RATIO / layer.expansion, get_bomb_budget
            )
        )


def _unescape(
    text: str,
    trigger: re.Pattern,
    escape: re.Pattern,
    convert: Callable[[re.Match], str],
) -> Iterator[DecodedText]:
    """Yield each line that matches ``trigger``, with every escape replaced by at most one character."""
    end = 0
    while trigger_match := trigger.search(text, end):
        start = text.rfind("\n", 0, trigger_match.start()) + 1
        end = text.find("\n", trigger_match.end())
        end = len(text) if end < 0 else end
        if matches := list(escape.finditer(text, start, end)):
            last_indices = np.arange(start, end)
            keep_mask = np.ones(end - start, bool)
            parts = []
            cursor = start
            for match in matches:
                parts += [text[cursor : match.start()], convert(match)]
                keep_mask[
                    match.start() + len(parts[-1]) - start : match.end() - start
                ] = False
                last_indices[match.start() - start], cursor = (
                    match.end() - 1,
                    match.end(),
                )
            yield "".join(parts) + text[cursor:end], np.arange(start, end)[
                keep_mask
            ], last_indices[keep_mask]


def _decode_url_escape(match: re.Match) -> str:
    return " " if match[0] == "+" else chr(int(match[0][1:], 16))


def _decode_unicode_escape(match: re.Match) -> str:
    """Decode one escape. Zero-width characters and the null bytes between Latin letters in UTF-16 are dropped."""
    if match["hex"] or match["decimal"]:
        code_point = (
            int(match["decimal"])
            if match["decimal"]
            else int(match["hex"].strip("\\&#;{}uUxX"), 16)
        )
        return chr(code_point) if code_point <= 0x10FFFF else "\ufffd"
    if match["full_width"]:
        return chr(ord(match["full_width"]) - ord("\uff01") + ord("!"))
    return match["quoted"] or ""


def _decode_base64_runs(text: str) -> Iterator[DecodedText]:
    """Decode standard and URL-safe Base64. Adjacent lines are tried both as one wrapped value and as separate values."""
    for run in _BASE64_RUN.finditer(text):
        yield from _decode_base64_alignments(run, run.end())
        for piece in _BASE64_PIECE.finditer(text, *run.span()):
            if piece.span() != run.span():
                yield from _decode_base64_alignments(piece, run.end())


def _decode_base64_alignments(piece: re.Match, run_end: int) -> Iterator[DecodedText]:
    """Decode at all four alignments, since a run may have a prefix. The span of a run's last byte includes the padding."""
    joined = "".join(piece[0].split())
    digits = joined.rstrip("=").encode()
    if len(digits) < _MIN_BASE64_CHARS or _PLAIN_WORD.fullmatch(joined):
        return
    offsets = (
        np.flatnonzero(np.frombuffer(piece[0].encode(), np.uint8) > 0x20)
        + piece.start()
    )
    for alignment in range(4):
        size = (len(digits) - alignment) * 3 // 4
        decoded = base64.urlsafe_b64decode(
            digits[alignment : alignment + (4 * size + 2) // 3] + b"=="
        )
        first_digits = alignment + np.arange(size) * 4 // 3
        last_indices = offsets[first_digits + 1]
        if piece.end() == run_end:
            last_indices[-1] = run_end - 1
        yield decoded.decode("latin-1"), offsets[first_digits], last_indices


def _find_compressed_streams(
    text: str, max_ratio: float, get_bomb_budget: Callable[[], int]
) -> Iterator[_CompressedStream]:
    """Find compressed streams and measure their decompressed size without retaining the output.

    A stream that exceeds both ``max_ratio`` and the remaining bomb budget is flagged as a decompression bomb.
    """
    data = memoryview(text.encode("latin-1", "replace"))
    end = 0
    # The start of a stream may compress far better than the rest, so read up to this limit before giving up.
    # Each bomb halves the limit, which keeps inputs with many bombs cheap.
    probe_limit = max_ratio * len(data)
    while match := _COMPRESSION_MAGIC.search(text, end):
        start = match.start()
        size = 0
        bytes_read = 0
        is_complete = False
        for chunk, bytes_read, is_complete in _decompress_chunks(
            match.lastgroup, data[start:]
        ):
            size += len(chunk)
            if size > max(get_bomb_budget(), probe_limit, max_ratio * bytes_read):
                break
        stop = start + bytes_read if is_complete else len(data)
        end = stop if is_complete else match.end()
        if is_bomb := size > max(get_bomb_budget(), max_ratio * bytes_read):
            probe_limit /= 2
        if size:
            yield _CompressedStream(
                match.lastgroup, data[start:stop], start, size, is_complete, is_bomb
            )


def _decompress_chunks(
    kind: str, data: memoryview
) -> Iterator[tuple[bytes, int, bool]]:
    """Yield ``(chunk, bytes_read, eof)`` with bounded chunk sizes, until the end of the stream or the first error."""
    decompressor = _DECOMPRESSORS[kind]()
    bytes_read = 0
    chunk = b""
    while not decompressor.eof and (chunk or bytes_read < len(data)):
        if chunk:
            compressed = getattr(decompressor, "unconsumed_tail", b"")
        else:
            compressed = data[bytes_read : bytes_read + _INPUT_CHUNK_BYTES]
            bytes_read += len(compressed)
        try:
            chunk = decompressor.decompress(compressed, _OUTPUT_CHUNK_BYTES)
        except (zlib.error, lzma.LZMAError, OSError):
            return
        yield chunk, bytes_read - len(decompressor.unused_data), decompressor.eof


def _iter_sliding_windows(
    stream: _CompressedStream, size: int
) -> Iterator[tuple[str, int]]:
    """Yield decompressed windows with 50% overlap, each with the offset where the next one begins (0 for the last)."""
    buffer = bytearray()
    for chunk, _, _ in _decompress_chunks(stream.kind, stream.data):
        buffer += chunk
        while len(buffer) > size:
            yield buffer[:size].decode("latin-1"), size // 2
            del buffer[: size // 2]
    yield buffer.decode("latin-1"), 0
