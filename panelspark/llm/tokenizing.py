"""Tokenize blocks of texts, encoding each distinct word only once."""

import json
import os
from collections.abc import Callable
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from panelspark.llm.arrays import sizes_to_offsets, to_utf8_buffer
from panelspark.llm.hashing import hash_slices

TOKEN_ID_DTYPE = np.dtype("<u4")
CACHE_BYTES = 48 << 20
WORD_BATCH_SIZE = 512


def default_tokenizer_path() -> str:
    """Return the path of the byte-level BPE vocabulary under the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class BlockTokenizer:
    """Encodes texts to token ids using a ``tokenizers`` file, without adding special tokens.

    Plain byte-level BPE never merges a space with the preceding word, so texts can be split at those spaces and
    token ids cached per word. Other tokenizers encode each text in full.
    """

    def __init__(self, path: str):
        config_json = Path(path).read_text(encoding="utf-8")
        self._tokenizer = Tokenizer.from_str(config_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_bytes(json.loads(config_json))
        self._cache = _WordCache()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as a flat array, along with each text's offsets into it."""
        # Avoid oversubscribing the CPU: Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        if self._token_bytes is None:
            ids = self._ids(texts.to_pylist(), is_pretokenized=False)
            return np.concatenate(ids), sizes_to_offsets(
                [len(text_ids) for text_ids in ids]
            )
        data, text_offsets = to_utf8_buffer(texts)
        word_offsets = _find_word_boundaries(data, text_offsets)
        words = pa.Array.from_buffers(
            pa.large_string(),
            len(word_offsets) - 1,
            [None, pa.py_buffer(word_offsets), pa.py_buffer(data)],
        )
        words = words.dictionary_encode()
        ids, id_offsets = to_utf8_buffer(
            self._encode_words(words.dictionary).take(words.indices)
        )
        return (
            ids.view(TOKEN_ID_DTYPE),
            id_offsets[np.searchsorted(word_offsets, text_offsets)]
            // TOKEN_ID_DTYPE.itemsize,
        )

    def _ids(self, inputs: list, is_pretokenized: bool) -> list[np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(
            inputs, is_pretokenized=is_pretokenized, add_special_tokens=False
        )
        return [np.array(encoding.ids, TOKEN_ID_DTYPE) for encoding in encodings]

    def _encode_words(self, unique_words: pa.Array) -> pa.Array:
        """Return the packed token ids of each word, encoding only cache misses."""
        if self._cache.n_bytes() > CACHE_BYTES:
            self._cache = _WordCache()
        return self._cache.get(unique_words, self._encode_new_words)

    def _encode_new_words(self, words: pa.Array) -> pa.Array:
        """Encode words in batches, then recover the word boundaries from the token byte lengths."""
        batches = batched(
            words.to_numpy(zero_copy_only=False).tolist(), WORD_BATCH_SIZE
        )
        ids = np.concatenate(
            [self._ids([batch], is_pretokenized=True)[0] for batch in batches]
        )
        return pack_ids(
            ids,
            np.searchsorted(
                sizes_to_offsets(self._token_bytes[ids]), to_utf8_buffer(words)[1]
            ),
        )


def pack_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap lists of token ids as an Arrow binary array without copying the ids."""
    buffers = [None, pa.py_buffer(offsets * TOKEN_ID_DTYPE.itemsize), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class _WordCache:
    """Caches packed token ids by word in flat arrays with a sorted hash index, using a third of a dict's memory."""

    def __init__(self):
        self._words = pa.array([""], pa.large_string())
        self._ids = pa.array([b""], pa.large_binary())
        self._hashes = np.zeros(1, np.uint64)
        self._slots = np.zeros(1, np.int32)

    def n_bytes(self) -> int:
        return sum(
            array.nbytes
            for array in (self._words, self._ids, self._hashes, self._slots)
        )

    def get(self, words: pa.Array, encode: Callable[[pa.Array], pa.Array]) -> pa.Array:
        data, offsets = to_utf8_buffer(words)
        hashes = hash_slices(data, offsets[:-1], offsets[1:])
        order = np.argsort(hashes)
        positions = np.searchsorted(self._hashes, hashes[order])
        slots = np.empty(len(words), np.int32)
        slots[order] = self._slots.take(positions, mode="clip")
        is_miss = pc.not_equal(self._words.take(slots), words).to_numpy(
            zero_copy_only=False
        )[order]
        if len(misses := order[is_miss]):
            slots[misses] = len(self._words) + np.arange(len(misses))
            self._ids = pa.concat_arrays([self._ids, encode(words.take(misses))])
            self._words = pa.concat_arrays([self._words, words.take(misses)])
            self._hashes = np.insert(self._hashes, positions[is_miss], hashes[misses])
            self._slots = np.insert(self._slots, positions[is_miss], slots[misses])
        return self._ids.take(slots)


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of text boundaries and of spaces after a visible ASCII or U+00C0 to U+07FF character."""
    spaces = 2 + np.flatnonzero(data[2:] == 0x20)
    prev_byte = data[spaces - 1]
    lead_byte = data[spaces - 2]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces] = (prev_byte > 0x20) & (prev_byte < 0x7F) | (
        lead_byte >= 0xC3
    ) & (lead_byte <= 0xDF)
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _token_bytes(config: dict) -> np.ndarray | None:
    """Return token byte lengths indexed by token id, or None if the tokenizer is not plain byte-level BPE."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    is_plain_bpe = (
        not config["normalizer"]
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and not any(
            tok["lstrip"]
            or tok["rstrip"]
            or tok["single_word"]
            or " " in tok["content"]
            for tok in added_tokens
        )
    )
    if not is_plain_bpe:
        return None
    lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    lengths |= {token["id"]: len(token["content"].encode()) for token in added_tokens}
    return np.array([lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)])
