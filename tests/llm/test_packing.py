import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from panelspark.llm import packing
from panelspark.llm.best_fit import BestFitPacker
from panelspark.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    pack_chunks,
    build_packing_plan,
)
from panelspark.llm.queries import packed_documents
from panelspark.llm.tokenizing import BlockTokenizer, default_tokenizer_path
from panelspark.sources.tables import read_table
from tests.llm.support import create_documents_df, generate_text, with_clashing_columns
from tests.support import assert_rows_equal, collect_rows


def expected_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    for id_, text, *_ in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, end in enumerate(
            reversed(range(len(token_ids), 0, -capacity))
        ):
            start = max(0, end - capacity)
            yield id_, chunk_index, start, end - start, token_ids[start:end].tobytes()


def naive_best_fit(sizes, capacity):
    """Run best-fit bin packing with a linear scan per item, and return the sorted fill levels of the bins."""
    fills = []
    for size in sizes:
        candidates = [fill for fill in fills if fill + size <= capacity]
        if candidates:
            fills.remove(max(candidates))
        fills.append(max(candidates, default=0) + size)
    return sorted(fills)


def get_sequence_fills(packed, capacity):
    fills = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_rows(packed.select("sequence_id", "offset", "length"))
    ):
        assert offset == fills[sequence_id] and offset + length <= capacity
        fills[sequence_id] += length
    return sorted(fills.values())


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def both_tokenizers(request):
    path = os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    return BlockTokenizer(path), Tokenizer.from_file(path)


TEXT_FRAGMENTS = [
    *"  \n\t\xa0\x85\N{IDEOGRAPHIC SPACE}'éж7!😀",
    "the",
    "'s",
    "<|endoftext|>",
]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_word_cache_does_not_change_token_ids(both_tokenizers, texts):
    block_tokenizer, reference_tokenizer = both_tokenizers

    token_ids, offsets = block_tokenizer.encode(pa.array(texts))

    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [part.tolist() for part in np.split(token_ids, offsets[1:-1])] == expected


@given(
    st.integers(1, 33).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity), max_size=60)
        )
    )
)
def test_segment_tree_packer_matches_naive_best_fit(case):
    capacity, sizes = case
    packer = BestFitPacker(capacity)
    fills = defaultdict(int)

    for size in sizes:
        bin_id, offset = packer.place(size)
        assert offset == fills[bin_id]
        fills[bin_id] += size

    assert sorted(fills.values()) == naive_best_fit(sizes, capacity)


def test_packing_plan_matches_best_fit_decreasing_on_sample_documents(spark, small_dir):
    chunks = list(
        expected_pieces(collect_rows(read_table(spark, small_dir, "documents")), 2048)
    )

    plan = packed_documents(spark, small_dir)

    assert plan.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert_rows_equal(
        plan.drop("sequence_id", "offset"),
        [(*chunk[:4], zlib.crc32(chunk[4])) for chunk in chunks],
    )
    assert get_sequence_fills(plan, 2048) == naive_best_fit(
        sorted((chunk[3] for chunk in chunks), reverse=True), 2048
    )


def test_edge_case_documents_round_trip_through_sharded_packing(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_PIECES", 300)
    texts = [
        None,
        "",
        *(" a" * n for n in (62, 63, 64, 127, 128)),
        generate_text(0, 10_000),
    ]
    texts += [generate_text(seed, seed % 30) for seed in range(400)]
    rows = [*enumerate(texts), (None, "no id"), *[(2, texts[20])] * 50]
    expected = list(expected_pieces(rows, 64))

    packed = pack_chunks(
        with_clashing_columns(
            tokenize_and_chunk(
                with_clashing_columns(create_documents_df(spark, rows)), 64
            )
        ),
        64,
    )

    sequences = assemble_sequences(packed).selectExpr("sequence_id", "ids AS sequence")
    slice_expr = "substring(sequence, int(4 * offset + 1), int(4 * length))"
    unpacked = packed.join(sequences, "sequence_id").selectExpr(
        "doc_id", "piece", "start", "length", slice_expr
    )
    assert_rows_equal(unpacked, expected)
    single_shard_fills = naive_best_fit(
        sorted((chunk[3] for chunk in expected), reverse=True), 64
    )
    assert len(get_sequence_fills(packed, 64)) <= 1.01 * len(single_shard_fills)


def test_empty_input_returns_empty_plan_and_oversized_chunk_raises(spark):
    assert collect_rows(build_packing_plan(create_documents_df(spark, []))) == []
    with pytest.raises(ValueError, match="does not fit"):
        BestFitPacker(8).place(9)
