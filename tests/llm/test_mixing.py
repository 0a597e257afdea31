import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelspark.llm.mixing import choose_exponent, mix_sources
from panelspark.llm.queries import mixed_sources
from panelspark.operators import joins
from tests.llm.support import create_documents_df, with_clashing_columns, split_words
from tests.support import assert_rows_equal, collect_rows

SCHEMA = "doc_id long, text string, source string"
SIZES = np.array([100.0, 1000.0, 10_000.0])
ONE_EACH = np.ones(3)


def weights(exponent):
    return SIZES**exponent / (SIZES**exponent).sum()


def make_corpus():
    sources = ["hot"] * 2000 + ["mid"] * 400 + [None] * 250 + ["rare"] * 200
    rows = [
        (doc_id, "word " * (1 + doc_id % 17), source)
        for doc_id, source in enumerate(sources)
    ]
    return rows + [
        rows[0],
        (None, "no id", "rare"),
        (1, None, "hot"),
        (2, " ", "silent"),
        (3, "long " * 900, "hot"),
    ]


def test_choose_exponent_meets_target_entropy_or_epoch_limit():
    entropy_weights = weights(
        choose_exponent(SIZES, ONE_EACH, 11_100, target_entropy=1.2, max_epochs=100)
    )
    capped_weights = weights(
        choose_exponent(SIZES, ONE_EACH, 11_100, target_entropy=math.inf, max_epochs=3)
    )

    assert -entropy_weights @ np.log2(entropy_weights) == pytest.approx(1.2)
    assert (capped_weights * 11_100 / SIZES).max() == pytest.approx(3)
    assert (
        choose_exponent(SIZES, ONE_EACH, 11_100, target_entropy=0.1, max_epochs=3) == 1
    )
    assert (
        choose_exponent(SIZES, ONE_EACH, 30, target_entropy=math.inf, max_epochs=3) == 0
    )
    with pytest.raises(ValueError, match="epochs"):
        choose_exponent(SIZES, ONE_EACH, 40_000, target_entropy=None, max_epochs=3)


def test_each_source_fills_token_quota_in_whole_epochs_and_blocks(spark):
    rows, token_counts = make_corpus(), Counter()
    for _, text, source in rows:
        token_counts[source] += len(split_words(text))
    docs = with_clashing_columns(create_documents_df(spark, rows, SCHEMA))

    mixed_df = mix_sources(docs, budget=30_000, target_entropy=1.9)

    assert mixed_df.select("document.*").dtypes == docs.dtypes
    sampled = mixed_df.selectExpr(
        "document.doc_id", "document.text", "document.source", *mixed_df.columns[1:]
    ).toPandas()
    sampled["tokens"] = [len(split_words(text)) for text in sampled.text]
    shares = {
        source: count ** sampled.exponent[0]
        for source, count in (+token_counts).items()
    }
    shares = {source: share / sum(shares.values()) for source, share in shares.items()}
    assert -sum(share * math.log2(share) for share in shares.values()) == pytest.approx(
        1.9
    )
    assert sampled.tokens.min() > 0 and sampled.position.between(0, 1).all()
    for source, share in shares.items():
        source_rows = sampled[
            sampled.source.isna() if source is None else sampled.source == source
        ]
        assert abs(source_rows.tokens.sum() - 30_000 * share) <= (
            451 if source == "hot" else 9
        )
        assert (
            source_rows.groupby("epoch").tokens.sum().iloc[:-1] == token_counts[source]
        ).all()
        assert source_rows.groupby(["epoch", "block"]).position.nunique().max() == 1
        assert (
            0.3
            < source_rows.tokens[source_rows.position < 0.5].sum()
            / source_rows.tokens.sum()
            < 0.7
        )


def test_sample_depends_on_seed_but_not_on_partitioning_or_broadcast(
    spark, monkeypatch
):
    docs = create_documents_df(spark, make_corpus(), SCHEMA)

    def sample(df, seed):
        return mix_sources(df, tokens=F.length("text"), seed=seed).select(
            "document.doc_id", "epoch", "position"
        )

    expected = collect_rows(sample(docs, 0))
    assert set(collect_rows(sample(docs, 1).select("doc_id"))) != {
        row[:1] for row in expected
    }
    monkeypatch.setattr(joins, "SUMMARY_ROWS", 1)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    assert_rows_equal(sample(docs.repartition(7), 0), expected)


def test_balanced_sources_and_empty_input_are_unchanged(spark):
    rows = [(doc_id, "two words", f"source{doc_id % 3}") for doc_id in range(30)]

    assert_rows_equal(
        mix_sources(create_documents_df(spark, rows, SCHEMA)).select("document.*"), rows
    )
    assert collect_rows(mix_sources(create_documents_df(spark, [], SCHEMA))) == []


def test_source_weights_sum_to_one_on_sample_documents(spark, small_dir):
    sources = (
        mixed_sources(spark, small_dir)
        .groupBy("source", "weight")
        .max("epoch")
        .toPandas()
    )

    assert sources.weight.sum() == pytest.approx(1) and sources["max(epoch)"].max() in (
        1,
        2,
        3,
    )
