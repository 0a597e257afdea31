import math
import random
from collections import Counter

import numpy as np
import pytest

from panelspark.llm import language_model
from panelspark.llm.bloom import LogFrequencyFilter
from panelspark.llm.language_model import (
    Smoothing,
    score_documents,
    train_language_model,
)
from tests.llm.support import (
    create_documents_df,
    generate_text,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_rows_equal, collect_rows

BOUNDARY_TOKEN = " "


def chain_text(seed, n_words=80):
    """Generate text from a Markov chain in which each word has three possible successors."""
    rng, words = random.Random(seed), [0]
    while len(words) < n_words:
        words.append((7 * words[-1] + rng.randrange(3)) % 41)
    return " ".join(f"W{word}" for word in words)


def ngrams_by_token(text, order):
    tokens = [BOUNDARY_TOKEN, *split_words(text, lower=True), BOUNDARY_TOKEN]
    return [
        [tuple(tokens[end - n : end]) for n in range(1, min(order, end) + 1)]
        for end in range(2, len(tokens) + 1)
    ]


def exact_scores(train_texts, texts, order, smoothing=Smoothing()):
    counts = Counter(
        ngram
        for text in train_texts
        for ngrams in ngrams_by_token(text, order)
        for ngram in ngrams
    )
    total = sum(count + 0.5 for ngram, count in counts.items() if len(ngram) == 1) + 0.5
    for text in texts:
        token_ngrams, unigram_score, score = ngrams_by_token(text, order), 0.0, 0.0
        for unigram, *higher_order in token_ngrams:
            prob = (counts[unigram] + 0.5) / total
            unigram_score += math.log10(prob)
            for ngram in higher_order:
                context_count = counts[ngram[:-1]]
                weight = (
                    smoothing.weight * context_count / (context_count + smoothing.prior)
                )
                prob = (1 - weight) * prob + weight * counts[ngram] / max(
                    context_count, 1
                )
            score += math.log10(prob)
        yield len(token_ngrams), sum(
            counts[ngrams[0]] > 0 for ngrams in token_ngrams
        ), unigram_score, score


@pytest.mark.parametrize("order", [1, 3])
def test_high_precision_bloom_filter_matches_exact_scores(spark, order):
    train_texts = [*map(chain_text, range(20)), None, "", "w0", "w0", "É é"]
    texts = [
        *train_texts,
        chain_text(99),
        "unknown words only",
        generate_text(0, 20_000),
    ]
    ids = [None, 1, 1, *range(3, len(texts))]
    bloom = LogFrequencyFilter(base=1.01, bits_per_entry=4096)

    model = train_language_model(
        with_clashing_columns(create_documents_df(spark, enumerate(train_texts))),
        order,
        bloom,
    )
    scores = score_documents(
        with_clashing_columns(create_documents_df(spark, zip(ids, texts))), model
    )

    assert_rows_equal(
        scores,
        [(id_, *row) for id_, row in zip(ids, exact_scores(train_texts, texts, order))],
    )


def test_held_out_text_outscores_shuffled_text_with_and_without_broadcast(
    spark, monkeypatch
):
    train_texts = [chain_text(seed) for seed in range(300)]
    held_out = [chain_text(seed) for seed in range(300, 320)]
    texts = (
        held_out
        + [" ".join(random.Random(0).sample(text.split(), 80)) for text in held_out]
        + [None, "", "new"]
    )
    model = train_language_model(create_documents_df(spark, enumerate(train_texts)))
    docs = create_documents_df(spark, enumerate(texts))
    monkeypatch.setattr(language_model, "SHARD_TEXT_BYTES", 300)

    rows = sorted(collect_rows(score_documents(docs, model)))

    assert_rows_equal(
        score_documents(docs, model, broadcast_bytes=0), rows, tolerance=1e-12
    )
    scores = [row[-1] for row in rows]
    assert min(scores[:20]) > max(scores[20:40]) and all(
        score > unigram_score for *_, unigram_score, score in rows[:20]
    )
    assert scores == pytest.approx(
        [row[-1] for row in exact_scores(train_texts, texts, 2)], rel=0.1
    )


def test_handles_empty_training_and_scoring_inputs(spark):
    empty_df = create_documents_df(spark, [])
    single_doc_df = create_documents_df(spark, [(1, "a b")])
    model = train_language_model(empty_df)

    for broadcast_bytes in (1, -1):
        assert (
            collect_rows(
                score_documents(empty_df, model, broadcast_bytes=broadcast_bytes)
            )
            == []
        )
        assert_rows_equal(
            score_documents(single_doc_df, model, broadcast_bytes=broadcast_bytes),
            [(1, 3, 0, 0.0, 0.0)],
        )


def test_bloom_filter_bounds_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    bloom = LogFrequencyFilter()
    keys, absent_keys = rng.integers(0, 2**64, (2, 50_000), np.uint64)
    counts = np.append(rng.zipf(2.0, len(keys) - 1), 2**50)

    bit_array = bloom.build(keys, counts)

    ratios = bloom.counts(bit_array, keys) / counts
    assert ratios.min() > 0.82 and (ratios > 1.22).mean() < 0.01
    assert (bloom.counts(bit_array, absent_keys) > 0).mean() < 0.01
