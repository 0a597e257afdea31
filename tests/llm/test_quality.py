import random
from collections import Counter

import pytest

from panelspark.llm.quality import Rule, assess_quality, keep_good_documents
from panelspark.sources.tables import read_table
from tests.llm.support import (
    create_documents_df,
    physical_plan,
    generate_text,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_rows_equal, collect_rows

CLEAN_TEXT = generate_text(0, 200)
# Synthetic low-quality texts, keyed by the rule each one should violate.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(1, 49),
    "repeated_phrases": "buy the best shoes now " * 20,
    "word_length": " ".join(word * 4 for word in CLEAN_TEXT.split()),
    "symbols": CLEAN_TEXT.replace(" ", "# "),
    "few_stop_words": " ".join(f"item{number}" for number in range(80)),
    "few_letters": " ".join(f"the {number}" for number in range(1000, 1080)),
    "shouting": CLEAN_TEXT.upper(),
    "repeated_lines": CLEAN_TEXT + "\nok" * 30,
    "repeated_line_text": CLEAN_TEXT
    + f"\n{' '.join(generate_text(2, 60).split())}" * 3,
    "bullet_lines": "\n".join(f"- {line}" for line in CLEAN_TEXT.split("\n")),
    "ellipsis_lines": CLEAN_TEXT.replace(".\n", "...\n"),
}


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_python_reference(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "A",
        "b",
        "😀",
        "#",
        "<",
        "\u00a0",
        "\x1f",
        " ",
        " ",
        " ",
        "\n",
        "\r",
        "\t",
        "\x0b",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(300)]
    texts += [
        None,
        "",
        "a a a",
        "a a a a",
        "x\n\n \nx\nx \n ",
        generate_text(3, 100_000),
        "again and " * 100_000,
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, CLEAN_TEXT)]

    report = assess_quality(with_clashing_columns(create_documents_df(spark, rows)))

    metrics_df = report.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert_rows_equal(
        metrics_df, [(id_, *reference_metrics(text)) for id_, text in rows]
    )


def test_each_rule_rejects_its_low_quality_example(spark):
    rows = [
        *LOW_QUALITY_TEXTS.items(),
        ("clean", CLEAN_TEXT),
        ("at_the_bound", generate_text(1, 50)),
    ]

    report = assess_quality(
        create_documents_df(spark, rows, "doc_id string, text string")
    )

    for name, violations, is_kept in collect_rows(
        report.select("doc_id", "broken_rules", "kept")
    ):
        assert (
            (name in violations and not is_kept)
            if name in LOW_QUALITY_TEXTS
            else (is_kept and not violations)
        ), name


def test_filter_preserves_rows_and_accepts_custom_rules(spark):
    docs = with_clashing_columns(
        create_documents_df(
            spark,
            [(1, CLEAN_TEXT), (1, CLEAN_TEXT), (2, None), (None, "short but fine")],
        )
    )

    assert keep_good_documents(docs).collect() == docs.where("doc_id = 1").collect()
    assert (
        keep_good_documents(docs, [Rule("empty", "n_words", at_least=1)]).count() == 3
    )
    assert keep_good_documents(docs, []).count() == 4
    assert (
        keep_good_documents(docs.limit(0)).count()
        == assess_quality(docs.limit(0)).count()
        == 0
    )
    with pytest.raises(ValueError, match="n_verbs"):
        Rule("typo", "n_verbs")


def test_assessment_matches_labels_without_python_udfs_or_shuffle(spark, medium_dir):
    report = assess_quality(read_table(spark, medium_dir, "documents"))

    labelled_df = report.where("n_words >= 50").join(
        read_table(spark, medium_dir, "labels"), "doc_id"
    )
    pass_rates = dict(
        collect_rows(
            labelled_df.selectExpr("quality", "int(kept) AS kept")
            .groupBy("quality")
            .avg("kept")
        )
    )
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.05
    assert not any(
        node in physical_plan(report) for node in ("Python", "Arrow", "Exchange")
    )
