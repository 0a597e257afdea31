"""Rule-based document quality filtering, following Rae et al. (2021).

The threshold rules are compiled into a single column expression of built-in functions, so evaluating a corpus
takes one scan, with no shuffle and no Python UDFs.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.llm.columns import WORD_PATTERN, quoted_col, sanitize_text

# The most common function words in English, German, French and Spanish.
STOP_WORDS = tuple("""
    a an and are as at be by for from have in is it not of on or that the this to was with
    auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au dans de du en est et il la le les pas pour que qui sur un une
    al con del el es las lo los no para por se su una y
    """.split())

QUALITY_METRICS = {
    "n_words": "runs of characters between ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters out of # * $ % & | < >",
    "n_dup_lines": "lines that equal an earlier line",
    "n_repeat_words": "words in a sequence of three that occurs twice or more, its first occurrence included",
    "n_stop_words": "stop words, in lower case or with a capital",
    "n_letter_words": "words with a letter",
    "n_capitals": "upper-case letters",
    "n_lines": "lines with a word; no other line counts anywhere",
    "line_chars": "code points in lines",
    "dup_line_chars": "code points in the lines that equal an earlier line",
    "n_bullet_lines": "lines that begin with a bullet",
    "n_ellipsis_lines": "lines that end with an ellipsis",
}


@dataclass(frozen=True)
class Rule:
    """Inclusive bounds on a metric, or on its ratio to the ``per`` metric if given. A zero denominator passes."""

    name: str
    measure: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None

    def __post_init__(self):
        if unknown := {self.measure, self.per or self.measure} - QUALITY_METRICS.keys():
            raise ValueError(
                f"Rule {self.name} names {sorted(unknown)}, but the measures are {list(QUALITY_METRICS)}."
            )

    def is_broken(self, metrics: Column) -> Column:
        value = (
            F.try_divide(metrics[self.measure], metrics[self.per])
            if self.per
            else metrics[self.measure]
        )
        return (value < F.lit(self.at_least)) | (value > F.lit(self.at_most))


BASE_RULES = (
    Rule("too_short", "n_words", at_least=50),
    Rule("repeated_phrases", "n_repeat_words", "n_words", at_most=0.5),
)
RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", "n_words", at_least=3, at_most=10),
    Rule("symbols", "n_symbols", "n_words", at_most=0.1),
    Rule("few_stop_words", "n_stop_words", "n_words", at_least=0.04),
    Rule("few_letters", "n_letter_words", "n_words", at_least=0.8),
    Rule("shouting", "n_capitals", "word_chars", at_most=0.3),
    Rule("repeated_lines", "n_dup_lines", "n_lines", at_most=0.4),
    Rule("repeated_line_text", "dup_line_chars", "line_chars", at_most=0.2),
    Rule("bullet_lines", "n_bullet_lines", "n_lines", at_most=0.9),
    Rule("ellipsis_lines", "n_ellipsis_lines", "n_lines", at_most=0.3),
)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, all ``QUALITY_METRICS``, its ``broken_rules``, and ``kept`` (true if no rule failed).

    Texts are processed in full, in O(n log n) time. Null text is treated as empty, so all its metrics are 0.
    Bounds are inclusive. Rows are evaluated independently, so null ids, duplicate ids and duplicate rows do not
    affect the result. Other columns are ignored regardless of name, and empty input produces empty output.
    """
    report = build_quality_report(sanitize_text(text_column), rules, stop_words)
    return docs.select(quoted_col(id_column), F.inline(F.array(report)))


def keep_good_documents(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
    text_column: str = "text",
) -> DataFrame:
    """Filter to the rows that ``assess_quality`` marks as ``kept``, preserving all columns regardless of name."""
    return docs.where(
        build_quality_report(sanitize_text(text_column), rules, stop_words)["kept"]
    )


def build_quality_report(
    text: Column, rules: Sequence[Rule], stop_words: Collection[str]
) -> Column:
    """Compile the rules into one expression: a struct of the metrics, ``broken_rules`` and ``kept``."""

    def evaluate_rules(metrics: Column) -> Column:
        rule_names = [F.when(rule.is_broken(metrics), rule.name) for rule in rules]
        failed_rules = F.filter(
            F.array(*rule_names).cast("array<string>"), lambda name: name.isNotNull()
        )
        metric_cols = [
            metrics[name].cast("long").alias(name) for name in QUALITY_METRICS
        ]
        return F.struct(
            *metric_cols,
            failed_rules.alias("broken_rules"),
            (F.size(failed_rules) == 0).alias("kept"),
        )

    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    tokenized = F.struct(words.alias("words"), lines.alias("lines"))
    return _let(
        _let(
            tokenized,
            lambda doc: _compute_metrics(doc["words"], doc["lines"], stop_words),
        ),
        evaluate_rules,
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for reuse in ``body``. The lambda binding stops the optimizer from inlining it."""
    return F.transform(F.array(value), body)[0]


def _compute_metrics(
    words: Column, lines: Column, stop_words: Collection[str]
) -> Column:
    def count_if(items: Column, predicate: Callable[[Column], Column]) -> Column:
        return F.size(F.filter(items, predicate))

    def count_chars(items: Column) -> Column:
        return F.length(F.concat_ws("", items))

    def count_matching_chars(char_class: str) -> Column:
        return F.length(
            F.regexp_replace(F.concat_ws("", lines), f"[^{char_class}]+", "")
        )

    stop_word_variants = sorted(
        {variant for word in stop_words for variant in (word, word.capitalize())}
    )
    non_alpha_word_pattern = F.lit(r"(?<!\S)[^\s\p{L}]++(?!\S)")
    metrics = {
        "n_words": F.size(words),
        "word_chars": count_chars(words),
        "n_symbols": count_matching_chars("#*$%&|<>"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": F.when(
            F.size(words) > 3, _count_repeated_words(words)
        ).otherwise(0),
        "n_stop_words": count_if(words, lambda word: word.isin(stop_word_variants)),
        "n_letter_words": F.size(words)
        - F.regexp_count(F.concat_ws(" ", lines), non_alpha_word_pattern),
        "n_capitals": count_matching_chars(r"\p{Lu}"),
        "n_lines": F.size(lines),
        "line_chars": count_chars(lines),
        "dup_line_chars": count_chars(lines) - count_chars(F.array_distinct(lines)),
        "n_bullet_lines": count_if(lines, lambda line: line.rlike(r"^\s*[-*•‣◦▪]")),
        "n_ellipsis_lines": count_if(
            lines, lambda line: F.right(line, F.lit(8)).rlike(r"(\.\.\.|…)\s*$")
        ),
    }
    return F.struct(*(metrics[name].alias(name) for name in QUALITY_METRICS))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated trigram. Trigrams are sorted so that duplicates are adjacent."""

    def build_trigram(position: Column) -> Column:
        trigram = F.concat_ws(
            " ", words[position], words[position + 1], words[position + 2]
        )
        return F.struct(trigram.alias("phrase"), position.alias("place"))

    def count_covered_words(trigrams: Column) -> Column:
        def is_repeated(trigram: Column, index: Column) -> Column:
            previous = F.get(trigrams, index - 1)
            following = F.get(trigrams, index + 1)
            return (trigram["phrase"] == previous["phrase"]) | (
                trigram["phrase"] == following["phrase"]
            )

        positions = F.transform(
            F.filter(trigrams, is_repeated),
            lambda x: F.sequence(x["place"], x["place"] + 2),
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    return _let(
        F.sort_array(
            F.transform(F.sequence(F.lit(0), F.size(words) - 3), build_trigram)
        ),
        count_covered_words,
    )
