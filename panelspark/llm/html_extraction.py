"""Extract article text from web pages using a conditional random field (CRF) over their leaf blocks.

The CRF has four states: before the article, article, an interruption within it, and after it. This lets it learn
that a page has a single article, and that any prose following it, such as reader comments, should be excluded.
"""

from collections.abc import Iterable, Iterator, Sequence
from difflib import SequenceMatcher
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.llm.arrays import flatten_list_array, split_text_batches
from panelspark.llm.columns import quoted_col, sanitize_text, get_column_type
from panelspark.llm.crf import FeatureSequence, SequenceBatch, Crf, fit_crf
from panelspark.llm.html_blocks import Block, leaf_blocks
from panelspark.llm.html_features import N_EDGE_TYPES, N_FEATURES, describe
from panelspark.operators.ordering import add_running_total
from panelspark.session import broadcast_object, repartition_small_scan

STATES = BEFORE, ARTICLE, INTERRUPTION, AFTER = range(4)
BLOCK_SEPARATOR = "\n\n"
MAX_TRAINING_BYTES = 64 << 20
PARSE_BATCH_BYTES = 1 << 20


def train_extractor(
    labelled_df: DataFrame,
    sample_bytes: int = MAX_TRAINING_BYTES,
    html_column: str = "html",
    text_column: str = "text",
) -> Crf:
    """Train the CRF on pages labelled with their article text (blocks in document order, separated by blank lines).

    Pages are sampled in hash order up to ``sample_bytes``. They are parsed on the executors, and the CRF is fitted
    to their features in memory on the driver. A null text marks a page with no article. Pages with no blocks are
    skipped, and at least one sampled page must contain a block.
    """
    df = labelled_df.select(
        sanitize_text(html_column).alias("html"),
        sanitize_text(text_column).alias("text"),
    )
    df = df.distinct().withColumns(
        {"draw": F.xxhash64("html", "text"), "size": F.octet_length("html")}
    )
    sample_df = add_running_total(df, ["draw"], "size", "before").where(
        F.col("before") + F.col("size") <= sample_bytes
    )

    def featurise_and_label(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parsed = zip(
                map(leaf_blocks, batch["html"].to_pylist()), batch["text"].to_pylist()
            )
            columns = zip(
                *(
                    (*describe(blocks), _label_blocks(blocks, text))
                    for blocks, text in parsed
                )
            )
            list_arrays = [pa.array(column, pa.list_(pa.int32())) for column in columns]
            yield pa.record_batch(
                [batch["draw"], *list_arrays],
                ["draw", *FeatureSequence._fields, "states"],
            )

    schema = "draw long, features array<int>, counts array<int>, edges array<int>, states array<int>"
    examples = (
        repartition_small_scan(sample_df)
        .mapInArrow(featurise_and_label, schema)
        .where("size(states) > 0")
        .toArrow()
        .sort_by("draw")
    )
    if not len(examples):
        raise ValueError("No labelled page has any text to learn from.")
    states, offsets = flatten_list_array(examples["states"])
    sequences = SequenceBatch(
        FeatureSequence(
            *(flatten_list_array(examples[name])[0] for name in FeatureSequence._fields)
        ),
        np.diff(offsets),
    )
    initial_model = Crf(
        np.zeros((N_FEATURES, len(STATES))),
        np.zeros((N_EDGE_TYPES, len(STATES), len(STATES))),
    )
    return fit_crf(sequences, states, initial_model)


def extract_articles(
    pages: DataFrame,
    model: Crf,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return one row per input row, with its id, URL, article ``text`` and ``n_chars`` (length in code points).

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined in document
    order with a blank line. Pages are parsed in full, even if long, deeply nested or malformed. The model has a
    fixed size, and extraction runs in a single pass with no shuffle.

    A page that is null, empty or has no article produces an empty string. Pages are processed independently, so
    duplicate rows and null or duplicate ids and URLs have no effect. Other columns are ignored regardless of their
    names, and an empty input gives an empty result.
    """
    df = pages.select(
        quoted_col(id_column), quoted_col(url_column), sanitize_text(html_column)
    ).toDF("id", "url", "text")
    broadcast_model = broadcast_object(pages.sparkSession, model)

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, PARSE_BATCH_BYTES):
            articles = _predict_articles(
                batch["text"].to_pylist(), broadcast_model.value
            )
            yield batch.set_column(2, "text", pa.array(articles, pa.string()))

    articles_df = df.mapInArrow(
        extract,
        f"id {get_column_type(df, 'id')}, url {get_column_type(df, 'url')}, text string",
    )
    return articles_df.withColumn("n_chars", F.length("text").cast("long")).toDF(
        id_column, url_column, "text", "n_chars"
    )


def _predict_articles(pages: Sequence[str], model: Crf) -> list[str]:
    parsed = [leaf_blocks(html) for html in pages]
    features = FeatureSequence(
        *(list(chain.from_iterable(parts)) for parts in zip(*map(describe, parsed)))
    )
    is_article = iter(
        model.decode(
            SequenceBatch(features, np.array([len(blocks) for blocks in parsed]))
        )
        == ARTICLE
    )
    return [
        BLOCK_SEPARATOR.join(block.text for block in compress(blocks, is_article))
        for blocks in parsed
    ]


def _label_blocks(blocks: Sequence[Block], article: str) -> list[int]:
    """Label blocks by aligning the article with the page, so a headline repeated in a menu is not mislabelled."""
    article_blocks = [" ".join(part.split()) for part in article.split(BLOCK_SEPARATOR)]
    matches = SequenceMatcher(
        None, [block.text for block in blocks], article_blocks, autojunk=False
    ).get_matching_blocks()
    states = []
    for match in matches[:-1]:
        states += [INTERRUPTION if states else BEFORE] * (match.a - len(states)) + [
            ARTICLE
        ] * match.size
    return states + [AFTER if states else BEFORE] * (len(blocks) - len(states))
