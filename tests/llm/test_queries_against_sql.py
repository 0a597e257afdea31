import pytest
from pyspark.sql import functions as F

from panelspark.llm import queries, queries_sql
from panelspark.sources.tables import read_table
from tests.support import assert_matches_sql


@pytest.fixture(scope="module")
def corpus_dir(spark, small_dir, tmp_path_factory):
    """Write the documents and pages tables with extra null, empty and duplicate texts under new ids."""
    output_dir = tmp_path_factory.mktemp("corpus")
    for name, id_col, content_col in (
        ("documents", "doc_id", "text"),
        ("pages", "page_id", "html"),
    ):
        df = read_table(spark, small_dir, name)
        content_expr = F.when(F.col(id_col) % 3 == 0, F.col(content_col)).when(
            F.col(id_col) % 3 == 1, ""
        )
        extra_df = df.where(F.col(id_col) < 30).withColumns(
            {content_col: content_expr, id_col: F.col(id_col) + 10**6}
        )
        df.unionByName(extra_df).write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.similar_documents, queries_sql.SIMILAR_DOCUMENTS_SQL),
        (queries.archived_pages, queries_sql.ARCHIVED_PAGES_SQL),
    ],
    ids=["similar_documents", "archived_pages"],
)
def test_full_query_results_match_sql(spark, corpus_dir, query, sql):
    assert_matches_sql(query(spark, corpus_dir), sql, corpus_dir)


def test_quality_metrics_match_sql(spark, corpus_dir):
    metrics_df = queries.document_quality(spark, corpus_dir).drop(
        "kept", "broken_rules"
    )

    assert_matches_sql(metrics_df, queries_sql.QUALITY_METRICS_SQL, corpus_dir)


def test_word_frequency_scores_match_sql(spark, corpus_dir):
    scores_df = queries.language_scores(spark, corpus_dir).drop("score")

    assert_matches_sql(scores_df, queries_sql.WORD_FREQUENCY_SCORES_SQL, corpus_dir)
