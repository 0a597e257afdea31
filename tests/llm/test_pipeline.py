from collections import Counter

import corpus_pipeline
from tests.llm.support import (
    create_documents_df,
    generate_text,
    with_clashing_columns,
    split_words,
)
from tests.support import collect_rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    texts = {doc_id: generate_text(doc_id, 100) for doc_id in range(120)}
    # The credential is a fake test value.
    texts |= {
        200: f"{generate_text(200, 100)} token=madeup42",
        201: generate_text(201, 30_000),
        None: generate_text(202, 100),
    }
    low_quality = {300: None, 301: "", 302: "too short", 303: "spam and eggs " * 50}
    duplicates = {400: texts[1], 401: texts[2] + " one more"}
    sources = {201: "books", None: None} | dict.fromkeys(range(100, 120), "small")
    all_texts = texts | low_quality | duplicates
    rows = [
        (id_, text, None, sources.get(id_, "big"), len(text or ""))
        for id_, text in all_texts.items()
    ]
    docs = with_clashing_columns(create_documents_df(spark, [*rows, rows[3]], SCHEMA))
    docs.write.parquet(f"{tmp_path}/documents.parquet")

    plan = corpus_pipeline.run_pipeline(spark, str(tmp_path), f"{tmp_path}/out")

    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == docs.dtypes for df in stage_dfs)
    filtered, deduped, redacted, mixed = (
        collect_rows(df.select("doc_id", "text", "source", "n_chars"))
        for df in stage_dfs
    )
    assert Counter(row[0] for row in filtered) == Counter([*texts, *duplicates, 3])
    assert Counter(row[0] for row in deduped) == Counter(list(texts))
    redacted_text = f"{generate_text(200, 100)} token=[SECRET]"
    assert len(redacted) == len(deduped) and set(redacted) - set(deduped) == {
        (200, redacted_text, "big", len(redacted_text))
    }
    assert (
        set(mixed) <= set(redacted)
        and sum(len(split_words(row[1])) for row in mixed if row[2] == "small") > 2000
    )
    assert Counter(collect_rows(plan.where("piece = 0").select("doc_id"))) == Counter(
        row[:1] for row in mixed
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    create_documents_df(spark, [], SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    assert collect_rows(corpus_pipeline.run_pipeline(spark, str(tmp_path))) == []
