"""Synthetic documents and pure-Python reference implementations for the operator tests."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.operators.joins import create_local_df

# Names that the operators use for their own intermediate and result columns.
CLASHING_COLUMNS = """id row key size block shard node root digest tiebreak first copies family atoms tokens words lines weight
document epoch position masked findings license folder file kept n_links component_id score length piece""".split()

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: int, n_words: int) -> str:
    """Generate random sentences that pass the quality filters."""
    rng = random.Random(seed)

    def random_word() -> str:
        if rng.random() < 0.25:
            return rng.choice(["the", "of", "and", "to", "in"])
        return "".join(rng.choices(string.ascii_lowercase + "é", k=rng.randint(3, 8)))

    return "".join(
        random_word() + rng.choice([" "] * 24 + [". ", ".\n"]) for _ in range(n_words)
    ).strip()


def split_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER_CASE if lower else {})
    )


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    return create_local_df(spark, list(rows), schema)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with the operators' own column names, plus a map column with a dot in its name."""
    extra_columns = {
        name: F.lit(name) for name in CLASHING_COLUMNS if name not in df.columns
    }
    return df.withColumns(
        extra_columns | {"meta.data": F.create_map(F.lit("a"), F.lit(1))}
    )


def clusters(ids: list, edges: Iterable[tuple[int, int]]) -> list[tuple]:
    """Return each row's degree and the minimum ID in its connected component."""
    components = [{row} for row in range(len(ids))]
    degrees = [0] * len(ids)
    for a, b in edges:
        degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for row in merged:
                components[row] = merged
    min_ids = [
        min((ids[row] for row in members if ids[row] is not None), default=None)
        for members in components
    ]
    return list(zip(degrees, min_ids))


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
