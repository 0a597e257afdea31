"""Tests for fuzzy name matching against a brute-force Python reference implementation."""

import math
import random
import string
import unicodedata
from fractions import Fraction
from functools import cache
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from panelspark.operators import joins
from panelspark.operators.joins import create_local_df
from panelspark.plans.countries import approx_match_country_names, resolve_countries
from panelspark.sources.tables import read_panel
from panelspark.workspace import checkpoint
from tests.support import assert_rows_equal, collect_rows


def edit_distance(a: str, b: str) -> int:
    costs = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_costs, costs = costs, [i]
        for j, y in enumerate(b, 1):
            costs.append(
                min(prev_costs[j] + 1, costs[-1] + 1, prev_costs[j - 1] + (x != y))
            )
    return costs[-1]


@cache
def score(spelling: str, name: str) -> Fraction:
    def similarity(a: str, b: str) -> Fraction:
        return 1 - Fraction(edit_distance(a, b), max(len(a), len(b)))

    token_sorted = (
        " ".join(sorted(filter(None, text.split(" ")))) for text in (spelling, name)
    )
    substring_score = Fraction(90 if spelling in name or name in spelling else 0)
    return max(
        100 * similarity(spelling, name),
        95 * similarity(*token_sorted),
        substring_score,
    )


def brute_force_match(
    raw: str, reference: list[tuple[int, str]], threshold: int = 80
) -> tuple:
    if raw.strip() and reference:
        best_score, _, name = max(
            (score(raw.strip(), name), -name_id, name) for name_id, name in reference
        )
        if best_score > threshold:
            return raw, name, float(best_score)
    return raw, None, None


@cache
def made_up_names() -> tuple[list[str], list[tuple[int, str]]]:
    """Generate spellings at a range of edit distances and the reference names they derive from.

    The alphabet is small so that near matches and ties are common.
    """
    rng, alphabet = random.Random(3), "abcé𝔸 "

    def mutate(text: str, num_edits: int) -> str:
        for _ in range(num_edits):
            pos, (deleted, inserted) = rng.randrange(len(text) + 1), rng.choice(
                [(0, 1), (1, 0), (1, 1)]
            )
            text = text[:pos] + rng.choice(alphabet) * inserted + text[pos + deleted :]
        return text

    lengths = (
        [7] * 6
        + [12] * 12
        + [17] * 20
        + [22] * 28
        + [26] * 38
        + [rng.randint(2, 45) for _ in range(10)]
    )
    stems = ["".join(rng.choices(alphabet, k=length)) for length in lengths]
    names = sorted({*stems, *(mutate(stem, 2) for stem in stems[::3])})
    spellings = {
        mutate(name, rng.randint(0, len(name) // 3)) for name in names for _ in range(3)
    }
    spellings |= {
        mutate(" ".join(reversed(name.split(" "))), rng.randint(0, 2))
        for name in names[::2]
    }
    spellings |= {name[2:9] for name in names[::9]} | {
        f"\t{name} (and remarks) " for name in names[::9]
    }
    return sorted(spellings | {"", " ", "a", "zzz"}), list(
        zip(rng.sample(range(-500, 500), len(names)), names)
    )


def make_federation_names(count: int) -> tuple[list[str], list[tuple[int, str]]]:
    """Generate misspellings and synthetic reference names, a third of which share a long suffix.

    The misspellings cover a tenth of the suffixed names and have three typos each.
    """
    rng = random.Random(count)
    stems = ["".join(rng.choices(string.ascii_lowercase, k=11)) for _ in range(count)]
    names = [stem + ", Federation of" * (i % 3 == 0) for i, stem in enumerate(stems)]
    typos = (dict.fromkeys(rng.sample(range(11), 3), "X") for _ in names)
    spellings = [
        "".join(map(edits.get, range(len(name)), name))
        for name, edits in zip(names[::30], typos)
    ]
    return spellings, list(enumerate(names))


def test_approx_match_skips_most_expensive_spelling_even_on_small_tables(
    spark, small_dir, tmp_path
):
    (expensive, *_), reference = make_federation_names(90)
    cheap = ["X" + name[1:] for _, name in reference if "," not in name]
    panel = (
        read_panel(spark, small_dir)
        .limit(1)
        .withColumn("country", F.explode(F.lit([expensive, *cheap])))
    )
    panel.write.parquet(f"{tmp_path}/country_years.parquet")
    countries = create_local_df(
        spark, reference, "country_id bigint, country_name string"
    )
    countries.write.parquet(f"{tmp_path}/countries.parquet")

    result = approx_match_country_names(spark, str(tmp_path))

    assert brute_force_match(expensive, reference)[1] == reference[0][1]
    assert_rows_equal(
        result,
        [
            (expensive, "Unknown", None),
            *(brute_force_match(raw, reference) for raw in cheap),
        ],
    )


def test_unmatched_names_can_be_kept(spark):
    df = create_local_df(spark, [(" Aland",), ("Nowhere",), (None,)], "country string")

    resolved = resolve_countries(
        df,
        create_local_df(spark, [(1, "Aland")], "id int, name string"),
        keep_unmatched=True,
    )

    assert_rows_equal(
        resolved,
        [
            (" Aland", "Aland", 100.0),
            ("Nowhere", "Nowhere", None),
            (None, "Unknown", None),
        ],
    )


def test_bloom_prefilter_drops_unmatched_substrings(spark):
    substrings, names = (
        spark.range(0, 50_000, step).selectExpr("string(id) AS text")
        for step in (1, 50)
    )

    filtered = collect_rows(joins.bloom_prefilter(substrings, names, "text"))

    assert set(collect_rows(names)) <= set(filtered) and len(filtered) < 1010


def test_hot_keys_are_detected_from_expanded_sample(spark):
    expand = Mock(wraps=lambda df: df.selectExpr("explode(array(id, -1)) AS key"))

    (hot_key,) = joins.hot_keys(
        spark.range(20_000), ["key"], 1000, expand
    ).table.collect()

    assert hot_key.key == -1 and hot_key["_rows"] == pytest.approx(20_000, rel=0.1)
    assert expand.call_args.args[0].count() < 2500
