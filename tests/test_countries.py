"""Test how resolved country names are joined back to the panel rows."""

from unittest.mock import Mock

from panelspark.operators.joins import create_local_df
from panelspark.plans import countries
from tests.support import assert_rows_equal


def test_official_names_are_resolved_without_lookup_join(spark, monkeypatch):
    # The country names are synthetic test data.
    df = create_local_df(
        spark,
        [("Aland",), ("Aland",), (" Aland",), ("Nowhere",), ("",), (None,)],
        "country string",
    )
    monkeypatch.setattr(countries, "lookup", lookup_spy := Mock(wraps=countries.lookup))

    resolved_df = countries.resolve_countries(
        df, create_local_df(spark, [(1, "Aland")], "id int, name string")
    )

    matched_rows = [(raw, "Aland", 100.0) for raw in ("Aland", "Aland", " Aland")]
    assert_rows_equal(
        resolved_df,
        [*matched_rows, *((raw, "Unknown", None) for raw in ("Nowhere", "", None))],
    )
    assert_rows_equal(
        lookup_spy.call_args.args[1].select("raw_country"),
        [(" Aland",), ("Nowhere",), ("",)],
    )
