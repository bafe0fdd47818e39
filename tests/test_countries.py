"""Country-name folding and resolution."""

from __future__ import annotations

from indicatorlake import jobs
from indicatorlake.functions.country import fold_name
from indicatorlake.operators.joins import alias_conflicts, name_codes
from indicatorlake.sources.tables import Tables


def test_fold_laws():
    assert fold_name("  Côte   d'Ivoire ") == fold_name("COTE D'IVOIRE") == "cote d'ivoire"
    assert fold_name("\tSão Tomé and Príncipe") == "sao tome and principe"
    assert fold_name("Straße") == "strasse"


def test_ambiguous_alias_gives_null(spark):
    # Made-up alias table where one spelling names two codes.
    aliases = spark.createDataFrame([("Congo", "COG"), ("Congo ", "COD"), ("Kenya", "KEN"), ("Kenya", "KEN")],
                                    "alias string, iso3 string")
    names = spark.createDataFrame([(" congo",), ("KENYA",), ("Atlantis",)], "name string")
    got = {r["name"]: r["iso3"] for r in name_codes(names, aliases).collect()}
    assert got == {" congo": None, "KENYA": "KEN", "Atlantis": None}
    conflicts = alias_conflicts(aliases).collect()
    assert [(r["alias_folded"], r["codes"], r["entries"]) for r in conflicts] == [("congo", ["COD", "COG"], 2)]


def test_resolve_names_matches_python(spark, sf001):
    t = Tables(spark, sf001)
    aliases = t.country_aliases.toPandas()
    codes: dict = {}
    for a, i in zip(aliases["alias"], aliases["iso3"]):
        codes.setdefault(fold_name(a), set()).add(i)
    names = list(t.drug_prices.toPandas()["country_territory"]) + list(t.drug_seizures.toPandas()["country"])
    counts: dict = {}
    for n in names:
        if n is not None:
            counts[n] = counts.get(n, 0) + 1
    got = {r["name"]: (r["iso3"], r["rows"]) for r in jobs.resolve_country_names(spark, sf001).collect()}
    assert set(got) == set(counts)
    for n, c in counts.items():
        found = codes.get(fold_name(n), set())
        assert got[n] == (next(iter(found)) if len(found) == 1 else None, c)


def test_fuzzy_never_overrides_exact(spark, sf001):
    exact = {r["name"]: r["iso3"] for r in jobs.resolve_country_names(spark, sf001).collect()}
    fuzzy = {r["name"]: r for r in jobs.resolve_country_fuzzy(spark, sf001).collect()}
    for name, code in exact.items():
        if code is not None:
            assert fuzzy[name]["iso3"] == code and fuzzy[name]["method"] == "exact"


def test_fuzzy_recovers_reworded_aliases(spark, sf001):
    from indicatorlake.plans.countries import match_country_names

    t = Tables(spark, sf001)
    aliases = t.country_aliases.toPandas()
    codes: dict = {}
    for a, i in zip(aliases["alias"], aliases["iso3"]):
        codes.setdefault(fold_name(a), set()).add(i)
    # Held-out spellings: multi-word aliases reworded (words reversed, upper-cased, comma inserted).
    cases = {}
    for a, i in zip(aliases["alias"], aliases["iso3"]):
        words = a.split()
        if len(words) < 2 or len(codes[fold_name(a)]) != 1:
            continue
        variant = ", ".join([" ".join(reversed(words[1:])), words[0]]).upper()
        if fold_name(variant) in codes:
            continue
        cases[variant] = i
    assert len(cases) >= 10
    names = spark.createDataFrame([(n,) for n in cases], "name string")
    got = {r["name"]: r["iso3"] for r in match_country_names(names, t.country_aliases).collect()}
    hits = sum(got[n] == code for n, code in cases.items())
    wrong = [n for n, code in cases.items() if got[n] is not None and got[n] != code]
    assert hits / len(cases) >= 0.9
    assert not wrong
