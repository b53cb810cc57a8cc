"""Curation by site rules, audits and quarantine on rows built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mise.operators.audit import UnregisteredHostError, check_hosts, host_audit
from mise.operators.curate import curate, site_rows
from mise.operators.quarantine import defects
from tests.rows import raw, raw_row, registry

A = "http://ranch.example/cooking/1/smoky-stew/"
B = "https://www.pantry.example/archives/leek-and-pea-soup.html"


def minutes(spark, url, *times):
    rows = curate(raw(spark, [raw_row(url, cook=c, prep=p) for c, p in times]), registry(spark)).select("cookTime", "prepTime").collect()
    return [tuple(r) for r in rows]


def test_missing_times_are_none_needed_on_zero_fill_sites(spark):
    assert minutes(spark, A, ("", "PT7M"), (None, ""), ("PT3H05M", None)) == [(0, 7), (0, 0), (185, 0)]


def test_missing_times_stay_unknown_on_keep_unknown_sites(spark):
    assert minutes(spark, B, ("", "PT7M"), (None, ""), ("PT", None)) == [(None, 7), (None, None), (0, None)]


def test_times_too_long_for_a_number_are_unknown(spark):
    absurd = "PT" + "9" * 18 + "H"
    assert minutes(spark, A, (absurd, "PT1M"), ("PT" + "9" * 40 + "M", "PT35791395H")) == [(None, 1), (None, None)]


def test_backfilled_names_and_yields(spark):
    rows = [
        raw_row(B, name="Kept Name"),
        raw_row(B, name="", description="Pantry  Notes:\tPasta alla Norma, again"),
        raw_row(B, name="", description="Pantry Notes: Nan's Pie"),
        raw_row("https://pantry.example/archives/12.html", name="", image="http://i.example/img/bean_stew1.jpg"),
        raw_row(B, name=None, description="no marker"),
        raw_row("https://pantry.example/archives/9.html", name="", image=""),
        raw_row(B, name="   ", yld="Serves 4\nChill overnight"),
        raw_row(B, yld=""),
    ]
    out = curate(raw(spark, rows), registry(spark)).select("name", "recipeYield").collect()
    assert [r["name"] for r in out] == [
        "Kept Name",
        "Pasta alla Norma",
        "Nan",
        "Bean Stew",
        "Leek And Pea Soup",
        None,
        "   ",
        "Dish",
    ]
    assert [r["recipeYield"] for r in out][-2:] == ["Serves 4", None]


def test_zero_fill_sites_keep_names_and_yields(spark):
    out = curate(raw(spark, [raw_row(A, name="", yld="a\nb")]), registry(spark)).first()
    assert out["name"] == "" and out["recipeYield"] == "a\nb"


def test_one_pass_equals_curating_each_site(spark):
    rows = [raw_row(A, cook=""), raw_row(B, cook=""), raw_row(B, name=""), raw_row(A, name="")] * 3
    df, sites = raw(spark, rows), registry(spark)
    whole = curate(df, sites)
    parts = [r for host in ("ranch.example", "pantry.example") for r in curate(site_rows(df, host), sites.where(F.col("host") == host)).collect()]
    assert sorted(map(tuple, whole.collect()), key=repr) == sorted(map(tuple, parts), key=repr)
    assert whole.count() == len(rows) == len(parts)


def test_unknown_rule_sets_fail(spark):
    with pytest.raises(Exception, match="unknown rule set of site .*: guess"):
        curate(raw(spark, [raw_row(A)]), registry(spark).withColumn("rules", F.lit("guess"))).collect()


def test_audit_names_unregistered_hosts(spark):
    df = raw(spark, [raw_row(A), raw_row("http://blog.ranch.example/x"), raw_row(None), raw_row("HTTPS://RANCH.example/y")])
    audit = host_audit(df, registry(spark))
    status = {r["host"]: (r["status"], r["rows"]) for r in audit.collect()}
    assert status["ranch.example"] == ("present", 1)
    assert status["hearth.example"] == ("absent", 0)
    assert status["pantry.example"] == ("absent", 0)
    assert status["blog.ranch.example"] == ("unregistered", 1)
    assert status[None] == ("unregistered", 1)
    try:
        check_hosts(audit)
        raise AssertionError("expected a failure")
    except UnregisteredHostError as err:
        assert "blog.ranch.example" in str(err) and "HTTPS" in str(err) and "NULL" in str(err)


def test_quarantine_reasons(spark):
    rows = [
        raw_row(A),
        raw_row(None, name=""),
        raw_row("", date="2012-02-30"),
        raw_row("http://blog.ranch.example/x", cook="pt5m", prep="PT1.5H"),
        raw_row(A, date="", cook="", prep=""),
    ]
    out = defects(raw(spark, rows), registry(spark)).collect()
    assert [r["reasons"] for r in out] == [
        ["blank_name", "no_url"],
        ["bad_date", "no_url"],
        ["bad_cook_time", "bad_prep_time", "unknown_host"],
    ]


def test_one_bad_row_among_thousands_of_silent_sites_fails_the_audit(spark):
    sites = spark.range(3000).select(F.concat(F.lit("site"), "id", F.lit(".example")).alias("host"), F.lit("zero_fill").alias("rules"))
    with pytest.raises(UnregisteredHostError) as err:
        check_hosts(host_audit(raw(spark, [raw_row("http://site1.example/x"), raw_row("http://other.example/x")]), sites))
    assert err.value.hosts == ["other.example"]


def test_every_bad_host_is_named(spark):
    with pytest.raises(UnregisteredHostError) as err:
        check_hosts(host_audit(raw(spark, [raw_row(f"http://bad{i:03d}.example/x") for i in range(120)]), registry(spark)))
    assert err.value.hosts == [f"bad{i:03d}.example" for i in range(120)] and "bad119.example" in str(err.value)
    assert spark.read.parquet(err.value.table).count() == 120
