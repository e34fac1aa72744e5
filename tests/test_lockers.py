"""Locker warehouse tests: record matching, decision rules, side outputs, and resuming an interrupted build."""

import hashlib
from datetime import date
from itertools import product

import duckdb
import pytest
from pyspark.errors import PySparkException

from martwright.operators.checks import DataError
from martwright.operators.reconcile import (
    diff_table_versions,
    match_records,
    align_by_key,
)
from martwright.operators.reshape import create_small_dataframe
from martwright.plans.lockers import build, decisions, households, jobs, revisions
from martwright.sources.database import Database
from martwright.sources.warehouse import Warehouse
from martwright.specs import get_statement_text
from tests.support import (
    assert_same_rows,
    make_fetch_record,
    keyed,
    read_source,
    rows,
    run_spec_sql,
    write_source,
)


@pytest.mark.parametrize("crowded", [2, 100])
def test_duplicate_keys_match_in_id_order_and_null_keys_never_match(
    spark, as_if_large, crowded
):
    left_df = create_small_dataframe(
        spark,
        [("l3", "x"), ("l1", "x"), ("l2", "x"), ("l4", None)],
        "a string, k string",
    )
    right_df = create_small_dataframe(
        spark,
        [("r2", "x"), ("r1", "x"), ("r3", None), ("r4", "y")],
        "b string, k string",
    )
    pairs = set(
        rows(
            match_records(left_df, right_df, ["k"], "a", "b", crowded),
            "left.a",
            "right.b",
        )
    )
    assert pairs == {
        ("l1", "r1"),
        ("l2", "r2"),
        ("l3", None),
        ("l4", None),
        (None, "r3"),
        (None, "r4"),
    }


def test_align_by_key_requires_one_to_one_match(spark):
    duplicates_df = create_small_dataframe(
        spark,
        [("k", "a", 1), ("k", "a", 2), ("k", "b", 3)],
        "key string, side string, x int",
    )
    with pytest.raises(PySparkException, match="one to one at key k"):
        align_by_key(duplicates_df, ["key"], "side", ["a", "b"]).select("key").collect()


def test_registry_fills_missing_districts_and_quarantines_invalid_entries(
    spark, tmp_path
):
    def make_entry(name: str, district: str = "Ward", latitude: str = "37.5") -> dict:
        return {
            "ANSIMINM": name,
            "ADDRDETAIL": district,
            "ANSIMIADDR": "Lane  1",
            "WGSXPT": latitude,
            "WGSYPT": "127",
        }

    entries = [
        make_entry("Hall"),
        make_entry("Hall"),
        make_entry("Gym\t2", " "),
        make_entry("Pool", ""),
        make_entry("Far", latitude="127"),
        7,
    ]
    fixes = [
        {"name": "Gym 2", "district": "Zed"},
        {"name": "Gym  2", "district": "Oak"},
        {"name": "Hall", "district": "No"},
    ]
    fetches = [
        make_fetch_record(1, "locker_registry", {"lockerService": {"row": entries}}),
        make_fetch_record(2, "locker_fixes", {"fixes": fixes}),
    ]
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    source = write_source(tmp_path, "web_fetches", fetches)
    locations_df = jobs.locker_registry_ingest(
        spark, source, warehouse.root, run_date=date(2026, 8, 26)
    )
    assert rows(
        locations_df, "locker_name", "full_address", "district_source", "quality_status"
    ) == [
        ("Gym 2", "s Oak Lane 1", "official_reference", "corrected"),
        ("Hall", "s Ward Lane 1", "api", "original"),
    ]
    assert set(rows(warehouse.read("locker_locations"), "run_date")) == {
        (date(2026, 8, 26),)
    }
    reject_reasons = rows(
        warehouse.read("registry_quarantine"), "entry_no", "reject_reason"
    )
    assert reject_reasons == [
        (3, "missing_district"),
        (4, "bad_latitude"),
        (5, "missing_name"),
    ]


def test_locker_ids_are_reproducible_from_high_precision_coordinates(spark, tmp_path):
    coordinates = [
        (f"37.{digits:07}5", f"127.{digits:07}5")
        for digits in range(0, 9_999_999, 77_773)
    ]
    entries = [
        {
            "ANSIMINM": "홀",
            "ADDRDETAIL": "d",
            "ANSIMIADDR": "a",
            "WGSXPT": x,
            "WGSYPT": y,
        }
        for x, y in coordinates
    ]
    source = write_source(
        tmp_path,
        "web_fetches",
        [make_fetch_record(1, "locker_registry", {"lockerService": {"row": entries}})],
    )
    digests = (
        hashlib.sha256(f"홀|{float(x):.7f}|{float(y):.7f}".encode()).hexdigest()
        for x, y in coordinates
    )
    assert set(keyed(jobs.locker_registry_ingest(spark, source), "locker_id")) == {
        f"LKR_{d[:12]}" for d in digests
    }


def test_sheet_jobs_report_resolved_issues_and_conflicts(spark, tmp_path):
    def make_row(sheet: str, row_no: int, **cells: str) -> dict:
        return {
            "city": "c",
            "sheet": sheet,
            "row_no": row_no,
            "facility_name": "Hall",
        } | cells

    records = [
        make_row("occupancy", 1, district="Ward", facility_name="—"),
        make_row("occupancy", 40_000, installed_year="2019년", locker_count="18.5"),
        make_row("occupancy", 40_001, installed_year="2020"),
        make_row(
            "usage",
            1,
            district=" Ward ",
            installed_year="2020.0",
            locker_count="18",
            y2026_h1="60",
        ),
    ]
    source = write_source(tmp_path, "locker_sheets", records)
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    jobs.locker_sheets_clean(spark, source, warehouse.root)
    assert rows(
        warehouse.read("occupancy_sheet"), "district", "row_no", "locker_count"
    ) == [("Ward", 40_000, 18)]
    assert rows(warehouse.read("sheet_issues"), "issue") == [
        ("fractional_locker_count",),
        ("repeated_id",),
    ]
    partial_year_df = jobs.locker_panel_build(spark, source, warehouse.root).where(
        "is_partial_year"
    )
    assert rows(partial_year_df, "installed_year", "monthly_avg_usage") == [
        (None, 10.0)
    ]
    assert rows(warehouse.read("source_conflicts"))[0][-2:] == (2019, 2020)
    jobs.sheet_reconcile(spark, source, warehouse.root)
    assert rows(warehouse.read("sheet_difference_counts").where("differences > 0")) == [
        ("installed_year", 1)
    ]


def test_household_bands_and_source_checks_match_hand_computed_values(spark, tmp_path):
    raw_rows = [
        ("Ward", "연령별", "1"),
        ("Ward ", "합계", "1,600"),
        ("Ward", "20∼24세", "2"),
        ("Ward", "20~24세", "9"),
    ]
    raw_rows += [
        ("Ward", "80~84", "6"),
        ("Ward", "40~44세", "-"),
        ("Ward", "odd", "5"),
        (None, "합계", "7"),
    ]
    columns = "area_name", "age_group", "households"
    records = [
        dict(zip(columns, row), city="c", row_no=n)
        for n, row in enumerate([*raw_rows, ("c", "합계", "1,700")])
    ]
    source = write_source(tmp_path, "household_rows", records)
    assert rows(jobs.household_demand_bands(spark, source)) == [
        ("Ward", 1600, 0, 2, 0, 6, 0.12, 0.38, 1592)
    ]
    issues = rows(jobs.household_source_checks(spark, source))
    assert [issue for issue in issues if issue[0] != "missing_group"] == [
        ("age_total", "Ward", "합계", 1592),
        ("age_total", "c", "합계", 1700),
        ("city_total", "c", "합계", 100),
        ("duplicate", "Ward", "20~24세", 2),
        ("missing_value", "Ward", "40~44세", None),
        ("unexpected_group", "Ward", "odd", None),
    ]
    assert len(issues) - 6 == 2 * (len(households.AGE_GROUPS) + 1) - 5


def test_diff_applies_tolerance_only_to_double_columns(spark):
    schema = "k int, x double, n int, flag boolean"
    old_df = create_small_dataframe(
        spark, [(1, None, None, True), (2, 1.0, 1, None), (3, 0.0, 0, None)], schema
    )
    new_df = create_small_dataframe(
        spark, [(1, 1e-7, 0, False), (2, 1.1, 1, None), (4, 0.0, 0, None)], schema
    )
    assert rows(
        diff_table_versions({"old": old_df, "new": new_df}, ["k"], tolerance=1e-6)
    ) == [
        ("1", "flag", "changed", "true", "false", None, None),
        ("1", "n", "changed", None, None, None, 0),
        ("2", "x", "changed", None, None, 1, 1.1),
        ("3", "*", "old_only", None, None, None, None),
        ("4", "*", "new_only", None, None, None, None),
    ]


def test_build_diff_matches_spec_sql_diff(spark, tables, tmp_path):
    first_fetch_ids = (
        run_spec_sql(tables, "classified_fetches").query("is_first").fetch_id
    )
    for name in ("web_fetches", "locker_sheets", "household_rows"):
        table = read_source(tables, name)
        table = (
            table[table.fetch_id.isin(first_fetch_ids)]
            if name == "web_fetches"
            else table
        )
        table.to_parquet(tmp_path / f"{name}.parquet")
    first, current = (
        run_spec_sql(path, "facility_master").set_index("facility_entity_id")
        for path in (str(tmp_path), tables)
    )
    common_keys = first.index.intersection(current.index)
    changed = (
        first.loc[common_keys].fillna(-1) != current.loc[common_keys].fillna(-1)
    ).stack()
    expected = {
        *changed.index[changed],
        *((key, "*") for key in first.index.symmetric_difference(current.index)),
    }

    warehouse = Warehouse(spark, str(tmp_path / "out"))
    diff_df = jobs.locker_build_reconcile(spark, tables, warehouse.root)
    assert (
        set(
            rows(
                diff_df.where("table_name = 'facility_master'"),
                "row_key",
                "column_name",
            )
        )
        == expected
        != set()
    )
    assert keyed(warehouse.read("build_verdicts"), "table_name")["facility_master"][
        1:
    ] == (len(expected), False)
    current_build = Warehouse(spark, warehouse.path("current_build"))
    assert revisions.compare_builds(current_build, current_build).isEmpty()


def test_decisions_match_spec_sql_for_every_signal_combination(spark):
    signs = {"positive": 1, "stable": 0, "negative": -1}
    groups = sorted({rule.group for rule in decisions.FINAL_RULES})
    cases = [
        (str(index), *case)
        for index, case in enumerate(product(groups, signs, signs, ["high", "limited"]))
    ]
    schema = """district string, diagnostic_group_code string, long_term_signal string, recent_signal string,
        trend_confidence string"""
    cases_df = create_small_dataframe(spark, cases, schema)
    measures = [
        "pressure",
        "utilization",
        "pressure_median",
        "utilization_median",
        "usage_coverage_pct",
    ]
    diagnostics_df = cases_df.selectExpr(
        *cases_df.columns[:2],
        "'high' AS data_confidence",
        "0 AS status_conflict_count",
        *(f"90D AS {m}" for m in measures),
    )
    trends_df = cases_df.selectExpr(
        "*", "12.34D AS long_term_change_pct", "double(NULL) AS recent_change_pct"
    )
    actual = decisions.decide(diagnostics_df, trends_df).toPandas()
    evidence = actual[[*cases_df.columns, "evidence_strength"]].assign(
        long_term=actual.long_term_signal.map(signs),
        recent=actual.recent_signal.map(signs),
    )
    with duckdb.connect() as connection:
        connection.register("district_evidence", evidence)
        for name in ("district_final_action", "district_priority"):
            expected = connection.execute(get_statement_text(name))
            assert_same_rows(
                actual[[column[0] for column in expected.description]].values.tolist(),
                expected.fetchall(),
            )
    assert set(actual.final_action_code) == {
        rule.action for rule in decisions.FINAL_RULES
    }
    assert actual.decision_rationale.str.contains(
        r"\+12\.3% over the long term and unknown recently.*90\.0%"
    ).all()


def test_approximate_usage_quantiles_are_within_rank_error(spark, tables):
    panel = run_spec_sql(tables, "facility_period_metrics")
    quantile_rows = jobs.usage_quantiles_approx(spark, tables).collect()
    assert len(quantile_rows) == 6 * 2 * 5
    for row in quantile_rows:
        values = panel[panel.period == row.period][row.measure].dropna()
        target_rank = row.probability * len(values)
        tolerance = 0.001 * len(values) + 1
        assert row.value_count == len(values) and (values == row.quantile_value).any()
        assert (
            (values < row.quantile_value).sum() + 1 - tolerance
            <= target_rank
            <= (values <= row.quantile_value).sum() + tolerance
        )


def test_missing_source_column_fails_build_before_any_write(
    spark, tiny_tables, tmp_path
):
    for name in build.SOURCE_TABLES:
        read_source(tiny_tables, name).drop(
            columns="y2023", errors="ignore"
        ).to_parquet(tmp_path / f"{name}.parquet")
    with pytest.raises(DataError, match="locker_sheets lacks required columns: y2023"):
        jobs.locker_warehouse_build(spark, str(tmp_path), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_resumed_build_produces_same_tables_as_clean_build(
    spark, tables, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path))
    original_decide = decisions.decide
    with monkeypatch.context() as patch, pytest.raises(Exception, match="power cut"):
        patch.setattr(
            decisions,
            "decide",
            lambda *inputs: original_decide(*inputs).where(
                "assert_true(pressure < 0, 'power cut') IS NULL"
            ),
        )
        jobs.locker_warehouse_build(spark, tables, warehouse.root, build_id="nightly")
    assert warehouse.names() == []
    paths_before_resume = sorted((tmp_path / "intermediate_master").iterdir())

    dashboard_df = jobs.locker_warehouse_build(
        spark, tables, warehouse.root, build_id="nightly"
    )

    assert sorted((tmp_path / "intermediate_master").iterdir()) == paths_before_resume
    for name in ("district_final_action", "district_robustness_review"):
        expected = run_spec_sql(tables, name).filter(dashboard_df.columns)
        assert_same_rows(
            rows(dashboard_df, *expected.columns), expected.values.tolist()
        )
    table_types = Database(warehouse, "lockers").listing()
    assert list(table_types) == warehouse.names() and (
        table_types["staging_panel"],
        table_types["mart_decisions"],
    ) == ("view", "table")
    valid_boundaries = spark.sql(
        "SELECT * FROM lockers.staging_boundaries WHERE is_valid"
    ).toPandas()
    district_codes = valid_boundaries.groupby("district").district_code.min()
    assert all(
        row.district_code == district_codes.get(row.district)
        for row in dashboard_df.collect()
    )
    load_counts = keyed(warehouse.read("load_counts"), "table_name")
    assert set(load_counts) == {table.name for table in build.TABLE_SPECS.values()}
    assert all(row.row_count == row.key_count > 0 for row in load_counts.values())
    results_df = warehouse.read("test_results")
    assert results_df.where(
        "NOT passed AND (test_name = 'key_unique' OR table_name = 'source_counts')"
    ).isEmpty()
    violation_counts_df = (
        warehouse.read("test_violations")
        .groupBy("table_name", "test_name")
        .sum("failures")
    )
    assert (
        rows(violation_counts_df)
        == rows(results_df.where("NOT passed"), "table_name", "test_name", "failures")
        != []
    )
