"""Test readers, writers and the shared scratch directory. The malformed payloads and files are synthetic."""

import random
from datetime import datetime
from types import SimpleNamespace

import pytest
from martwright.operators.checks import DataError, require_invariants, require_unique
from martwright.operators.reshape import create_small_dataframe
from martwright.plans.experiments.exports import FEED_SCHEMAS
from martwright.plans.experiments.jobs import ab_export_issues, ab_unit_table
from martwright.plans.quality.jobs import fetch_audit, source_contract_tests
from martwright.runtime import get_shared_dir
from martwright.sources.csv import read_csv, write_csv
from martwright.sources.encoded_csv import read_encoded_csv
from martwright.sources.tables import read_table
from martwright.sources.warehouse import Warehouse
from tests.support import (
    override_spark_conf,
    make_fetch_record,
    keyed,
    read_published_table,
    rows,
    write_source,
)


def test_only_valid_fetch_becomes_current(spark, tmp_path):
    def make_page(row_count: int) -> dict:
        return {"lockerService": {"list_total_count": 5, "row": [{}] * row_count}}

    fetches = [
        make_fetch_record(1, "locker_registry", make_page(1)),
        make_fetch_record(2, "locker_registry", make_page(2)),
        make_fetch_record(
            3, "locker_registry", make_page(4), fetched_at=datetime(2025, 1, 1)
        ),
        make_fetch_record(
            4,
            "locker_registry",
            '{"lockerService":{"list_total_count":5,"row":[{},{},{}]}',
        ),
        make_fetch_record(5, "locker_registry", {"lockerService": {"row": "none"}}),
        make_fetch_record(6, "locker_registry", make_page(3), http_status=None),
        make_fetch_record(7, "locker_registry", None, page_key="101"),
        make_fetch_record(8, "locker_fixes", {"fixes": []}),
        make_fetch_record(9, "film_detail", ""),
    ]
    assert rows(fetch_audit(spark, write_source(tmp_path, "web_fetches", fetches))) == [
        ("film_detail", "s", "1", 1, 0, 0, 9, None, None, None),
        ("locker_fixes", "s", "1", 1, 0, 0, 8, 0, None, None),
        ("locker_registry", "s", "1", 6, 1, 2, 2, 2, 5, 3),
        ("locker_registry", "s", "101", 1, 0, 1, None, None, None, 3),
    ]


@pytest.mark.parametrize(
    "name", ["shop_orders", "card_holders", "vehicle_months", "web_fetches"]
)
def test_tables_round_trip_through_csv(spark, tiny_tables, tmp_path, name):
    original_df = read_table(spark, tiny_tables, name)
    write_csv(
        original_df.select(*reversed(original_df.columns)),
        str(tmp_path / f"{name}.csv"),
    )
    assert rows(read_table(spark, str(tmp_path), name)) == rows(
        original_df.replace("", None)
    )


def test_csv_columns_are_resolved_by_name_and_required(spark, tmp_path):
    (tmp_path / "t.csv").write_text(
        'b,extra, a \n" x,""y""",0,1\n', encoding="utf-8-sig"
    )
    assert rows(read_csv(spark, str(tmp_path), "a int, b string")) == [(1, ' x,"y"')]
    with pytest.raises(DataError, match="lacks required columns: c"):
        read_csv(spark, str(tmp_path), "a int, c int")


def test_experiment_exports_can_be_read_from_separate_csv_files(
    spark, tiny_tables, tmp_path
):
    records_df = read_table(spark, tiny_tables, "trial_records")
    write_csv(read_table(spark, tiny_tables, "members"), str(tmp_path / "members.csv"))
    for feed, schema in FEED_SCHEMAS.items():
        columns = [field.split()[0] for field in schema.split(",")]
        write_csv(
            records_df.where(records_df.feed == feed).select(*columns),
            str(tmp_path / f"{feed}.csv"),
        )
    assert rows(ab_unit_table(spark, str(tmp_path))) == rows(
        ab_unit_table(spark, tiny_tables)
    )


def test_export_issues_are_counted_per_export(spark, tmp_path):
    write_source(tmp_path, "members", [{"user_id": 1, "arm": "C"}])
    payment = {"user_id": 1, "feed": "payment", "payment_status": "lost"}
    source_dir = write_source(
        tmp_path, "trial_records", [payment, payment, payment | {"amount": 1.0}]
    )
    counts = {
        row[:3]: row.row_count for row in ab_export_issues(spark, source_dir).collect()
    }
    assert (
        counts["payment", "repeated_rows", "*"]
        == counts["members", "unknown_codes", "arm"]
        == 1
    )
    assert (
        counts["payment", "nulls", "amount"],
        counts["payment", "unknown_codes", "payment_status"],
    ) == (2, 3)
    assert ("payment", "nulls", "device") not in counts


@pytest.mark.parametrize("awkward", [' 똠, "방" ', "두\n줄\r\n끝\\"])
def test_mixed_encodings_are_decoded_losslessly(spark, tmp_path, awkward):
    quoted = '"' + awkward.replace('"', '""') + '"'
    (tmp_path / "legacy 1.csv").write_bytes(
        f" n , text \r\n1,{quoted}\r\n2,\r\n".encode("cp949")
    )
    (tmp_path / "marked.csv").write_bytes(
        f'text,other,n\n{quoted},x,3\n"",x,4\n😀,x,5'.encode("utf-8-sig")
    )
    assert rows(read_encoded_csv(spark, str(tmp_path), "n int, text string")) == [
        (1, awkward, "cp949"),
        (2, None, "cp949"),
        (3, awkward, "utf-8"),
        (4, None, "utf-8"),
        (5, "😀", "utf-8"),
    ]


@pytest.mark.parametrize(
    ("content", "problem"),
    [(b"n,text\n1,\xff\xff\n", "encodings"), (b"n\n1\n", "required columns")],
)
def test_read_fails_on_invalid_encoding_or_missing_columns(
    spark, tmp_path, content, problem
):
    (tmp_path / "good.csv").write_bytes(b"n,text\n1,a\n")
    (tmp_path / "bad.csv").write_bytes(content)
    with pytest.raises(DataError, match=f"bad.csv .*{problem}"):
        read_encoded_csv(spark, str(tmp_path), "n int, text string")


SMALL_SPLIT_CONF = {
    "spark.sql.files.maxPartitionBytes": "1000",
    "spark.sql.files.openCostInBytes": "1",
}


@pytest.mark.parametrize("read", [read_csv, read_encoded_csv])
def test_unescaped_quote_drops_no_rows_and_keeps_file_splittable(spark, tmp_path, read):
    values = ['5" disc' if n == 1 else f"item {n}" for n in range(1000)]
    (tmp_path / "t.csv").write_text(
        "n,text\n" + "".join(f"{n},{value}\n" for n, value in enumerate(values))
    )
    with override_spark_conf(spark, SMALL_SPLIT_CONF):
        df = read(spark, str(tmp_path), "n int, text string")
        result = df.selectExpr("n", "text", "spark_partition_id() AS task").collect()
    assert (
        sorted(row[:2] for row in result) == list(enumerate(values))
        and len({row.task for row in result}) > 5
    )


@pytest.mark.parametrize("read", [read_csv, read_encoded_csv])
def test_multiline_fields_are_parsed_across_splits_without_python_decoding(
    spark, tmp_path, monkeypatch, read
):
    monkeypatch.setattr(
        "martwright.sources.encoded_csv._try_decode",
        lambda *_: pytest.fail("UTF-8 needs no Python"),
    )
    rng = random.Random(1)
    values = [
        "".join(rng.choices('a",\n\né', k=3000 if n == 90 else rng.randrange(1, 9)))
        for n in range(400)
    ]
    quoted = ['"' + value.replace('"', '""') + '"' for value in values]
    lines = (f'{quoted[n]},{n},{n}" wide,{quoted[n + 1]}\n' for n in range(0, 400, 2))
    (tmp_path / "t.csv").write_text("a,n,size,b\n" + "".join(lines), encoding="utf-8")
    with override_spark_conf(spark, SMALL_SPLIT_CONF):
        result = rows(
            read(spark, str(tmp_path), "n int, a string, size string, b string"),
            "n",
            "a",
            "size",
            "b",
        )
    assert sorted(result) == [
        (n, values[n], f'{n}" wide', values[n + 1]) for n in range(0, 400, 2)
    ]


@pytest.mark.parametrize(
    ("read", "rest"), [(read_csv, "2,b\n"), (read_encoded_csv, '2,b\n3,"c"\n')]
)
def test_read_fails_on_unterminated_quoted_field(spark, tmp_path, read, rest):
    (tmp_path / "t.csv").write_text(f'n,text\n1,"open\n{rest}')
    with pytest.raises(DataError, match="not closed"):
        read(spark, str(tmp_path), "n int, text string")


@pytest.mark.parametrize("read", [read_csv, read_encoded_csv])
@pytest.mark.parametrize("first", ['1,"x, ""y"""', '1,"two,\nlines"'])
@pytest.mark.parametrize("ragged", ["2,y,EXTRA", "3"])
def test_read_fails_when_field_count_differs_from_header(
    spark, tmp_path, read, first, ragged
):
    (tmp_path / "wide.csv").write_text("a,b,c\n7,,\n")
    (tmp_path / "ragged.csv").write_text(f"a,b\n{first}\n{ragged}\n")
    with pytest.raises(
        DataError, match="as many cells as its header.*ragged.csv"
    ) as exc_info:
        read(spark, str(tmp_path), "a int, b string")
    assert "wide.csv" not in str(exc_info.value)


def test_write_overwrites_and_read_rejects_incomplete_tables(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.write("numbers", spark.range(5))
    warehouse.write("numbers", spark.range(2))
    assert rows(warehouse.read("numbers")) == [(0,), (1,)]
    (tmp_path / "stopped" / "_temporary").mkdir(parents=True)
    with pytest.raises(DataError, match="not written to the end"):
        warehouse.read("stopped")


def test_failed_checks_raise_data_error(spark):
    duplicate_keys_df = create_small_dataframe(spark, [(1,), (None,), (None,)], "k int")
    with pytest.raises(DataError, match="repeats its key"):
        require_unique(duplicate_keys_df, ["k"], "t")
    with pytest.raises(DataError, match="invariants: complete$"):
        require_invariants(
            duplicate_keys_df,
            "t",
            three_rows="count(*) = 3",
            complete="count(k) = count(*)",
        )


def test_failed_data_tests_persist_violations(spark, rough_tables, tmp_path):
    results_df = source_contract_tests(spark, rough_tables, str(tmp_path))
    violation_counts_df = (
        read_published_table(spark, tmp_path, "source_violations")
        .groupBy("test_name")
        .sum("failures")
    )
    assert rows(violation_counts_df) == rows(
        results_df.where("NOT passed"), "test_name", "failures"
    )


def test_cluster_requires_configured_shared_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
