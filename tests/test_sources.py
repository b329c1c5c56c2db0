from dataclasses import replace
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest

from cohortwise.functions.frames import create_small_df
from cohortwise.plans.one_shot import csv_features, load_csv
from cohortwise.sources import csv_files
from cohortwise.sources.csv_archive import unpack_lines
from cohortwise.sources.csv_files import DATA_FRAME, Delivery
from cohortwise.sources.model_store import get_model_set
from cohortwise.sources.outputs import write_csv, write_report
from cohortwise.sources.upsert_table import UpsertTable
from cohortwise.sources.warehouse import read_table
from tests.comparison import assert_same_table, run_reference_sql
from tests.tables import collect_sorted_rows

HEADER = (
    "customer_id,transaction_date,amount,channel,product_type,balance,age,tenure_months"
)

# Synthetic malformed lines, mapped to their expected rejection reasons.
REJECTION_REASONS = {
    HEADER: "repeated header",
    '1,,,"open': "broken quoting",
    '1,,,"shut"again': "broken quoting",
    "1,,,,,,,,": "too many fields",
    "9223372036854775808": "unreadable customer_id",
    "1 ": "unreadable customer_id",
    "٣": "unreadable customer_id",
    "1,2023-02-29": "unreadable transaction_date",
    "1,2023-02-28 24:00:00": "unreadable transaction_date",
    "1,2023-2-28": "unreadable transaction_date",
    "1,,.5": "unreadable amount",
    "1,,,,,Infinity": "unreadable balance",
    "1,,,,,,41.5": "unreadable age",
}


def test_csv_lines_are_parsed_or_quarantined(spark, tmp_path):
    long_text = 'say ""hi"", ' * 20_000
    valid_lines = [
        f'+1.0,2024-02-29T01:02:03,"-0.50", a\\,"{long_text}","NA",41.0',
        "-9223372036854775808",
        "",
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a b+c.csv").write_text(
        "\r\n".join([HEADER, *valid_lines, *REJECTION_REASONS])
    )
    (tmp_path / "in/short.csv").write_text("customer_id,amount, age\n1,2,3\n")
    assert collect_sorted_rows(
        load_csv(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    ) == [
        ("a b+c.csv", -(2**63), *[None] * 7),
        (
            "a b+c.csv",
            1,
            datetime(2024, 2, 29, 1, 2, 3),
            -0.5,
            " a\\",
            long_text.replace('""', '"'),
            None,
            41,
            None,
        ),
    ]
    expected = [
        *(("a b+c.csv", *item) for item in REJECTION_REASONS.items()),
        ("short.csv", "1,2,3", "refused file"),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/rejected_lines")
    ) == sorted(expected)
    missing_columns = "transaction_date,channel,product_type,balance,age,tenure_months"
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out/refused_files")) == [
        ("short.csv", missing_columns)
    ]


def test_headers_and_line_order_are_preserved_across_parts_and_splits(
    spark, odd_bank, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", "9000")
    unpack_lines(
        read_table(spark, odd_bank, "csv_export_lines"),
        str(tmp_path),
        lines_per_part=400,
    )
    assert_same_table(
        csv_features(spark, str(tmp_path)).toArrow(),
        run_reference_sql(odd_bank, "features_from_csv"),
    )
    assert_same_table(
        Delivery.read(spark, str(tmp_path)).audit().toArrow(),
        run_reference_sql(odd_bank, "csv_file_audit"),
    )


def test_archived_file_names_can_exceed_filesystem_length_limit(spark, tmp_path):
    file_names = ["выгрузка_операций_за_январь_2025.csv", "取引" * 200]
    lines = [
        (name, line_no, text)
        for name in file_names
        for line_no, text in enumerate([HEADER, "1"])
    ]
    unpack_lines(
        create_small_df(
            spark, lines, "file_name STRING, line_no BIGINT, line_text STRING"
        ),
        str(tmp_path),
    )
    audit_df = Delivery.read(spark, str(tmp_path)).audit()
    assert collect_sorted_rows(audit_df.select("file_name", "n_accepted")) == [
        (name, 1) for name in file_names
    ]


def test_pandas_csv_dialect_is_opt_in(spark, tmp_path):
    timestamps = pd.to_datetime(
        ["2022-01-01 00:01:45.120175999", None, "1969-12-31 23:59:59.999999999"]
    )
    columns = [
        [1, None, 3],
        timestamps,
        [1e-5, -np.inf, 1e22],
        ["atm", "<NA>", None],
        "loan",
        0.5,
        [41, None, 7],
        3,
    ]
    input_pdf = pd.DataFrame(dict(zip(HEADER.split(","), columns)))
    (tmp_path / "frame.csv").write_text(
        input_pdf.to_csv() + '3,4,,.5,5" disk,"a,b",-2.,None,#N/A N/A\n'
    )
    loaded_df = load_csv(spark, f"{tmp_path}/frame.csv", f"{tmp_path}/out", DATA_FRAME)
    assert collect_sorted_rows(loaded_df.drop("file_name")) == [
        (None, None, -np.inf, None, "loan", 0.5, None, 3),
        (1, datetime(2022, 1, 1, 0, 1, 45, 120_175), 1e-5, "atm", "loan", 0.5, 41, 3),
        (3, datetime(1969, 12, 31, 23, 59, 59, 999_999), 1e22, None, "loan", 0.5, 7, 3),
        (4, None, 0.5, '5" disk', "a,b", -2.0, None, None),
    ]
    assert Delivery.read(spark, f"{tmp_path}/frame.csv").accepted().isEmpty()


# Synthetic files, some deliberately malformed, paired with the names of those copied for a second validation pass.
@pytest.mark.parametrize(
    ("files", "copied"),
    [
        (
            {
                "a.csv": [HEADER, "1", "1", ",,,,,,,", "", "NA"],
                "b.csv": [HEADER],
                "c.csv": [],
            },
            set(),
        ),
        ({"a.csv": []}, set()),
        ({"a.csv": [], "b.csv": ["customer_id"]}, set()),
        (
            {
                "a.csv": [HEADER, "1"],
                "b.csv": [HEADER, "x", "2", "x"],
                "c.csv": ["", "3"],
            },
            {"b.csv", "c.csv"},
        ),
        ({"a.csv": [HEADER, "1", HEADER]}, {"a.csv"}),
    ],
)
def test_valid_dataframe_csv_files_load_without_staging_copy(
    spark, tmp_path, monkeypatch, files, copied
):
    (tmp_path / "in").mkdir()
    for name, lines in files.items():
        (tmp_path / "in" / name).write_text("\n".join(lines))
    load_csv(
        spark,
        f"{tmp_path}/in",
        f"{tmp_path}/expected",
        replace(DATA_FRAME, tool_written=False),
    )
    monkeypatch.setattr(
        csv_files, "fresh_folder", lambda spark, label: f"{tmp_path}/copy"
    )
    load_csv(spark, f"{tmp_path}/in", f"{tmp_path}/out", DATA_FRAME)
    for output in ("transactions", "rejected_lines", "refused_files"):
        actual_df, expected_df = (
            spark.read.parquet(f"{tmp_path}/{output_dir}/{output}")
            for output_dir in ("out", "expected")
        )
        assert actual_df.schema == expected_df.schema and collect_sorted_rows(
            actual_df
        ) == collect_sorted_rows(expected_df)
    staged_rows = (
        spark.read.parquet(f"{tmp_path}/copy").collect()
        if (tmp_path / "copy").exists()
        else []
    )
    assert {row.file_name for row in staged_rows} == copied


def test_write_csv_preserves_precision_and_overwrites_all_partitions(
    spark, tmp_path, configure
):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    schema = "id BIGINT, segment INT, score DOUBLE"
    rows = [(-1, 2, 5e-324), (2**63 - 1, 1, 0.1 + 0.2)]
    write_csv(create_small_df(spark, [(0, 9, 0.5)], schema), str(tmp_path), ["segment"])
    assert (
        collect_sorted_rows(
            write_csv(create_small_df(spark, rows, schema), str(tmp_path), ["segment"])
        )
        == rows
    )


def test_write_csv_does_not_overwrite_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_csv(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_write_report_produces_single_sorted_file_with_header(spark, tmp_path):
    write_report(
        spark.range(3).selectExpr("-id AS cluster"), str(tmp_path), ["cluster"]
    )
    assert [file.read_text() for file in tmp_path.glob("*.csv")] == [
        "cluster\n-2\n-1\n0\n"
    ]


def test_model_sets_are_indexed_by_distinct_date_descending(spark):
    models_df = create_small_df(
        spark,
        [(model_id, date(2024, 1, model_id // 10)) for model_id in (10, 80, 81)],
        "model_id INT, saved_on DATE",
    )
    assert [
        collect_sorted_rows(get_model_set(models_df, offset).select("model_id"))
        for offset in range(3)
    ] == [[(80,), (81,)], [(10,)], []]


def test_upsert_handles_deletes_replayed_batches_and_compaction(spark, tmp_path):
    batches = [{1: 1, 2: 1, None: 1}, {2: None, 3: 2}, {None: 3, 2: 3}, {1: None}, {}]
    expected = {}
    for batch_id, batch in enumerate(batches):
        table = UpsertTable(spark, str(tmp_path), ["key"], compact_every=3)
        batch_df = create_small_df(spark, batch.items(), "key INT, value INT")
        assert table.upsert(
            batch_df, batch_id, delete_when="value IS NULL"
        ) and not table.upsert(batch_df, 0)
        expected = {key: value for key, value in (expected | batch).items() if value}
        assert sorted(map(tuple, table.read().collect()), key=str) == sorted(
            expected.items(), key=str
        )


def test_incomplete_write_is_ignored_and_can_be_retried(spark, tmp_path):
    UpsertTable(spark, str(tmp_path), ["id"]).upsert(spark.range(2), "first")
    (tmp_path / "0000000001-changes-second").mkdir()
    (tmp_path / "0000000001-changes-second/part-0.parquet").write_text(
        "a torn file, made up for the test"
    )
    table = UpsertTable(spark, str(tmp_path), ["id"])
    assert (
        table.read().count() == 2
        and table.upsert(spark.range(3), "second")
        and table.read().count() == 3
    )
