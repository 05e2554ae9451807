"""Tests for strict CSV ingestion. All malformed records are synthetic test data."""

import csv

import numpy as np
import pyarrow as pa
import pytest
from py4j.protocol import Py4JJavaError

from scoremill.cli import main
from scoremill.errors import InputError
from scoremill.plans.delivery import RAW_FILES, build_features_from_csv
from scoremill.plans.ingest import (
    convert_csv_folder,
    profile_csv_folder,
    ingest_csv_file,
)
from scoremill.sources.csv import infer_csv_schema, without_headers
from scoremill.sources.schemas import PAYMENTS_CSV_SCHEMA
from scoremill.sources.tables import read_csv, write_csv
from tests.helpers import assert_same_rows, read_parquet_rows
from tests.portfolios import EDGE_CASE_TEXTS

EDGE_CASE_FILE_NAMES = [
    "_a.csv",
    ".b.csv",
    "c 10:30.csv",
    "copy [1].csv",
    "_d é:%20.csv",
    "plain.csv",
]
PAYMENT_LINES = {
    "1,-5,2.5": (1, -5, 2.5),
    '"2","","1e3"': (2, None, 1000.0),
    '3,NA,"NA"': (3, None, None),
    "007,-0,.5": (7, 0, 0.5),
    "4,-5": "malformed",
    "4,-5,1,": "malformed",
    '4,-5,"1': "malformed",
    '4,-5,"1""': "malformed",
    "  ": "malformed",
    "4,1.0,1": "bad_value",
    "4, 1,1": "bad_value",
    "4,1,NaN": "bad_value",
    "4,1,1d": "bad_value",
    '4,1,"1,5"': "bad_value",
    "9223372036854775808,1,1": "bad_value",
    ",x,1": "bad_value",
    "key,day,amount": "bad_value",
    "NA,1,1": "no_key",
    ",,": "no_key",
}


def get_expected_rows(lines):
    """Return the expected validation output for the given payment lines."""
    outcomes = ((line, PAYMENT_LINES[line]) for line in lines if line)
    return [
        (
            (None, None, None, outcome, line)
            if isinstance(outcome, str)
            else (*outcome, "loaded", None)
        )
        for line, outcome in outcomes
    ]


def write_lines(path, lines, ending="\n"):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + ending for line in lines).encode())
    return str(path)


def test_single_edge_case_value_determines_inferred_column_type(spark, tmp_path):
    values_by_type = {
        "bigint": ["-9223372036854775808", "0042", '"7"', "", "NA"],
        "double": ["9223372036854775808", "12.0", "1E-3", "+1", "5."],
        "string": [
            "1d",
            "NaN",
            "inf",
            "0x10",
            " 1",
            "1_000",
            "-",
            "1e",
            "na",
            "١",
            "1 ",
        ],
    }
    last_row = [value for values in values_by_type.values() for value in values]
    lines = [
        ",".join(f"c{i}" for i in range(len(last_row))),
        *[",".join("1" * len(last_row))] * 50,
        ",".join(last_row),
    ]
    table = infer_csv_schema(spark, write_lines(tmp_path / "types.csv", lines))
    expected = [
        data_type for data_type, values in values_by_type.items() for _ in values
    ]
    assert [column.data_type for column in table.columns] == expected
    assert [data_type for _, data_type in table.rows().dtypes] == expected


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_preserves_arbitrary_text_across_input_splits(
    spark, tmp_path, session_settings, quoting
):
    rng, tokens = np.random.default_rng(4), [
        '"',
        ",",
        " ",
        "\\",
        "a",
        "$1",
        "\U0001f600",
        "\t",
        "#",
        "\u0085",
    ]
    records = [
        tuple("".join(rng.choice(tokens, rng.integers(6))) for _ in "abc")
        for _ in range(2000)
    ]
    records += [("a", "b", "c"), ('",' * 50_000, "x" * 100_000, "end")]
    with open(tmp_path / "texts.csv", "w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file, quoting=quoting).writerows([("a", "b", "c"), *records])
    session_settings({"spark.sql.files.maxPartitionBytes": "9000"})
    table = infer_csv_schema(spark, str(tmp_path / "texts.csv"))
    assert [column[1:2] + column[-1:] for column in table.columns] == [
        ("a", 100_000),
        ("b", 100_000),
        ("c", 8),
    ]
    assert_same_rows(
        table.rows(), [[text or None for text in record] for record in records]
    )


def test_reports_malformed_files_and_continues_conversion(spark, tmp_path):
    files = {
        "good.v2.csv": [
            "id,net amount,note",
            "1,2.5,x",
            "",
            "2",
            "2",
            "3,,\U0001f600 ",
        ],
        "odd [name].csv": ['a,A,,"a,b"', "1,2,3,4"],
        "header_only.csv": ["a,b"],
        "empty.csv": [],
        "too_many.csv": ["a,b", "1,2", "1,2,"],
        "unclosed.csv": ["a,b", '1,"2', '3,4"'],
        "UPPER.CSV": ["a", "1"],
        "notes.txt": ["a", "1"],
        "folder.csv/inner.csv": ["a", "1"],
    }
    for name, lines in files.items():
        write_lines(tmp_path / name, lines)
    assert_same_rows(
        convert_csv_folder(spark, str(tmp_path)),
        [
            (
                "good.v2.csv",
                "converted",
                "good.v2.parquet",
                4,
                5,
                "bigint,double,string",
                None,
            ),
            (
                "odd [name].csv",
                "converted",
                "odd [name].parquet",
                1,
                0,
                "bigint,bigint,bigint,bigint",
                None,
            ),
            (
                "header_only.csv",
                "converted",
                "header_only.parquet",
                0,
                0,
                "string,string",
                None,
            ),
            ("empty.csv", "failed", None, None, None, None, "the file has no header"),
            (
                "too_many.csv",
                "failed",
                None,
                None,
                None,
                None,
                "lines with more than 2 fields: 1",
            ),
            (
                "unclosed.csv",
                "failed",
                None,
                None,
                None,
                None,
                "lines with an unclosed quote: 1",
            ),
        ],
    )
    assert len(list(tmp_path.glob("*.parquet"))) == 3
    assert read_parquet_rows(tmp_path / "odd [name].parquet") == [
        {"a": 1, "A_2": 2, "column_3": 3, "a,b": 4}
    ]
    assert_same_rows(
        profile_csv_folder(spark, str(tmp_path))
        .filter("file_path = 'good.v2.csv'")
        .drop("file_path"),
        [
            (1, "id", "bigint", 4, 0, 1.0, 3.0, None),
            (2, "net amount", "double", 1, 3, 2.5, 2.5, None),
            (3, "note", "string", 2, 2, None, None, 2),
        ],
    )


def test_rerun_overwrites_table_and_exits_nonzero_on_failure(spark, tmp_path):
    for lines, exit_code in ((["a", "1", "2"], 0), (["b", "x"], 0), (["b", "x,y"], 1)):
        write_lines(tmp_path / "table.csv", lines)
        assert main(["ingest", str(tmp_path)]) == exit_code
    assert read_parquet_rows(tmp_path / "table.parquet") == [{"b": "x"}]


def test_rejects_non_directory_path(spark, tmp_path):
    for path in (write_lines(tmp_path / "file.csv", ["a"]), str(tmp_path / "nowhere")):
        with pytest.raises(NotADirectoryError):
            convert_csv_folder(spark, path)


def test_rejects_header_with_unclosed_quote(spark, tmp_path):
    with pytest.raises(InputError, match="the header has an unclosed quote"):
        infer_csv_schema(spark, write_lines(tmp_path / "file.csv", ['a,"b', "1,2"]))


def test_lines_are_loaded_or_quarantined_with_first_matching_reason(spark, tmp_path):
    lines = [*PAYMENT_LINES, "", "1,-5,2.5"]
    path = write_lines(
        tmp_path / "payments.csv", ["key,day,amount", *lines], ending="\r\n"
    )
    assert_same_rows(
        ingest_csv_file(
            spark, path, PAYMENTS_CSV_SCHEMA, "sk_id_curr", str(tmp_path / "out")
        ),
        get_expected_rows(lines),
    )
    assert len(read_parquet_rows(tmp_path / "out/status=loaded")) == 5
    assert sorted(
        row["raw_line"] for row in read_parquet_rows(tmp_path / "out/status=no_key")
    ) == [",,", "NA,1,1"]


def test_cli_profiles_and_loads_files_and_landing_folders(spark, tmp_path, capsys):
    path = write_lines(
        tmp_path / "landing/payments.csv", ["key,day,amount", "1,-5,2.5", ",1,1"]
    )
    assert (
        main(["describe", str(tmp_path / "landing")]) == 0
        and "amount" in capsys.readouterr().out
    )
    assert main(["load", "payments", path, "--output", str(tmp_path / "batch")]) == 0
    assert (
        main(
            [
                "load",
                "payments",
                str(tmp_path / "landing"),
                "--output",
                str(tmp_path / "stream"),
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "load",
                "payments",
                str(tmp_path / "nowhere"),
                "--output",
                str(tmp_path / "other"),
            ]
        )
        == 2
    )
    for table in ("batch", "stream/table"):
        assert [
            row["amt_payment"]
            for row in read_parquet_rows(tmp_path / table / "status=loaded")
        ] == [2.5]


@pytest.mark.parametrize("split_bytes", ["40", "100000000"])
def test_drops_only_first_line_of_each_file_as_header(
    spark, tmp_path, session_settings, split_bytes
):
    for line_count in range(20):
        write_lines(tmp_path / f"{line_count}.csv", ["same"] * line_count)
    session_settings({"spark.sql.files.maxPartitionBytes": split_bytes})
    session_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "4"})
    assert without_headers(spark.read.text(str(tmp_path))).count() == sum(range(19))


def test_csv_round_trip_preserves_text(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, None, "NA", " padded "]
    df = spark.createDataFrame(pa.table({"id": range(len(texts)), "text": texts}))
    write_csv(df, str(tmp_path))
    assert_same_rows(read_csv(spark, str(tmp_path), df.schema), enumerate(texts))


def test_converts_and_profiles_files_with_edge_case_names(spark, tmp_path):
    for name in EDGE_CASE_FILE_NAMES:
        write_lines(tmp_path / name, ["name", name])
    status_df = convert_csv_folder(spark, str(tmp_path)).select("file_path", "status")
    assert_same_rows(status_df, [(name, "converted") for name in EDGE_CASE_FILE_NAMES])
    for rerun_row in convert_csv_folder(spark, str(tmp_path)).collect():
        assert (
            "holds a colon" in rerun_row.error
            if ":" in rerun_row.file_path
            else rerun_row.status == "converted"
        )
    assert all(
        read_parquet_rows(tmp_path / f"{name[:-4]}.parquet") == [{"name": name}]
        for name in EDGE_CASE_FILE_NAMES
    )
    profile_df = profile_csv_folder(spark, str(tmp_path)).select(
        "file_path", "max_length"
    )
    assert_same_rows(profile_df, [(name, len(name)) for name in EDGE_CASE_FILE_NAMES])


def test_storage_error_propagates_instead_of_marking_file_failed(spark, tmp_path):
    file_path = write_lines(tmp_path / "sound.csv", ["a", "1"])
    with pytest.raises(Py4JJavaError):
        convert_csv_folder(spark, str(tmp_path), output=file_path)


def write_raw_files(folder, **overrides):
    files = {
        "applications": ["SK_ID_CURR,TARGET,Note", "1,0,a", "1,0,a", ",1,b", "2"],
        "bureau": [
            "sk_id_curr,DAYS_CREDIT,amt_credit_sum_debt,credit_day_overdue",
            "1,-4,7",
            "1,-4,7",
            ",-1,1",
        ],
        "credit_card_balance": [
            "sk_id_curr,amt_balance,amt_credit_limit_actual,amt_drawings_atm_current"
        ],
        "installments_payments": [
            "sk_id_curr,PAYMENT_SEQ,amt_payment",
            *(f"2,{-n},{n}" for n in range(1001)),
        ],
        "pos_cash_balance": ["sk_id_curr,cnt_instalment_future,sk_dpd"],
        "previous_applications": ["sk_id_curr,amt_application,amt_credit"],
    }
    for table, lines in (files | overrides).items():
        if lines:
            write_lines(folder / RAW_FILES[table], lines)
    return str(folder)


def test_builds_features_from_csv_with_payments_in_line_order(
    spark, tmp_path, session_settings
):
    session_settings({"spark.sql.files.maxPartitionBytes": "1500"})
    assert (
        main(
            [
                "features",
                write_raw_files(tmp_path / "raw"),
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    columns = [
        "sk_id_curr",
        "target",
        "Note",
        "total_debt_amount",
        "total_overdue_days",
        "avg_last_3_payments",
    ]
    saved_rows = [
        [row[column] for column in columns]
        for row in read_parquet_rows(tmp_path / "out/features")
    ]
    duplicate_row = (1, 0, "a", 14.0, 0, None)
    assert_same_rows(
        saved_rows,
        [
            duplicate_row,
            duplicate_row,
            (None, 1, "b", None, None, None),
            (2, None, None, None, None, 999.0),
        ],
    )


@pytest.mark.parametrize(
    ("lines", "complaint"),
    [
        (None, "is not a file"),
        (["sk_id_curr,sk_dpd"], "cnt_instalment_future is missing"),
        (["sk_id_curr,cnt_instalment_future,sk_dpd", "1,1,0.5"], "sk_dpd holds values"),
    ],
)
def test_invalid_input_reports_file_name_and_writes_no_output(
    spark, tmp_path, lines, complaint
):
    with pytest.raises(InputError, match=f"pos_cash_balance_raw.v2.csv: .*{complaint}"):
        build_features_from_csv(
            spark,
            write_raw_files(tmp_path / "raw", pos_cash_balance=lines),
            str(tmp_path / "out"),
        )
    assert not (tmp_path / "out").exists()
