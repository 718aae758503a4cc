"""Tests for reading and writing export files. All data is synthetic, including the deliberately malformed records."""

import csv
import io
import json
import re
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import AnalysisException, PySparkException

from saldera.functions.parsing import DateOrder
from saldera.schemas import EXPORT_HEADERS, RAW_NAMES
from saldera.session import overriding
from saldera.sources.cells import ExportFormat
from saldera.sources.inspection import PARSE_QUARANTINE, quarantine_parse_failures
from saldera.sources.landing import parse_records, read_text_lines
from saldera.sources.load_log import LOAD_LOG, STEP_FLAGS
from saldera.sources.loader import (
    RAW_LEDGER,
    load_exports,
    refresh_raw_ledger,
    seed_chart,
)
from saldera.sources.tables import read_table
from saldera.sources.writer import export_folder, write_ledger_export
from tests.support import (
    EXPORT_HEADER,
    make_export_record,
    inject_task_failure,
    make_ledger_row,
    measuring,
    format_csv_record,
    make_raw_ledger_df,
    rows,
    write_export,
)


def make_split_conf(split_bytes):
    """Return Spark settings that read files in splits of ``split_bytes``, with several splits per task."""
    return {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.files.maxPartitionNum": "8",
    }


def read_load_log(warehouse):
    """Read the load log entries directly from their JSON files."""
    files = (
        file
        for folder in warehouse.parts(LOAD_LOG).values()
        for file in Path(folder).glob("*.json")
    )
    return [
        json.loads(entry)
        for file in files
        for entry in file.read_text(encoding="utf-8").splitlines()
    ]


def test_each_file_is_parsed_with_its_own_header(warehouse, landing):
    multiline_record = make_export_record(
        "FV/1", "401", "210", "1.234,5", opis='a;"b"\nc\\', podmiot=" NA", nip="123-456"
    )
    write_export(
        landing / "plain.csv",
        multiline_record,
        "",
        "FV/2;FV",
        make_export_record("FV/3", "401", "210", "x") + ";extra",
    )
    reversed_header = ";".join(f'"{name} "' for name in reversed(EXPORT_HEADERS))
    record = ";".join(
        reversed(make_export_record("FS/4", "200", "700", "7", "2.1.2024").split(";"))
    )
    (landing / "zażółć 100%.csv").write_bytes(
        f"\N{BYTE ORDER MARK}{reversed_header}\r\n{record}\r\n".encode()
    )

    raw_df = load_exports(warehouse, str(landing))
    columns = [
        "posting_date_raw",
        "amount_pln_raw",
        "description",
        "counterparty_name",
        "counterparty_nip",
    ]
    assert rows(raw_df, "document_number", *columns) == [
        ("FS/4", datetime(2024, 1, 2), 7, "", "", ""),
        (
            "FV/1",
            datetime(2024, 1, 15),
            Decimal("1234.5"),
            'a;"b"\nc\\',
            " NA",
            "123456",
        ),
        ("FV/2", None, None, "", "", ""),
        ("FV/3", datetime(2024, 1, 15), None, "", "", ""),
    ]


def test_loads_custom_export_format(warehouse, landing):
    record = make_export_record("FV/1", "401", "210", "1,234.5", "02/01/2024")
    write_export(
        landing / "a.csv",
        record.replace(";", "|"),
        header=EXPORT_HEADER.replace(";", "|"),
    )
    raw_df = load_exports(
        warehouse,
        str(landing / "a.csv"),
        ExportFormat("|", ".", ",", DateOrder.MONTH_FIRST),
    )
    assert rows(raw_df, "posting_date_raw", "amount_pln_raw") == [
        (datetime(2024, 2, 1), Decimal("1234.5"))
    ]


def test_empty_load_preserves_table_and_logs_every_file(warehouse, landing, tmp_path):
    write_export(
        tmp_path / "good.csv",
        make_export_record("FV/1", "401", "210", "?", "31.02.2024"),
    )
    load_exports(warehouse, str(tmp_path / "good.csv"))
    write_export(landing / "bare.csv")
    write_export(landing / "empty.csv", header="")
    write_export(landing / "narrow.csv", "1;2", header="Nr_dok;Typ_dok")
    write_export(
        landing / "renamed.csv", "1;2", header=EXPORT_HEADER.replace("Kurs", "Rate")
    )
    assert rows(load_exports(warehouse, str(landing)), "document_number") == [("FV/1",)]

    entries = {Path(entry["file_id"]).stem: entry for entry in read_load_log(warehouse)}
    assert {name: entry.get("error_type") for name, entry in entries.items()} == {
        "good": None,
        "bare": None,
        "empty": "empty",
        "narrow": "too_few_columns",
        "renamed": "wrong_names",
    }
    loaded_entry = entries["good"]
    header_only_entry = entries["bare"]
    assert (
        loaded_entry["rows_read"],
        loaded_entry["numeric_errors"],
        loaded_entry["document_types"],
    ) == (1, 1, {"FV": 1})
    assert loaded_entry["date_errors"] == {
        "document_date_raw": 1,
        "posting_date_raw": 1,
        "entered_at_raw": 1,
    }
    assert (
        all(loaded_entry[flag] and not header_only_entry[flag] for flag in STEP_FLAGS)
        and header_only_entry["stored"]
    )
    assert entries["renamed"]["message"] == "The header lacks Kurs"
    assert all(datetime.fromisoformat(entry["time"]) for entry in entries.values())


def test_empty_folder_creates_empty_table(warehouse, landing):
    assert rows(load_exports(warehouse, str(landing))) == []


def test_missing_folder_logs_error_and_raises(warehouse, tmp_path):
    with pytest.raises(AnalysisException):
        load_exports(warehouse, str(tmp_path / "nowhere"))
    assert [entry["error_type"] for entry in read_load_log(warehouse)] == [
        "AnalysisException"
    ]


def test_empty_and_failed_refreshes_preserve_table(spark, warehouse):
    old_df, new_df = (
        make_raw_ledger_df(spark, *[make_ledger_row(document, "401", "210", 1)] * 20)
        for document in ("FV/1", "FV/2")
    )
    assert refresh_raw_ledger(warehouse, old_df) and refresh_raw_ledger(
        warehouse, new_df
    )
    assert not refresh_raw_ledger(warehouse, make_raw_ledger_df(spark))
    with pytest.raises(PySparkException, match="task stopped"):
        refresh_raw_ledger(warehouse, inject_task_failure(old_df.repartition(2)))
    assert rows(warehouse.read(RAW_LEDGER)) == rows(new_df)


@pytest.mark.parametrize("split_bytes", [97, 1500])
def test_parses_records_across_split_boundaries(spark, landing, split_bytes):
    rng = Random(split_bytes)
    field_values = ["a", "", "ż;", '"', '""', "\n", ';"\n', '\n";"\n\n', "long\n" * 60]
    contents = {
        name: "\n".join(
            format_csv_record([str(index), *rng.choices(field_values, k=3)])
            for index in range(count)
        )
        for name, count in [("large.csv", 40), ("larger.csv", 50)]
    }
    contents["small.csv"] = 'a;"b\nc"\nd'
    for name, content in contents.items():
        (landing / name).write_bytes(content.encode())

    with overriding(spark, make_split_conf(split_bytes)):
        lines_df = read_text_lines(spark.read, str(landing))
        assert lines_df.select("split_start").distinct().count() > 3
        records = parse_records(lines_df).records
    # The split settings are restored outside the block, which must not affect the parsed records.
    records = rows(records)
    for name, content in contents.items():
        expected = [
            format_csv_record(fields)
            for fields in csv.reader(io.StringIO(content), delimiter=";")
        ]
        assert [
            text for file_id, _, text in records if file_id.endswith(f"/{name}")
        ] == expected


@pytest.mark.parametrize("split_bytes", [13, 10**6])
def test_split_parsing_matches_whole_file_parsing_for_random_quotes(
    spark, landing, split_bytes
):
    rng = Random(7)
    field_pattern = r'(?:"(?:[^"]|"")*+"(?=;|\r?\n|\r?\Z)\r?|[^;\n]*)'
    contents = [
        "".join(
            rng.choices(
                ['"', '"', ';"', '";', "\n", "\n", "\r\n", "a", "long" * 5], k=40
            )
        )
        for _ in range(25)
    ]
    for index, content in enumerate(contents):
        (landing / f"{index:02d}").write_bytes(content.encode())
    with overriding(spark, make_split_conf(split_bytes)):
        records_df, counts_df = parse_records(read_text_lines(spark.read, str(landing)))
    expected = [
        (f"{index:02d}", text)
        for index, content in enumerate(contents)
        for record in re.findall(rf"{field_pattern}(?:;{field_pattern})*", content)
        if (text := record.removesuffix("\r"))
    ]
    assert [(file_id[-2:], text) for file_id, _, text in rows(records_df)] == expected
    assert sum(count for (count,) in rows(counts_df, "records")) == len(expected)


@pytest.mark.parametrize("split_bytes", [150, 10**6])
def test_unclosed_quotes_are_logged_without_dropping_rows(
    spark, warehouse, landing, split_bytes
):
    def make_record(index, raw_description):
        return make_export_record(
            f"FV/{index:02d}", "401", "210", "1", opis="?"
        ).replace("?", raw_description)

    raw_descriptions = [
        '"never closed',
        "plain",
        '"a;b\uffff"',
        '5" disk',
        '"two\r\nlines"',
        '"never closed either',
        *["x"] * 30,
    ]
    content = "\r\n".join(
        [
            "\N{BYTE ORDER MARK}",
            EXPORT_HEADER,
            *(make_record(*item) for item in enumerate(raw_descriptions)),
            "",
        ]
    )
    (landing / "a.csv").write_bytes(content.encode())
    with overriding(spark, make_split_conf(split_bytes)):
        loaded_rows = rows(
            load_exports(warehouse, str(landing)), "document_number", "description"
        )
    assert [text for _, text in loaded_rows] == [
        *raw_descriptions[:2],
        "a;b\uffff",
        raw_descriptions[3],
        "two\r\nlines",
        *raw_descriptions[5:],
    ]
    assert [
        (entry["status"], entry["rows_read"], entry["unclosed_quotes"])
        for entry in read_load_log(warehouse)
    ] == [("ok", 36, 2)]


def test_load_shuffles_only_summaries_and_records_spanning_splits(
    spark, warehouse, landing
):
    rng = Random(1)
    descriptions = [
        "\n".join(rng.randbytes(60).hex() for _ in range(3)) for _ in range(10_000)
    ]
    write_export(
        landing / "a.csv",
        *(
            make_export_record("FV/1", "401", "210", "1", opis=text)
            for text in descriptions
        ),
    )
    with overriding(spark, make_split_conf(500_000)), measuring(
        spark, "shuffleWriteBytes"
    ) as shuffle_bytes:
        loaded_df = load_exports(warehouse, str(landing))
    assert 0 < sum(shuffle_bytes) < 0.01 * (landing / "a.csv").stat().st_size
    assert rows(loaded_df, "description") == sorted(zip(descriptions))


def test_seed_chart_preserves_strings_and_is_idempotent(warehouse, tmp_path):
    path = tmp_path / "chart.csv"
    header = "account_code,account_name,account_category,account_type"
    path.write_text(
        f'{header}\n010," Środki, ""trwałe"" ",,""\n,NA,cost,x\n,,,\n', encoding="utf-8"
    )
    seed_chart(warehouse, str(path))
    expected = [
        (None, None, None, None),
        (None, "NA", "cost", "x"),
        ("010", ' Środki, "trwałe" ', None, None),
    ]
    assert rows(seed_chart(warehouse, str(path))) == expected


def test_export_round_trip_preserves_rows(spark, warehouse):
    extra_fields = {
        "entered_at_raw": "2024-03-31 02:30",
        "exchange_rate_raw": "4.312345",
    }
    raw_df = make_raw_ledger_df(
        spark,
        *[
            make_ledger_row(
                "#1",
                " 401",
                "",
                "-0.5",
                description='a;"b"\r\nc\\',
                counterparty_name="null",
                **extra_fields,
            )
        ]
        * 2,
        make_ledger_row("", "", "", None, None, currency="", exchange_rate_raw=None),
    )
    write_ledger_export(
        warehouse, make_raw_ledger_df(spark, make_ledger_row("FV/old", "401", "210", 1))
    )
    folder = export_folder(warehouse)
    records_df = write_ledger_export(warehouse, raw_df, records_per_file=1)
    assert rows(records_df, "document_number") == [("",), ("#1",), ("#1",)]
    files = list(Path(folder).glob("*.csv"))
    assert len(files) > 1 and all(
        file.read_bytes().startswith(f"{EXPORT_HEADER}\n".encode()) for file in files
    )
    assert rows(load_exports(warehouse, folder), *RAW_NAMES) == rows(raw_df)


def test_quarantining_parse_failures_is_idempotent(spark, warehouse, awkward_dir):
    export_df = read_table(spark, awkward_dir, "ledger_export")
    quarantine_parse_failures(warehouse, export_df)
    failures_df = quarantine_parse_failures(warehouse, export_df)
    assert rows(warehouse.read(PARSE_QUARANTINE), *export_df.columns) == rows(
        export_df.join(failures_df, "row_id", "left_semi")
    )
