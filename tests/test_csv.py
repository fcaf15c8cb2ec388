import csv
import io
import random

from tests.support import builders as make
from tests.support.builders import at, to_multiset
from wardmark.sinks.csv_files import read_csv, write_csv
from wardmark.sources.repair_csv import scan_requests_csv

# Synthetic strings that exercise CSV quoting, escaping and encoding edge cases.
EDGE_CASE_VALUES = [
    "007",
    " padded\t",
    "a,b",
    'say "hi"',
    '"',
    "back\\slash\\",
    "two\nlines",
    "two\r\nlines",
    "#1",
    "шум 🚧",
]


def write_and_scan_csv(spark, folder, **files):
    folder.mkdir(exist_ok=True)
    for name, content in files.items():
        (folder / f"{name}.csv").write_bytes(content.encode())
    return to_multiset(scan_requests_csv(spark, str(folder)))


def test_csv_export_round_trips(spark, tmp_path):
    timestamp = at("2024-03-10 02:30:00.000001")
    rows = [
        (text, timestamp, 1e-7, text)
        for text in [
            *EDGE_CASE_VALUES,
            "bare\rreturn",
            "nul\0",
            "\uffff",
            "",
            "NULL",
            None,
        ]
    ]
    rows.append((None, None, None, None))
    df = make.table(
        spark, "first string, moment timestamp_ntz, number double, last string", rows
    )
    write_csv(df.coalesce(1), str(tmp_path / "export"))
    assert to_multiset(
        read_csv(spark, str(tmp_path / "export"), df.schema)
    ) == to_multiset(rows)


def test_repair_file_parsing_matches_csv_module(spark, tmp_path):
    rng, files, expected = random.Random(6), {}, []
    for file_no in range(12):
        columns = rng.sample(["SR_NUMBER", "LAT", "LON", "NOTE", "lat"], 5)
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        line_ending = rng.choice(["\n", "\r\n"])
        writer = csv.DictWriter(
            buffer, columns, quoting=quoting, lineterminator=line_ending
        )
        writer.writeheader()
        for record_no in range(1, file_no + 1):
            sr_number = rng.choice(EDGE_CASE_VALUES)
            note = "".join(rng.choices(EDGE_CASE_VALUES, k=rng.choice([0, 3, 5000])))
            writer.writerow(
                {
                    "SR_NUMBER": sr_number,
                    "LAT": 40.5,
                    "LON": -record_no,
                    "NOTE": note,
                    "lat": 0,
                }
            )
            expected.append(
                (f"file {file_no}.csv", record_no, sr_number, 40.5, -record_no, "ok")
            )
        files[f"file {file_no}"] = (
            rng.choice(["", "\N{BYTE ORDER MARK}"]) + buffer.getvalue()
        )
    assert write_and_scan_csv(spark, tmp_path / "drop 100%", **files) == to_multiset(
        expected
    )


def test_each_record_reports_first_failed_validation(spark, tmp_path):
    records = [
        "a, +40.5 ,-.5",
        "",
        "NULL,north,1",
        'b,"40,5",',
        "c,1e1,2.",
        "d,NaN,1",
        "e",
    ]
    assert write_and_scan_csv(
        spark, tmp_path, fix="\n".join(["SR_NUMBER,LAT,LON", *records])
    ) == to_multiset(
        [
            ("fix.csv", 1, "a", 40.5, -0.5, "ok"),
            ("fix.csv", 2, None, None, 1.0, "no_id"),
            ("fix.csv", 3, "b", None, None, "bad_number"),
            ("fix.csv", 4, "c", None, 2.0, "bad_number"),
            ("fix.csv", 5, "d", None, 1.0, "no_point"),
            ("fix.csv", 6, "e", None, None, "no_point"),
        ]
    )


def test_file_missing_required_columns_is_rejected(spark, tmp_path):
    actual = write_and_scan_csv(
        spark,
        tmp_path,
        renamed="SR_NUMBER,LATITUDE,LON\na,1,2\n",
        empty="",
        bare="LON,LAT,SR_NUMBER\r\n",
    )
    assert actual == to_multiset(
        [
            (name, 0, None, None, None, "bad_header")
            for name in ("renamed.csv", "empty.csv")
        ]
    )


def test_reads_hidden_files_and_paths_with_special_characters(spark, tmp_path):
    folder = tmp_path / "drop [1]"
    content = "SR_NUMBER,LAT,LON\na,1,2\n"
    for subfolder in ("plain", "_hidden"):
        (folder / subfolder).mkdir(parents=True)
    names = ["_b", ".c", "plain/_d", "_hidden/e", "_hidden/.f", "copy-g"]
    expected_ok = [(f"{name}.csv", 1, "a", 1.0, 2.0, "ok") for name in names]
    expected_bad_header = [
        (f"{name}.csv", 0, None, None, None, "bad_header")
        for name in ("_empty", "a+b 100%")
    ]
    files = dict.fromkeys(names, content) | {"_empty": "", "a+b 100%": ""}
    assert write_and_scan_csv(spark, folder, **files) == to_multiset(
        expected_ok + expected_bad_header
    )
    assert to_multiset(scan_requests_csv(spark, str(folder / "_b.csv"))) == to_multiset(
        expected_ok[:1]
    )
