"""Tests for ingesting landed files. The test data is synthetic, and much of it is deliberately malformed."""

import gzip
import json
from datetime import datetime
from random import Random

import pytest
from pyspark.sql import functions as F

from spokehouse.feeds import BIKES, RENTALS, to_ddl
from spokehouse.functions.line_formats import (
    parse_csv_fields,
    is_valid_json,
    json_kind,
    extract_json_string,
)
from spokehouse.sources import archive, records
from spokehouse.sources.inputs import LANDED_LINES_SCHEMA
from spokehouse.sources.landing import Landing, with_file_metadata
from tests.support import assert_same_rows, evaluate_expression, make_df, land


def parse_files(spark, landing_dir, files):
    return records.parse_lines(
        Landing(spark, land(landing_dir, files)).readable_lines()
    )


def test_csv_dialect(spark, tmp_path):
    lines = [
        "",
        "  ",
        "any header at all",
        'B1 , " e,bike " ,\t"say ""hi""" ',
        "B2",
        "",
        'NULL,"N/A",Null,4,5,6,7,8,surplus',
        'back\\,"slash\\",""',
        f"B5,{'é' * 30},x",
        f"B6,{'x' * 31},{'x' * 40}",
        "#B7,NA,null",
    ]
    parsed = parse_files(spark, tmp_path, {"bikes/master/a.csv": "\r\n".join(lines)})
    expected = [
        (1, "B1", " e,bike ", 'say "hi"'),
        (2, "B2", None, None),
        (3, None, None, "Null"),
        (4, "back\\", "slash\\", None),
        (5, "B5", "é" * 30, "x"),
        (7, "#B7", None, None),
    ]
    assert_same_rows(
        parsed.rows(BIKES).select("_row_number", *BIKES.columns[:3]), expected
    )
    assert_same_rows(
        parsed.rejects(),
        [("bikes", "bikes/master/a.csv", 6, "TOO_WIDE", "bike_type", 31, lines[-2])],
    )


def test_oversized_lines_do_not_fail_the_load(spark, tmp_path):
    commas = "," * 30_000
    files = {
        "bikes/master/a.csv": f'header\nB1,"a,""b"{commas}\nB2,"{commas}"{commas}\nB3,"{commas}"',
        "rentals/master/a.json": "[" * 30_000,
    }
    parsed = parse_files(spark, tmp_path, files)
    assert_same_rows(
        parsed.rows(BIKES).select("bike_id", "bike_type"), [("B1", 'a,"b')]
    )
    expected_rejects = [("TOO_WIDE", 30_000), ("TOO_WIDE", 30_000), ("BAD_JSON", None)]
    assert_same_rows(
        parsed.rejects().select("reason", "value_length"), expected_rejects
    )


def test_extra_field_length_does_not_affect_csv_parsing(spark):
    fields_by_prefix = {
        '\x01"a,b",c,': ["a,b", "c"],
        'a,"open,': ["a", '"open'],
        '"a"b, c d ,': ["a", "c d"],
    }
    expected = {
        prefix + "x" * length: fields
        for prefix, fields in fields_by_prefix.items()
        for length in (1, 19_000, 21_000)
    }
    assert (
        evaluate_expression(spark, parse_csv_fields(F.col("text"), 2), expected)
        == expected
    )


def test_csv_round_trip_of_random_values(spark, tmp_path):
    rng, alphabet = Random(10), 'ab,,""  \\\t#é'
    rows = [
        ["".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in BIKES.fields]
        for _ in range(2000)
    ]

    def format_csv_field(value):
        needs_quotes = value != value.strip() or "," in value or '"' in value
        text = (
            '"' + value.replace('"', '""') + '"'
            if needs_quotes or rng.random() < 0.3
            else value
        )
        return rng.choice(["", " "]) + text + rng.choice(["", " ", "\t"])

    content = "\n".join(
        ["header", *(",".join(map(format_csv_field, row)) for row in rows)]
    )
    parsed = parse_files(spark, tmp_path, {"bikes/master/a.csv.gz": content})
    assert_same_rows(parsed.rows(BIKES).select(*BIKES.columns), rows)


def test_json_lines(spark, tmp_path):
    valid_lines = {
        b'{"rental_id":" R\\u00e9 ","price":12.5,"start_gps":{"lat": [1, true]}}': (
            " Ré ",
            "12.5",
            '{"lat":[1,true]}',
        ),
        b'{"rental_id":"N/A","price":"","Start_GPS":"1,2"}': ("N/A", "", None),
        b'{"rental_id":"R\xff","price":null,"start_gps":false}\t': (
            "R�",
            None,
            "false",
        ),
        '{"ü":1,"é":2,"price":12345678.25,"start_gps":["é"]}'.encode(): (
            None,
            "12345678.25",
            '["é"]',
        ),
        b'[{"rental_id":"R"}]': (None, None, None),
        b"null": (None, None, None),
        b'{"rental_id":%d,"price":1e999,"start_gps":[-0.12345678901234567891]}'
        % (10**39 + 1): (
            str(10**39 + 1),
            "1e999",
            "[-0.12345678901234567891]",
        ),
        b'{"long":%s,"deep":%s,"price":"1"}'
        % (b"7" * 1100, b"[" * 1100 + b"]" * 1100): (None, "1", None),
    }
    multi_value_lines = [b"{} trailing", b"{}{}", b"1,2", b"1,2] and"]
    malformed_lines = [
        *multi_value_lines,
        b'{"rental_id":"R"',
        b"plain text",
        b"{'a':1}",
        b"NaN",
        b"\t",
    ]
    parsed = parse_files(
        spark,
        tmp_path,
        {"rentals/master/a.ndjson": b"\n".join([*malformed_lines, b"", *valid_lines])},
    )
    expected = [
        (row_number, *values)
        for row_number, values in enumerate(
            valid_lines.values(), start=len(malformed_lines) + 1
        )
    ]
    assert_same_rows(
        parsed.rows(RENTALS).select("_row_number", "rental_id", "price", "start_gps"),
        expected,
    )
    assert_same_rows(
        parsed.rejects().select("reason", "line_text"),
        [("BAD_JSON", line.decode()) for line in malformed_lines],
    )


def test_json_validation_matches_strict_parser_on_fuzzed_input(spark):
    def is_parseable(line):
        try:
            json.loads(line)
        except ValueError:
            return False
        return True

    rng, lines = Random(12), set()
    for _ in range(6000):
        line = rng.choice(
            [
                '{"a":[1,-2.5e3,true],"b\\"":{"c":null}}',
                '[10,"x",{}]',
                '"a\\n"',
                "0.5",
                '1,"a":2',
            ]
        )
        for _ in range(rng.randrange(3)):
            offset = rng.randrange(len(line) + 1)
            line = (
                line[:offset]
                + rng.choice([*'{}[]",:\\-.0e1 \t', ""])
                + line[offset + rng.randrange(3) :]
            )
        lines.add(line)
    assert evaluate_expression(spark, is_valid_json(F.col("text")), lines) == {
        line: is_parseable(line) for line in lines
    }


def test_json_payloads_expose_fields_outside_the_schema(spark, tmp_path):
    expected = {
        json.dumps(
            {"price": "9" * 99, "z": None, "Price": 1, "app": {"version": "2"}}
        ): ("object", "Price,app,z", "2"),
        ' {"ü": 1, "é": 2, "app": {"version": "β\U0001f6b2"}}': (
            "object",
            "app,é,ü",
            "β\U0001f6b2",
        ),
        '{"app": {"version": ""}}': ("object", "app", ""),
        '{"app": {"version": 2}}': ("object", "app", None),
        '{"price": 1e999}': ("object", "", None),
        '{"app": {"version": {"a": "}"}}, "\\u007b": "\\":"}': (
            "object",
            "app,{",
            None,
        ),
        '{"app": {"version": "3"}, "z": '
        + '{"a":' * 1100
        + "7" * 1100
        + "}" * 1101: ("object", "app,z", "3"),
        '[{"app": {"version": "2"}}]': ("array", None, None),
        '"text"': ("scalar", None, None),
        "null": ("scalar", None, None),
    }
    landing = Landing(
        spark,
        land(tmp_path, {"rentals/master/a.json.gz": "\n".join([*expected, "{cut"])}),
    )
    payload = F.col("payload")
    result_df = records.extract_json_payloads(landing.readable_lines()).select(
        "payload",
        json_kind(payload),
        F.array_join(records.extra_members(payload, RENTALS), ","),
        extract_json_string(payload, "app", "version"),
    )
    assert_same_rows(result_df, [(line, *values) for line, values in expected.items()])


def test_opens_only_readable_files_even_with_special_characters_in_paths(
    spark, tmp_path
):
    landing_dir = tmp_path / "land ing+[1]"
    readable_paths = [
        "bikes/master/a b+c%20[1]{x}.csv",
        "bikes/deep/er/a.csv.gz",
        "bikes/x.csv/part-1.csv",
    ]
    skipped_paths = [
        "bikes/master/a.json",
        "bikes/master/a.CSV",
        "bikes/master/a.csv.log",
        "trams/master/a.csv",
        "a.csv",
    ]
    files = dict.fromkeys(
        [*readable_paths, *skipped_paths, "bikes/master/_partial.csv"], "header\nB1"
    )
    landing = Landing(spark, land(landing_dir, files))
    (landing_dir / "bikes/master/damaged.log.gz").write_bytes(b"not gzip")

    listed_files = with_file_metadata(landing.files()).collect()
    assert {file.file_path for file in listed_files} == {
        *readable_paths,
        *skipped_paths,
        "bikes/master/damaged.log.gz",
    }
    selected_lines_df = landing.lines(
        [file.uri for file in listed_files if file.file_path in readable_paths]
    )
    for lines_df in (landing.readable_lines(), selected_lines_df):
        assert_same_rows(lines_df.select("file_path"), zip(readable_paths * 2))


def test_row_numbers_are_stable_when_file_is_split_across_tasks(
    spark, tmp_path, configure, many_tasks
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    content = (
        "\n" * 900
        + "header\n"
        + "".join(f"B{row_number}\n\n" for row_number in range(1, 601))
    )
    files = {
        "bikes/master/a.csv": content,
        "bikes/incremental/a.csv": content,
        "bikes/master/a.csv.gz": content,
    }
    bikes_df = (
        parse_files(spark, tmp_path, files)
        .rows(BIKES)
        .select("_source_file", "_row_number", "bike_id")
    )
    assert_same_rows(
        bikes_df,
        [
            (path, row_number, f"B{row_number}")
            for path in files
            for row_number in range(1, 601)
        ],
    )


def make_archive_df(spark, files):
    rows = [
        (path, n, line, datetime(2025, 1, 1))
        for path, lines in files.items()
        for n, line in enumerate(lines, 1)
    ]
    return make_df(
        spark, to_ddl(LANDED_LINES_SCHEMA), Random(11).sample(rows, len(rows))
    )


def test_restored_files_match_archived_lines(spark, tmp_path):
    lines = ["header", "", ' a,"b" ', "é\t", *map(str, range(50))]
    files = {"bikes/master/a b.csv": lines, "bikes/master/a.csv.gz": lines}
    archive.restore_archive(
        make_archive_df(spark, files), Landing(spark, str(tmp_path))
    )
    content = "".join(f"{line}\n" for line in lines).encode()
    assert (tmp_path / "bikes/master/a b.csv").read_bytes() == content
    assert gzip.decompress((tmp_path / "bikes/master/a.csv.gz").read_bytes()) == content
    assert [entry.name for entry in tmp_path.iterdir()] == ["bikes"]


def test_large_file_is_restored_as_part_files_and_read_as_one(spark, tmp_path):
    path = "bikes/master/long.csv.gz"
    archive_df = make_archive_df(
        spark, {path: ["header", *(f"B{row_number}" for row_number in range(1, 120))]}
    )
    landing = archive.restore_archive(
        archive_df, Landing(spark, str(tmp_path)), lines_per_piece=10
    )
    assert len(list((tmp_path / path).glob("part-*.gz"))) == 12
    bikes_df = (
        records.parse_lines(landing.readable_lines())
        .rows(BIKES)
        .select("_source_file", "_row_number", "bike_id")
    )
    assert_same_rows(
        bikes_df, [(path, row_number, f"B{row_number}") for row_number in range(1, 120)]
    )


def test_restored_files_load_under_their_original_paths(spark, tmp_path):
    names = [
        "_x.csv",
        ".x.csv",
        "_dir/x.csv.gz",
        "a:b.csv",
        "../../x.csv",
        "%%5Fx.csv",
        "50%.csv",
        "a//b.csv",
        ".csv",
    ]
    files = dict.fromkeys(
        [f"bikes/{name}" for name in [*names, "c.csv/part-1"]], ["header", "B1"]
    )
    landing = archive.restore_archive(
        make_archive_df(spark, files), Landing(spark, str(tmp_path / "landing"))
    )

    bikes_df = records.parse_lines(landing.readable_lines()).rows(BIKES)
    assert_same_rows(
        bikes_df.select("_source_file"), [(f"bikes/{name}",) for name in names]
    )
    assert_same_rows(landing.files().select("file_path"), zip(files))
    assert landing.hidden_bytes() == 0 and [
        entry.name for entry in tmp_path.iterdir()
    ] == ["landing"]


def test_restore_does_not_overwrite_existing_files(spark, tmp_path):
    landing = Landing(spark, land(tmp_path, {"bikes/a.csv": "original"}))
    with pytest.raises(FileExistsError):
        archive.restore_archive(make_archive_df(spark, {"bikes/a.csv": ["x"]}), landing)
    assert (tmp_path / "bikes/a.csv").read_text() == "original"
