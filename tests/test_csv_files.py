"""Test CSV reading and validation. All corrupted lines are synthetic."""

import gzip
import random
import re
from datetime import date, datetime

from tallyhouse.session import create_small_dataframe
from tallyhouse.sources import archive, csv_files
from tallyhouse.sources.feeds import Feed
from tests.helpers import assert_rows, write_csv

FEED = Feed(
    "items",
    "CRM",
    "items",
    {"i": "int", "s": "string", "d": "date", "t": "timestamp_ntz"},
)

WELL_FORMED = {
    "1, a ,2020-01-02,2020-01-02": (1, " a ", date(2020, 1, 2), datetime(2020, 1, 2)),
    ",,,": (None, None, None, None),
    '+007,"q",,': (7, '"q"', None, None),
    " -9 ,NULL, 2024-02-29 , 2024-03-31 02:30:00 ": (
        -9,
        "NULL",
        date(2024, 2, 29),
        datetime(2024, 3, 31, 2, 30),
    ),
    "2147483647,  ,,2020-01-02 23:59:59.997": (
        2**31 - 1,
        "  ",
        None,
        datetime(2020, 1, 2, 23, 59, 59, 997000),
    ),
    "-2147483648,#Zoë\\ 東京,,": (-(2**31), "#Zoë\\ 東京", None, None),
    f"0,{'𝒜' * 50},,": (0, "𝒜" * 50, None, None),
}
MALFORMED = {
    "field_count": ["1,a,", "1,a,,,", '1,"a,b",,', "1;a;;", f"x,{'a' * 51},"],
    "bad_value": [
        *(
            f"{number},a,,"
            for number in (
                "x",
                "1.5",
                "1.0",
                "1e3",
                "2147483648",
                " ",
                "1\t",
                "- 1",
                "١",
                "0x1",
            )
        ),
        *(
            f"1,a,{day},"
            for day in (
                "2020",
                "2020-1-2",
                "20200102",
                "2023-02-29",
                "0000-01-01",
                "2020-01-02 00:00:00",
            )
        ),
        *(
            f"1,a,,2020-01-02{time}"
            for time in (
                "T10:00:00",
                " 24:00:00",
                " 10:00",
                " 10:00:00.5",
                " 10:00:00Z",
            )
        ),
        f"x,{'a' * 51},,",
    ],
    "too_long": [f"1,{'a' * 51},,", f"1,{'a' * 50} ,,", f"1,{'a' * 100_000},,"],
}


def read(spark, input_dir):
    return csv_files.read_lines(spark, [str(input_dir)])


def test_parses_valid_lines_and_rejects_malformed_lines_with_first_error(
    spark, tmp_path
):
    write_csv(
        tmp_path / "items.csv",
        [*WELL_FORMED, *(line for lines in MALFORMED.values() for line in lines)],
    )
    parsed_df = csv_files.parse_lines(read(spark, tmp_path), FEED)
    assert_rows(csv_files.get_accepted_rows(parsed_df, FEED), WELL_FORMED.values())
    expected_rejects = [
        ("items.csv", reason, line)
        for reason, lines in MALFORMED.items()
        for line in lines
    ]
    assert_rows(csv_files.get_rejected_lines(parsed_df), expected_rejects)
    assert csv_files.get_accepted_rows(parsed_df, FEED).count() == len(WELL_FORMED)


def parse_line_reference(line: str) -> tuple:
    """Parse a line in pure Python, returning its typed values or `(reason,)` if it is rejected."""
    fields = line.split(",")
    if len(fields) != 4:
        return ("field_count",)
    date_pattern = r"\d{4}-\d\d-\d\d"
    formats = {
        0: (r"[+-]?\d+", int),
        2: (date_pattern, date.fromisoformat),
        3: (
            date_pattern + r"( ([01]\d|2[0-3]):\d\d:\d\d(\.\d{3})?)?",
            datetime.fromisoformat,
        ),
    }
    values = [field or None for field in fields]
    for position, (pattern, convert) in formats.items():
        if fields[position]:
            match = re.fullmatch(pattern, fields[position].strip(" "), re.ASCII)
            try:
                values[position] = convert(match[0] if match else "?")
            except ValueError:
                return ("bad_value",)
    if not -(2**31) <= (values[0] or 0) < 2**31:
        return ("bad_value",)
    return ("too_long",) if len(fields[1]) > 50 else tuple(values)


def test_parsing_fuzzed_lines_matches_reference(spark, tmp_path):
    rng, lines = random.Random(1), set()
    while len(lines) < 20_000:
        line = rng.choice(list(WELL_FORMED))
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(line) + 1)
            replacement = rng.choice(["", *"0123456789 \t\0\x85,.:+-eTZ'\"\\٣"])
            line = line[:position] + replacement + line[position + rng.choice([0, 1]) :]
        if "," in line:
            lines.add(line)
    write_csv(tmp_path / "damaged.csv", lines)
    parsed_df = csv_files.parse_lines(read(spark, tmp_path), FEED)
    accepted = csv_files.get_accepted_rows(parsed_df, FEED, "line_text").collect()
    rejected = (
        csv_files.get_rejected_lines(parsed_df).select("line_text", "reason").collect()
    )
    assert_rows(
        accepted + rejected, [(line, *parse_line_reference(line)) for line in lines]
    )


def test_strips_headers_line_endings_and_blank_lines(spark, tmp_path):
    (tmp_path / "crlf.csv").write_bytes("\ufeffa,b\r\n1\r\n\r\n  \r\n2".encode())
    (tmp_path / "no header.csv").write_text("3\n3\n3\n")
    (tmp_path / "header only.csv").write_text("a,b\n")
    (tmp_path / "nothing.csv").touch()
    (tmp_path / "packed+50%.csv.gz").write_bytes(gzip.compress(b"a,b\n4\n"))
    expected = [
        ("crlf.csv", "1"),
        ("crlf.csv", "2"),
        *[("no header.csv", "3")] * 2,
        ("packed+50%.csv.gz", "4"),
    ]
    assert_rows(read(spark, tmp_path), expected)


def test_skips_only_first_line_and_space_only_lines(spark, tmp_path):
    write_csv(tmp_path / "controls.csv", ["\t", " \t ", "\x00", "\x1f", "header"])
    write_csv(tmp_path / "blank first.csv", ["1", "2"], header="")
    expected = [
        ("controls.csv", line) for line in ("\t", " \t ", "\x00", "\x1f", "header")
    ]
    assert_rows(
        read(spark, tmp_path),
        [*expected, ("blank first.csv", "1"), ("blank first.csv", "2")],
    )


def test_skips_header_of_each_small_file_with_union_and_filter(spark, tmp_path):
    for number in range(30):
        write_csv(tmp_path / f"{number}.csv", ["a", "b"], header="b")
    lines_df = read(spark, tmp_path)
    assert lines_df.union(lines_df).filter("line_text = 'b'").count() == 60


def test_finds_hidden_files_ignored_by_spark(spark, tmp_path):
    for name in ("_a.csv", "deep/er/.b.csv.gz", "c.csv", "_SUCCESS", ".c.csv.crc"):
        write_csv(tmp_path / name, [])
    assert csv_files.find_hidden_files(spark, [str(tmp_path)]) == [
        "_a.csv",
        ".b.csv.gz",
    ]


def test_skips_only_header_when_file_spans_multiple_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "200")
    write_csv(tmp_path / "long.csv", map(str, range(500)))
    assert_rows(
        read(session, tmp_path), [("long.csv", str(number)) for number in range(500)]
    )


def test_feed_paths_match_single_file_numbered_files_and_directory(spark, tmp_path):
    for name in (
        "items.csv",
        "items_2.csv",
        "items/deep/any.txt",
        "items.txt",
        "itemsold.csv",
        "other.csv",
    ):
        write_csv(tmp_path / "source_crm" / name, [name])
    lines_df = csv_files.read_lines(
        spark, csv_files.find_feed_paths(spark, FEED, str(tmp_path))
    )
    assert_rows(
        lines_df.select("file_name"), [("items.csv",), ("items_2.csv",), ("any.txt",)]
    )


def test_restores_archived_file_byte_for_byte(spark, tmp_path):
    lines = ["\ufeffa, B\r", ' 1,"x \r', "", "é"]
    rows = [
        ("f.csv", line_no, line)
        for line_no, line in reversed(list(enumerate(lines, start=1)))
    ]
    archive.restore_files(
        create_small_dataframe(
            spark, rows, "file_name string, line_no bigint, line_text string"
        ),
        f"{tmp_path}/out",
    )
    (restored_path,) = tmp_path.rglob("part-*")
    assert restored_path.read_bytes().decode() == "".join(f"{line}\n" for line in lines)


def test_large_archived_file_round_trips_through_part_files(spark, tmp_path):
    rows = [
        (name, line_no, f"line {line_no}")
        for name in ("a/b:%.csv", "c.csv")
        for line_no in range(1, 12)
    ]
    lines_df = create_small_dataframe(
        spark, rows, "file_name string, line_no bigint, line_text string"
    )
    archive.restore_files(lines_df, f"{tmp_path}/out", lines_per_part=5)
    assert len(list(tmp_path.rglob("part-*"))) == 6
    assert_rows(
        read(spark, tmp_path / "out"),
        archive.filter_data_lines(lines_df).drop("line_no").collect(),
    )
