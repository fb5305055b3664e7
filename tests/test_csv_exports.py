"""Test CSV ingestion: lossless round trips of edge-case values and handling of malformed records."""

import random
import re

import pyarrow.parquet as pq
import pytest
from tests.support.tables import values
from tillhouse.sources.csv_exports import (
    get_valid_records,
    read_csv_export,
    get_malformed_records,
)

# These fragments and the deliberately malformed records below are synthetic test data.
FIELD_FRAGMENTS = [
    "a",
    "007",
    "'1",
    " ",
    "\t",
    "\xa0",
    ",",
    '"',
    "\n",
    "\r",
    "\r\n",
    "\\",
    "#",
    "é",
    "null",
    "\\N",
    "\0",
]


def generate_csv_text(rng: random.Random, header, records) -> str:
    """Generate CSV text with randomized line endings, empty lines, quoting and byte-order mark."""

    def format_field(value) -> str:
        if value is None:
            return ""
        must_quote = value == "" or re.search('[",\r\n]', value)
        return (
            '"' + value.replace('"', '""') + '"'
            if must_quote or rng.random() < 0.1
            else value
        )

    prefix = rng.choice(["", "\ufeff"]) + rng.choice(["", "", "\n", "\r\n"])
    endings = rng.choice([["\n"], ["\r\n"], ["\n", "\r\n", "\n\n", "\r\n\r\n"]])
    *lines, last_line = [
        ",".join(map(format_field, record)) for record in (header, *records)
    ]
    return (
        prefix
        + "".join(line + rng.choice(endings) for line in lines)
        + last_line
        + rng.choice(["", *endings])
    )


def reference_parse_csv(content: str) -> list[list]:
    records = re.findall(r'(?:"[^"]*"|[^"\r\n])+', content.removeprefix("\ufeff"))[1:]
    rows = (re.findall(r'((?:"[^"]*")+|[^,]*),', record + ",") for record in records)
    return [
        [x[1:-1].replace('""', '"') if x[:1] == '"' else x or None for x in row]
        for row in rows
    ]


def test_round_trip_preserves_values_and_rejects_wrong_field_counts(spark, tmp_path):
    rng = random.Random(1)

    def random_value():
        return (
            None
            if rng.random() < 0.2
            else "".join(rng.choices(FIELD_FRAGMENTS, k=rng.randrange(4)))
        )

    records = [
        [random_value() for _ in range(rng.choice([3, 3, 3, 3, 2, 4]))]
        for _ in range(3000)
    ]
    records += [
        ["x" * 70_000, "<p>\r\n" * 9_000, None],
        [None] * 3,
        [""] * 3,
        [" "],
        [""],
    ]
    rng.shuffle(records)
    for n in range(30):
        content = generate_csv_text(rng, ["A", "B b", "C"], records[n::30])
        (tmp_path / f"export_{n}.csv").write_bytes(content.encode())
    (tmp_path / "header_only.csv").write_text("A,B b,C")
    (tmp_path / "empty.csv").write_text("")

    raw_df = read_csv_export(spark, str(tmp_path), ["a", "b", "c"])
    materialized_df = spark.createDataFrame(raw_df.toArrow())

    expected_valid = [tuple(record) for record in records if len(record) == 3]
    assert sorted(values(get_valid_records(materialized_df)), key=str) == sorted(
        expected_valid, key=str
    )
    assert get_malformed_records(materialized_df).count() == len(records) - len(
        expected_valid
    )


def test_every_record_is_either_accepted_or_rejected(spark, tmp_path):
    records = [
        "\ra,b,c",
        'd,5" pin,"vip\r"',
        'e,f,"\r"',
        "\r\r",
        "," * 30_000,
        "g,h\ri,j",
    ]
    (tmp_path / "export.csv").write_bytes("\r\n".join(["a,b,c", *records]).encode())

    raw_df = read_csv_export(spark, str(tmp_path), ["a", "b", "c"])

    expected_valid = [
        ("\ra", "b", "c"),
        ("d", '5" pin', "vip\r"),
        ("e", "f", "\r"),
        ("g", "h\ri", "j"),
    ]
    assert values(get_valid_records(raw_df)) == expected_valid
    assert values(get_malformed_records(raw_df), "malformed_record") == [
        ("\r\r",),
        ("," * 30_000,),
    ]
