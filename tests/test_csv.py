"""Tests for reading CSV extracts and writing change files, through both the API and the CLI."""

import gzip
import json
import random
import subprocess
import sys
from pathlib import Path

import pytest

from snapwake import Capture, CsvFormat, Feed, FeedPaths, Layout, cli
from snapwake.errors import ExtractError
from snapwake.sources.csv_files import read_csv
from snapwake.sources.raw_lines import rejected_files
from tests.support import bag, get_physical_plan

CONFIG = """
name: seed shop
columnHeaders: true
currentTablePath: lake/now
newTablePath: lake/next
outputCSVPathPrefix: out/seeds
columnsMetadata:
- {name: Item-No, key: true}
- {name: Plant, ignore: true}
- {name: Bags in Stock}
"""
HEADER = "Item-No,Plant,Bags in Stock\n"
INITIAL_EXTRACT = HEADER + '007,"Kale, curly",5\n008,Leek,2\n009,Pea,1'
UPDATED_EXTRACT = 'Bags in Stock,Shelf,Plant,Item-No\n5,A,Kale,007\n3,B,"Leek, winter",008\n,C,Rue,01X\n'


def read_files(directory: Path) -> dict[str, str]:
    return {
        path.name: path.read_text()
        for path in directory.iterdir()
        if path.name[0] != "."
    }


@pytest.mark.parametrize("escape", ["\\", '"'])
@pytest.mark.parametrize(
    "header, single_file", [(True, False), (True, True), (False, False)]
)
def test_change_files_round_trip_arbitrary_text(
    spark, table, tmp_path, escape, header, single_file
):
    # Synthetic fuzz input, deliberately full of special characters.
    rng, alphabet = random.Random(0), "\"\\,\n\r a#\t'é😀\u2028\x85\ufeff\x00"
    rows = [("\ufeffmark", "#", "\r"), (None, None, None), ("a", "b", "c")] + [
        tuple("".join(rng.choices(alphabet, k=rng.randrange(5))) for _ in range(3))
        for _ in range(5000)
    ]
    csv = CsvFormat(header=header, escape=escape, single_file=single_file)
    feed = Feed(
        "text", Layout(["a", "b", "c"], ["a"]), FeedPaths.under(str(tmp_path)), csv
    )
    capture = Capture(spark, feed)
    capture.run(table("a string, b string, c string", rows))
    expected = [("I", *(value or None for value in row)) for row in rows]
    assert bag(capture.store.change_files().read()) == bag(expected)
    assert capture.store.change_files().count_class("I") == len(rows)


def test_single_file_output_contains_all_partitions_and_one_header(spark, tmp_path):
    csv = CsvFormat(single_file=True)
    feed = Feed(
        "keys", Layout(["id", "v"], ["id"]), FeedPaths.under(str(tmp_path)), csv
    )
    Capture(spark, feed).run(
        spark.range(9_000, numPartitions=40).selectExpr("id", "'x' AS v")
    )
    header, *records = (
        (tmp_path / "outbox/000001/changes_inserted.csv").read_text().splitlines()
    )
    assert header == "id,v" and sorted(records) == sorted(
        f"{n},x" for n in range(9_000)
    )


def test_rows_are_serialized_before_shuffle_to_single_partition(
    spark, tmp_path, monkeypatch
):
    extract_df = spark.range(1).selectExpr("CAST(NULL AS string) AS k")
    plans = []
    original_repartition = type(extract_df).repartitionById

    def repartition_spy(df, *args):
        plans.append(get_physical_plan(df))
        return original_repartition(df, *args)

    monkeypatch.setattr(type(extract_df), "repartitionById", repartition_spy)
    paths = FeedPaths.under(str(tmp_path))
    csv = CsvFormat(single_file=True)
    Capture(spark, Feed("keys", Layout(["k"], ["k"]), paths, csv)).run(extract_df)
    assert (tmp_path / "outbox/000001/changes_inserted.csv").read_text() == '"k"\n""\n'
    assert "to_csv" in plans[-1]


def test_single_column_null_record_is_preserved(spark, table, tmp_path):
    capture = Capture(
        spark, Feed("keys", Layout(["k"], ["k"]), FeedPaths.under(str(tmp_path)))
    )
    capture.run(table("k string", [("a",), (None,), (" ",)]))
    assert bag(capture.store.change_files().read()) == bag(
        [("I", "a"), ("I", None), ("I", " ")]
    )


@pytest.mark.parametrize("multi_line", [False, True])
@pytest.mark.parametrize(
    "text",
    [
        "b,x,a\n2,9,1\n",
        "\ufeffa,b\r\n1,2\r\n",
        "a,b\n\n1,2",
        "\na,b\n1,2",
        "a,x.y `z`,b\n1,9,2",
        "a,B,b\n1,9,2",
        "a,x,b,x,\n1,8,2,9,\n",
    ],
)
def test_columns_are_resolved_by_name(spark, tmp_path, text, multi_line):
    (tmp_path / "in.csv").write_bytes(text.encode())
    df = read_csv(spark, str(tmp_path), CsvFormat(multi_line=multi_line), ["a", "b"])
    assert bag(df) == bag([("1", "2")])


@pytest.mark.parametrize("multi_line", [False, True])
@pytest.mark.parametrize("text", ["a\n1\n", "a,B\n1,2\n", "a,b,b\n1,2,3\n", ""])
def test_header_with_missing_or_duplicate_columns_is_rejected(
    spark, tmp_path, text, multi_line
):
    (tmp_path / "in.csv").write_text(text)
    with pytest.raises(ExtractError):
        read_csv(spark, str(tmp_path), CsvFormat(multi_line=multi_line), ["a", "b"])


@pytest.mark.parametrize("multi_line", [False, True])
def test_column_order_is_resolved_per_file(spark, tmp_path, multi_line):
    (tmp_path / "1.csv").write_text("a,b\n1,2\n")
    (tmp_path / "2 [x] 5%.csv").write_text("b,a\r\n2,1\r\n")
    (tmp_path / "3.csv.gz").write_bytes(gzip.compress(b"x,b,a\n9,2,1\n"))
    (tmp_path / "4.csv").touch()
    df = read_csv(spark, str(tmp_path), CsvFormat(multi_line=multi_line), ["a", "b"])
    assert bag(df) == bag([("1", "2")] * 3)


def test_headerless_read_pads_short_rows_and_truncates_long_rows(spark, tmp_path):
    (tmp_path / "in.csv").write_text('01\nnull, x ,3\n"",\n')
    df = read_csv(spark, str(tmp_path), CsvFormat(header=False), ["a", "b"])
    assert bag(df) == bag([("01", None), ("null", " x "), (None, None)])


def test_rejected_raw_files_include_reason(table):
    lines = [(1, 1, "b,a,c"), (2, 1, "a,a"), (3, 1, 'a,"b'), (4, 2, "a,b")]
    schema = "file_id bigint, line_no bigint, line_text string, has_header boolean"
    rejected_df = rejected_files(
        table(schema, [(*line, True) for line in lines]), ["a", "b"]
    )
    assert sorted(map(tuple, rejected_df.collect())) == [
        (2, "rejected", ["b"], ["a"], 0),
        (3, "malformed", None, None, None),
        (4, "absent", None, None, None),
    ]


def test_cli_writes_one_file_per_change_type(spark, tmp_path, capsys):
    for name, text in {
        "feed.yaml": CONFIG,
        "spring.csv": INITIAL_EXTRACT,
        "summer.csv": UPDATED_EXTRACT,
    }.items():
        (tmp_path / name).write_text(text)

    def run_cli(*args):
        return cli.main(
            [f"{tmp_path}/feed.yaml", *args, "--base-dir", str(tmp_path)], spark
        )

    assert run_cli(f"{tmp_path}/spring.csv") == 0
    assert read_files(tmp_path / "out") == {
        "seeds_inserted.csv": INITIAL_EXTRACT + "\n"
    }
    assert run_cli(f"{tmp_path}/summer.csv") == cli.EXIT_REFUSED
    assert "earlier run" in capsys.readouterr().err

    (tmp_path / "out").rename(tmp_path / "collected")
    assert run_cli(f"{tmp_path}/summer.csv") == 0
    assert json.loads(capsys.readouterr().out)["unchanged"] == 1
    assert read_files(tmp_path / "out") == {
        "seeds_inserted.csv": HEADER + "01X,Rue,\n",
        "seeds_updated.csv": HEADER + '008,"Leek, winter",3\n',
        "seeds_deleted.csv": HEADER + "009,Pea,1\n",
    }

    (tmp_path / "out").rename(tmp_path / "collected again")
    assert run_cli("--roll-back") == 0
    assert read_files(tmp_path / "out")["seeds_updated.csv"] == HEADER + "008,Leek,2\n"


@pytest.mark.parametrize("arguments", [[], ["feed.yaml"]])
def test_missing_arguments_print_usage(arguments, capsys):
    assert cli.main(arguments) == cli.EXIT_USAGE
    assert capsys.readouterr().out.startswith("usage:")


def test_module_entry_point_uses_feed_name_as_spark_app_name(tmp_path, monkeypatch):
    (tmp_path / "feed.yaml").write_text(CONFIG)
    (tmp_path / "spring.csv").write_text(INITIAL_EXTRACT)
    (tmp_path / "events").mkdir()
    options = {"enabled": "true", "dir": f"{tmp_path}/events", "compress": "false"}
    confs = " ".join(
        f"--conf spark.eventLog.{name}={value}" for name, value in options.items()
    )
    confs += " --conf spark.ui.enabled=false"
    monkeypatch.setenv("PYSPARK_SUBMIT_ARGS", f"{confs} pyspark-shell")
    monkeypatch.setenv("PYTHONPATH", str(Path(cli.__file__).parents[1]))
    command = [sys.executable, "-m", "snapwake", "feed.yaml", "spring.csv"]
    subprocess.run(command, cwd=tmp_path, check=True, capture_output=True, timeout=300)
    assert list(read_files(tmp_path / "out")) == ["seeds_inserted.csv"]
    logs = [path.read_text() for path in (tmp_path / "events").rglob("events_*")]
    assert any('"App Name":"seed shop"' in log for log in logs)
