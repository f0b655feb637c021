"""End-to-end CLI tests for malformed input, state tables and retention.

The input files are hand-written, and the malformed lines are synthetic.
"""

import json
import re
import shutil
import uuid
from itertools import count
from pathlib import Path
from urllib.parse import urlsplit

import pytest

from snapwake import Capture, cli, load_feed, roll_back
from snapwake.errors import StateError
from snapwake.sources.files import HadoopFileSystems
from snapwake.sources.table_store import CsvTableStore
from tests.support import bag, get_physical_plan

CONFIG = """
name: seed shop
columnHeaders: true
currentTablePath: lake/now
newTablePath: lake/next
outputCSVPathPrefix: out/{run}/seeds
columnsMetadata: [{name: id, key: true}, {name: plant}]
"""
INITIAL_EXTRACT = b"id,plant\n1,Kale\n2,Leek\n3,Pea\n4,Rue\n"
UPDATED_EXTRACT = b"id,plant\n1,Kale\n2,Chard\n3,Pea\n5,Dill\n"
EXPECTED_CHANGES = bag([("U", "2", "Chard"), ("D", "4", "Rue"), ("I", "5", "Dill")])


class FeedCliHarness:
    """Set up a feed in a directory and run it through the CLI."""

    def __init__(self, spark, folder, capsys, settings):
        self._spark = spark
        self._folder = folder
        self._capsys = capsys
        extra_config = "".join(f"{name}: {value}\n" for name, value in settings.items())
        (folder / "feed.yaml").write_text(CONFIG + extra_config)
        self.capture = Capture(spark, load_feed(folder / "feed.yaml", str(folder)))

    def deliver(self, *contents):
        input_dir = self._folder / uuid.uuid4().hex
        input_dir.mkdir()
        for index, content in enumerate(contents):
            (input_dir / f"part{index}.csv").write_bytes(content)
        return str(input_dir)

    def call(self, *args, status=0):
        """Run the CLI, check its exit status and return the JSON report, or stderr on failure."""
        argv = [f"{self._folder}/feed.yaml", *args, "--base-dir", str(self._folder)]
        assert cli.main(argv, self._spark) == status
        output = self._capsys.readouterr()
        return output.err if status else json.loads(output.out)

    def run(self, *contents, status=0):
        return self.call(self.deliver(*contents), status=status)

    def changes(self):
        return bag(self.capture.store.change_files().read())


@pytest.fixture
def shop_with(spark, tmp_path_factory, capsys):
    return lambda **settings: FeedCliHarness(
        spark, tmp_path_factory.mktemp("shop"), capsys, settings
    )


def parse_records(content):
    return bag([line.split(",") for line in content.decode().splitlines()[1:]])


@pytest.mark.parametrize("malformed", ["tolerate", "refuse"])
def test_embedded_line_endings_are_preserved_and_compared(shop_with, malformed):
    harness = shop_with(multiLine=True, malformedRecords=malformed, quoteEscape="'\"'")
    harness.run(b'id,plant\r\n1,"a\r\n\r\nb"\r\n2,"c\rd ""e"""\r\n')
    assert bag(harness.capture.state()) == bag([("1", "a\r\n\r\nb"), ("2", 'c\rd "e"')])
    harness.run(b'id,plant\r\n1,"a\n\r\nb"\r\n', b'plant,id\n"c\rd ""e""",2')
    assert harness.changes() == bag([("U", "1", "a\n\r\nb")])


def test_missing_column_error_includes_file_name(shop_with):
    stderr = shop_with().run(
        INITIAL_EXTRACT, b"id,herb\n9,Mint\n", status=cli.EXIT_REFUSED
    )
    assert "part1.csv lacks the columns ['plant']" in stderr


@pytest.mark.parametrize("multi_line", [False, True])
def test_unclosed_quote_is_rejected_and_state_is_unchanged(
    spark, shop_with, multi_line
):
    harness = shop_with(multiLine=multi_line, malformedRecords="refuse")
    harness.run(INITIAL_EXTRACT)
    stderr = harness.run(
        INITIAL_EXTRACT.replace(b"Kale", b'"Kale'), status=cli.EXIT_REFUSED
    )
    assert "part0.csv is damaged (malformed)" in stderr
    bad_lines_df = spark.read.parquet(f"{stderr.split()[-1]}/bad_lines")
    assert bag(bad_lines_df.select("line_text")) == bag([('1,"Kale',)])
    assert bag(harness.capture.state()) == parse_records(INITIAL_EXTRACT)


@pytest.mark.parametrize("multi_line", [False, True])
def test_quarantined_lines_cause_no_deletes_or_lost_records(
    spark, shop_with, multi_line
):
    harness = shop_with(multiLine=multi_line, malformedRecords="quarantine")
    assert "quarantine" not in harness.run(INITIAL_EXTRACT + b"6,Sage\n7,Yam\n")
    malformed_extract = b'\xef\xbb\xbfid,plant\n1,"Kale\n2,Chard\n  \n3\n6,Sage,\n'
    report = harness.run(malformed_extract, b"id,herb\n4,Rue")
    assert report["held"] == 4
    assert harness.changes() == bag([("U", "2", "Chard"), ("D", "7", "Yam")])

    bad_lines = spark.read.parquet(f"{report['quarantine']}/bad_lines").collect()
    assert sorted(
        (Path(row.file).name, row.line_text, row.reason) for row in bad_lines
    ) == [
        ("part0.csv", '1,"Kale', "malformed"),
        ("part0.csv", "3", "short"),
        ("part0.csv", "6,Sage,", "long"),
        ("part1.csv", "4,Rue", "no_header"),
    ]
    [rejected] = spark.read.parquet(f"{report['quarantine']}/rejected_files").collect()
    assert rejected.file.endswith("part1.csv") and "plant" in rejected.fault


def test_rejected_run_writes_full_duplicate_key_report(spark, shop_with):
    extract = "id,plant\n" + "".join(f"{n % 50},Kale\n" for n in range(100))
    stderr = shop_with(duplicateKeys="refuse").run(
        extract.encode(), status=cli.EXIT_REFUSED
    )
    assert spark.read.parquet(stderr.split()[-1]).count() == 50


def test_state_table_survives_catalog_loss_and_is_not_shuffled(
    spark, shop_with, monkeypatch
):
    def publish_spy(store, outcome, run):
        plans.append(get_physical_plan(outcome))
        return original_publish(store, outcome, run)

    table_name = f"t{uuid.uuid4().hex}"
    harness = shop_with(stateTable=table_name, stateBuckets=2)
    harness.run(INITIAL_EXTRACT)
    for entry in spark.catalog.listTables(pattern=f"{table_name}_*"):
        spark.sql(
            f"DROP {'VIEW' if entry.tableType == 'VIEW' else 'TABLE'} {entry.name}"
        )

    plans = []
    original_publish = CsvTableStore.publish
    monkeypatch.setattr(CsvTableStore, "publish", publish_spy)
    harness.run(UPDATED_EXTRACT)
    assert harness.changes() == EXPECTED_CHANGES
    assert bag(
        spark.table(f"{table_name}_state").select("PCPid", "PCPplant")
    ) == parse_records(UPDATED_EXTRACT)
    # Only the extract is shuffled. It has already been parsed, so the plan has no CSV scan.
    assert len(re.findall(r"\bExchange ", plans[0])) == 1
    assert "Bucketed: true" in plans[0] and "FileScan csv" not in plans[0]


def test_state_table_recovers_from_renames_interrupted_after_copy(
    shop_with, monkeypatch
):
    def interrupted_move(fs, source, target):
        if next(move_counter) != fail_at:
            return original_move(fs, source, target)
        source, target = (Path(urlsplit(path).path) for path in (source, target))
        target.parent.mkdir(parents=True, exist_ok=True)
        target.mkdir() if source.is_dir() else shutil.copy(source, target)
        raise InterruptedError

    original_move = HadoopFileSystems.move
    # Move order: three staged outputs, the pending commit, three published files, the log entry.
    for fail_at in (0, 3, 4, 7):
        harness = shop_with(
            stateTable=f"t{uuid.uuid4().hex}", stateBuckets=1, singleFile=False
        )
        harness.run(INITIAL_EXTRACT)
        extract_path, move_counter = harness.deliver(UPDATED_EXTRACT), count()
        with monkeypatch.context() as patch:
            patch.setattr(HadoopFileSystems, "move", interrupted_move)
            harness.call(extract_path, status=cli.EXIT_STOPPED)
        assert bag(harness.capture.state()) == parse_records(
            UPDATED_EXTRACT if fail_at == 7 else INITIAL_EXTRACT
        )
        assert harness.call(extract_path)["run"] == 2
        assert harness.changes() == EXPECTED_CHANGES
        assert bag(harness.capture.state()) == parse_records(UPDATED_EXTRACT)


def test_expired_states_from_earlier_applications_are_listed_but_not_deleted(shop_with):
    harness = shop_with(keepRuns=1)
    for content in (INITIAL_EXTRACT, UPDATED_EXTRACT, INITIAL_EXTRACT, UPDATED_EXTRACT):
        harness.run(content)
    expired_paths = [
        Path(urlsplit(path).path) for path in harness.call("--expired")["expired"]
    ]
    expired_states = [(int(path.parent.name[:6]), path.name) for path in expired_paths]
    assert expired_states == [(2, "replaced"), (2, "deleted"), (3, "replaced")]

    for path in expired_paths:
        shutil.rmtree(path)
    assert harness.call("--expired")["expired"] == []
    assert harness.call("--roll-back")["undone"] == 3
    assert bag(harness.capture.state()) == parse_records(INITIAL_EXTRACT)
    assert "cleared away" in harness.call("--roll-back", status=cli.EXIT_REFUSED)


@pytest.mark.parametrize("keep, left", [(0, [1, 4]), (1, [1, 3, 4])])
def test_retention_deletes_only_states_written_by_current_application(
    shop_with, keep, left
):
    harness = shop_with(keepRuns=keep, duplicateKeys="trustUnique")
    harness.run(INITIAL_EXTRACT)
    capture = harness.capture
    for content in (UPDATED_EXTRACT, INITIAL_EXTRACT, UPDATED_EXTRACT):
        capture.run(harness.deliver(content))
    assert [state.record.run_no for state in capture.store.stored_states()] == left
    assert bag(capture.store.change_files(2).read()) == EXPECTED_CHANGES
    for _ in range(keep):
        roll_back(capture.feed, capture.store)
    with pytest.raises(StateError, match="cleared away"):
        roll_back(capture.feed, capture.store)


def test_old_state_tables_are_listed_as_expired(shop_with):
    harness = shop_with(stateTable=f"t{uuid.uuid4().hex}", stateBuckets=1, keepRuns=0)
    for content in (INITIAL_EXTRACT, UPDATED_EXTRACT):
        harness.run(content)
    [expired_path] = harness.call("--expired")["expired"]
    assert "/000001-" in expired_path
