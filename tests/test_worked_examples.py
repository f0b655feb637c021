"""Test jobs on small synthetic datasets against manually calculated results."""

from datetime import UTC, datetime, time

import pytest

from snapwake.booktrade import consumers, diffs, history, intake
from tests.awkward_tables import write_tables
from tests.support import bag, day


def noon_timestamp(day_number):
    return datetime.combine(day(day_number), time(12), UTC)


# One seller's offers on days 1, 2, 3 and 8 as (sku, price, note). The day number is also the
# file ID. The day 2 file arrives one day late, and the day 8 file is missing from the delivery log.
OFFERS = {
    1: [("a", "$1", "first"), ("b", "$5", "first")],
    2: [("a", "$2", "second"), ("b", "$5", "second"), (None, "$0", None)],
    3: [("a", "$9", "superseded"), ("a", "$3", "third"), ("b", "$5", "third")],
    8: [("b", "$6", "last"), ("c", "$7", "last")],
}
DELIVERIES = [(1, 1, 2), (2, 3, 4), (3, 3, 2), (4, 4, 1), (5, 4, None)]

# Each edition's (weight, subjects) in the old and new snapshots.
EDITIONS = {
    1: [(0.5, ["x", "y"]), (0.5000004, ["y", "x"])],
    2: [(0.5, ["x"]), (0.51, ["x", "x"])],
    3: [(float("nan"), None), (float("nan"), [])],
    4: [(1.0, []), None],
    5: [None, (1.0, [])],
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    offer_rows = [
        (day_number, *offer)
        for day_number, offers in OFFERS.items()
        for offer in offers
    ]
    tables = {
        "offer_extracts": [
            (load_seq, day_number, day(day_number), 7, sku, None, price, "1", note)
            for load_seq, (day_number, sku, price, note) in enumerate(offer_rows)
        ],
        "offer_deliveries": [
            (file_id, 7, day(file_id), noon_timestamp(arrival_day), declared_rows)
            for file_id, arrival_day, declared_rows in DELIVERIES
        ],
        "edition_extracts": [
            (
                edition_id,
                day(day_number),
                None,
                None,
                None,
                snapshot[0],
                None,
                snapshot[1],
                None,
                None,
                None,
            )
            for edition_id, snapshots in EDITIONS.items()
            for day_number, snapshot in enumerate(snapshots, 1)
            if snapshot
        ],
        "catalog_old": [("1", "", "", "P", "$1", "1"), ("2", "", "", "P", "$1", "1")],
        "catalog_new": [("1", "", "", "Q", "$1", "2"), ("2", "", "", "P", "$2", "1")],
        "catalog_patches": [
            (1, noon_timestamp(2), "U", "1", "", "", "P", "$3", "2"),
            (2, noon_timestamp(1), "D", "1", None, None, None, None, None),
            (3, noon_timestamp(1), "U", "2", "", "", "P", None, "1"),
        ],
    }
    return write_tables(tmp_path_factory.mktemp("tables"), tables)


EXPECTED = {
    consumers.three_way_conflicts: [
        ("1", "publisher", "P", "Q", "P", "extract", "Q"),
        ("1", "price", "$1", "$1", "$3", "patch", "$3"),
        ("1", "qty_in_stock", "1", "2", "2", "both", "2"),
        ("2", "price", "$1", "$2", None, "conflict", "$1"),
    ],
    diffs.typed_nested_diff: [
        (2, "U", "weight_kg,subjects"),
        (3, "U", "subjects"),
        (4, "D", None),
        (5, "I", None),
    ],
    history.late_delivery_restatement: [
        (day(2), 7, "a", "D", "U"),
        (day(2), 7, "b", "D", "N"),
        (day(3), 7, "a", "I", "U"),
        (day(3), 7, "b", "I", "N"),
    ],
    history.top_changing_offers: [(7, 1, "a", 2, 3), (7, 2, "b", 1, 4)],
    history.state_as_of: [
        (day(3), 7, "a", day(3), "$3", "1", "third"),
        (day(3), 7, "b", day(1), "$5", "1", "first"),
        (day(7), 7, "a", day(3), "$3", "1", "third"),
        (day(7), 7, "b", day(1), "$5", "1", "first"),
        (day(10), 7, "b", day(8), "$6", "1", "last"),
        (day(10), 7, "c", day(8), "$7", "1", "last"),
    ],
    intake.delivery_reconciliation: [
        (1, 2, 2, "complete", 0),
        (2, 3, 4, "short", 1),
        (3, 3, 2, "surplus", 0),
        (4, 0, 1, "lost", 0),
        (5, 0, None, "undeclared", 0),
        (8, 2, None, "unlogged", None),
    ],
}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job_returns_expected_rows(spark, data_dir, job):
    assert bag(job(spark, data_dir)) == bag(EXPECTED[job])
