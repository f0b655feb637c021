"""Tests for chat rendering, validation and lossless round trips. All turns are synthetic."""

import hashlib
import random
from dataclasses import replace
from itertools import groupby

import pytest

from snapwake.llm import chat
from snapwake.llm.chat import format_chats, parse_turn
from snapwake.llm.chat_templates import INSTRUCTION_TEMPLATE, ChatTemplate, RoleFormat
from tests.llm.corpus import LONG_TEXT
from tests.support import bag

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
DIGEST_COLUMNS = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"]


def expected_digests(rows):
    def sort_key(row):
        return (
            row[0] is None,
            row[0],
            row[1] is None,
            row[1],
            row[2] or "",
            row[3] or "",
        )

    for conv_id, turns in groupby(sorted(rows, key=sort_key), lambda row: row[0]):
        messages = [(role or "", text or "") for _, _, role, text in turns]
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        loss_text = "".join(text for role, text in messages if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        yield conv_id, len(messages), digests[0], len(loss_text), digests[1]


def test_renders_segments_with_loss_flags(table):
    rows = [(1, 0, "user", "Hi </s>"), (1, 1, "assistant", "a\\b")]
    rendered = format_chats(table(TURNS_SCHEMA, rows)).turns.orderBy("turn").collect()
    assert [tuple(segment) for row in rendered for segment in row.segments] == [
        ("[INST] ", False),
        ("Hi <\\/s>", False),
        (" [/INST]", False),
        ("<s>", False),
        ("a\\\\b", True),
        ("</s>", False),
    ]


def test_text_and_role_cannot_inject_control_strings(table):
    controls = INSTRUCTION_TEMPLATE.control_strings
    rng = random.Random(0)
    parts = [*controls, *"<[/\\s>\n$😀 ", "INST]", "<SYS>>"]

    def random_text():
        return "".join(rng.choices(parts, k=rng.randrange(8)))

    rows = [
        (0, n, rng.choice(["user", "assistant", random_text()]), random_text())
        for n in range(3000)
    ]
    for row in format_chats(table(TURNS_SCHEMA, rows)).turns.collect():
        assert not any(control in row.segments[1].text for control in controls)
        formatted = "".join(segment.text for segment in row.segments)
        assert parse_turn(formatted, INSTRUCTION_TEMPLATE) == (row.role, row.text)


@pytest.mark.parametrize("stretch", [2, 4096])
def test_state_machine_reports_first_fault(table, monkeypatch, stretch):
    monkeypatch.setattr(chat, "TURNS_PER_STRETCH", stretch)
    roles = {
        "s": "system",
        "u": "user",
        "a": "assistant",
        "t": "tool",
        "?": "guest",
        "-": None,
    }
    faults = {
        "ua": None,
        "suataua": None,
        "su": "unfinished",
        "au": "out_of_order",
        "uaua" * 3 + "aua": "out_of_order",
        "uasua": "out_of_order",
        "uu?": "out_of_order",
        "u?uu": "unknown_role",
        "u-": "unknown_role",
    }
    rows = [
        (conv_id, 3 * turn - 4, roles[role_code], "")
        for conv_id, role_codes in enumerate(faults)
        for turn, role_code in enumerate(role_codes)
    ]
    chats = format_chats(table(TURNS_SCHEMA, rows[::-1]))
    expected = [(n, fault is None, fault) for n, fault in enumerate(faults.values())]
    assert bag(chats.verdicts) == bag(expected)
    assert {row.conv_id for row in chats.valid_turns().collect()} == {0, 1}


def test_supports_custom_template(table):
    template = ChatTemplate(
        roles={
            "q": RoleFormat("<q>", "<end>"),
            "a": RoleFormat("<a>", "<end>", True, True),
        },
        transitions={"new": {"q": "open"}, "open": {"a": "done"}, "done": {}},
        start="new",
        accepting=frozenset({"done"}),
    )
    rows = [
        (conv_id, n, "qa"[n % 2], "x") for conv_id in (2, 4) for n in range(conv_id)
    ]
    audit = format_chats(table(TURNS_SCHEMA, rows), template).audit()
    actual = audit.select("conv_id", "loss_chars", "formatted_chars", "valid")
    assert bag(actual) == bag([(2, 6, 18, True), (4, 12, 36, False)])
    with pytest.raises(ValueError, match="states"):
        replace(template, start="nowhere")


def test_dataset_conversations_round_trip_losslessly(given):
    turns = given("conversations")
    expected = list(expected_digests(turns.collect()))
    assert bag(format_chats(turns).audit().select(DIGEST_COLUMNS)) == bag(expected)


def test_handles_edge_case_rows(table, with_clashes):
    rows = [(1, 0, "user", None), (1, 1, "assistant", ""), (2, 0, None, "who")]
    rows += [
        (3, 0, "user", "b"),
        (3, 0, "user", "a"),
        (3, 0, "user", "a"),
        (4, None, "user", "x"),
    ]
    rows += [
        (4, 7, "user", "y"),
        (None, 0, "user", "?"),
        (None, 1, "assistant", LONG_TEXT),
    ]
    rows += [(5, n, ("user", "assistant")[n % 2], str(n)) for n in range(30_000)]
    audit = format_chats(with_clashes(table(TURNS_SCHEMA, rows))).audit().collect()
    assert bag([row[:5] for row in audit]) == bag(list(expected_digests(rows)))
    faults = {2: "unknown_role", 3: "ambiguous_turn", 4: "ambiguous_turn"}
    assert {row.conv_id: row.fault for row in audit if not row.valid} == faults


def test_handles_empty_input(table):
    assert format_chats(table(TURNS_SCHEMA, [])).audit().collect() == []
