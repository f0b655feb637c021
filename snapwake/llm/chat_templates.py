"""Declarative chat templates: role delimiters, loss masking and allowed turn order."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class RoleFormat:
    """A role's delimiters, and whether its text and closing delimiter are included in the loss."""

    opening: str
    closing: str
    learn_text: bool = False
    learn_closing: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Per-role formats and a finite-state machine that defines the valid turn order.

    `transitions[state][role]` is the next state after a turn by `role` in `state`. A conversation
    begins in `start` and must end in an `accepting` state. A turn whose role has no format falls
    back to `other`, with the role name and `name_end` inserted before its text.
    """

    roles: Mapping[str, RoleFormat]
    transitions: Mapping[str, Mapping[str, str]]
    start: str
    accepting: frozenset[str]
    other: RoleFormat = RoleFormat("[ROLE]", "[/TURN]")
    name_end: str = "[/ROLE]"

    def __post_init__(self):
        edges = [
            edge for outgoing in self.transitions.values() for edge in outgoing.items()
        ]
        if unknown := {role for role, _ in edges} - set(self.roles):
            raise ValueError(f"roles without a format: {sorted(unknown)}")
        states = {self.start, *self.accepting, *(state for _, state in edges)}
        if unknown := states - set(self.transitions):
            raise ValueError(f"states without transitions: {sorted(unknown)}")
        if any(len(control) < 2 or "\\" in control for control in self.control_strings):
            raise ValueError(
                "a control string needs two characters and may hold no backslash"
            )
        openings = sorted(fmt.opening for fmt in (*self.roles.values(), self.other))
        if any(
            current.startswith(previous)
            for previous, current in zip(openings, openings[1:])
        ):
            raise ValueError("no role's opening may begin with that of another")

    @property
    def control_strings(self) -> list[str]:
        """The whitespace-stripped delimiters, which must never appear unescaped in turn text."""
        formats = (*self.roles.values(), self.other)
        delimiters = [
            delimiter for fmt in formats for delimiter in (fmt.opening, fmt.closing)
        ]
        return sorted({delimiter.strip() for delimiter in (*delimiters, self.name_end)})


# An optional system turn, then alternating user and assistant turns. The assistant may call tools.
INSTRUCTION_TEMPLATE = ChatTemplate(
    roles={
        "system": RoleFormat("<<SYS>>\n", "\n<</SYS>>\n"),
        "user": RoleFormat("[INST] ", " [/INST]"),
        "assistant": RoleFormat("<s>", "</s>", learn_text=True),
        "tool": RoleFormat("[TOOL] ", " [/TOOL]"),
    },
    transitions={
        "opened": {"system": "briefed", "user": "asked"},
        "briefed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked", "tool": "asked"},
    },
    start="opened",
    accepting=frozenset({"answered"}),
)
