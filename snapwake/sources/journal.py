"""Write-ahead log for publishing several staged folders in one crash-safe commit.

A writer first writes all its Spark output to staging paths. It then logs the renames that make the
result visible and applies them. If it crashes before the log entry is written, nothing is
published; if it crashes later, the next writer completes the renames. Replaced data is archived in
the table's history folder:

    <table>.history/pending-000008.json   the commit in progress
    <table>.history/log/000007.json       completed commits
    <table>.history/000007-<id>/replaced  data replaced by commit 7

A table supports one writer at a time and requires atomic renames, unless commits only use `release`
to move files. The table's owner may delete the archives of completed commits, after which those
commits can no longer be rolled back.
"""

from __future__ import annotations

import logging
from bisect import bisect_left
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

from snapwake.errors import StateError
from snapwake.sources.files import HadoopFileSystems, TempFolder

log = logging.getLogger(__name__)

StepListener = Callable[[str], None]


def interrupt_at(failure_step: str | None) -> StepListener:
    """Return a fault-injection listener that interrupts publishing at `failure_step`."""

    def on_step(step: str) -> None:
        if step == failure_step:
            raise InterruptedError(step)

    return on_step


@dataclass
class Commit:
    """The planned renames of one publication, with a folder for staged and archived data."""

    number: int
    name: str
    folder: str
    actions: list[dict] = field(default_factory=list)

    def place(self, source: str, target: str) -> None:
        """Plan to move staged output to its final path."""
        self.actions.append({"do": "place", "source": source, "target": target})

    def release(self, source: str, target: str) -> None:
        """Like `place`, for one file and an unused path. Safe with copy-and-delete renames."""
        self.actions.append({"do": "release", "source": source, "target": target})

    def set_aside(self, path: str, name: str) -> None:
        """Plan to archive the current contents of `path` under `name` in this commit's folder."""
        self.actions.append(
            {"do": "set_aside", "source": path, "target": f"{self.folder}/{name}"}
        )

    def archives(self, name: str) -> bool:
        """Return whether this commit archives data under `name`."""
        targets = (
            action["target"] for action in self.actions if action["do"] == "set_aside"
        )
        return any(target.endswith(f"/{self.name}/{name}") for target in targets)

    def mark(self, step: str) -> None:
        """Add a named step marker that is reached once all preceding actions complete."""
        self.actions.append({"do": "mark", "step": step})


class Journal:
    """The commit log of one table. `on_step` is called as each step marker is reached."""

    def __init__(
        self,
        files: HadoopFileSystems,
        table_path: str,
        on_step: StepListener | None = None,
    ):
        self.folder = f"{table_path}.history"
        self._files = files
        self._on_step = on_step
        self._own_folders: dict[str, TempFolder] = {}

    def last_number(self) -> int:
        """Return the number of the last completed commit, or 0 if there is none.

        Numbers are contiguous, so exponential search needs few probes even for long-running streams.
        """

        def is_unused(number: int) -> bool:
            return not self._files.exists(self._log_entry(number))

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_unused
        )

    def finished(self, number: int) -> Commit:
        """Load a completed commit, resolving its folder against this history, which may be a copy."""
        entry = self._files.read_json(self._log_entry(number))
        if entry is None:
            raise StateError(
                f"the record of a commit is missing: {self._log_entry(number)}"
            )
        return Commit(**(entry | {"folder": f"{self.folder}/{entry['name']}"}))

    def remaining(self) -> list[Commit]:
        """Return the completed commits whose folders still exist, oldest first."""
        names = set(self._files.names(self.folder))
        last_number = self.last_number()
        prefixes = {name.partition("-")[0] for name in names}
        numbers = sorted(int(prefix) for prefix in prefixes if prefix.isdecimal())
        commits = (
            self.finished(number) for number in numbers if 0 < number <= last_number
        )
        return [commit for commit in commits if commit.name in names]

    def own_folder(self, commit_name: str | None) -> TempFolder | None:
        """Return a commit's folder if this journal instance created it, otherwise None."""
        return self._own_folders.get(commit_name)

    def require_settled(self) -> None:
        """Raise if a commit is pending, since the table may be missing or incomplete."""
        pending_path = self._pending(self.last_number() + 1)
        if self._files.exists(pending_path):
            raise StateError(
                f"a publication is under way or was interrupted: {pending_path}"
            )

    def recover(self) -> Commit | None:
        """Complete and return the pending commit left by an earlier writer, if any."""
        entry = self._files.read_json(self._pending(self.last_number() + 1))
        if entry is None:
            return None
        commit = Commit(**entry)
        log.warning("finishing the interrupted commit %s", commit.folder)
        self._carry_out(commit)
        return commit

    @contextmanager
    def commit(self) -> Iterator[Commit]:
        """Yield a new commit to add actions to, and apply it unless the block raises."""
        self.require_settled()
        number = self.last_number() + 1
        commit_folder = TempFolder(self._files, self.folder, f"{number:06d}")
        commit = Commit(number, commit_folder.name, commit_folder.path)
        try:
            yield commit
            self.require_settled()
            if self.last_number() >= number:
                raise StateError(
                    f"another writer has published in the meantime: {self.folder}"
                )
        except BaseException:
            commit_folder.remove()
            raise
        self._own_folders[commit.name] = commit_folder
        staging_path = f"{commit.folder}/commit.json"
        self._files.write_json(staging_path, asdict(commit))
        self._files.move(staging_path, self._pending(number))
        self._carry_out(commit)

    def _carry_out(self, commit: Commit) -> None:
        for action in commit.actions:
            if action["do"] == "mark":
                log.info("%s: %s", commit.folder, action["step"])
                if self._on_step:
                    self._on_step(action["step"])
            elif not self._is_done(action):
                self._files.move(action["source"], action["target"])
        self._files.move(self._pending(commit.number), self._log_entry(commit.number))

    def _pending(self, number: int) -> str:
        """Return the pending entry's path, numbered so a logged but undeleted entry is ignored."""
        return f"{self.folder}/pending-{number:06d}.json"

    def _log_entry(self, number: int) -> str:
        return f"{self.folder}/log/{number:06d}.json"

    def _is_done(self, action: dict) -> bool:
        """Return whether an action has already been applied.

        Later actions can reuse a published path, so only the staging or archive path is reliable,
        except for `release`, whose target is always a new path.
        """
        if action["do"] == "set_aside":
            return self._files.exists(action["target"])
        if action["do"] == "release" and self._files.exists(action["target"]):
            return True
        return not self._files.exists(action["source"])
