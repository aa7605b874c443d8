"""Reference conversation repair, using exhaustive search or dynamic programming over full edit paths."""

from __future__ import annotations

import re
from hashlib import sha256
from itertools import product

WHITE_SPACE = " \t\n\x0b\x0c\r"


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def find_faults(rows) -> list[str | None]:
    seen, faults = set(), []
    for _, role, text in rows:
        trimmed = (text or "").rstrip(WHITE_SPACE)
        is_duplicate = (role, text) in seen
        faults.append(
            "blank"
            if not trimmed
            else (
                "duplicate"
                if is_duplicate
                else None if trimmed[-1] in ".!?" else "truncated"
            )
        )
        seen.add((role, text))
    return faults


def apply_edits(
    path: tuple, edits: str, row: tuple = (), fault: str | None = None
) -> tuple | None:
    """Extend a (cost, edits, `role:text` lines) path with `edits`, or return None if they are invalid."""
    cost, previous_edits, lines = path
    for edit in edits:
        next_role = "assistant" if lines and lines[-1][0] == "u" else "user"
        if edit == "I":
            cost, lines = cost + 3, [*lines, f"{next_role}:"]
        elif edit == "D":
            cost += 4
        elif fault in ("blank", "duplicate"):
            return None
        else:
            cost += 3 * (edit == "R") + 3 * (fault == "truncated")
            lines = [*lines, f"{next_role if edit == 'R' else row[1] or ''}:{row[2]}"]
    return (
        (cost, previous_edits + edits, lines)
        if re.fullmatch("s?(ua)*u?", initials(lines))
        else None
    )


def initials(lines: list[str]) -> str:
    return "".join(line[0] for line in lines)


def find_best_repair(rows, keep_all_paths: bool = False) -> tuple[int, str, list[str]]:
    paths = [(0, "", [])]
    for row, fault in zip(rows, find_faults(rows)):
        choices = product(paths, ("", "I", "II"), "KRD")
        paths = list(
            filter(
                None,
                (
                    apply_edits(path, inserts + edit, row, fault)
                    for path, inserts, edit in choices
                ),
            )
        )
        if not keep_all_paths:
            paths = list(
                {
                    initials(path[2][-1:]): path for path in sorted(paths, reverse=True)
                }.values()
            )
    final_paths = filter(
        None,
        (
            apply_edits(path, inserts)
            for path, inserts in product(paths, ("", "I", "II"))
        ),
    )
    return min(
        path for path in final_paths if re.fullmatch("(s?(ua)+)?", initials(path[2]))
    )


def audit(rows) -> tuple:
    """Return the expected `audit_repairs` result for one conversation's (turn, role, text) rows."""
    rows = sort_rows(rows)
    turns = {turn for turn, _, _ in rows if turn is not None}
    faults = find_faults(rows)
    roles = [(role or "")[:1] for _, role, _ in rows]
    cost, edits, lines = find_best_repair(rows)
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        *map(faults.count, ("blank", "duplicate", "truncated")),
        sum(
            prev_role + next_role not in ("su", "ua", "au")
            for prev_role, next_role in zip(roles, roles[1:])
        ),
        cost,
        edits,
        sha256("\n".join(lines).encode()).hexdigest(),
    )
