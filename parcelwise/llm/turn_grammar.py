"""State machine for well-formed conversations, with the allowed edits and their costs for each kind of turn.

A role code is the first letter of the role, and the codes of a repaired conversation match `(s?(ua)+)?`. A turn's
*kind* is one character: its role code, or `x` for roles other than system, user and assistant. The kind is uppercase
if the turn is truncated, and `-` if the turn must be deleted.
"""

from __future__ import annotations

from parcelwise.llm.survivors import Transition, TransitionTable

EDIT_COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}
TRUNCATION_COST = 3
ROLES = {"u": "user", "a": "assistant"}

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)

# Pruning margin: these edits let any state continue like any other, so a path trailing by more cannot be optimal.
MARGIN = EDIT_COSTS["I"] + max(EDIT_COSTS["I"], EDIT_COSTS["D"])

_EXPECTED_ROLE = {START: "u", AFTER_SYSTEM: "u", AFTER_USER: "a", AFTER_ASSISTANT: "u"}
_STATE_AFTER_ROLE = {"s": AFTER_SYSTEM, "u": AFTER_USER, "a": AFTER_ASSISTANT}


def _append_edit(
    transition: Transition, edit: str, role_code: str = "", surcharge: int = 0
) -> Transition:
    """Extend a transition with an edit that emits `role_code`, which defaults to the next expected role."""
    role_code = role_code or _EXPECTED_ROLE[transition.state]
    next_state = _STATE_AFTER_ROLE.get(role_code, transition.state)
    return Transition(
        transition.label + edit,
        transition.cost + EDIT_COSTS[edit] + surcharge,
        next_state,
        transition.output + role_code,
    )


def _moves(kind: str, state: int) -> list[Transition]:
    """Return the lowest-cost transition to each next state.

    Inserting before a delete is not considered, because inserting after it costs the same.
    """
    identity = Transition("", 0, state)
    surcharge = TRUNCATION_COST * kind.isupper()
    candidates = [_append_edit(identity, "D", "-")]
    for prefix in () if kind == "-" else (identity, _append_edit(identity, "I")):
        candidates.append(_append_edit(prefix, "R", surcharge=surcharge))
        if (
            kind.lower() == _EXPECTED_ROLE[prefix.state]
            or kind.lower() == "s"
            and prefix.state == START
        ):
            candidates.append(_append_edit(prefix, "K", kind.lower(), surcharge))
    return list(
        {
            transition.state: transition
            for transition in sorted(
                candidates, key=lambda transition: (transition.cost, transition.label)
            )[::-1]
        }.values()
    )


def _get_closing_moves(state: int) -> list[Transition]:
    transition = Transition("", 0, state)
    while transition.state not in (START, AFTER_ASSISTANT):
        transition = _append_edit(transition, "I")
    return [transition._replace(state=START)]


# A transition's label lists its edits, and its output lists the role code emitted by each edit.
MOVES: dict[str, TransitionTable] = {
    kind: {state: _moves(kind, state) for state in STATES} for kind in "suaxSUAX-"
}
CLOSING_MOVES: TransitionTable = {state: _get_closing_moves(state) for state in STATES}
