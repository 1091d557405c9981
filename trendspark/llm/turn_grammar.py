"""The grammar of a well-formed conversation, and the edits that repair a malformed one.

Written as role initials, a valid conversation matches ``(s?(ua)+)?``: empty, or an optional system message followed by
alternating user and assistant turns. Edits are also identified by initial: Delete, Insert, Keep or Rerole.
"""

from dataclasses import dataclass
from typing import NamedTuple

from trendspark.llm.survivors import Transition

BLANK, DUPLICATE, TRUNCATED = FAULTS = "blank", "duplicate", "truncated"
EMPTY, PROMPTED, ASKED, ANSWERED = STATES = range(4)
CLOSED = len(STATES)

VALID_ROLE_PAIRS = ("su", "ua", "au")
# Placeholder for any role initial that is not in the grammar.
OTHER_ROLE = "x"

_NEXT_STATE = {
    (EMPTY, "s"): PROMPTED,
    (EMPTY, "u"): ASKED,
    (PROMPTED, "u"): ASKED,
    (ASKED, "a"): ANSWERED,
    (ANSWERED, "u"): ASKED,
}


class Edit(NamedTuple):
    """An edit operation, the role it assigns (Insert and Rerole only), and its cost."""

    kind: str
    role: str | None
    cost: int


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit (Keep is free), and the penalty for retaining a truncated message."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self):
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError("edits must cost 1 or more, and the surcharge 0 or more")

    @property
    def slack(self) -> int:
        """Upper bound on the difference in remaining cost between any two states.

        Any state can follow another's remaining path by deleting a system message and inserting a user/assistant pair.
        """
        return self.delete + 2 * self.insert

    def message_moves(
        self,
    ) -> dict[tuple[str, str | None], dict[int, list[Transition]]]:
        """Return each state's transitions, in alphabetical order, keyed by a message's role initial and fault.

        Each transition ends by editing the message, so no path is a prefix of another and their order never changes.
        Consecutive insertions are never optimal, and insert-then-delete would lose the tie-break to delete-then-insert.
        """
        kinds = [
            (initial, fault)
            for initial in ("s", "u", "a", OTHER_ROLE)
            for fault in (None, *FAULTS)
        ]
        return {
            kind: {state: self._moves(state, *kind) for state in STATES}
            for kind in kinds
        }

    def closing_moves(self) -> dict[int, list[Transition]]:
        """Return, for each state, the insertions needed to complete a conversation that ends there."""
        missing_roles = {
            EMPTY: [],
            PROMPTED: ["user", "assistant"],
            ASKED: ["assistant"],
            ANSWERED: [],
        }
        return {
            state: [
                _make_transition(
                    [Edit("I", role, self.insert) for role in missing_roles[state]],
                    CLOSED,
                )
            ]
            for state in STATES
        }

    def _moves(self, state: int, initial: str, fault: str | None) -> list[Transition]:
        transitions = [_make_transition([Edit("D", None, self.delete)], state)]
        if fault in (BLANK, DUPLICATE):
            return transitions
        penalty = self.truncated if fault else 0
        for prefix, prefix_state in (
            ([Edit("I", _due(state), self.insert)], _state_after_expected_role(state)),
            ([], state),
        ):
            if (prefix_state, initial) in _NEXT_STATE:
                transitions.append(
                    _make_transition(
                        [*prefix, Edit("K", None, penalty)],
                        _NEXT_STATE[prefix_state, initial],
                    )
                )
            transitions.append(
                _make_transition(
                    [*prefix, Edit("R", _due(prefix_state), self.rerole + penalty)],
                    _state_after_expected_role(prefix_state),
                )
            )
        return transitions


def _due(state: int) -> str:
    return "assistant" if state == ASKED else "user"


def _state_after_expected_role(state: int) -> int:
    return _NEXT_STATE[state, _due(state)[0]]


def _make_transition(edits: list[Edit], target_state: int) -> Transition:
    return Transition(tuple(edits), target_state, sum(edit.cost for edit in edits))
