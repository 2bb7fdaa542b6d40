"""Deterministic weighted finite-state transducers that emit one output symbol per input symbol."""

from collections.abc import Callable, Hashable, Iterable
from typing import NamedTuple


class Arc(NamedTuple):
    state: Hashable
    output: int
    weight: float = 1.0


class Transducer(NamedTuple):
    """A start state and a transition function from (state, symbol) to an arc. Weights multiply."""

    start: Hashable
    step: Callable[[Hashable, int], Arc]

    def then(self, other: "Transducer") -> "Transducer":
        """Compose two transducers, feeding this one's output into ``other``."""

        def step(states: tuple[Hashable, Hashable], symbol: int) -> Arc:
            inner = self.step(states[0], symbol)
            outer = other.step(states[1], inner.output)
            return Arc(
                (inner.state, outer.state), outer.output, inner.weight * outer.weight
            )

        return Transducer((self.start, other.start), step)

    def tabulate(self, alphabet: Iterable[int]) -> list[dict[int, Arc]]:
        """Build the transition table of all reachable states, with the start state numbered 0."""
        alphabet = list(alphabet)
        states = [self.start]
        state_ids = {self.start: 0}
        table = []
        while len(table) < len(states):
            arcs = {
                symbol: self.step(states[len(table)], symbol) for symbol in alphabet
            }
            for arc in arcs.values():
                if state_ids.setdefault(arc.state, len(states)) == len(states):
                    states.append(arc.state)
            table.append(
                {
                    symbol: arc._replace(state=state_ids[arc.state])
                    for symbol, arc in arcs.items()
                }
            )
        return table
