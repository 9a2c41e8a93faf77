"""Small weighted finite-state transducers over symbols, and their composition."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator
from dataclasses import dataclass


@dataclass(frozen=True)
class Transducer:
    """Reads symbols; for each it changes its state and writes a symbol with a weight.

    ``arcs`` gives (next state, symbol written, weight) for a state and a symbol read.
    Without an arc the state stays, and the symbol is copied with weight 1.
    """

    arcs: dict[tuple[Hashable, str], tuple[Hashable, str, float]]
    start: Hashable = "start"

    def step(self, state: Hashable, symbol: str) -> tuple[Hashable, str, float]:
        return self.arcs.get((state, symbol), (state, symbol, 1.0))

    def run(self, symbols: Iterable[str]) -> Iterator[tuple[str, float]]:
        state = self.start
        for symbol in symbols:
            state, written, weight = self.step(state, symbol)
            yield written, weight


def compose(first: Transducer, second: Transducer, symbols: Iterable[str]) -> Transducer:
    """One transducer that gives what ``first`` writes to ``second``; weights multiply."""
    symbols, start = tuple(symbols), (first.start, second.start)
    arcs, reached, open_states = {}, {start}, [start]
    while open_states:
        state = open_states.pop()
        for symbol in symbols:
            one, between, weight = first.step(state[0], symbol)
            two, written, factor = second.step(state[1], between)
            arcs[state, symbol] = ((one, two), written, weight * factor)
            if (one, two) not in reached:
                reached.add((one, two))
                open_states.append((one, two))
    return Transducer(arcs, start)
