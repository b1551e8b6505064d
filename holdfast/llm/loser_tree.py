"""K-way merge of sorted runs using a loser tree, with one comparison per level for each item."""

from __future__ import annotations

from collections.abc import Iterator, Sequence


def merge_runs(runs: Sequence[Iterator[str]]) -> Iterator[str]:
    """Yield all items in ascending order, breaking ties in favour of the earlier run.

    A run is advanced only once its previous item has been consumed.
    """

    def read_next_entry(run_index: int) -> tuple[bool, str, int]:
        item = next(runs[run_index], None)
        return item is None, item or "", run_index

    # Node n has children 2n and 2n + 1. The runs are the leaves, starting at node ``num_runs``.
    num_runs = len(runs)
    winners = [None] * num_runs + [
        read_next_entry(run_index) for run_index in range(num_runs)
    ]
    losers = [None] * num_runs
    for node in reversed(range(1, num_runs)):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])

    exhausted, item, run_index = winners[1] if num_runs else (True, "", 0)
    while not exhausted:
        yield item
        winner = read_next_entry(run_index)
        node = (num_runs + run_index) // 2
        while node:
            if losers[node] < winner:
                losers[node], winner = winner, losers[node]
            node //= 2
        exhausted, item, run_index = winner
