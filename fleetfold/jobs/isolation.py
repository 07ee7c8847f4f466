"""Work on many installations at once that one broken installation can't stop."""

from __future__ import annotations

from collections.abc import Callable


def run_together(work: Callable[[list[int]], None], ids: list[int]) -> dict[int, str]:
    """Run ``work`` for all of ``ids`` in one go, and return the error of each id it fails for.

    Where it fails, each half is tried by itself, down to single ids. So healthy installations
    cost one run, and a broken one costs a few more, not one for every installation. ``work`` must
    bear being repeated.
    """
    if not ids:
        return {}
    try:
        work(ids)
        return {}
    except Exception as error:  # whatever a source throws concerns that source alone
        if len(ids) == 1:
            return {ids[0]: str(error)}
    half = len(ids) // 2
    return run_together(work, ids[:half]) | run_together(work, ids[half:])
