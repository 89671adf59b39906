"""Publishing member counts with totals, without giving small counts away.

Counts below the limit are hidden. Further counts are hidden where a small one
could otherwise be worked out from the totals. The table and its totals form a
network in which every count is a flow: from the regions' side through a region
and a condition back again. A hidden count is safe exactly if the flows can be
changed along a circle through it, with every hidden count staying above 0.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST = 5  # the smallest count that may be shown for itself
TOTAL = ("total",)

Cell = tuple  # (row or TOTAL, column or TOTAL)


def _ends(cell: Cell) -> tuple:
    """The two nodes that a count flows between."""
    row, column = cell
    if cell == (TOTAL, TOTAL):
        return "columns", "rows"
    if column == TOTAL:
        return "rows", ("row", row)
    return ("row", row) if row != TOTAL else ("column", column), ("column", column) if row != TOTAL else "columns"


def _reaches(start, end, hidden: Mapping[Cell, int], without: Cell, steps: Mapping) -> bool:
    seen, open_ = {start}, [start]
    while open_:
        for cell, node, forward in steps.get(open_.pop(), ()):
            # A flow can always grow by one, and shrink by one if it stays above 0.
            if node not in seen and cell != without and cell in hidden and (forward or hidden[cell] > 1):
                if node == end:
                    return True
                seen.add(node)
                open_.append(node)
    return False


def is_safe(cell: Cell, hidden: Mapping[Cell, int], steps: Mapping) -> bool:
    """Whether another filling of the hidden counts has another value in ``cell``."""
    a, b = _ends(cell)
    return _reaches(b, a, hidden, cell, steps) or (hidden[cell] > 1 and _reaches(a, b, hidden, cell, steps))


def hidden_cells(counts: Mapping[Cell, int], least: int = LEAST) -> set[Cell]:
    """The counts to hide. None of them could be shown without giving a small one away.

    All counts but 0 are hidden at first, which is always safe. Then the largest
    that is not small is shown if the small ones stay safe, and so on.
    """
    hidden = {cell: n for cell, n in counts.items() if n}
    steps: dict = {}
    for cell in hidden:
        a, b = _ends(cell)
        steps.setdefault(a, []).append((cell, b, True))
        steps.setdefault(b, []).append((cell, a, False))
    small = [cell for cell, n in hidden.items() if n < least]
    for cell in sorted((c for c, n in hidden.items() if n >= least), key=lambda c: (-hidden[c], str(c))):
        n = hidden.pop(cell)
        if not all(is_safe(x, hidden, steps) for x in small):
            hidden[cell] = n
    return set(hidden)


def publishable_counts(users: DataFrame) -> DataFrame:
    """Users per state and condition with all totals; ``users`` is null where hidden.

    Only the table to be published, one row per state and condition, is worked on at the driver.
    """
    counted = users.groupBy("state", "condition_id").agg(F.count(F.lit(1)).alias("n")).collect()
    states, conditions = ({r[c] for r in counted} for c in ("state", "condition_id"))
    counts = {(s, c): 0 for s in [*states, TOTAL] for c in [*conditions, TOTAL]}
    for state, condition, n in counted:
        for cell in ((state, condition), (state, TOTAL), (TOTAL, condition), (TOTAL, TOTAL)):
            counts[cell] += n
    hidden = hidden_cells(counts)
    own = lambda x: None if x == TOTAL else x
    rows = [(own(s), own(c), s == TOTAL, c == TOTAL, None if (s, c) in hidden else n) for (s, c), n in counts.items()]
    return users.sparkSession.createDataFrame(rows, "state string, condition_id bigint, all_states boolean, all_conditions boolean, users bigint")
