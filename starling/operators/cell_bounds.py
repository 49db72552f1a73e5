"""Bounds of unknown cells in a table whose row and column totals are known.

Rows hand out their remaining totals to their own unknown cells, and columns
take only so much.  By the max-flow min-cut theorem a solution exists if and
only if no set of columns has to take more than it can.  So a group of rows
matters only through the amount per set of unknown columns, however many rows
there are, and every bound is the tightest of these conditions.
"""

from __future__ import annotations

import numpy as np

#: Stands for a column that takes any amount.
UNLIMITED = 1 << 60


def _over_subsets(values: np.ndarray, columns: int, combine: np.ufunc, up: bool) -> np.ndarray:
    """Combine each set's value with those of its subsets, or of its supersets (``up``)."""
    out = values.copy()
    for c in range(columns):
        halves = out.reshape(-1, 2, 1 << c)
        into, other = (0, 1) if up else (1, 0)
        combine(halves[:, into], halves[:, other], out=halves[:, into])
    return out


class ColumnSets:
    """What every set of columns can still take beyond what it must.

    ``demand`` maps a bit mask of unknown columns to the total that rows with
    exactly this mask hand out.  ``takes`` has each column's capacity.  The
    columns in the mask ``shared`` have no capacity of their own but
    ``shared_takes`` together.
    """

    def __init__(self, columns: int, demand: dict[int, int], takes: list[int], shared: int, shared_takes: int):
        self.columns, self.shared = columns, shared
        self.sets = np.arange(1 << columns)
        needed = np.zeros(1 << columns, np.int64)
        for mask, amount in demand.items():
            needed[mask] += amount
        self.needed = _over_subsets(needed, columns, np.add, up=False)
        own = np.zeros(1 << columns, np.int64)
        for c in range(columns):
            if not shared >> c & 1:
                own[self.sets >> c & 1 == 1] += takes[c]
        self.own = own
        self.spare = own + np.where(self.sets & shared, shared_takes, 0) - self.needed
        self.solvable = bool(self.spare.min() >= 0 and shared_takes >= 0)

    def least_load(self, part: int) -> int:
        """Least amount that the columns in ``part``, all of them shared, have to take together."""
        inside = self.sets & self.shared == part
        return max(0, int((self.needed - self.own)[inside].max()))

    def cell_limits(self, column: int, masks: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """Limits of the cell in ``column`` for rows with each of the ``masks``.

        Returns how much of a row's total can at most go to its other cells,
        the most that the cell can take, and the most for a row without a total.
        """
        bit = 1 << column
        takes_part = self.sets & (self.shared if self.shared & bit else bit) != 0
        others = masks & ~bit
        elsewhere = _over_subsets(np.where(takes_part, UNLIMITED, self.spare), self.columns, np.minimum, up=True)
        within = np.where(takes_part, self.spare, UNLIMITED)
        most = np.full(len(masks), UNLIMITED)
        for c in range(self.columns):
            without = within[self.sets >> c & 1 == 0].min()
            most = np.where(others >> c & 1 == 1, np.minimum(most, without), most)
        return elsewhere[others], most, int(within.min())
