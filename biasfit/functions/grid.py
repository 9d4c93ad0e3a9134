"""The shrinkage grid.

Grid points are addressed by an integer index ``k`` so that the chosen point
can be compared exactly (``3 * 0.1 != 0.3`` in doubles). The default grid is
``lambda = k / 10`` for ``k = 0..100``.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Grid:
    """Ordered shrinkage values, one slot per index ``k``."""

    lambdas: tuple[float, ...]

    @staticmethod
    def steps(last: int = 100, step_denominator: int = 10) -> Grid:
        """``lambda = k / step_denominator`` for ``k = 0..last``."""
        return Grid(tuple(k / step_denominator for k in range(last + 1)))

    @staticmethod
    def single(value: float) -> Grid:
        return Grid((float(value),))

    def __len__(self) -> int:
        return len(self.lambdas)

    def with_zero(self) -> tuple[Grid, int]:
        """This grid with a 0 slot added at the end if missing, and that slot's index."""
        if 0.0 in self.lambdas:
            return self, self.lambdas.index(0.0)
        return Grid(self.lambdas + (0.0,)), len(self.lambdas)


DEFAULT_GRID = Grid.steps()
