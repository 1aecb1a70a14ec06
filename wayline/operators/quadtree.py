"""Adaptive quadtree partitioning that balances tasks by using small cells in dense areas and large ones elsewhere.

A leaf is identified by its `level` and its cell in that level's grid. The cell size halves at each level.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.operators.frames import null_safe_join, union_all
from wayline.operators.grid import CELL_KEYS
from wayline.operators.runs import get_max_chunk_rows
from wayline.operators.skew import salted_join
from wayline.session import get_broadcast_threshold
from wayline.sources.scratch import stage, get_staged_bytes

LEAF_KEYS = ["level", *CELL_KEYS]

# Takes rows replicated to their cell's quadrants and the quadrant size, and returns the rows that belong in each.
CellFilter = Callable[[DataFrame, float], DataFrame]


@dataclass(frozen=True)
class Quadtree:
    """A quadtree fitted separately for each value of `keys`. `splits` lists the subdivided cells at each level, at most
    one per chunk of rows. `leaves` holds the rows the tree was fitted to, assigned to their leaf cells.
    """

    size: float
    keys: Sequence[str]
    splits: Sequence[DataFrame]
    leaves: DataFrame

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        cell_filter: CellFilter,
        size: float,
        max_depth: int,
        keys: Sequence[str] = (),
    ) -> "Quadtree":
        """Starting from cells of `size`, subdivide those that exceed the chunk row limit, up to `max_depth` times."""
        cell_keys = [*keys, *CELL_KEYS]
        splits = []
        leaves = []
        df = stage(df.withColumn("level", F.lit(0)))
        while len(splits) < max_depth:
            skewed_cells = stage(
                df.groupBy(cell_keys)
                .count()
                .filter(f"count > {get_max_chunk_rows(df.sparkSession)}")
                .select(cell_keys)
            )
            if skewed_cells.isEmpty():
                break
            splits.append(skewed_cells)
            leaves.append(null_safe_join(df, skewed_cells, cell_keys, "anti"))
            df = stage(
                cell_filter(
                    _split_into_quadrants(
                        null_safe_join(df, skewed_cells, cell_keys, "semi")
                    ),
                    size / 2 ** len(splits),
                )
            )
        return cls(size, keys, splits, union_all([*leaves, df]))

    def follow(self, df: DataFrame, cell_filter: CellFilter) -> DataFrame:
        """Assign another DataFrame's rows from their top-level cells to this tree's leaves."""
        cell_keys = [*self.keys, *CELL_KEYS]
        leaves = []
        df = df.withColumn("level", F.lit(0))
        for level, skewed_cells in enumerate(self.splits, 1):
            leaves.append(null_safe_join(df, skewed_cells, cell_keys, "anti"))
            df = stage(
                cell_filter(
                    _split_into_quadrants(
                        null_safe_join(df, skewed_cells, cell_keys, "semi")
                    ),
                    self.size / 2**level,
                )
            )
        return union_all([*leaves, df])


def cell_join(
    df: DataFrame,
    row_filter: CellFilter,
    index: DataFrame,
    index_filter: CellFilter,
    size: float,
    max_depth: int,
) -> DataFrame:
    """Join rows to a staged index by cell. The result includes the `LEAF_KEYS` of the leaf where each pair matched.

    If the index is small enough to broadcast, the rows are not shuffled and cell skew has no effect. Otherwise both
    sides are partitioned with a quadtree, and leaves that remain skewed, such as at a depot, are salted.
    """
    if get_staged_bytes(index) <= get_broadcast_threshold(df.sparkSession):
        return df.join(index, CELL_KEYS).withColumn("level", F.lit(0))
    tree = Quadtree.fit(df, row_filter, size, max_depth)
    return salted_join(tree.leaves, tree.follow(index, index_filter), LEAF_KEYS)


def _split_into_quadrants(df: DataFrame) -> DataFrame:
    quadrants_sql = ", ".join(
        f"2 * cell_x + {i}, 2 * cell_y + {j}" for i in (0, 1) for j in (0, 1)
    )
    return df.selectExpr(
        "* EXCEPT (level, cell_x, cell_y)",
        "level + 1 AS level",
        f"stack(4, {quadrants_sql}) AS (cell_x, cell_y)",
    )
