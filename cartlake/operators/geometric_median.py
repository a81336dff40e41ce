"""Per-group geometric medians (points minimizing mean distance) with a guaranteed tolerance.

Each pass aggregates a group's points into a polar grid around its current centre. The cell count is
bounded regardless of group size, and resolution is highest near the centre. Running Weiszfeld's
algorithm on the cells gives an improved centre and a lower bound on the optimal mean distance.
A group has converged once its exact mean distance is within the tolerance of that bound.
"""

import itertools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    atan2,
    avg,
    col,
    collect_list,
    count_if,
    floor,
    hypot,
    ln,
    struct,
    var_pop,
)

from cartlake.operators.frames import union_by_name
from cartlake.operators.joins import join_dimension
from cartlake.operators.sizes import materialize_if_large
from cartlake.sources.scratch import materialize_with_metric

RELATIVE_TOLERANCE = 0.01
ABSOLUTE_TOLERANCE = 5e-7

# Initial sector count. Each pass adds this many more, so every group eventually converges.
_SECTORS = 48


def compute_geometric_medians(
    points: DataFrame, key: str, x_col: str, y_col: str
) -> DataFrame:
    """Return ``point_count``, the geometric median and ``mean_distance`` per non-null ``key``.

    Coordinates must be finite. Distance is Euclidean.
    """
    means = points.groupBy(key).agg(
        avg(x_col).alias("centre_x"), avg(y_col).alias("centre_y")
    )
    centres = materialize_if_large(means)
    threshold = col("step.lower_bound") * (1 + RELATIVE_TOLERANCE) + ABSOLUTE_TOLERANCE
    is_unconverged = col("mean_distance") > threshold
    converged = []
    for num_sectors in itertools.count(_SECTORS, _SECTORS):
        offsets = join_dimension(points, centres, key, "inner").withColumns(
            {"x": col(x_col) - col("centre_x"), "y": col(y_col) - col("centre_y")}
        )
        evaluated, num_unconverged = materialize_with_metric(
            _evaluate_centres(offsets, key, num_sectors), count_if(is_unconverged)
        )
        converged.append(evaluated.where(~is_unconverged))
        if not num_unconverged:
            medians = union_by_name(converged).withColumnsRenamed(
                {"centre_x": x_col, "centre_y": y_col}
            )
            return medians.select(key, "point_count", x_col, y_col, "mean_distance")
        centres = evaluated.where(is_unconverged).selectExpr(
            key, "centre_x + step.x AS centre_x", "centre_y + step.y AS centre_y"
        )


def _evaluate_centres(offsets: DataFrame, key: str, num_sectors: int) -> DataFrame:
    """Compute each group's exact mean distance from its centre and the solver's next ``step``."""
    bin_width = 2 * math.pi / num_sectors
    group_cols = [key, "centre_x", "centre_y"]
    distance = hypot("x", "y")
    ring = floor(ln(distance + ABSOLUTE_TOLERANCE) / bin_width)
    sector = floor(atan2("y", "x") / bin_width)
    cells = offsets.groupBy(*group_cols, ring, sector).agg(
        F.count("*").alias("points"),
        avg("x").alias("x"),
        avg("y").alias("y"),
        (var_pop("x") + var_pop("y")).alias("spread"),
        F.sum(distance).alias("distance"),
    )
    group_stats = cells.groupBy(*group_cols).agg(
        F.sum("points").alias("point_count"),
        (F.sum("distance") / F.sum("points")).alias("mean_distance"),
        collect_list(struct("points", "x", "y", "spread")).alias("cells"),
    )
    return group_stats.withColumn("step", _weiszfeld("cells")).drop("cells")


def _weiszfeld(cells_col: str) -> Column:
    """Compute a centre update and a ``lower_bound`` on the optimum from a group's grid cells.

    The bound is the dual objective for the directions from the centre to the cells, shifted to sum
    to zero and scaled to at most unit length. It holds for the original points, not just the cells.
    The UDF is nested so that it is serialized by value and executors need not import this package.
    """
    solver_tol = RELATIVE_TOLERANCE / 5
    epsilon = ABSOLUTE_TOLERANCE / 10
    max_iterations = 2_000
    # Over-relaxation speeds up convergence in flat regions; any factor below 2 still descends.
    relaxation = 1.5

    @arrow_udf("x double, y double, lower_bound double")
    def solve(cells: pa.Array) -> pa.Array:
        sizes = cells.value_lengths().to_numpy()
        count, x, y, variance = (
            field.to_numpy() for field in cells.flatten().flatten()
        )

        def sum_by_group(cell_values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(cell_values, sizes.cumsum() - sizes)

        # Vectorize across all groups in the batch, with coordinates encoded as complex numbers.
        coords = x + 1j * y
        weight = count / sum_by_group(count).repeat(sizes)
        mean = sum_by_group(weight * coords)
        cost = sum_by_group(weight * abs(coords))
        centre = np.zeros_like(mean)
        lower_bound = np.zeros_like(cost)
        active = np.arange(len(cells))
        for _ in range(max_iterations):
            offset = coords - centre[active].repeat(sizes)
            sq_dist = offset.real**2 + offset.imag**2
            smoothing = variance + ((solver_tol * cost + epsilon) ** 2).repeat(sizes)
            inv_dist_weight = weight / np.sqrt(sq_dist + smoothing)
            neg_grad = sum_by_group(inv_dist_weight * offset)
            cost = sum_by_group(inv_dist_weight * sq_dist)
            dual = (cost - (neg_grad.conj() * (mean[active] - centre[active])).real) / (
                1 + abs(neg_grad)
            )
            lower_bound[active] = np.maximum(lower_bound[active], dual)
            unconverged = abs(neg_grad) > solver_tol
            centre[active] += (
                unconverged * relaxation * neg_grad / sum_by_group(inv_dist_weight)
            )
            if not unconverged.any():
                break
            if not unconverged.all():
                # Drop converged groups so that extra iterations for a slow group stay cheap.
                cell_mask = unconverged.repeat(sizes)
                coords = coords[cell_mask]
                weight = weight[cell_mask]
                variance = variance[cell_mask]
                active, sizes, cost = (
                    active[unconverged],
                    sizes[unconverged],
                    cost[unconverged],
                )
        fields = [
            pa.array(values) for values in (centre.real, centre.imag, lower_bound)
        ]
        return pa.StructArray.from_arrays(fields, ["x", "y", "lower_bound"])

    return solve(cells_col)
