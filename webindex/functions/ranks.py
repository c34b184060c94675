"""Column expressions for PageRank."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from webindex.functions import ColumnOrName, as_column

DAMPING = 0.85
INITIAL_RANK = 1.0


def rank_contribution(rank: ColumnOrName, out_degree: ColumnOrName) -> Column:
    """Return the per-link contribution, rank / out-degree. A null or zero degree counts as 1."""
    return as_column(rank) / F.greatest(out_degree, F.lit(1))


def apply_damping(contribution_sum: ColumnOrName, damping: float = DAMPING) -> Column:
    """Multiply a page's summed contributions by the damping factor; null if it received none."""
    return as_column(contribution_sum) * damping


def teleport_probability(damping: float = DAMPING) -> float:
    """Return the probability that the random surfer teleports instead of following a link."""
    return round(1 - damping, 15)


def apply_damping_with_teleport(
    contribution_sum: ColumnOrName,
    damping: float = DAMPING,
    teleport_weight: Column | float = 1.0,
) -> Column:
    """Return the damped contributions plus the teleport term, scaled by ``teleport_weight``."""
    return apply_damping(
        F.coalesce(contribution_sum, F.lit(0.0)), damping
    ) + teleport_weight * teleport_probability(damping)
