"""Fixed-point iteration over DataFrames."""

import logging
from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame

from rankseat.plans.scratch import IterationCheckpoint

logger = logging.getLogger(__name__)


def iterate_until_converged(
    state: DataFrame, step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``step`` until no row of its result has the boolean column ``changed`` set.

    Each iteration is checkpointed to shared storage, which truncates the lineage and limits
    recomputation after an executor failure to one iteration.
    """
    checkpoint = IterationCheckpoint(state.sparkSession)
    for iteration in count(1):
        logger.info("Pass %d of %s.", iteration, step.__name__)
        state = checkpoint.save(step(state))
        if state.filter("changed").isEmpty():
            break
    return state.drop("changed")
