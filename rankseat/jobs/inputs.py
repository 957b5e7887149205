"""Input tables and the derived views shared across jobs."""

from pyspark.sql import DataFrame

from rankseat.keys import GROUP_KEY
from rankseat.operators.courses import with_capacity
from rankseat.operators.occupancy import group_sizes, join_placements_to_persons
from rankseat.plans.scratch import materialize
from rankseat.sources.tables import Tables


class InputTables(Tables):
    """A directory of input tables."""

    @property
    def groups(self) -> DataFrame:
        """The listed groups with their ``capacity``."""
        return with_capacity(self.course_groups, self.courses)

    @property
    def placed(self) -> DataFrame:
        """The stored placements of known persons, joined with their preferences."""
        return join_placements_to_persons(self.placements, self.persons)

    @property
    def sizes(self) -> DataFrame:
        """The listed groups with their ``capacity`` and ``members`` count from stored placements."""
        return group_sizes(self.placements, self.groups)

    def counted_sizes(self) -> DataFrame:
        """Materialize ``sizes`` without group names, for operators that read it repeatedly."""
        return materialize(self.sizes.select(*GROUP_KEY, "members", "capacity"))
