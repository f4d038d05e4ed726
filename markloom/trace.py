"""Keeping the rows after each step of a loader or of scoring, to explain a result. Keeping them runs nothing."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit


class Selection(NamedTuple):
    """``columns`` by name, computed from those rows of ``base`` that meet the ``condition``."""

    base: DataFrame
    columns: Mapping[str, Column]
    condition: Column

    @property
    def formula(self) -> str:
        """How the cells are computed. It is the same for selections that differ only in their column names."""
        return str([self.condition, *self.columns.values()])


@dataclass
class Call:
    """One traced call: its parameters, and the rows after each of its steps by name, in order."""

    parameters: dict[str, object] = field(default_factory=dict)
    steps: dict[str, DataFrame] = field(default_factory=dict)
    enabled: bool = True
    selections: dict[str, Selection] = field(default_factory=dict)

    def step(self, name: str, rows: DataFrame) -> DataFrame:
        """Note the rows, and hand them on. A name that is used again gets a number: ``email``, ``email_2``."""
        if self.enabled:
            labels = (
                name,
                *(f"{name}_{number}" for number in range(2, len(self.steps) + 2)),
            )
            self.steps[next(label for label in labels if label not in self.steps)] = (
                rows
            )
        return rows

    def select(
        self,
        name: str,
        base: DataFrame,
        columns: Mapping[str, Column],
        condition: Column | bool = True,
    ) -> DataFrame:
        """A `step` whose rows are a `Selection`. All steps with the same base can be measured in one pass over it."""
        selection = Selection(base, columns, lit(condition))
        rows = self.step(
            name,
            base.filter(selection.condition).select(*columns.values()).toDF(*columns),
        )
        if self.enabled:
            self.selections[list(self.steps)[-1]] = selection
        return rows


@dataclass
class Trace:
    """The traced calls by name. Pass one to a loader or a scoring step as ``trace``."""

    calls: dict[str, Call] = field(default_factory=dict)
    enabled: bool = True

    def call(self, name: str, **parameters: object) -> Call:
        if not self.enabled:
            return NO_OP_CALL
        self.calls[name] = Call(parameters)
        return self.calls[name]


NO_OP_CALL = Call(enabled=False)
NO_TRACE = Trace(enabled=False)
