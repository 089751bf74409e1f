"""Builder API for event sequence patterns."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from enum import Enum, auto

from pyspark.sql import Column
from pyspark.sql import functions as F


class Contiguity(Enum):
    """How a matched row must follow the previous matched row."""

    NEXT = auto()
    FIRST_FITTING = auto()
    ANY_LATER = auto()


@dataclass(frozen=True, eq=False)
class Step:
    """A named stage that matches rows satisfying ``condition``, or a ``group`` of steps."""

    link: Contiguity
    name: str | None = None
    condition: Column | None = None
    group: Pattern | None = None
    least: int = 1
    most: int | None = 1
    repeat_link: Contiguity = Contiguity.FIRST_FITTING
    optional: bool = False
    greedy: bool = False
    stop: Column | None = None

    @property
    def fits(self) -> Column:
        """Whether a row matches this stage. A null condition is treated as false."""
        condition_met = F.coalesce(self.condition, F.lit(False))
        return (
            condition_met
            if self.stop is None
            else condition_met & ~F.coalesce(self.stop, F.lit(False))
        )


@dataclass(frozen=True, eq=False)
class Pattern:
    """A sequence of steps, built by method chaining. Every call returns a new pattern.

    A step is either a stage name with a condition or a nested pattern (a group). Conditions are
    ordinary boolean columns. ``times`` and the modifiers defined below it apply to the last step::

        low, high = F.col("vc") <= 30, F.col("vc") > 30
        Pattern.begin("calm", low).times(2).consecutive().next("flood", high).within(3)
    """

    steps: tuple[Step, ...] = ()
    limit: int | None = None

    @classmethod
    def begin(cls, step: str | Pattern, condition: Column | None = None) -> Pattern:
        return cls().next(step, condition)

    def next(self, step: str | Pattern, condition: Column | None = None) -> Pattern:
        """Append a step that must match the very next row (strict contiguity)."""
        return self._then(Contiguity.NEXT, step, condition)

    def followed_by(
        self, step: str | Pattern, condition: Column | None = None
    ) -> Pattern:
        """Append a step that accepts the first later matching row (relaxed contiguity)."""
        return self._then(Contiguity.FIRST_FITTING, step, condition)

    def followed_by_any(
        self, step: str | Pattern, condition: Column | None = None
    ) -> Pattern:
        """Append a step that accepts any later matching row. Requires ``within``."""
        return self._then(Contiguity.ANY_LATER, step, condition)

    def within(self, limit: int) -> Pattern:
        """Keep only matches whose last row occurs less than ``limit`` after their first."""
        if limit <= 0:
            raise ValueError("the time bound must be positive")
        return replace(self, limit=limit)

    def times(self, least: int, most: int | None = None) -> Pattern:
        """Repeat ``least`` to ``most`` times, skipping only non-matching rows."""
        most = least if most is None else most
        if not 1 <= least <= most:
            raise ValueError("repetitions need 1 <= least <= most")
        return self._refine(least=least, most=most)

    def times_or_more(self, least: int) -> Pattern:
        """Repeat ``least`` or more times. Each start row and length yields a separate match."""
        return self.times(least)._refine(most=None)

    def consecutive(self) -> Pattern:
        """Require strict contiguity between repetitions."""
        return self._refine(repeat_link=Contiguity.NEXT)

    def optional(self) -> Pattern:
        """Make the last step optional."""
        return self._refine(optional=True)

    def greedy(self) -> Pattern:
        """Consume as many matching rows as the repetition allows before moving to the next step."""
        return self._refine_stage(greedy=True)

    def until(self, stop: Column) -> Pattern:
        """End the repetition at the first row that satisfies ``stop``, excluding that row."""
        return self._refine_stage(stop=stop)

    def walk(self) -> Iterator[Step]:
        """Yield all steps in order, groups before their members."""
        for step in self.steps:
            yield step
            if step.group is not None:
                yield from step.group.walk()

    @property
    def stages(self) -> list[Step]:
        return [step for step in self.walk() if step.group is None]

    @property
    def links(self) -> set[Contiguity]:
        """The contiguity types used between matched rows."""
        step_links = {step.link for step in self.steps[1:]}
        repeat_links = {step.repeat_link for step in self.steps if step.most != 1}
        group_links = (
            step.group.links for step in self.steps if step.group is not None
        )
        return step_links.union(repeat_links, *group_links)

    def _then(
        self, link: Contiguity, step: str | Pattern, condition: Column | None
    ) -> Pattern:
        if isinstance(step, Pattern):
            if condition is not None or step.limit is not None:
                raise ValueError("a group has no condition or time bound of its own")
            if all(member.optional for member in step.steps):
                raise ValueError("a group needs a step that is not optional")
            new_step = Step(link, group=step)
        else:
            new_step = Step(link, step, F.lit(True) if condition is None else condition)
        new_pattern = replace(self, steps=(*self.steps, new_step))
        stage_names = [stage.name for stage in new_pattern.stages]
        if len(set(stage_names)) < len(stage_names):
            raise ValueError(f"stage names must differ: {stage_names}")
        return new_pattern

    def _refine(self, **changes: object) -> Pattern:
        return replace(
            self, steps=(*self.steps[:-1], replace(self.steps[-1], **changes))
        )

    def _refine_stage(self, **changes: object) -> Pattern:
        if self.steps[-1].group is not None:
            raise ValueError("greedy and until apply to a single stage, not to a group")
        return self._refine(**changes)
