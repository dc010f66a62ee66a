"""Data quality rules for flights, shared by batch loads, streams and reports."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add, and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from aerostrata.errors import ValidationError
from aerostrata.functions.measures import known
from aerostrata.schema import DELAY_CAUSES

logger = logging.getLogger(__name__)

FAIL, WARN = "fail", "warn"

# Times are reported in whole minutes, so allow for rounding error in their sums.
_TOLERANCE_MINUTES = 1


@dataclass(frozen=True)
class Rule:
    """A data quality rule. ``condition`` takes the values of ``fields`` and is true for a violating row."""

    name: str
    severity: str
    fields: tuple[str, ...]
    condition: Callable[..., Column]

    def applies(self) -> Column:
        """Return true for rows where all of the rule's fields have a known value."""
        return reduce(and_, (known(name).isNotNull() for name in self.fields))

    def broken(self) -> Column:
        """Return true for rows that violate the rule. Unknown values never count as violations."""
        return self.condition(*map(known, self.fields))


def _exceeds_tolerance(reported: Column, expected: Column) -> Column:
    return F.abs(reported - expected) > _TOLERANCE_MINUTES


LOAD_RULES = (
    Rule("negative_distance", FAIL, ("distance",), lambda distance: distance < 0),
    Rule(
        "cancelled_with_air_time",
        WARN,
        ("cancelled", "air_time"),
        lambda cancelled, air_time: (cancelled == 1) & (air_time > 0),
    ),
)
LOAD_RULE_FIELDS = tuple(name for rule in LOAD_RULES for name in rule.fields)

ARITHMETIC_RULES = (
    Rule(
        "elapsed_mismatch",
        WARN,
        ("elapsed_time", "taxi_out", "air_time", "taxi_in"),
        lambda elapsed, *durations: _exceeds_tolerance(elapsed, reduce(add, durations)),
    ),
    Rule(
        "delay_mismatch",
        WARN,
        ("arr_delay", "dep_delay", "elapsed_time", "crs_elapsed_time"),
        lambda arr_delay, dep_delay, elapsed, scheduled: _exceeds_tolerance(
            arr_delay, dep_delay + elapsed - scheduled
        ),
    ),
    Rule(
        "cause_mismatch",
        WARN,
        ("arr_delay", *DELAY_CAUSES),
        lambda arr_delay, *cause_delays: _exceeds_tolerance(
            arr_delay, reduce(add, cause_delays)
        ),
    ),
)


def violation_counts(
    rules: Sequence[Rule] = LOAD_RULES, among: Column | None = None
) -> dict[str, Column]:
    """Build one aggregate per rule that counts violations, optionally filtered by the ``among`` predicate."""
    return {
        rule.name: F.count_if(rule.broken() if among is None else among & rule.broken())
        for rule in rules
    }


def has_violations(severity: str) -> Column:
    """Check a row of ``violation_counts`` for violations of any load rule with the given severity."""
    return reduce(
        or_, (F.col(rule.name) > 0 for rule in LOAD_RULES if rule.severity == severity)
    )


def enforce_rules(
    violations: Mapping[str, int], rules: Sequence[Rule] = LOAD_RULES
) -> None:
    """Log a warning for each violated ``warn`` rule, and raise if any ``fail`` rule is violated."""
    violated_rules = [rule for rule in rules if violations[rule.name]]
    for rule in violated_rules:
        if rule.severity == WARN:
            logger.warning("%s in %d row(s)", rule.name, violations[rule.name])
    failures = {
        rule.name: violations[rule.name]
        for rule in violated_rules
        if rule.severity == FAIL
    }
    if failures:
        raise ValidationError(failures)
