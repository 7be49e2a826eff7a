"""Label rows by the first matching rule."""

from pyspark.sql import Column
from pyspark.sql.functions import when


def first_matching_rule(otherwise: str | None = None, **rules: Column) -> Column:
    """Return the name of the first matching rule, or ``otherwise``. Null conditions never match."""
    (name, condition), *remaining_rules = rules.items()
    label = when(condition, name)
    for name, condition in remaining_rules:
        label = label.when(condition, name)
    return label.otherwise(otherwise)


def is_not_true(condition: Column) -> Column:
    """Return true if the condition is false or null."""
    return ~condition.eqNullSafe(True)
