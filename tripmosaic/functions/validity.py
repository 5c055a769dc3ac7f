"""Trip validation rules for the strict and lenient cleaning policies.

Strict cleaning keeps a record only if every check is true, so a missing value fails.
Lenient cleaning drops a record only if a rejection condition is true, so a missing value passes.
All expressions expect ``trip_duration_min`` and treat NaN like null.
"""

from tripmosaic.functions.expressions import first_match

# Range constraint for each measure, in the order in which failures are reported.
STRICT_RULES = {
    "base_passenger_fare": ">= 0",
    "driver_pay": ">= 0",
    "trip_miles": "> 0",
    "trip_duration_min": ">= 1",
    "tips": ">= 0",
    "tolls": ">= 0",
}

# Rejection conditions. Each dropped row is attributed to the first one it matches.
LENIENT_RULES = {
    "negative_fare": "base_passenger_fare < 0",
    "negative_driver_pay": "driver_pay < 0",
    "no_distance": "trip_miles <= 0",
    "no_duration": "trip_duration_min <= 0",
    "under_one_minute": "trip_duration_min < 1",
    "negative_tips": "tips < 0",
    "negative_tolls": "tolls < 0",
}


def passes_rule(column: str) -> str:
    """Build the strict validation predicate for a column.

    The plain comparison lets Parquet skip row groups. Durations are never NaN, so they need no NaN check.
    """
    in_range = f"{column} {STRICT_RULES[column]}"
    return (
        f"({in_range})"
        if column == "trip_duration_min"
        else f"({in_range} AND NOT isnan({column}))"
    )


def fails_rule(column: str) -> str:
    """Build a predicate that is true when a column is missing or out of range. It is never null."""
    return f"({passes_rule(column)} IS NOT TRUE)"


IS_VALID = "(" + " AND ".join(passes_rule(column) for column in STRICT_RULES) + ")"

# The first failing column and its value; both are null for a valid record.
FAILED_COLUMN = first_match(
    (fails_rule(column), f"'{column}'") for column in STRICT_RULES
)
FAILED_VALUE = first_match(
    (fails_rule(column), f"nanvl({column}, NULL)") for column in STRICT_RULES
)

# 1-based index of the first lenient rule that a record violates, or null if it violates none.
FAILED_RULE_NUMBER = first_match(
    (condition, str(rule_number))
    for rule_number, condition in enumerate(LENIENT_RULES.values(), 1)
)
IS_PLAUSIBLE = f"({FAILED_RULE_NUMBER} IS NULL)"
