"""Column expressions for activity types."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from mailwake.vocabulary import ACTIONS


def is_activity_type(*activity_types: str) -> Column:
    """Return whether ``activity_type`` exactly matches one of the given types."""
    return expr(_type_predicate_sql(activity_types))


def event_time_if_type(*activity_types: str) -> Column:
    """Return ``sent_at`` for stored events of the given types, and null for other events."""
    return expr(f"CASE WHEN {_type_predicate_sql(activity_types)} THEN sent_at END")


def action_code(type_column: str) -> Column:
    """Map an activity type to its two-letter response feed code, or null if unmapped."""
    return _map_values(type_column, {name: code for name, (code, _) in ACTIONS.items()})


def action_description(type_column: str) -> Column:
    """Map an activity type to its response feed description, or null if unmapped."""
    return _map_values(
        type_column, {name: description for name, (_, description) in ACTIONS.items()}
    )


def _type_predicate_sql(activity_types: tuple[str, ...]) -> str:
    return f"activity_type IN ({', '.join(map(repr, activity_types))})"


def _map_values(column: str, mapping: dict[str, str]) -> Column:
    cases = " ".join(f"WHEN {key!r} THEN {value!r}" for key, value in mapping.items())
    return expr(f"CASE {column} {cases} END")
