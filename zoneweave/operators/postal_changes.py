"""Process change events that add, move and retire postal codes.

A code's state comes from its valid event with the latest ``effective_at``, with ties broken by the
highest ``change_id``. Duplicate and out-of-order events do not affect the result.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, lit

from zoneweave.scaling.ordering import with_running_totals
from zoneweave.scaling.staging import stage

CHANGE_KINDS = ("add", "move", "retire")
CODE_STATE_SCHEMA = (
    "postal_code string, change_id bigint, effective_at timestamp_ntz, fsa string, da_id string, "
    "is_active boolean"
)
LATE_AFTER_HOURS = 168

_IS_VALID_EXPR = (
    f"postal_code IS NOT NULL AND coalesce(change_kind IN {CHANGE_KINDS}, false)"
)


def filter_valid_changes(changes: DataFrame) -> DataFrame:
    """Return the events that have a postal code and a recognized ``change_kind``."""
    return changes.filter(_IS_VALID_EXPR)


def get_invalid_changes(changes: DataFrame) -> DataFrame:
    """Return the deduplicated invalid events with their rejection ``reason``."""
    reason = (
        "IF(postal_code IS NULL, 'no postal code', 'unknown kind of change') AS reason"
    )
    return changes.filter(f"NOT ({_IS_VALID_EXPR})").distinct().selectExpr("*", reason)


def build_initial_states(postal: DataFrame) -> DataFrame:
    """Convert the postal lookup to initial code states, which any change event supersedes."""
    return postal.selectExpr(
        "postal_code",
        "CAST(NULL AS BIGINT) AS change_id",
        "CAST(NULL AS TIMESTAMP_NTZ) AS effective_at",
        "fsa",
        "da_id",
        "true AS is_active",
    )


def changes_to_states(changes: DataFrame) -> DataFrame:
    """Convert each valid change event to the resulting code state."""
    return filter_valid_changes(changes).selectExpr(
        "postal_code",
        "change_id",
        "effective_at",
        "fsa",
        "da_id",
        "change_kind != 'retire' AS is_active",
    )


def _get_latest_by_key(states: DataFrame, *keys: str) -> DataFrame:
    latest_state_expr = (
        "max(struct(effective_at, change_id, fsa, da_id, is_active)) AS winner"
    )
    return (
        states.groupBy(*keys)
        .agg(expr(latest_state_expr))
        .select("postal_code", "winner.*")
        .select(states.columns)
    )


def get_latest_states(states: DataFrame) -> DataFrame:
    """Return the latest state for each postal code.

    Retired codes are kept as tombstones so that older events cannot reactivate them.
    """
    return _get_latest_by_key(states, "postal_code")


def get_newer_states(stored_states: DataFrame, latest_states: DataFrame) -> DataFrame:
    """Filter a feed's latest states to those newer than the stored state of their code, if any.

    ``left_fsa`` and ``left_da_id`` hold the code's previous zone and unit if it was active.
    """
    previous_states = stored_states.selectExpr(
        "postal_code",
        "struct(effective_at, change_id) AS known",
        "IF(is_active, fsa, NULL) AS left_fsa",
        "IF(is_active, da_id, NULL) AS left_da_id",
    )
    return (
        latest_states.join(previous_states, "postal_code", "left")
        .filter("known IS NULL OR struct(effective_at, change_id) > known")
        .drop("known")
    )


def get_active_codes(states: DataFrame) -> DataFrame:
    """Return the lookup of active postal codes. ``change_id`` is null for unchanged codes."""
    return states.filter("is_active").select("postal_code", "fsa", "da_id", "change_id")


def compute_pair_count_deltas(newer_states: DataFrame) -> DataFrame:
    """Compute the net change in code count (``n``) per unit and zone from ``get_newer_states``."""
    decrements = newer_states.selectExpr(
        "left_da_id AS da_id", "left_fsa AS fsa", "-1L AS n"
    )
    increments = get_active_codes(newer_states).selectExpr("da_id", "fsa", "1L AS n")
    return (
        decrements.union(increments)
        .filter("da_id IS NOT NULL")
        .groupBy("da_id", "fsa")
        .agg(expr("sum(n) AS n"))
        .filter("n != 0")
    )


def compare_crosswalks(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return old and new weights per unit and zone, labelled added, removed, changed or same."""

    def prefix_columns(crosswalk: DataFrame, prefix: str) -> DataFrame:
        return crosswalk.selectExpr(
            "da_id",
            "fsa",
            f"weight AS {prefix}_weight",
            f"CAST(n AS DECIMAL(18)) AS {prefix}_n",
            f"CAST(unit_n AS DECIMAL(18)) AS {prefix}_unit_n",
        )

    status = """
        CASE WHEN old_n IS NULL THEN 'added'
             WHEN new_n IS NULL THEN 'removed'
             WHEN old_n * new_unit_n = new_n * old_unit_n THEN 'same'
             ELSE 'changed' END AS status"""
    return (
        prefix_columns(old, "old")
        .join(prefix_columns(new, "new"), ["da_id", "fsa"], "full")
        .selectExpr("da_id", "fsa", "old_weight", "new_weight", status)
    )


def postal_history(postal: DataFrame, changes: DataFrame) -> DataFrame:
    """Build a versioned (SCD Type 2) history of each postal code's assignments.

    ``valid_from`` is inclusive, ``valid_to`` is exclusive, and a null bound is open-ended. Only
    codes with change events are sorted.
    """
    change_states = stage(
        _get_latest_by_key(changes_to_states(changes), "postal_code", "effective_at")
    )
    changed_codes = change_states.select("postal_code").distinct()
    initial_states = build_initial_states(postal)
    timeline = stage(
        initial_states.join(changed_codes, "postal_code", "semi")
    ).unionByName(change_states)
    versions = (
        with_running_totals(
            timeline, ["postal_code"], ["effective_at"], expr("int(is_active)")
        )
        .filter("is_active")
        .selectExpr(
            "postal_code",
            "int(running_total) AS version_no",
            "fsa",
            "da_id",
            "effective_at AS valid_from",
            "next_key AS valid_to",
        )
    )
    unchanged_codes = initial_states.join(
        changed_codes, "postal_code", "anti"
    ).selectExpr("postal_code", "1 AS version_no", "fsa", "da_id")
    return versions.unionByName(unchanged_codes, allowMissingColumns=True)


def get_lookup_as_of(history: DataFrame, as_of: str) -> DataFrame:
    """Return the postal lookup as of an ISO date or timestamp, from ``postal_history`` output."""
    as_of_ts = lit(as_of).cast("timestamp_ntz")
    started = isnull("valid_from") | (col("valid_from") <= as_of_ts)
    not_ended = isnull("valid_to") | (as_of_ts < col("valid_to"))
    return history.filter(started & not_ended).select("postal_code", "fsa", "da_id")


def prepare_change_events(changes: DataFrame) -> DataFrame:
    """Return distinct valid events that have a zone, with month, kind and late-arrival flag."""
    return (
        filter_valid_changes(changes)
        .filter("fsa IS NOT NULL")
        .selectExpr(
            "change_id",
            "fsa",
            "trunc(date(effective_at), 'month') AS month_start",
            "change_kind",
            f"received_at > effective_at + INTERVAL {LATE_AFTER_HOURS} HOURS AS is_late",
        )
        .distinct()
    )


def count_monthly_changes(events: DataFrame) -> DataFrame:
    """Count events from ``prepare_change_events`` per zone and month, by kind and late arrival."""
    kind_counts = [
        expr(f"count_if(change_kind = '{kind}') AS n_{kind}") for kind in CHANGE_KINDS
    ]
    return events.groupBy("fsa", "month_start").agg(
        *kind_counts, expr("count_if(is_late) AS n_late")
    )
