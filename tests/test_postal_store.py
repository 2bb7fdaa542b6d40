import random
from collections import Counter
from datetime import datetime

from tests.awkward import generate_edge_case_rows
from tests.comparison import (
    assert_same_table,
    track_record_counts,
    collect_rows,
    run_sql,
)
from zoneweave.operators.crosswalk import build_crosswalk
from zoneweave.plans.postal_store import PostalStore
from zoneweave.queries.postal import POSTAL_UPSERT_SQL


def make_change_notice(change_id, postal_code, change_type, zone, unit, day):
    return (
        change_id,
        postal_code,
        change_type,
        zone,
        unit,
        datetime(2023, 1, day),
        datetime(2023, 2, 1),
    )


def test_handles_overlapping_replayed_and_out_of_order_batches(
    spark, table, awkward_dir, tmp_path
):
    rows = generate_edge_case_rows(seed=1)
    changes = random.Random(0).sample(
        rows["postal_changes"], len(rows["postal_changes"])
    )
    store = PostalStore(spark, tmp_path)
    store.seed(table("postal_codes", rows["postal_codes"]))
    store.refresh_crosswalk()
    for batch in (changes[:250], changes[200:], changes):
        store.apply(table("postal_changes", batch))
    store.refresh_crosswalk()

    assert_same_table(store.lookup().toArrow(), run_sql(POSTAL_UPSERT_SQL, awkward_dir))
    assert collect_rows(store.crosswalk()) == collect_rows(
        build_crosswalk(store.lookup())
    )
    assert (
        store.states.last_upsert().isEmpty() and store.weights.last_upsert().isEmpty()
    )
    invalid_ids = {
        row[:1]
        for row in changes
        if not row[1] or row[2] not in ("add", "move", "retire")
    }
    assert collect_rows(store.quarantine.read(), "change_id") == Counter(invalid_ids)


def test_late_arriving_change_does_not_restore_retired_code_or_its_unit(
    spark, table, tmp_path
):
    store = PostalStore(spark, tmp_path)
    store.seed(table("postal_codes", [("P1", "A", "gone"), ("P2", "A", "stays")]))
    store.refresh_crosswalk()
    store.apply(
        table(
            "postal_changes", [make_change_notice(1, "P1", "retire", "A", None, day=9)]
        )
    )
    store.apply(
        table(
            "postal_changes", [make_change_notice(2, "P1", "move", "B", "gone", day=5)]
        )
    )
    store.refresh_crosswalk()
    assert store.lookup().collect() == [("P2", "A", "stays", None)]
    assert store.crosswalk().collect() == [("stays", "A", 1, 1, 1.0)]


def test_single_change_avoids_full_scan_and_rewrite(spark, table, tmp_path):
    select_exprs = [
        "'P' || id AS postal_code",
        "'A' AS fsa",
        "string(id DIV 2) AS da_id",
    ]
    store = PostalStore(spark, tmp_path)
    store.seed(spark.range(100_000).selectExpr(*select_exprs))
    store.refresh_crosswalk()
    with track_record_counts(spark) as record_counts:
        store.apply(
            table(
                "postal_changes",
                [make_change_notice(1, "P14", "move", "B", "7", day=1)],
            )
        )
        store.refresh_crosswalk()
    assert record_counts["read"] < 10_000 and record_counts["written"] < 10
    weights = collect_rows(store.crosswalk().filter("da_id = '7'"), "fsa", "weight")
    assert weights == Counter([("A", 0.5), ("B", 0.5)])
