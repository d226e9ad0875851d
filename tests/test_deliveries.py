"""Tables that grow by deliveries, on rows made up for the tests."""

from collections import Counter

from handmade import comment, frames
from mentionlens.operators import landing
from mentionlens.operators.snapshots import SnapshotStore


def test_states_of_a_table_of_many_deliveries(spark, tmp_path):
    def delivery(i):
        return spark.range(i * 10, i * 10 + 10 + 40 * (i == 5)).selectExpr("id div 2 as id", "'x' as text")

    store = SnapshotStore(spark, str(tmp_path / "a + store"), file_rows=20, most_small=3)
    rows = Counter()
    for i in range(9):
        if i == 4:
            # A writer that stopped before it recorded its files, and a new one.
            store._write(delivery(i), 10)
            store = SnapshotStore(spark, str(tmp_path / "a + store"), file_rows=20, most_small=3)
        store.add(f"d{i}", delivery(i))
        store.add(f"d{i}", delivery(i))
        rows.update(tuple(r) for r in delivery(i).collect())
        assert Counter(tuple(r) for r in store.read(i + 1).collect()) == rows
    store.add("empty", delivery(0).limit(0))
    found = store.history(["id"]).orderBy("total").collect()
    assert [r["delivery"] for r in found] == [f"d{i}" for i in range(9)]
    assert [r["added"] for r in found] == [10] * 5 + [50] + [10] * 3
    assert [r["total"] for r in found] == [store.read(i + 1).count() for i in range(9)]
    assert [r["keys"] for r in found] == [store.read(i + 1).select("id").distinct().count() for i in range(9)]
    assert all(r["files"] <= 3 + r["total"] / 10 for r in found)
    assert SnapshotStore(spark, str(tmp_path / "none")).history(["id"]).count() == 0


def _most_rows(plan):
    """The rows that the busiest step of an executed plan gave out."""
    name = plan.getClass().getSimpleName()
    inner = [plan.executedPlan()] if name == "AdaptiveSparkPlanExec" else [plan.plan()] if name.endswith("QueryStageExec") else []
    children = [plan.children().apply(i) for i in range(plan.children().size())]
    rows = plan.metrics().get("numOutputRows")
    return max([rows.get().value() if rows.isDefined() else 0, *map(_most_rows, inner + children)])


def test_history_handles_a_row_once_however_many_states_hold_it(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "store"))
    for i in range(5):
        store.add(f"d{i}", spark.range(i * 1000, i * 1000 + 1000))
    found = store.history(["id"])
    assert sorted(r["keys"] for r in found.collect()) == [1000, 2000, 3000, 4000, 5000]
    assert _most_rows(found._jdf.queryExecution().executedPlan()) == 5000


def test_late_rows_join_their_week(spark, tmp_path):
    first = [comment("a", "2020-03-02 00:00:00", "x"), comment("b", "2020-03-02 00:00:00", "x", community="007")]
    second = [comment("a", "2020-03-02 00:00:00", "y"), comment("c", "2020-03-03 00:00:00", "x"), comment("c", "2020-03-03 00:00:00", "x"),
              comment("d", "2020-03-09 00:00:00", "x", community=""), comment("e", None, "x")]
    root = str(tmp_path / "landed")
    for name, rows in (("first", first), ("second", second), ("second", second)):
        landing.land_delivery(spark, landing.landing_rows(frames(spark, [], rows, [], [])[1], "comments"), root, name)
    landed = landing.read_deliveries(spark, root)
    whole = landing.landing_rows(frames(spark, [], first + second, [], [])[1], "comments").select(*landing.LANDED_COLUMNS)
    assert Counter(tuple(r) for r in landed.drop("delivery").collect()) == Counter(tuple(r) for r in whole.collect())
    week = "2020-03-01_2020-03-08"
    assert {tuple(r)[1:] for r in landing.late_rows_report(landed, "first", "second").collect()} == {
        ("c1", week, 1, 3, 3, 1), ("007", week, 1, 0, 0, 0), ("", "2020-03-08_2020-03-15", 0, 1, 0, 1), ("c1", None, 0, 1, 0, 1)
    }
