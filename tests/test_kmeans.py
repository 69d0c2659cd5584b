import pytest

from musicmart.models import kmeans
from musicmart.operators.frames import create_local_df
from musicmart.storage.scratch import ScratchTables
from tests.comparing import collect_sorted_rows
from tests.stages import count_executed_stages


@pytest.fixture
def cells(spark):
    """Return skewed sparse matrix cells: all points share one feature, and one point has many features."""
    rows = [(f"p{n}", "shared", 1.5**n) for n in range(12)] + [
        ("p0", f"rare{n}", 0.5) for n in range(12)
    ]
    return create_local_df(spark, rows, "point string, feature string, value double")


def test_stage_count_per_additional_centroid_is_bounded(spark, cells):
    small_k_stages, large_k_stages = (
        count_executed_stages(
            spark, lambda: kmeans.k_means(cells, k, seed=1, max_iterations=1)
        )
        for k in (1, 3)
    )
    assert 0 < large_k_stages - small_k_stages <= 2 * 12


def test_iterations_do_not_shuffle_cached_cells(
    spark, cells, as_on_a_cluster, plan_of, monkeypatch
):
    plans, original_save = [], ScratchTables.save
    monkeypatch.setattr(
        ScratchTables,
        "save",
        lambda self, df: plans.append(plan_of(df)) or original_save(self, df),
    )
    kmeans.k_means(cells, 1, seed=1)
    for plan in plans[-2:]:
        plan_above_scan, cache_scan, _ = plan.partition("InMemoryTableScan")
        assert cache_scan and "Exchange" not in plan_above_scan.rpartition("Join")[2]


def test_splitting_hot_points_and_features_preserves_results(cells, monkeypatch):
    expected = collect_sorted_rows(kmeans.k_means(cells, 2, seed=1))
    monkeypatch.setattr(kmeans, "CELLS_PER_TASK", 5)
    actual = collect_sorted_rows(kmeans.k_means(cells, 2, seed=1))
    assert len(actual) == 12 and [row[:2] for row in actual] == [
        row[:2] for row in expected
    ]
    assert [row[2] for row in actual] == pytest.approx(
        [row[2] for row in expected], abs=1e-9
    )
