import datetime

from tests.compare import assert_rows_equal
from tests.odd_tables import friday
from tillscope.enrichment.feed import open_monthly_table
from tillscope.enrichment.versions import merge_versions, init_version_history
from tillscope.operators.ranking import Ranking
from tillscope.sources import schemas


def test_only_skewed_keys_use_sliced_ranking(
    spark, table, large_input, monkeypatch, tmp_path
):
    original_positions = Ranking.positions
    sliced_stores = set()

    def spy_positions(ranking, df):
        sliced_stores.update(
            row.store for row in df.select("store").distinct().collect()
        )
        return original_positions(ranking, df)

    monkeypatch.setattr(Ranking, "positions", spy_positions)
    counts = {1: 4000, 2: 2, 3: 1}
    start = datetime.datetime(2023, 1, 1)
    reports = [
        (store, version)
        for store, count in counts.items()
        for version in range(1, count + 1)
    ]
    feed = [
        (
            store * 10**4 + n,
            store,
            1,
            friday(0),
            1.0,
            False,
            start + datetime.timedelta(n),
        )
        for store, n in reports
    ]
    versions = open_monthly_table(spark, str(tmp_path / "versions"))
    init_version_history(
        versions,
        table(
            schemas.SALES, [(store, 1, friday(0), 5.0, False) for store in (1, 2, 4)]
        ),
    )
    merge_versions(versions, table(schemas.FEED, feed + feed[-5:]))
    expected = [
        (1, 0, False),
        (2, 0, False),
        (4, 0, True),
        *((store, n, n == counts[store]) for store, n in reports),
    ]
    assert_rows_equal(
        versions.read().select("store", "version_number", "is_current"), expected
    )
    assert sliced_stores == {1}
