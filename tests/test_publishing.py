import pytest

from tests.support import DAY, NOW, NOW_EPOCH, comment, community
from threadmood.jobs.publishing import look_up, publish


def test_look_up_matches_exact_name_in_latest_published_version(
    spark, store_with, frame, tmp_path
):
    comments = [comment("a"), comment("b", epoch=NOW_EPOCH - 9 * DAY)]
    store = store_with(
        communities=[community("cats", 2), community(" É")], forum_comments=comments
    )
    output_dir = tmp_path / "site"
    with pytest.raises(FileNotFoundError):
        look_up(spark, output_dir, "cats")

    publish(store, output_dir, NOW)
    assert look_up(
        spark, output_dir, "cats", "priority", "posts_count", "fetch_types"
    ) == {
        "priority": 2,
        "posts_count": 1,
        "fetch_types": [{"fetch_type": "hot", "posts_count": 1}],
    }
    trends = look_up(spark, output_dir, "cats")["trends"]
    assert [row["bucket"] for row in trends if row["grain"] == "day"] == [
        "2024-01-22",
        "2024-01-31",
    ]
    with pytest.raises(LookupError):
        look_up(spark, output_dir, "Cats")

    store.communities.replace(frame("communities", [community(" É")]))
    publish(store, output_dir, NOW)
    (output_dir / "000003").mkdir()
    assert look_up(spark, output_dir, " É", "trends") == {"trends": []}
    with pytest.raises(LookupError):
        look_up(spark, output_dir, "cats")
