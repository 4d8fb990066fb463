"""Jobs hand their parameters on to the steps behind them."""

from pyspark.sql import functions as F

from parley.plans import analytics, jobs
from tests.conftest import data_dir


def test_race_frames_keep_to_their_dates(spark, scratch):
    root = data_dir("sf0.001")
    frames = jobs.volume_race_frames(spark, root, out=scratch, start="2016-01-01", end="2019-12-31")
    first, last = frames.agg(F.min("frame_time"), F.max("frame_time")).first()
    # A frame is labelled by the end of its 30-day period.
    assert str(first) >= "2016-01-01" and str(last) <= "2020-01-31"
    volume = analytics.period_volume(spark, root, 30, "2016-01-01", "2019-12-31")
    assert frames.select("owner_id").distinct().count() == volume.select("owner_id").distinct().count() > 0


def test_ratio_rankings_take_limits(spark):
    root = data_dir("sf0.001")
    many = analytics.char_ratio(spark, root, no_groupchats=False, min_msgs=5).where("ratio is not null").count()
    assert analytics.rank_by_char_ratio(spark, root, n=0, no_groupchats=False, min_msgs=5).count() == many
    assert analytics.char_ratio_extremes(spark, root, k=1000, no_groupchats=False, min_msgs=5).count() == many
    assert analytics.rank_by_char_ratio(spark, root, n=0).count() < many


def test_comparisons_take_sentiment_settings(spark):
    root = data_dir("sf0.001")
    settings = {"period_days": 30, "min_period_char": 100, "min_periods": 2, "min_msgs": 20}
    convos = analytics.build_affect_table(spark, root, **settings).where("not is_group").select("owner_id", "convo_id").distinct()
    for job in (analytics.weighted_sentiment, analytics.compare_affect):
        found = job(spark, root, **settings).select("owner_id", "convo_id")
        assert found.count() > job(spark, root).count()
        assert found.join(convos, ["owner_id", "convo_id"], "left_anti").count() == 0
