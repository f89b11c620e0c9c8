"""Feeds are read into one table, and rows without a date are counted on the way."""

from rollbook import schemas
from rollbook.functions.presence import STATE_FEEDS
from rollbook.sources.feeds import read_feed, read_feeds
from rollbook.sources.tables import table_path

from tests.compare import duckdb_for


def test_unparsed_dates_are_counted_while_reading(spark):
    dates = ["2024-09-02", "2024-09-02 00:00:00", "n/a", "", None, "09/02/2024", "2024-02-30"]
    feeds = {
        "CA": spark.createDataFrame([(i, day, 50.0) for i, day in enumerate(dates)], schemas.SIS_CA_ATTENDANCE),
        "WA": spark.createDataFrame([(1, "2024-09-02", 0.5)], schemas.SIS_WA_ATTENDANCE),
    }
    read = read_feeds(feeds)
    assert len(read.rows.collect()) == 8
    assert read.counts() == {"CA": {"n_rows": 7, "n_unparsed_dates": 5}, "WA": {"n_rows": 1, "n_unparsed_dates": 0}}


def test_counts_come_with_a_write_of_the_given_feeds(spark, data_dir, tmp_path):
    source = str(data_dir / "odd")
    read = read_feeds({code: read_feed(spark, table_path(source, feed.table), feed) for code, feed in STATE_FEEDS.items()})
    read.rows.write.parquet(f"{tmp_path}/feeds")
    con = duckdb_for(source)
    for code, counts in read.counts().items():
        text = "_calendardate"
        is_date = f"""coalesce(regexp_full_match({text}, '\\d{{4}}-\\d{{2}}-\\d{{2}}( \\d{{2}}:\\d{{2}}:\\d{{2}})?')
                      AND try_cast({text} AS TIMESTAMP) IS NOT NULL, FALSE)"""
        expected = con.sql(f"SELECT count(*), count(*) FILTER (WHERE NOT {is_date}) FROM {STATE_FEEDS[code].table}").fetchall()[0]
        assert (counts["n_rows"], counts["n_unparsed_dates"]) == expected
        assert counts["n_unparsed_dates"] > 0
