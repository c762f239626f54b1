"""Physical plans keep the properties the operators are built for."""

from flightfold.plans import history, topic


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_per_key_reduces_before_the_shuffle(spark, tables):
    plan = _plan(history.latest_by_arrival(spark, tables))
    assert "partial_max_by" in plan


def test_row_windows_are_split_by_time_chunk(spark, tables):
    for df in (history.distance_flown(spark, tables), topic.late_reports(spark, tables),
               topic.entry_exit_events(spark, tables)):
        plan = _plan(df)
        assert "hashpartitioning(icao24" in plan and "_chunk" in plan


def test_history_scans_prune_columns_and_push_time_filters(spark, tables):
    plan = _plan(history.aircraft_paths(spark, tables))
    pushed = plan.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    assert "IsNotNull(icao24)" in pushed and "GreaterThanOrEqual(created_at" in pushed
    assert "ReadSchema: struct<id:bigint,icao24:string,lat:float,lon:float,created_at:timestamp>" in plan


def test_messages_are_parsed_once(spark, tables):
    for df in (topic.enriched_reports(spark, tables), topic.parse_error_counts(spark, tables),
               topic.late_reports(spark, tables)):
        plan = _plan(df)
        assert plan.count("from_json(") == plan.count("FileScan parquet")
