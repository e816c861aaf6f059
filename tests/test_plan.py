"""Physical plans: the flagship is one narrow stage with no shuffle and no Python."""

from helpers import SAMPLE_LINES


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_line_is_split_once(spark, sf0001):
    from routeflow.plans import route_jobs

    plan = plan_text(route_jobs.parse_routes(spark, sf0001))
    assert plan.count("split(") == 1


def test_select_link_needs_one_shuffle_and_no_link_rows(spark):
    from helpers import lines_frame

    from routeflow.operators import flows
    from routeflow.operators import routes as route_ops

    routes = route_ops.parse_routes(lines_frame(spark, SAMPLE_LINES))
    plan = plan_text(flows.select_link_od_of_routes(routes, "101", "102"))
    assert plan.count("Exchange") == 1
    assert "posexplode" not in plan


def test_reading_lines_never_shuffles_and_takes_any_folder_name(spark, tmp_path):
    from routeflow.sources.tables import route_lines

    folder = str(tmp_path / "data set")
    rows = [("f", i, "x") for i in range(50)]
    spark.createDataFrame(rows, "file string, line_no long, value string").repartition(8).write.parquet(f"{folder}/route_lines.parquet")
    lines = route_lines(spark, folder)
    assert "Exchange" not in plan_text(lines)
    assert lines.count() == 50
