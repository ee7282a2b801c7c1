"""Alert texts with and without a day-ago value and a forecast."""

from pyspark.sql import functions as F

from pulseboard.operators.anomaly import alert_text


def test_lines_without_a_value_are_left_out(spark):
    rows = [("likes", 5.0, 0.5, -12.345), ("likes", 5.0, None, 3.0), ("likes", 5.0, 0.5, None)]
    table = spark.createDataFrame(rows, "metric string, value double, diff double, p double")
    columns = [F.col(name) for name in table.columns]
    head = "Metric likes:\ncurrent value = 5.00"
    texts = [r[0] for r in table.select(alert_text(*columns)).collect()]
    assert texts == [head + "\ndeviation from yesterday 50.00%\nforecast error -12.35%",
                     head + "\nforecast error 3.00%", head + "\ndeviation from yesterday 50.00%"]
    assert table.select(alert_text(*columns[:3])).first()[0] == texts[2]
