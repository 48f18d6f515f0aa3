import datetime

from emporium.operators.retention import device_retention

DAY = 86_400_000
FIRST = 1_709_510_400_000  # 2024-03-04 08:00 at UTC+8


def test_devices_by_first_day_and_return(spark):
    rows = [  # made-up events: device, kind, days after the first, new flag
        ("a", "start", 0, "1"), ("a", "page", 0, "1"), ("a", "page", 2, "0"), ("a", "page", 2, "0"),
        ("b", "page", -1, "0"), ("b", "page", 0, "1"), ("b", "page", 1, "1"),
        ("c", "page", 1, "1"), ("d", "page", 0, "0"), (None, "reject", 0, None),
    ]
    events = spark.createDataFrame([(m, k, FIRST + d * DAY, n) for m, k, d, n in rows], "mid string, kind string, ts long, is_new string")
    first = datetime.date(2024, 3, 4)
    found = {tuple(r) for r in device_retention(events).collect()}
    assert found == {(first, 0, 2, 2), (first, 1, 2, 1), (first, 2, 2, 1), (first + datetime.timedelta(1), 0, 1, 1)}
