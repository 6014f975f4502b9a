import datetime as dt
from tidewater.sinks.table import months_of_window

# Made-up bound texts as operators might type them.
CASES = [
    ("2024-01-01", dt.datetime(2024, 1, 1), dt.date(2024, 1, 1)),
    (" 2024-01-01 ", dt.datetime(2024, 1, 1), dt.date(2024, 1, 1)),
    ("2024-01-01T00:00:00", dt.datetime(2024, 1, 1), dt.date(2024, 1, 1)),
    ("2024-01-31 13:00", dt.datetime(2024, 1, 31, 13), dt.date(2024, 1, 31)),
    ("2024-01-31 13:00:05.25", dt.datetime(2024, 1, 31, 13, 0, 5, 250000), dt.date(2024, 1, 31)),
    ("2024-02-30", None, None),
    ("2024-1-5", None, None),
    ("2024", None, None),
    ("2024-01-01Z", None, None),
    ("", None, None),
    (None, None, None),
]


def test_months_of_window():
    assert months_of_window("2024-01-15", "2024-03-01") == [dt.date(2024, 1, 1), dt.date(2024, 2, 1)]
    assert months_of_window("2024-03-01", "2024-01-01") == []
    assert months_of_window("2023-12-31 23:00", "2024-01-01 00:00:01") == [dt.date(2023, 12, 1), dt.date(2024, 1, 1)]
