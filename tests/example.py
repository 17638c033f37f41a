"""A small hand-built extract (made up for the tests) whose board and cards were worked out by hand.

Times are on 2024-01-15 unless stated; the refresh instant is 18:00:00.
"""

import datetime as dt

from switchboard.sources.parquet import Tables
from switchboard.sources.schemas import SCHEMAS

AS_OF = "2024-01-15 18:00:00"
TODAY = dt.date(2024, 1, 15)


def at(hms: str, day: dt.date = TODAY) -> dt.datetime:
    return dt.datetime.combine(day, dt.time.fromisoformat(hms))


def worked_example(spark) -> Tables:
    people = [(100 + n, f"D{n}", f"ana{n}", None if n == 2 else "m", "x", "y") for n in range(1, 9)]
    accounts = []
    for n in range(1, 9):
        updated = at("16:30:00", dt.date(2024, 1, 14)) if n == 6 else at("17:00:00")
        accounts.append((n, 100 + n, "  " if n == 8 else f"20{n}", f"D{n}", f"u{n}", 1, updated))
    rows = {
        "operations": [(1, "Sales"), (2, "Support")],
        "campaigns": [(10, "Inbound", 1)],
        "candidates": people,
        "usersv2": accounts,
        "operation_user": [(3, 2), (4, 1), (4, 2), (5, 1)],
        "calls": [(1, 1, 10, 1, "5551", at("17:57:57.500000"), None),
                  (2, 4, 10, 2, "5552", at("17:40:00"), at("17:45:00")),
                  (3, 7, 99, 1, "5553", at("18:00:05"), None),
                  (4, 6, 10, 3, "5554", at("17:00:00"), None)],
        "transfers": [(1, 2), (2, 5)],
        "schedule_types": [(1, "Jornada Laboral"), (2, "Break"), (3, "Baño"), (4, "Almuerzo")],
        "schedule": [(n, 100 + n, 1, TODAY, "00:00:00" if n == 8 else "10:00:00", TODAY, "18:00:00")
                     for n in (1, 3, 5, 8)],
        "ciu": [(s, k, TODAY, h, None, None, at(h)) for s, k, h in
                [(3, 2, "17:30:00"), (3, 3, "17:50:00"), (1, 2, "17:20:00"), (5, 4, "17:10:00"), (8, 1, "08:00:00")]],
    }
    return Tables(spark, None, {name: spark.createDataFrame(data, SCHEMAS[name]) for name, data in rows.items()})


EXPECTED_CARDS = (7, 3, 4, 4, 2, 1, 1)

EXPECTED_BOARD = {
    ("D1", "ANA1 M X Y", "u1", "Sales", "Inbound", "201", "En llamada", "5551", "00:02:02"),
    ("D2", None, "u2", "Sales", "Inbound", "202", "En llamada", "5551", "00:02:02"),
    ("D3", "ANA3 M X Y", "u3", "Support", "", "203", "Baño", "-", "00:10:00"),
    ("D4", "ANA4 M X Y", "u4", "Sales", "", "204", "Disponible", "-", "00:15:00"),
    ("D5", "ANA5 M X Y", "u5", "Sales", "", "205", "Disponible", "-", "00:15:00"),
    ("D6", "ANA6 M X Y", "u6", None, "", "206", "Disponible", "-", "01:30:00"),
    ("D7", "ANA7 M X Y", "u7", None, None, "207", "En llamada", "5553", "00:00:00"),
}
