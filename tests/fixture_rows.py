"""A hand-worked set of readings for exact expected results.

2024-01-05 is a Friday and 2024-01-08 the Monday that starts ISO week 2.
KILN-1 has a reading exactly at the limit and a run that bridges an
anomaly; LOCK-4 has a run across midnight, a week boundary and missing
hours; MOOR-9 is unregistered and its run is one reading too short.
Hours 0, 6, 17 and 21 begin the bands of the tariff.
"""

from datetime import datetime

from gridmeter import schemas

READINGS = [
    ("2024-01-05 15:00:00", "KILN-1", 250.0, 3.2, 800.0, 0),
    ("2024-01-05 16:00:00", "KILN-1", 250.0, 3.6, 900.0, 0),
    ("2024-01-05 17:00:00", "KILN-1", 250.0, 4.0, 1000.0, 0),
    ("2024-01-05 18:00:00", "KILN-1", 250.0, 16.0, 4000.0, 1),
    ("2024-01-05 19:00:00", "KILN-1", 250.0, 4.4, 1100.0, 0),
    ("2024-01-05 20:00:00", "KILN-1", 250.0, 2.0, 500.0, 0),
    ("2024-01-06 16:00:00", "MOOR-9", 250.0, 4.8, 1200.0, 0),
    ("2024-01-06 17:00:00", "MOOR-9", 250.0, 5.2, 1300.0, 0),
    ("2024-01-07 22:00:00", "LOCK-4", 250.0, 3.4, 850.0, 0),
    ("2024-01-07 23:00:00", "LOCK-4", 250.0, 3.8, 950.0, 0),
    ("2024-01-08 00:00:00", "LOCK-4", 250.0, 4.2, 1050.0, 0),
    ("2024-01-08 06:00:00", "LOCK-4", 250.0, 4.6, 1150.0, 0),
    ("2024-01-08 07:00:00", "LOCK-4", 250.0, 0.8, 200.0, 0),
    ("2024-01-08 16:00:00", "LOCK-4", 250.0, 0.04, 10.0, 1),
]

DEVICES = [
    ("KILN-1", "Kiln Lane, upper meter", "Terraced", 2),
    ("KILN-2", "Kiln Lane, lower meter", "Flat", 2),
    ("LOCK-4", "Lock House", "Bungalow", 6),
]

TARIFF = [("night", 0, 6, 10.0), ("day", 6, 17, 20.0), ("evening", 17, 21, 40.0), ("late", 21, 24, 20.0)]


def ts(text):
    return datetime.strptime(text, "%Y-%m-%d %H:%M:%S")


def readings(spark, rows=READINGS):
    return spark.createDataFrame([(ts(r[0]),) + tuple(r[1:]) for r in rows], schemas.READINGS)


def devices(spark, rows=DEVICES):
    return spark.createDataFrame(rows, schemas.DEVICES)


def tariffs(spark, rows=None):
    return spark.createDataFrame(rows or TARIFF, schemas.TARIFFS)
