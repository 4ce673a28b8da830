"""Lost rentals and shared run-outs, on made-up readings."""

import random
from datetime import datetime, timedelta

from usagelens.plans import shortages
from usagelens.sources.tables import READINGS_SCHEMA

START = datetime(2017, 3, 13, 23, 40)


def readings(spark, rows):
    return spark.createDataFrame([("f", status, station, "", "", ts, bikes, "") for station, ts, bikes, status in rows], READINGS_SCHEMA)


def test_intervals_cross_midnight_and_gaps_do_not_count(spark):
    at = lambda m: START + timedelta(minutes=m)
    rows = [("A", at(0), 9, 0), ("A", at(10), 3, 0), ("A", at(25), 2, 0), ("A", at(35), 0, 0), ("A", at(35), 5, 0), ("A", at(40), 0, 0),
            ("B", at(0), 0, 0), ("B", at(5), 0, 0), ("C", at(0), 4, 0), ("D", at(15), 4, 0), ("D", at(20), 1, 0), ("D", at(20), 1, 0),
            ("D", at(25), 0, 1), ("D", None, 3, 0)]
    got = {r.station: (r.rentals, r.empty_minutes, r.lost_rentals) for r in shortages.lost_rentals_per_station(readings(spark, rows)).collect()}
    # A: 6 rentals in 10 stocked minutes, then 2 in 10 after midnight and 5 minutes empty in the same hour
    assert got == {"A": (8, 5.0, 1.0), "B": (0, 5.0, None), "D": (3, 0.0, 0.0)}


def test_partners_do_not_depend_on_blocks(spark):
    rng = random.Random(6)
    rows = [(f"S{i:02}" if i else "É", START + timedelta(minutes=5 * slot, seconds=rng.randint(0, 200)), 0, 0)
            for i in range(30) for slot in rng.sample(range(60), 1 + i)]
    frame = readings(spark, rows)
    whole, blocks = (sorted(map(tuple, shortages.stations_empty_together(frame, k=4, block=b).collect())) for b in (1000, 7))
    assert whole == blocks and len(whole) > 100


def test_no_runouts(spark):
    none = readings(spark, [("A", START, 3, 0)])
    assert shortages.stations_empty_together(none).count() == 0
