import datetime as dt
import math

from gridlens import schema as S
from gridlens.operators import supply

D = dt.datetime(2024, 1, 1)


def _current(spark, rows):
    full = [
        (m, ts, p, None, v, None, None, None, None, 1, 2, D)
        for m, ts, p, v in rows
    ]
    return spark.createDataFrame(full, S.CURRENT_READINGS)


def _meters(spark):
    return spark.createDataFrame(
        [(7, "EM-00-000007", "NW01", 1, 230.0, "flat", 60, dt.date(2019, 1, 1))], S.METERS
    )


def test_daily_energy_holds_power_until_next_reading(spark):
    rows = [
        (7, D, 6.0, 230.0),                                   # next reading 60 s later
        (7, D + dt.timedelta(minutes=1), 3.0, 230.0),         # next reading after an outage: one interval
        (7, D + dt.timedelta(minutes=30), None, 230.0),       # no power: counts as a reading only
        (7, D + dt.timedelta(minutes=31), 12.0, 230.0),       # last of the day: one interval
        (8, D, 1.0, 230.0),                                   # unregistered meter: 60 s default
    ]
    got = {r.meter_id: r for r in supply.daily_energy(_current(spark, rows), _meters(spark)).collect()}
    assert got[7].n_readings == 4
    assert math.isclose(got[7].energy_kwh, (6.0 + 3.0 + 12.0) * 60 / 3600)
    assert math.isclose(got[7].covered_hours, 3 * 60 / 3600)
    assert math.isclose(got[8].energy_kwh, 1.0 / 60)


def test_voltage_excursions(spark):
    rows = [(7, D, 1.0, 200.0), (7, D + dt.timedelta(minutes=1), 1.0, 260.0),
            (7, D + dt.timedelta(minutes=2), 1.0, 230.0), (7, D + dt.timedelta(minutes=3), 1.0, None),
            (8, D, 1.0, 100.0)]
    got = supply.voltage_excursions_by_day(_current(spark, rows), _meters(spark)).collect()
    assert len(got) == 1
    r = got[0]
    assert (r.meter_id, r.n_readings, r.n_low, r.n_high, r.min_voltage, r.max_voltage) == (7, 3, 1, 1, 200.0, 260.0)


def test_meter_gaps_equal_a_count_of_minutes(spark):
    day = dt.timedelta(days=1)
    times = {
        7: [D + dt.timedelta(minutes=m) for m in (0, 1, 5, 1439)] + [D + 3 * day + dt.timedelta(minutes=700, seconds=s) for s in (1, 59)],
        8: [D + dt.timedelta(minutes=m) for m in range(1440)],
        9: [D + dt.timedelta(hours=23, minutes=58)],
    }
    meters = [(m, f"EM-00-{m:06}", None, 1, 230.0, "flat", interval, dt.date(2019, 1, 1)) for m, interval in ((7, 7), (8, 0))]
    rows = [(m, ts, None, None) for m, found in times.items() for ts in found]
    got = supply.meter_gaps(_current(spark, rows), spark.createDataFrame(meters, S.METERS)).collect()
    wanted = set()
    for m, found in times.items():
        for n in range((max(found).date() - min(found).date()).days + 1):
            here = [t for t in found if t.date() == (D + n * day).date()]
            seen = {60 * t.hour + t.minute for t in here}
            longest = run = 0
            for minute in range(1440):
                run = 0 if minute in seen else run + 1
                longest = max(longest, run)
            wanted.add((m, (D + n * day).date(), 86400 // 7 if m == 7 else None, len(here), longest))
    assert len(got) == 6 and set(map(tuple, got)) == wanted


def test_area_peaks_add_loads_of_one_minute(spark):
    def at(minute, second=0):
        return D + dt.timedelta(minutes=minute, seconds=second)

    rows = [
        (7, at(0, 10), 2.0, None), (7, at(0, 50), 4.0, None),  # one minute: 3 kW on average
        (8, at(0), 1.0, None), (7, at(5), 4.0, None), (7, at(6), 1.0, None), (8, at(6), 3.0, None),
        (9, at(7), 5.0, None), (10, at(0), 99.0, None), (8, at(8), None, None),  # no area, not registered, no load
        (7, at(60 * 24 * 31), 0.0, None),
    ]
    meters = [(m, f"EM-00-{m:06}", area, 1, 230.0, "flat", 60, dt.date(2019, 1, 1)) for m, area in ((7, "N"), (8, "N"), (9, None))]
    got = supply.area_peak_load(_current(spark, rows), spark.createDataFrame(meters, S.METERS)).collect()
    january, february = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    assert set(map(tuple, got)) == {
        ("N", january, 4.0, at(0), 2, 7.0), (None, january, 5.0, at(7), 1, 5.0), ("N", february, 0.0, at(60 * 24 * 31), 1, 0.0),
    }
