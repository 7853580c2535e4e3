"""Synthetic test data: a small dataset with many ties, boundary values and malformed records."""

from __future__ import annotations

import json
import math
from datetime import date, datetime, timedelta
from random import Random

from airshed.schemas import (
    AIR_MEASURES,
    DAILY_MEASURES,
    DAILY_WEATHER_FIELDS,
    FEED_POLLUTANTS,
    POLLUTANTS,
    SNAPSHOT_MEASURES,
    SNAPSHOT_WEATHER,
)
from tests.builders import as_json

# The polls span two time block boundaries (Thursdays) and the start of European daylight saving time.
START = datetime(2025, 3, 26)
HOURS = 24 * 10
REPORTING_STATION_IDS = (-3, 1, 2, 3, 4, 5, 6, 99)
BAD_TIMES = (
    None,
    "",
    "n/a",
    "2025-02-30T10:00",
    "2025-03-28T24:00",
    "2025-03-28T10:00 ",
    "2025-03-28T10:00\n",
)
BAD_TIMES += (
    "2025-03-28 10:00",
    "2025-3-28T10:00",
    "2025-03-28T10:00:00",
    "2025-02-29",
    "2025-03-28T",
)
EDGE_CASE_NUMBERS = (None, math.nan, math.inf, -math.inf, 0.0, -1.5, 900.0)
EDGE_CASE_JSON_VALUES = (None, "12", "NaN", "", True, [1], {"v": 1}, 7, 2.5, 12.0, -3)


class EdgeCaseData:
    def __init__(self, seed: int):
        self.random = Random(seed)

    def tables(self) -> dict[str, list[dict]]:
        return {
            "stations": self.stations(),
            "api_replies": self.numbered(self.replies(), "reply_id"),
            "raw_files": self.numbered(self.raw_files(), "file_id"),
            "air_current": self.redelivered(self.air_polls()),
            "weather_current": self.redelivered(self.weather_polls()),
            "air_history": self.numbered(
                [self.history("hourly") for _ in range(40)], "doc_id"
            ),
            "weather_history": self.numbered(
                [self.history("daily") for _ in range(40)], "doc_id"
            ),
            "station_feed": self.redelivered([self.feed_poll() for _ in range(500)]),
            "clean_files": self.numbered(
                [self.clean_file() for _ in range(80)], "file_id"
            ),
            "daily_warehouse": self.numbered(self.loads(), "row_id"),
        }

    def mostly(self, default, edge_cases, edge_case_rate=0.1):
        return (
            self.random.choice(edge_cases)
            if self.random.random() < edge_case_rate
            else default
        )

    def numbered(self, rows, id_column):
        self.random.shuffle(rows)
        return [{**row, id_column: index - 5} for index, row in enumerate(rows)]

    def redelivered(self, rows):
        rows = self.numbered(rows, "doc_id")
        rows += self.random.choices(rows, k=len(rows) // 10)
        return self.random.sample(rows, len(rows))

    def moment(self, hours=HOURS):
        return START + timedelta(hours=self.random.randrange(hours))

    def stated(self, timestamp, fmt="%Y-%m-%dT%H:%M", invalid_rate=0.04):
        return self.mostly(timestamp.strftime(fmt), BAD_TIMES, invalid_rate)

    def number(self):
        return self.mostly(
            float(self.random.choice((5, 10, 20, 25, 40, 50, 60, 80, 100))),
            EDGE_CASE_NUMBERS,
        )

    def stations(self):
        uniform = self.random.uniform
        coords = [(48.85, 2.35)] * 3 + [
            (uniform(48.7, 49), uniform(2.2, 2.5)) for _ in range(12)
        ]
        coords += [(48.85, 2.35)] * 9 + [
            (90, 0),
            (90, 77),
            (89.95, -120),
            (-89.9, 10),
            (0, 180),
            (0, -180),
        ]
        coords += [
            (uniform(-0.1, 0.1), sign * uniform(179.85, 180)) for sign in (1, -1) * 3
        ]
        coords = [(round(lat, 4), round(lon, 4)) for lat, lon in coords]
        coords += [(None, 1), (math.nan, 1), (91, 1), (1, math.inf), (None, 1)]
        coords[3], coords[4], coords[5] = (89.95, 60), (0.01, 179.99), (48.9, 2.4)
        timezones = (
            "Europe/Paris",
            "Europe/Paris",
            "GMT",
            None,
            "",
            " Etc/GMT+1",
            "Amérique/Montréal",
        )
        return [
            {
                "name": self.mostly("Gare", [None, " 東口"]),
                "latitude": lat,
                "longitude": lon,
                "timezone": tz,
            }
            for (lat, lon), tz in zip(
                coords, self.random.choices(timezones, k=len(coords))
            )
        ]

    def envelope(self, station_id, timestamp):
        boundary_delays = [
            timedelta(hours=hours, microseconds=micros)
            for hours in (-1, 5)
            for micros in (-1, 0, 1)
        ]
        delay = self.mostly(timedelta(minutes=5), boundary_delays)
        return {
            "station_id": station_id,
            "captured_at": timestamp + delay,
            "latitude": self.mostly(48.9, (None, 91.0, math.nan, 48.8)),
            "longitude": 2.4,
            "utc_offset_seconds": self.mostly(
                3600, (None, 7200, 3599, 64800, 64801, -(2**63)), 0.04
            ),
            "timezone": (
                "Europe/Paris" if station_id < 3 else self.random.choice(("GMT", None))
            ),
        }

    def units(self):
        labels = ("µg/m³", " μg/m3 ", "mg/m³", "", None)
        return self.mostly(
            {"pm10": self.mostly("μg/m³", labels), "time": "iso8601"}, (None, {})
        )

    def air_polls(self):
        rows = []
        for station_id in REPORTING_STATION_IDS:
            values, aqi, hour = {}, 50, 0
            while (
                hour := hour + self.mostly(1, (0, 0, 0.5, 2, 6, 7, 12, 13), 0.08)
            ) < HOURS:
                timestamp = START + timedelta(hours=hour)
                values = {
                    name: self.mostly(values.get(name), [self.number()], 0.15)
                    for name in POLLUTANTS
                }
                aqi = self.mostly(aqi, (None, 10, 40, 41, 50, 60, 61, 90), 0.15)
                current = self.mostly(
                    {"time": self.stated(timestamp), **values, "european_aqi": aqi},
                    [None],
                    0.01,
                )
                rows.append(
                    {
                        **self.envelope(station_id, timestamp),
                        "current_units": self.units(),
                        "current": current,
                    }
                )
        return rows

    def weather_polls(self):
        rows = []
        for station_id in (*REPORTING_STATION_IDS[1:5], *range(7, 26), 31, 32):
            for _ in range(40 if station_id < 7 else 4):
                timestamp = self.moment()
                current = {
                    "time": self.stated(timestamp),
                    "temperature": self.number(),
                    "windspeed": self.mostly(self.number(), (0.9, 1.0), 0.2),
                    "winddirection": self.random.choice(
                        (None, -1, 0, 22, 23, 67, 68, 180, 337, 338, 360, 361)
                    ),
                    "weathercode": self.random.choice((None, 0, 3, 61)),
                }
                payload = {
                    "current_weather_units": self.units(),
                    "current_weather": self.mostly(current, [None], 0.02),
                }
                rows.append({**self.envelope(station_id, timestamp), **payload})
        return rows

    def series(self, frequency, make_value, start=None, length=None):
        step, fmt = (
            (timedelta(hours=1), "%Y-%m-%dT%H:%M")
            if frequency == "hourly"
            else (timedelta(days=1), "%Y-%m-%d")
        )
        start = start or self.moment()
        length = length or self.mostly(60 if frequency == "hourly" else 5, (0, 1))
        offsets = [self.mostly(index, [index - 1]) for index in range(length)]
        arrays = {
            "time": self.mostly(
                [self.stated(start + n * step, fmt, 0.02) for n in offsets],
                [None],
                0.05,
            )
        }
        for name in (
            AIR_MEASURES
            if frequency == "hourly"
            else list(DAILY_WEATHER_FIELDS.values())[:3]
        ):
            arrays[name] = self.mostly(
                [make_value() for _ in range(self.mostly(length, [length + 1], 0.02))],
                [None],
            )
        return arrays

    def history(self, frequency):
        series = self.mostly(self.series(frequency, self.number), [None], 0.05)
        return {
            "station_id": self.random.choice(REPORTING_STATION_IDS),
            frequency: series,
        }

    def offset_time(self, timestamp):
        return self.stated(
            timestamp,
            "%Y-%m-%dT%H:%M:%S"
            + self.mostly("+01:00", ("Z", "-05:30", "+0100", "", "z"), 0.3),
        )

    def feed_poll(self):
        timestamp = self.moment()

        def make_forecast():
            day = self.stated(
                timestamp + timedelta(days=self.random.randint(-1, 3)), "%Y-%m-%d"
            )
            return self.mostly(
                {
                    "day": day,
                    "avg": self.number(),
                    "min": self.number(),
                    "max": self.number(),
                },
                [None],
            )

        providers = (
            {"name": "Air", "url": "a"},
            {"name": "air", "url": None},
            {"name": "", "logo": "x"},
            None,
        )
        forecasts = {
            name: self.mostly([make_forecast() for _ in range(4)], (None, []))
            for name in ("o3", "pm25", "uvi")
        }
        readings = {
            name: self.mostly({"v": self.number()}, [None]) for name in FEED_POLLUTANTS
        }
        data = {
            "aqi": self.mostly(30, [None]),
            "attributions": self.mostly(self.random.choices(providers, k=3), [None]),
            "city": self.mostly({"name": "Ville"}, [None]),
            "iaqi": self.mostly(readings, ({}, None)),
            "time": {"iso": self.offset_time(timestamp), "v": 1},
            "forecast": self.mostly({"daily": forecasts}, (None, {"daily": None})),
        }
        status = self.mostly("ok", ("error", "OK", None))
        return {
            "station_id": self.random.choice(REPORTING_STATION_IDS),
            "captured_at": timestamp,
            "status": status,
            "data": data,
        }

    def json_value(self):
        return self.mostly(self.random.randrange(100), EDGE_CASE_JSON_VALUES)

    def document(self, source, day=None):
        timestamp = self.moment(14)
        if source in ("air", "weather"):
            fields, section = (
                (AIR_MEASURES, "current")
                if source == "air"
                else (SNAPSHOT_WEATHER, "current_weather")
            )
            content = {"time": self.mostly(self.stated(timestamp), [5], 0.02)}
            content |= {name: self.json_value() for name in fields}
        elif source == "feed":
            readings = {
                name: self.mostly({"v": self.json_value()}, EDGE_CASE_JSON_VALUES)
                for name in FEED_POLLUTANTS
            }
            city = {"name": self.mostly("Zürich", EDGE_CASE_JSON_VALUES, 0.4)}
            section = "data"
            content = {"aqi": self.json_value(), "city": city, "iaqi": readings}
            content["time"] = self.mostly(
                {"iso": self.offset_time(timestamp)}, ["noon"], 0.05
            )
        elif source.startswith("daily"):
            section = "daily"
            content = self.series("daily", self.json_value, day, self.mostly(1, [2]))
            content |= {
                name: self.mostly([self.json_value()], ([], 4)) for name in AIR_MEASURES
            }
        else:
            section = "hourly" if source == "history_air" else "daily"
            content = self.series(
                section,
                self.mostly(self.random.random, [self.json_value], 0.5),
                timestamp,
            )
            content |= self.mostly(
                {}, ({"ozone": "none"}, {"note": "extra"}, {"time": "2025-03-26"})
            )
        offset = self.mostly(3600, (None, "1h", -7200))
        document = {
            "status": self.mostly("ok", ("error", None)),
            "utc_offset_seconds": offset,
            "unit": "μg/m³",
        }
        text = as_json(
            {
                **document,
                self.mostly(section, ["other"], 0.03): self.mostly(
                    content, (None, [], 3), 0.03
                ),
            }
        )
        return self.mostly(
            text,
            (
                None,
                "",
                text[:-9],
                text + "}",
                text + text,
                f"[{text}]",
                "null",
                f" {text}\n",
            ),
        )

    def raw_files(self):
        malformed_names = (
            "{}_2025-04-08_06-00.json.tmp",
            "{}_.json",
            "{}_zz.json",
            "{}_2025-02-30_06-00.json",
            "X{}.json",
        )
        timestamps = (
            "2025-03-30_02-30",
            "2025-04-07_05-59",
            "2025-04-07_06-00",
            "2025-04-09_00-00",
        )
        return [
            {
                "station_id": station_id,
                "file_name": self.mostly(
                    f"{{}}_{self.random.choice(timestamps)}.json", malformed_names
                ).format(source),
                "content": self.document(source),
            }
            for station_id in range(-1, 30)
            for source in ("air", "weather", "feed", "history_air", "history_weather")
            for _ in range(self.mostly(3, [0]))
        ]

    def replies(self):
        run_dates = [date(2025, 4, day) for day in (6, 7, 8)]
        requests = [
            (source, day, day) for source in ("air", "weather") for day in run_dates
        ]
        requests += [
            (source, *[day - timedelta(1)] * 2)
            for source in ("daily_air", "daily_weather")
            for day in run_dates
        ]
        requests += [
            (source, date(2024, 1, 1), date(2024, 1, 4))
            for source in ("history_air", "history_weather")
        ]
        return [
            {
                "station_id": station_id,
                "source": self.mostly(source, ("", "AIR", "a/é b", "007"), 0.02),
                "start_date": self.mostly(start, [None], 0.02),
                "end_date": self.mostly(end, [None], 0.02),
                "captured_at": datetime(2025, 3, 30, 2, 30)
                + timedelta(seconds=self.random.choice((0, 59, -9001))),
                "status": self.mostly(200, (None, 304, 399, 400, 429, 499, 500)),
                "payload": self.document(source, start),
            }
            for station_id in range(0, 20)
            for source, start, end in requests
            for _ in range(self.mostly(1, (0, 2, 3), 0.3))
        ]

    def clean_file(self):
        def make_record():
            values = {
                name: self.mostly(self.random.randrange(9), EDGE_CASE_JSON_VALUES, 0.03)
                for name in SNAPSHOT_MEASURES
            }
            extra_fields = self.mostly(
                {},
                (
                    {"city": None},
                    {"PM25": 1},
                    {"ok": True},
                    {"tags": []},
                    {"a.b c": {}},
                ),
                0.2,
            )
            timestamp = self.stated(
                self.moment(6),
                self.mostly("%Y-%m-%dT%H:%M:%S.000Z", ["%Y-%m-%dT%H:%M:%SZ"]),
            )
            return self.mostly(
                {"timestamp": timestamp, **values, **extra_fields},
                (None, 3, [], {}, '{"pm25": 1}'),
            )

        records = [make_record() for _ in range(self.random.randrange(6))]
        lines = [
            self.mostly(
                json.dumps(record), ("", "  ", '{"pm25": ', json.dumps(record) + " x")
            )
            for record in records
        ]
        json_array = as_json(records)
        variants = (
            "\n".join(lines),
            "\r\n".join(lines) + "\n",
            json_array,
            f"\n {json_array}",
        )
        content = self.mostly(
            self.random.choice(variants), (None, "", json_array[:-1], json_array + "]")
        )
        return {
            "station_id": self.random.choice((1, 2)),
            "file_name": "merged.json",
            "content": content,
        }

    def loads(self):
        days = [
            start + timedelta(n)
            for start in (date(2023, 12, 25), date(2025, 1, 25))
            for n in range(75)
        ]
        rows = []
        for station_id in (*REPORTING_STATION_IDS, 16, 17, 30, 38):
            for day in days:
                versions = [
                    {name: self.number() for name in DAILY_MEASURES} for _ in range(2)
                ]
                for _ in range(self.mostly(1, (0, 0, 2, 6), 0.3)):
                    values = self.random.choice(versions) | (
                        {"ozone": 0.1, "pm10": 60.0} if station_id == 2 else {}
                    )
                    time_fields = {
                        "date": self.mostly(day, [None], 0.01),
                        "loaded_at": self.moment(3),
                    }
                    rows.append({"station_id": station_id, **time_fields, **values})
        return rows
