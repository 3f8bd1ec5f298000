"""Small, deliberately dirty input tables for tests. All data is synthetic.

Values have low cardinality, so duplicate keys and ties are common. Timestamps cluster around two
day boundaries and the daylight saving gap in the test session's time zone.
"""

import csv
import io
import random
import unicodedata
from datetime import date, datetime, timedelta
from itertools import count

from apron.schemas import WEATHER_MEASURES
from tests.building import (
    json_payload,
    landed_file,
    page,
    weather_line,
    weather_payload,
    xml_item,
    xml_payload,
)

DAYS = [date(2024, 3, 9), date(2024, 3, 10), date(2024, 3, 11)]
LOAD_TIMES = [
    datetime(2024, 3, day, 0, minute) for day in (9, 10, 11, 12) for minute in (5, 35)
]
MINUTES = [*range(0, 50), *range(130, 160), *range(1390, 1440)]
DECOMPOSED_JEJU = unicodedata.normalize("NFD", "제주")
PLACES = [
    "인천",
    "인천",
    "제주",
    "서울/김포",
    "김포",
    "가나",
    "다라",
    "마바",
    "인천 ",
    DECOMPOSED_JEJU,
]
AIRPORTS = ["ICN", "ICN", "ICN", "GMP", "CJU", "icn", "FAR", "NUL"]
BROKEN_PAYLOADS = [
    None,
    "<html><body>Busy<br></body></html>",
    '{"code": 1}',
    "<response><header/></response>",
]


class EdgeCaseTableBuilder:
    """Builds the twelve input tables from a seed."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.page_ids = count(1)

    def pick(self, values, *edge_cases):
        """Return a random item from ``values``, or occasionally null or one of ``edge_cases``."""
        return self.random.choice(
            [None, *edge_cases] if self.random.random() < 0.07 else list(values)
        )

    def moment(self) -> datetime:
        midnight = datetime.combine(self.random.choice(DAYS), datetime.min.time())
        return midnight + timedelta(minutes=self.random.choice(MINUTES))

    def clock(self) -> str:
        return f"{self.moment():%H%M}"

    def with_repeats(self, rows: list) -> list:
        return rows + self.random.choices(rows, k=len(rows) // 6)

    def flight(self) -> dict:
        day = self.random.choice(DAYS)
        return {
            "AIRLINE_KOREAN": self.pick(
                ["가항공", "가항공", "나 & 다", "라항공"], "nan", "가항공 "
            ),
            "AIRPORT": self.pick(AIRPORTS),
            "ARRIVED_KOR": self.pick(PLACES, "nan"),
            "BOARDING_KOR": self.pick(PLACES, "nan"),
            "FLIGHT_DATE": self.pick([day], date(2024, 3, 1)),
            "IO": self.pick("OI", "nan"),
            "LINE": self.pick(["국내", "국제"]),
            "RMK_KOR": self.pick(["출발", "지연", "결항"], ' 지연, "안내" '),
            "STD": self.pick([int(self.clock())], 0, 2400, 975, -130, 1201),
            "ETD": self.pick([int(self.clock())], 0, 93000, 1, 1210),
            "UFID": self.pick(
                [self.flight_id(self.random.choice(DAYS), self.random.randrange(150))],
                "nan",
                "20240230X",
            ),
        }

    @staticmethod
    def flight_id(day: date, number: int) -> str:
        """Build a flight ID. Adjacent numbers report the same leg; every fifth ID is too short."""
        route = ("ICNCJU", "CJUICN")[number % 2]
        return (
            f"{day:%Y%m%d}{route}X{number // 2}"
            if number % 5
            else f"{day:%Y%m%d}X{number}"
        )

    def flight_record(self) -> dict:
        raw_fields = {
            "FLIGHT_DATE": self.pick(
                [f"{day:%Y%m%d}" for day in DAYS], "2024-03-09", "20240230", ""
            ),
            "STD": self.pick([self.clock()], 930, "930.0", "--:--", ""),
            "ETD": self.pick([self.clock()], "25.7", "x"),
        }
        return self.flight() | raw_fields

    def observation(self) -> dict:
        measures = {
            name: self.pick([1.0, 2.0, 3.5, 7.0], -9999.0, 400.0)
            for name in WEATHER_MEASURES
        }
        return measures | {
            "S": self.random.choice([113, 113, 110, 182, 7, 999]),
            "TM": self.pick(
                [f"{self.moment():%Y%m%d%H%M}"],
                "202403102400",
                "2024031001",
                "202403100101.1",
            ),
            "L_VIS": self.pick([10000.0, 10000.0, 1000.0, 999.0, 0.0], -1.0),
            "loaded_at": self.random.choice(LOAD_TIMES),
        }

    def reading(self) -> dict:
        read_at = self.moment() + timedelta(seconds=self.random.choice([0, 0, 1, 59]))
        return {
            "airportKor": self.pick(["인천국제공항", "제주국제공항"]),
            "parkingAirportCodeName": self.pick(
                ["P1", "P1", 'P2, "임시"', "P3", "P4", "P5"], "P1 "
            ),
            "parkingCongestion": self.pick(["원활", "혼잡", "만차"]),
            "parkingCongestionDegree": self.pick([10, 100]),
            "parkingOccupiedSpace": self.pick([0, 29, 90, 95, 96, 120], -1),
            "parkingTotalSpace": self.pick([100], 0, 200),
            "datetm": self.pick(
                [int(f"{read_at:%Y%m%d%H%M%S}")], 20240310235960, 202403101200
            ),
        }

    def weather_line(self, station: str, separator: str = " ") -> str:
        timestamp = self.pick([f"{self.moment():%Y%m%d%H%M}"]) or "202403101261"
        values = {
            name: self.pick(["5", "7.5", "-9999", "12"]) or "///"
            for name in ("TA", "HM", "WS10")
        }
        return (
            weather_line(timestamp, station, separator, **values)
            + (self.pick([""]) is None) * f"{separator}9"
        )

    def lot_item(self, feed: str) -> str:
        reading, read_at = self.reading(), self.moment()
        if feed == "counts":
            timestamp = self.pick(
                [f"{read_at:%Y%m%d%H}0000.250"], "2024031001", "20240310250000"
            )
            counts = {
                "parking": reading["parkingOccupiedSpace"],
                "parkingarea": self.pick([100], 0, "x"),
            }
            item = xml_item(
                floor=reading["parkingAirportCodeName"], datetm=timestamp, **counts
            )
            return f"<zone>{item}</zone>"
        reported = {
            "parkingCongestionDegree": self.pick(["87.5%", "104%", "5.0%"], "-", ""),
            "sysGetdate": self.pick([f"{read_at:%Y-%m-%d}"], "2024-13-40", "20240310"),
            "sysGettime": self.pick([f"{read_at:%H}:00:00"], "1:2:3"),
        }
        return xml_item(**reading | reported)

    def service_item(self, feed: str) -> str:
        origin = self.pick(PLACES)
        dest = self.pick(PLACES, "")
        airline = self.pick(["가항공", "나 & 다"])
        hhmm = self.pick(
            ["0010", "0030", "0115", "0200", "0245", "2330"], "2400", "930"
        )
        if feed == "domestic":
            times = {
                "domesticStartTime": hhmm,
                "domesticArrivalTime": self.pick(["0030", "0200", "2359"]),
            }
            return xml_item(
                airlineKorean=airline, startcity=origin, arrivalcity=dest, **times
            )
        service = {
            "internationalNum": self.pick("ABCDEFGH"),
            "internationalIoType": self.pick(["IN", "OUT"]),
        }
        return xml_item(
            airlineKorean=airline,
            airport=origin,
            city=dest,
            internationalTime=hhmm,
            **service,
        )

    def attempts(self, payload, **request) -> list[dict]:
        """Generate zero to three responses to one request, some of them failed or malformed."""
        responses = []
        for _ in range(self.pick([1, 1, 2], 3) or 0):
            body = payload()
            if self.random.random() < 0.1:
                body = self.random.choice([*BROKEN_PAYLOADS, body[:-7]])
            status = self.pick([200], 500)
            responses.append(
                page(next(self.page_ids), body, http_status=status, **request)
            )
        return responses

    def runs(
        self, payload, keys: list[str], first_id: int = 0, **request
    ) -> list[dict]:
        """Generate recorded responses for two runs per request key, with four pages per run."""
        return [
            response
            for request_id, key in enumerate(keys * 2, first_id)
            for page_no in range(1, 5)
            for response in self.attempts(
                lambda page_no=page_no: payload(page_no),
                request_id=request_id,
                request_key=key,
                page_no=page_no,
                run_ts=LOAD_TIMES[request_id % len(LOAD_TIMES)],
                **request,
            )
        ]

    def flight_pages(self) -> list[dict]:
        def build_payload(page_no: int) -> str:
            return json_payload(
                *[self.flight_record() for _ in range(0 if page_no == 3 else 12)]
            )

        return self.runs(build_payload, ["20240310", "20240312", "20240313", "junk"])

    def timetable_pages(self, feed: str, first_id: int) -> list[dict]:
        def build_payload(_: int) -> str:
            return xml_payload(
                *[self.service_item(feed) for _ in range(10)],
                total=self.pick([30, 21], "x", 0),
            )

        return self.runs(
            build_payload,
            ["20240309", "20240310", "20240311", "20240314", "junk"],
            first_id,
            feed=feed,
        )

    def weather_pages(self, station: str, run_ts: datetime) -> list[dict]:
        def build_payload() -> str:
            lines = [
                self.weather_line(
                    self.pick([station]) or "0113", self.pick(" ") or "\t "
                )
                for _ in range(40)
            ]
            return "\n" + weather_payload(
                *self.with_repeats(lines), newline=self.pick("\n") or "\r\n"
            )

        return self.attempts(build_payload, request_key=station, run_ts=run_ts)

    def parking_pages(self, feed: str, key: str, run_ts: datetime) -> list[dict]:
        def build_payload() -> str:
            return xml_payload(*[self.lot_item(feed) for _ in range(8)])

        return self.attempts(build_payload, feed=feed, request_key=key, run_ts=run_ts)

    def csv_text(self, records: list[dict]) -> str:
        buffer = io.StringIO()
        rows = [
            records[0],
            *(record.values() for record in records),
            [],
            ["too", "few"],
        ]
        csv.writer(buffer, lineterminator=self.random.choice(["\n", "\r\n"])).writerows(
            rows
        )
        return self.random.choice(["", "﻿"]) + buffer.getvalue()

    def landing_files(self, codes: list[dict]) -> list[dict]:
        files = {"c/parking/2024/03/09/INT_parking_data_202403090000.csv": ""}
        for day in DAYS:
            folder = f"{day:%Y/%m/%d}"
            date_str = f"{day:%Y%m%d}"
            flights = self.csv_text([self.flight_record() for _ in range(30)])
            files[f"c/flight_data/{folder}/flight_data_{date_str}.csv"] = flights
            files[f"c/flight_data/{folder}/flight_data_{date_str}.csv.tmp"] = flights
            files[f"c/airport_codes/{folder}/airport_codes_{date_str}.csv"] = (
                self.csv_text(codes[day.day - 9 :])
            )
            lines = [
                f"0,0,{self.weather_line(self.pick(['113', '7']) or '999', ',')}"
                for _ in range(30)
            ]
            files[f"c/weather/{folder}/weather_infor_{date_str}01.csv"] = "\r\n".join(
                [",0,1", *lines, ""]
            )
            for template in (
                "INT_parking_data_@0005",
                "INT_parking_data_@0230",
                "CJU_parking_data_@0055",
                "CJU_parking_data_@0061",
            ):
                readings = self.csv_text([self.reading() for _ in range(4)])
                files[f"c/parking/{folder}/{template.replace('@', date_str)}.csv"] = (
                    readings
                )
        return [landed_file(path, content) for path, content in files.items()]

    def build(self) -> dict[str, list[dict]]:
        codes = [
            {"cityCode": code, "cityEng": self.pick(['A, "B"', "NA"]), "cityKor": name}
            for code, name in zip(
                ["ICN", "ICN", "CJU", "CJ2", "GMP", "FAR", None, "NUL"],
                ["인천", "인천", "제주", "제주", "서울/김포", "가나", "다라", None],
                strict=True,
            )
        ]
        coordinates = [
            ("ICN", 37.46, 126.44),
            ("ICN", 126.44, 37.46),
            ("GMP", 37.56, 126.79),
            ("CJU", 33.51, -179.9),
            ("CJ2", None, 5.0),
            ("FAR", 30.0, 179.9),
            ("FAR", 30.0, 179.9),
            (None, 1.0, 1.0),
        ]
        stations = [
            (113, "인천공항", "ICN"),
            (113, "인천공항", "ICN"),
            (7, "인천2", "ICN"),
            (110, "김포공항", "GMP"),
            (182, "제주공항", "CJU"),
            (5, None, "FAR"),
            (None, "가나", "NUL"),
            (7, "다라", None),
        ]
        poll_times = [datetime(2024, 3, 9, hour, 4) for hour in (14, 15, 16, 17, 18)]
        feeds = [("reported", "CJU"), ("reported", "a/b=c"), ("counts", "T1")]

        def add_load_metadata(row: dict) -> dict:
            return row | {
                "loaded_at": self.random.choice(LOAD_TIMES),
                "target_airport": self.random.choice(PLACES[:4]),
            }

        def build_codes_payload(_: int) -> str:
            return xml_payload(
                *[xml_item(**code) for code in codes],
                "<item></item>",
                total=27,
                page_size=9,
            )

        return {
            "flight_data": self.with_repeats(
                [add_load_metadata(self.flight()) for _ in range(900)]
            ),
            "weather_infor": self.with_repeats(
                [self.observation() for _ in range(1500)]
            ),
            "parking_data": self.with_repeats(
                [add_load_metadata(self.reading()) for _ in range(700)]
            ),
            "airport_codes": codes,
            "airport_coordinates": _rows_to_dicts(
                "iata_code latitude_deg longitude_deg", coordinates
            ),
            "weather_airport_conn": _rows_to_dicts(
                "S AIRPORT_NAME AIRPORT_CODE", stations
            ),
            "flight_status_pages": self.flight_pages(),
            "timetable_pages": self.timetable_pages("domestic", 0)
            + self.timetable_pages("international", 100),
            "airport_code_pages": self.runs(
                build_codes_payload, ["20230101", "20240101"]
            ),
            "weather_pages": [
                p
                for key in ("113", "110", "999")
                for ts in poll_times
                for p in self.weather_pages(key, ts)
            ],
            "parking_pages": [
                p
                for feed in feeds
                for ts in poll_times
                for p in self.parking_pages(*feed, ts)
            ],
            "landing_files": self.landing_files(codes),
        }


def _rows_to_dicts(columns: str, rows: list[tuple]) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def build_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Build the input tables in random row order, so replayed streams also arrive out of order."""
    builder = EdgeCaseTableBuilder(seed)
    tables = builder.build()
    tables = {
        name: builder.random.sample(rows, len(rows)) for name, rows in tables.items()
    }
    # Add responses for each schedule's first run, since all the others predate the feed schedules.
    first_daily_run = {"request_id": 10**6, "run_ts": datetime(2024, 6, 1)}
    first_hourly_run = {
        "request_key": "113",
        "run_ts": datetime(2024, 5, 31, 16, 4),
        "http_status": 503,
    }
    tables["flight_status_pages"].append(page(10**6, json_payload(), **first_daily_run))
    tables["weather_pages"].append(page(10**6, None, **first_hourly_run))
    return tables
