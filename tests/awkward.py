"""Generate a small edge-case dataset full of ties, nulls, duplicates and malformed records.

All data, including the corrupted responses, is synthetic. Values are drawn from small pools so that
every tie-breaker is exercised.
"""

import datetime
import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from chartlake import schemas

FIRST_DAY = datetime.date(2024, 12, 22)

# Codes that might not round-trip through a partition directory name.
COUNTRIES = ["XA", "xa", "001", "1", "a b/c=d%20", "", "XZ"]
# The last two sort one way by code point and the other way in UTF-16.
VIDEOS = [None, "", "v", "V", "v ", *[f"v{n}" for n in range(12)], "～", "\U0001f600"]
CHANNELS = [None, "", "c", "C", "c1", "c2", "c3", "c4", "c5", "～", "\U0001f600"]
NAMES = [None, "", "Name", "Name", "Name", "name", "Name ", "Café", "Café"]
TEXTS = [
    None,
    "",
    "plain",
    'a "quote" \\ \n#Tag#tag_2',
    "مرحبا #وسم \U0001f600",
    "שלום #TAG # #É",
]
CATEGORIES = [None, "", "9", "104", "7", "07"]
COUNTS = [
    None,
    "",
    "5",
    "7",
    " +12 ",
    "-3",
    "1.0",
    "1,204",
    "١٢٣",
    "\t4",
    "9223372036854775808",
]
DURATIONS = [
    *[
        None,
        "",
        "PT",
        "P",
        "PT1H2M3S",
        "PT45S",
        "PT2M7.25S",
        "P1DT2H",
        "P1W",
        "P0D",
        "P1DT",
    ],
    *[
        "pt5m",
        " PT5M",
        "xPT5MPT1H",
        "PT5S\n",
        "PT3S2M",
        "12:34",
        "PT9223372036854775807H",
    ],
]
TIMES = [
    *[None, "", "soon", "12:34", "2024-02-30T10:00:00Z", "2024-12-20T10:00:00Z"],
    *[
        "2024-12-20T13:00:00+03:00",
        "2024-12-20T10:00:00",
        "2024-12-20T23:59:59.500000+00:00",
    ],
]


def write_edge_case_tables(output_dir: Path, seed: int) -> None:
    """Generate every input table and write it to `output_dir` as Parquet."""
    generator = _EdgeCaseGenerator(random.Random(seed))
    for name, schema in schemas.TABLES.items():
        rows = getattr(generator, name)()
        generator.random.shuffle(rows)
        table = pa.Table.from_pylist(rows, to_arrow_schema(schema))
        pq.write_table(table, output_dir / f"{name}.parquet")


def _day(offset: int) -> datetime.date:
    return FIRST_DAY + datetime.timedelta(days=offset)


def _utc_timestamp(offset: int, hour: int = 16) -> datetime.datetime:
    return datetime.datetime.combine(
        _day(offset), datetime.time(hour), datetime.timezone.utc
    )


def _date_key(offset: int) -> int:
    return int(_day(offset).strftime("%Y%m%d"))


class _EdgeCaseGenerator:
    def __init__(self, source: random.Random):
        self.random = source
        self.pick = source.choice

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def some(self, **fields) -> dict:
        non_null_fields = {
            name: value for name, value in fields.items() if value is not None
        }
        return {
            name: value for name, value in non_null_fields.items() if self.chance(0.9)
        }

    def with_copies(self, rows: list) -> list:
        return rows + self.random.choices(rows, k=len(rows) // 5)

    def item(self) -> dict:
        pick = self.pick
        snippet = self.some(
            channelId=pick(CHANNELS),
            channelTitle=pick(NAMES),
            title=pick(TEXTS),
            description=pick(TEXTS),
            publishedAt=pick(TIMES),
            categoryId=pick(CATEGORIES),
        )
        return self.some(
            id=pick(VIDEOS),
            snippet=snippet,
            contentDetails=self.some(
                duration=pick(DURATIONS), definition="hd", caption="false"
            ),
            statistics=self.some(
                viewCount=pick(COUNTS), likeCount=pick(COUNTS), commentCount="1"
            ),
        )

    def countries(self) -> list[dict]:
        codes = [*COUNTRIES[:-1], "XN"]
        return [
            {"country_code": code, "country_name": f"Land {code}"} for code in codes
        ]

    def category_responses(self) -> list[dict]:
        def make_category() -> dict:
            title = self.pick([None, "", "Music", "Sport", "Unknown"])
            return self.some(id=self.pick(CATEGORIES), snippet=self.some(title=title))

        bodies = {
            run: {"items": [make_category() for _ in range(8)]}
            for run in self.runs()[1:]
        }
        return self.with_copies(
            [
                {"ingestion_timestamp": run, "body": json.dumps(body)}
                for run, body in bodies.items()
            ]
        )

    def runs(self) -> list[datetime.datetime]:
        start_times = [
            _utc_timestamp(offset, hour)
            for offset in (15, 16, 17, 19)
            for hour in (0, 23)
        ]
        return [
            start + datetime.timedelta(microseconds=n * 1010)
            for n, start in enumerate(start_times)
        ]

    def chart_responses(self) -> list[dict]:
        def make_body() -> str | None:
            extra_fields = {
                "page": {
                    "size": 1.5,
                    "more": None,
                    "grid": [[1, True], [], [{"x": "1"}]],
                }
            }
            items = [self.item() for _ in range(self.pick([1, 4, 12]))]
            chart = {"items": items, **self.some(**extra_fields)}
            valid = json.dumps(
                chart, indent=self.pick([None, 2]), ensure_ascii=self.chance(0.5)
            )
            edge_cases = [
                "{}",
                ' {"items": []}\n',
                None,
                "",
                "<html>",
                "[]",
                "null",
                "{'items': []}",
            ]
            malformed = [
                valid[:-1],
                valid + valid,
                f"{valid}\n{valid}",
                valid + "]",
                f"[{valid}]",
            ]
            return valid if self.chance(0.6) else self.pick(edge_cases + malformed)

        return self.with_copies(
            [
                {
                    "country_code": code,
                    "ingestion_timestamp": run,
                    "landed_at": run
                    + datetime.timedelta(seconds=self.pick([-1, 0.25, 3600, 2e5])),
                    "http_status": self.pick([200] * 8 + [None, 503]),
                    "body": make_body(),
                }
                for run in self.runs()
                for code in COUNTRIES
                if self.chance(0.85)
            ]
        )

    def bronze_charts(self) -> list[dict]:
        def make_entry() -> dict:
            item = self.item()
            snippet = item.get("snippet", {})
            return {
                "ingestion_timestamp": self.pick(TIMES),
                "country_code": "elsewhere",
                "country_name": self.pick(NAMES),
                "rank": self.pick([None, 1, 1, 2]),
                "video_id": self.pick(VIDEOS[:6]),
                "channel_id": self.pick(CHANNELS[:4]),
                "channel_name": snippet.get("channelTitle"),
                "title": snippet.get("title"),
                "description": snippet.get("description"),
                "published_at": snippet.get("publishedAt"),
                "category_id": self.pick(CATEGORIES),
                "category_name": self.pick([None, "Music", "Unknown"]),
                "duration": self.pick(DURATIONS),
                "view_count": self.pick(COUNTS),
                "like_count": self.pick(COUNTS),
                "comment_count": self.pick(COUNTS),
                "raw_api_response": item or None,
            }

        def make_document() -> dict:
            country = self.pick(COUNTRIES)
            date = self.pick([None, _day(3), _day(13), _day(15)])
            charts = [[make_entry() for _ in range(size)] for size in (2, 30, 30)]
            videos = self.pick([None, [], *charts])
            metadata = self.some(
                country_code=self.pick([country, country, "XA"]),
                ingestion_timestamp=self.pick(TIMES),
                ingestion_date=date and date.isoformat(),
                video_count=len(videos or []) + self.chance(0.2),
            )
            metadata = metadata if self.chance(0.85) else None
            return {
                "country": country,
                "date": date,
                "metadata": metadata,
                "videos": videos,
            }

        return self.with_copies([make_document() for _ in range(36)])

    def measures(self) -> dict:
        view_counts = [None, 0, 99, 100, 101, 110, 600, 5_000_000_000]
        return {
            "rank": self.pick([-1, 0, 1, 1, 2, 3, 10, 11, 50, 51]),
            "view_count": self.pick(view_counts[:-1] * 4 + view_counts),
            "like_count": self.pick([None, 3]),
            "comment_count": self.pick([None, 1]),
        }

    def silver_videos(self) -> list[dict]:
        def make_row(video_id: str | None, code: str, offset: int | None) -> dict:
            default_channel = CHANNELS[VIDEOS.index(video_id) % len(CHANNELS)]
            other_channels = [*CHANNELS, f"rare{offset}"]
            return {
                "video_id": video_id,
                "channel_id": (
                    default_channel if self.chance(0.9) else self.pick(other_channels)
                ),
                "channel_name": self.pick(NAMES),
                "title": self.pick(TEXTS),
                "description": self.pick(TEXTS),
                "published_at": self.pick(
                    [None, _utc_timestamp(-400), _utc_timestamp(4)]
                ),
                "category_id": self.pick(CATEGORIES),
                "category_name": self.pick(["Music", "Unknown", ""]),
                "duration_seconds": self.pick([0, 60]),
                "definition": self.pick([None, "hd", "hd"]),
                "country_code": code,
                "country_name": self.pick(["Land", "Country"]),
                "ingestion_timestamp": _utc_timestamp(
                    (offset or 0) + self.pick([0, 0, 0, 9]), self.pick([0, 12])
                ),
                "ingestion_date": None if offset is None else _day(offset),
                **self.measures(),
            }

        videos_by_country = {
            code: self.random.sample(VIDEOS, self.pick([3, 7, 14]))
            for code in COUNTRIES
        }
        return [
            make_row(video_id, code, offset)
            for code in COUNTRIES
            for offset in [None, 2, 3, 4, 7, 8, 9, 10, 11, 12, 13, 21]
            if self.chance(0.8)
            for video_id in videos_by_country[code]
            if self.chance(0.6)
        ]

    def dim_video(self) -> list[dict]:
        publish_times = [
            None,
            _utc_timestamp(-3, 23),
            _utc_timestamp(1, 0),
            _utc_timestamp(-9, 5),
        ]
        return [
            {
                "video_key": 3_000_000_000 + 2 * n,
                "video_id": video_id,
                "title": self.pick(TEXTS),
                "published_at": self.pick(publish_times),
                "duration_seconds": self.pick([-1, 0, 60, 61, 1200, 1201]),
            }
            for n, video_id in enumerate([*VIDEOS[1:12], "gone"])
        ]

    def dim_channel(self) -> list[dict]:
        def make_version(key: int) -> dict:
            start_offset = self.random.randint(-3, 9)
            is_current = self.chance(0.35)
            is_open = is_current or self.chance(0.15)
            return {
                "channel_key": key,
                "channel_id": self.pick([*CHANNELS[1:-2], "gone"]),
                "channel_name": self.pick(NAMES),
                "valid_from": _day(start_offset),
                "valid_to": (
                    None if is_open else _day(start_offset + self.random.randint(-2, 5))
                ),
                "is_current": is_current,
            }

        return [make_version(key) for key in range(2, 50, 2)]

    def dim_category(self) -> list[dict]:
        return [
            {
                "category_key": key,
                "category_id": category_id,
                "category_name": "Unknown",
            }
            for key, category_id in [(1, "7"), (5, "07")]
        ]

    def dim_country(self) -> list[dict]:
        return [
            {
                "country_key": key,
                "country_code": code,
                "country_name": "Old",
                "region": "MENA",
            }
            for key, code in [(1, "XZ"), (2, "001"), (4, "xa")]
        ]

    def dim_date(self) -> list[dict]:
        numeric_parts = dict.fromkeys(["day", "week", "month", "quarter", "year"], 1)
        date_parts = {**numeric_parts, "day_name": "Day", "month_name": "Month"}
        return [
            {"full_date": _day(offset), "date_key": _date_key(offset), **date_parts}
            for offset in (-30, -8, -1, 0, 2, 3, 40)
        ]

    def fact_video_trending(self) -> list[dict]:
        return [
            {
                "date_key": _date_key(offset),
                "video_key": 3_000_000_000 + video_key_offset,
                "channel_key": self.pick([1, *range(2, 50, 2)]),
                "category_key": self.pick([1, 1, 5, 5, -3]),
                "country_key": country_key,
                "ingestion_timestamp": _utc_timestamp(offset + self.pick([0, 0, 30])),
                "ingestion_date": _day(
                    -9 if offset == -8 and self.chance(0.2) else offset
                ),
                **self.measures(),
            }
            for offset in (-30, -8, -1, 0, 1, 2, 3)
            for country_key in (1, 2, 3, 4)
            for video_key_offset in [1, *range(0, 22, 2)]
            if self.chance(0.5)
        ]
