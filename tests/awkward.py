"""Small input tables with edge-case values and skew: hot keys hold a third of the rows.

All IDs, titles, model replies and malformed records here are synthetic test data.
"""

import csv
import io
import json
from datetime import UTC, datetime, timedelta
from random import Random

from motivemap.sources.schemas import LISTING
from motivemap.taxonomy import DRIVER_TO_CLASS, DRIVERS

NAN, INFINITY = float("nan"), float("inf")
HOT_ID = "example.hot"
IDS = [
    None,
    "",
    " ",
    "42",
    "a:b",
    "EXAMPLE.HOT",
    *(f"example.app{n}" for n in range(260)),
]

GENRE_RULES = {
    "Tools": "Achievement",
    "Bank's $Money\\": "Achievement",
    "Personalization": "Escape",
    "Puzzle": "Escape",
    "Puzzles": "Growth",
    "Social": "Connection",
    "Coursés": "Growth",
    "Never used": "Growth",
}
KEYWORD_RULES = {
    "talk": "Connection",
    "date": "Connection",
    "play": "Escape",
    "notebook": "Growth",
    "read": "Growth",
    "note": "Achievement",
    "dice": "Escape",
}
GENRES = [
    *list(GENRE_RULES)[:-1],
    *(None, "", "NULL", "Lifestyle", " tools ", "Puzzl", "Courses", "ツール", " "),
]
TITLES = [
    *(
        None,
        "",
        " ",
        "Talk",
        "STALKER",
        "Update Notebook",
        "Bread & Dice",
        "re-read, replay",
    ),
    *(
        'Say "talk"',
        "two\nlines",
        "cr\rhere",
        "both\r\nends ",
        "100%_sure\\",
        "#1 play",
        "NULL",
    ),
    *("\u0130stanbul D\u0130CE", "ΟΔΟΣ", "TALK", "cafe\u0301 \U0001f3b2"),
    *("Zen", "Zen zen 2", "nul,\0here", "x " * 1500 + "play at the very end"),
]
CATEGORIES = [None, "", ",", "Free", " FREE,free,,Paid ", "Playful,Ads", "Ta,lk"]
INSTALLS = [
    *(
        None,
        "",
        "1000",
        "100,000+",
        " 42 ",
        "\t7\n",
        "1_000",
        "1__0",
        "12.7",
        "-3",
        "+8",
        "007",
    ),
    *(
        "many",
        "9" * 25,
        "-" + "9" * 25,
        "١٢",
        "5000000",
        "999999999999",
        "1" * 13,
        "5\n",
    ),
]
SCORES = [None, NAN, 0.0, 1.0, 1.005, 4.125, 4.3333333, 5.0, 47.0, 1e-7]
MALFORMED_LINES = [
    *(
        None,
        "",
        ",".join(LISTING),
        "a,b",
        "a,b,c,d,e,1,2,3",
        'a,"b,c,d,e,1,2',
        'a,"b"x,c,d,e,1,2',
    ),
    *(
        'a,b"c,c,d,e,1,2',
        "a,b\nc,c,d,e,1,2",
        "a,b,c,d,e,1,2\n",
        "a,b,c,d,e,many,2",
        ",,,,,,",
    ),
    *(
        "a,b,c,d,e,2002.0,4",
        'a,b,c,d,e,1,"4,5"',
        "a,b,c,d,e, 1,2",
        'a,"","""",",",e,"-1",""',
    ),
]
EDGE_CASE_REPLIES = [
    *(
        None,
        "",
        "  LLM error: timed out\n",
        "} reversed {",
        "{}",
        '{"psychographic": null}',
    ),
    *(
        '{"psychographic": 3}',
        '{"a": 1} and {"b": 2}',
        "{'psychographic': 'HEDONIC'}",
        "x" * 300,
    ),
    '{"psychographic": "hedonic", "motivational_driver": null, "reasoning": ["a"], "n": NaN}',
    '{"psychographic": "x", "motivational_driver": "Growth", "motivational_driver": "Escape"}',
    '{"psychographic": "HEDONIC", "motivational_driver": "Escape",}',
    '{"verdict": {"psychographic": "HEDONIC", "motivational_driver": "Escape"}}',
    '{"psychographic": "HEDONIC", "motivational_driver": "escape", "reasoning": "cut',
]
SEARCHES = [
    *(
        None,
        "",
        " \t",
        "talk",
        "\u3000TALK ",
        "a",
        "%",
        "_",
        "\\",
        ".*",
        "\n",
        "very end",
    ),
    *("ΟΔΟΣ", "\U0001f3b2", "café", "update notebook", "update notes", "o\nl"),
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every input table."""
    rng = _RandomDataGenerator(seed)
    updates = [{"update_id": update_id, **rng.update()} for update_id in range(300)]
    logs = [{"log_id": log_id, **rng.log()} for log_id in range(900)]
    return {
        "apps": [
            {"seq": seq, **rng.listing()} for seq in rng.sample(range(-50, 5000), 900)
        ],
        "listing_lines": [
            {"raw_line": line} for line in MALFORMED_LINES + rng.lines(60)
        ],
        "app_updates": updates + updates[:40],
        "genre_rules": [
            {"genre": genre, **_make_labels(driver)}
            for genre, driver in GENRE_RULES.items()
        ],
        "keyword_rules": [
            {"keyword": keyword, "rule_rank": 10 * rank, **_make_labels(driver)}
            for rank, (keyword, driver) in enumerate(KEYWORD_RULES.items())
        ][::-1],
        "driver_profiles": [
            {
                "motivational_driver": driver,
                "primary_motivation": f"{driver}, mostly",
                "emotional_payoff": "",
                "success_metric": 'Minutes "lost"',
            }
            for driver in DRIVERS[1:]
        ],
        "app_vectors": [
            {"original_id": rng.app(), "embedding": rng.vector()} for _ in range(700)
        ],
        "judge_replies": [
            {"reply_id": reply_id, **rng.reply()}
            for reply_id in {
                rng.randrange(-(2**bits), 2**bits) for bits in (9, 18, 42, 63) * 150
            }
        ],
        "map_positions": [
            {"original_id": app, **rng.position()} for app in [HOT_ID, *IDS, None]
        ],
        "explorer_requests": [rng.request() for _ in range(400)],
        "usage_logs": logs + logs[:1] * 300 + logs[:100],
    }


def _make_labels(driver: str) -> dict:
    return {
        "psychographic_class": DRIVER_TO_CLASS[driver],
        "motivational_driver": driver,
    }


class _RandomDataGenerator(Random):
    def skewed(self, hot_value, other_values):
        return hot_value if self.random() < 1 / 3 else self.choice(other_values)

    def app(self) -> str | None:
        return self.skewed(HOT_ID, IDS + [None] * 10)

    def instant(self) -> datetime | None:
        offset = timedelta(
            days=self.choice([0, 0, 1, 6, 7, 20]), minutes=7 * self.randrange(30)
        )
        return (
            None
            if self.random() < 0.05
            else datetime(2025, 3, 1, 22, tzinfo=UTC) + offset
        )

    def listing(self) -> dict:
        genre = self.skewed("Tools", GENRES)
        title = self.choice(TITLES)
        if genre in ("Social", "Lifestyle") and title:
            title += " mingling"
        return {
            "original_id": self.app(),
            "title": title,
            "genre": genre,
            "categories": self.choice(CATEGORIES),
            "real_installs": self.skewed("1000", INSTALLS),
            "reviews": self.choice([None, -1, 0, 5, 1234567, 2**62]),
            "score": self.choice(SCORES),
        }

    def lines(self, count: int) -> list[str]:
        buffers = [io.StringIO() for _ in range(count)]
        for buffer in buffers:
            csv.writer(buffer).writerow(self.listing().values())
        return [buffer.getvalue().removesuffix("\r\n") for buffer in buffers]

    def update(self) -> dict:
        delisted = self.choice([None, False, False, True])
        return {"crawled_at": self.instant(), **self.listing(), "delisted": delisted}

    def vector(self) -> list | None:
        cluster = self.randrange(4)
        valid = [
            self.randint(-60 - d, 60 + d) / 64 + 3 * (d % 4 == cluster) + 100
            for d in range(64)
        ]
        invalid = [
            None,
            [],
            valid[:32],
            *([*valid[1:], value] for value in (None, NAN, INFINITY, -INFINITY)),
        ]
        return (
            self.choice(invalid)
            if self.random() < 0.1
            else self.skewed([100.5] * 64, [valid])
        )

    def reply(self) -> dict:
        driver = self.choice(DRIVERS)
        verdict = {
            "psychographic": DRIVER_TO_CLASS[driver].lower(),
            "motivational_driver": driver,
        }
        fenced_json = (
            f"Sure:\n```json\n{json.dumps({**verdict, 'reasoning': ' {so} '})}\n```"
        )
        response = (
            self.choice(EDGE_CASE_REPLIES) if self.random() < 0.3 else fenced_json
        )
        return {
            "original_id": self.app(),
            "replied_at": self.instant(),
            "response": response,
        }

    def position(self) -> dict:
        random_coords = tuple(self.choice([None, *range(-24, 25)]) for _ in "xy")
        x, y = (value and value / 4 for value in self.skewed((-4, 0), [random_coords]))
        return {"embedding_x": x, "embedding_y": y}

    def request(self) -> dict:
        return {
            "class_facet": self.skewed(
                "ALL", ["ALL", "HEDONIC", "PRAGMATIC", "hedonic", None]
            ),
            "driver_facet": self.skewed("ALL", ["ALL", *DRIVERS, "Other", None]),
            "search_text": self.skewed("a", SEARCHES),
            "point_index": self.skewed(0, [None, -1, 1, 5, 60, 2**62]),
        }

    def log(self) -> dict:
        return {
            "user_id": self.skewed(1, [None, *range(2, 90)]),
            "original_id": self.app(),
            "started_at": self.instant(),
            "active_seconds": self.choice([None, -1, 0, 0, 30, 30, 600, 86400, 86401]),
        }
