"""A small dataset of edge cases. All of it, the broken JSON included, is made up for the tests.

Times lie on a coarse grid, give or take a microsecond, so that window bounds are hit exactly. Some
polls begin at the same instant, and some rows carry another time than their poll.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.support import (
    NOW,
    comment,
    item_response,
    listing_response,
    raw,
    snapshot,
    write_dataset,
)

WORDS = (
    "rust Rust RUST! spark kernel cache Node.js don&#x27;t café 日本語 C++ AI the The 2026 "
    "state-of-the-art <p>next --- \N{KELVIN SIGN}elvin İstanbul graph index"
).split(" ")
SPACES = [" "] * 6 + ["  ", "\t", "\n", "\x0b", "\x0c", "\r\n", "\u00a0", "\u2003"]
URLS = [
    None,
    "",
    "/a",
    "#top",
    "https://a.test/x",
    "http://www.a.test/x//#y",
    "https://a.test/x/\n",
    "www.www.b.test",
    "ftp://a.test",
    "https:///a",
    "https://www./a",
    "HTTPS://A.test",
]
DOMAINS = [
    None,
    None,
    "",
    "a.test",
    "A.test",
    "b.test",
    "é.test",
    "\U0001f600.test",
    "Ａ.test",
]
AUTHORS = [None, "", "ada", "Ada", "ada ", "bo", "cy"]
COUNTS = [0, 1, 2, 49, 50, 100, 499, 500, -3, 2**31 - 1, -(2**31)]
QUOTED_NUMBERS = ["7", "+7", "-0", " 7", "7\n", "", "x"]
MISTYPED_VALUES = [None, *QUOTED_NUMBERS, 4.5, 4.0, True, "true", 2**31, 2**63, [], {}]
INVALID_ITEM_BODIES = [
    "null",
    " null ",
    "[]",
    "7",
    '"text"',
    '{"error": "later"}',
    '[{"id": 1, "time": 5}]',
]
MALFORMED_JSON = [
    None,
    "",
    " ",
    "<html>",
    "{'id': 1}",
    '{"id": 1',
    '{"id": 1} x',
    "1,2",
    "NaN",
    "[1,]",
]
INVALID_ID_LISTS = [
    "null",
    "{}",
    "[1, null]",
    '[1, "2"]',
    "[1.0]",
    "[[1]]",
    f"[{2**63}]",
]

STORED_HOURS = [
    -220,
    -193,
    -169,
    -168,
    -168,
    -72,
    -48,
    -25,
    -24,
    -24,
    -4,
    -3,
    -2,
    -1,
    -0.5,
    0,
    0,
]
RAW_HOURS = [0.5, 1, 1, 24, 26]
LANDED_HOURS = [27, 27, 28]

STORY_IDS = range(1, 31)
COMMENT_IDS = range(100, 160)


class _EdgeCaseGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.stored, self.raw, self.landed = (
            [
                (f"{self.random.getrandbits(32):08x}", NOW + timedelta(hours=hour))
                for hour in hours
            ]
            for hours in (STORED_HOURS, RAW_HOURS, LANDED_HOURS)
        )
        self.titles = [self.text() for _ in range(25)]

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def text(self) -> str:
        num_words = self.random.randrange(9)
        return "".join(self.pick(SPACES) + self.pick(WORDS) for _ in range(num_words))

    def before(self, timestamp: datetime) -> datetime:
        hours = self.pick([-1, 0, 0, 0.5, 1, 3, 24, 24, 168, 700])
        return timestamp - timedelta(
            hours=hours, microseconds=self.pick([0, 0, 0, 1, -1])
        )

    def poll_fields(self, poll: tuple[str, datetime]) -> dict:
        drift = timedelta(minutes=30 * self.chance(0.05))
        return {"poll_id": poll[0], "polled_at": poll[1] + drift}

    def item(self, item_id: int, polled_at: datetime, error_rate: float) -> str:
        if self.chance(error_rate / 3):
            return self.pick(INVALID_ITEM_BODIES)
        fields = {
            "id": item_id,
            "by": self.pick(AUTHORS),
            "time": int(self.before(polled_at).timestamp()),
        }
        if item_id in STORY_IDS:
            kids = self.random.choices(COMMENT_IDS, k=self.random.randrange(4))
            fields |= {
                "title": self.pick(self.titles),
                "url": self.pick(URLS),
                "kids": kids,
            }
            fields |= {"score": self.pick(COUNTS), "descendants": self.pick(COUNTS)}
            if self.chance(error_rate):
                kids.append(self.pick(MISTYPED_VALUES))
        else:
            fields["parent"] = self.pick(
                self.pick([STORY_IDS, COMMENT_IDS, COMMENT_IDS])
            )
            fields["text"] = self.pick([None, *self.titles[:3]])
            fields["deleted"] = self.pick([None, None, True, False, "true"])
        pairs = list(fields.items())
        if self.chance(error_rate):
            extra_pair = (
                self.pick([*fields, "dead", "Title"]),
                self.pick(MISTYPED_VALUES),
            )
            pairs.insert(self.pick([0, len(pairs), len(pairs)]), extra_pair)
        if self.chance(error_rate / 2):
            pairs.remove(self.pick(pairs))
        return (
            "{"
            + ", ".join(f'"{name}": {json.dumps(value)}' for name, value in pairs)
            + "}"
        )

    def snapshots(self) -> list[dict]:
        rows = []
        for story_id in STORY_IDS:
            state = {}
            polls = self.random.sample(
                self.stored, self.pick([1, 2, 4, 8, len(self.stored)])
            )
            for poll_id, polled_at in sorted(polls, key=lambda poll: poll[1]):
                changes = {
                    "title": self.pick(self.titles),
                    "url": self.pick([*URLS, *[f"https://c.test/{story_id}"] * 9]),
                    "domain": self.pick(DOMAINS),
                    "author": self.pick(AUTHORS),
                    "story_type": self.pick(["top", "new", "ask", "show"]),
                    "submitted_at": self.before(polled_at),
                }
                state = changes | {
                    name: state[name] for name in state if self.chance(0.8)
                }
                counts = {
                    "score": self.pick(COUNTS),
                    "comment_count": self.pick(COUNTS),
                }
                rows.append(
                    snapshot(story_id, polled_at, poll_id=poll_id, **state, **counts)
                )
        return rows

    def comments(self) -> list[dict]:
        rows = []
        for comment_id in [*COMMENT_IDS[:20], *range(200, 320)]:
            polled_at = self.pick(self.stored + self.raw[:1])[1]
            parent_id = self.pick(
                [1, 1, self.pick(STORY_IDS), self.pick([*COMMENT_IDS, comment_id])]
            )
            text = None if self.chance(0.1) else self.text()
            fields = {
                "story_id": parent_id,
                "author": self.pick(AUTHORS),
                "first_polled_at": polled_at,
            }
            rows.append(comment(comment_id, text, self.before(polled_at), **fields))
        return rows

    def bronze(self) -> list[dict]:
        row_ids = iter(self.random.sample(range(10_000), 1000))
        rows = []
        for poll_index, poll in enumerate(self.stored[-2:] + self.raw):
            for item_id in self.random.choices(
                [*STORY_IDS, *COMMENT_IDS, *[1, 125] * 9], k=50
            ):
                item_type = "story" if item_id in STORY_IDS else "comment"
                # Cycle polls through three cases: clean, bad comments, bad comments and stories.
                error_rate = 0.3 * (poll_index % 3 > (item_type == "story"))
                listing = (
                    self.pick(["top", "new"])
                    if not self.chance(error_rate / 4)
                    else None
                )
                body = self.item(item_id, poll[1], error_rate)
                for _ in range(self.pick([1, 1, 2])):
                    fields = self.poll_fields(poll) | {"source_listing": listing}
                    rows.append(raw(next(row_ids), item_type, item_id, body, **fields))
        return rows

    def delivered(self, responses: list[dict]) -> list[dict]:
        """Shuffle the responses, assign IDs, corrupt some, and append duplicates."""
        self.random.shuffle(responses)
        for response_id, response in enumerate(responses):
            response["response_id"] = response_id
            if self.chance(0.06):
                response["status"] = self.pick([None, 199, 204, 299, 300, 429])
            if self.chance(0.05):
                response["body"] = self.pick(MALFORMED_JSON)
        return responses + self.random.sample(responses, 10)

    def listing_responses(self) -> list[dict]:
        rows = []
        for poll in self.landed:
            for feed_id in range(4):
                for listing in ("Top", "New", "Ask", "Show"):
                    for _ in range(self.pick([0, 2] + [1] * 8)):
                        num_stories = self.random.randrange(6)
                        story_ids = self.random.choices(
                            [1, 1, *STORY_IDS[:9]], k=num_stories
                        )
                        body = (
                            self.pick(INVALID_ID_LISTS)
                            if self.chance(0.1)
                            else story_ids
                        )
                        fields = self.poll_fields(poll)
                        rows.append(
                            listing_response(
                                0, listing, body, feed_id=feed_id, **fields
                            )
                        )
        return self.delivered(rows)

    def item_responses(self) -> list[dict]:
        rows = [
            item_response(
                0, item_id, self.item(item_id, polled_at, 0.15), poll_id=poll_id
            )
            for poll_id, polled_at in self.landed
            for item_id in [*STORY_IDS, *COMMENT_IDS]
            for _ in range(self.pick([0, 2, 3] + [1] * 12))
        ]
        return self.delivered(rows)


def write_edge_case_dataset(output_dir: Path, seed: int = 1) -> str:
    generator = _EdgeCaseGenerator(seed)
    known_polls = [
        *generator.stored[1:],
        *generator.raw,
        *generator.landed,
        ("lost", NOW),
    ]
    return write_dataset(
        output_dir,
        polls=[{"poll_id": poll_id, "polled_at": ts} for poll_id, ts in known_polls],
        poll_completions=[
            {"poll_id": poll_id, "finished_at": ts} for poll_id, ts in known_polls
        ],
        stopwords=[
            {"word": word}
            for word in ("the", "the ", "Rust", "café", "cache", "ai", "")
        ],
        listing_responses=generator.listing_responses(),
        item_responses=generator.item_responses(),
        bronze=generator.bronze(),
        story_snapshots=generator.snapshots(),
        story_comments=generator.comments(),
    )
