"""Generate small tables that satisfy their key constraints but are full of edge cases.

All data, including the malformed text, is synthetic. Values are drawn from short lists so that
ties, duplicates and collisions are common.
"""

import math
import random

from tests import support
from tests.support import DAY, NOW_EPOCH
from threadmood import schemas

SUBREDDIT_NAMES = [
    "cats",
    "Cats",
    "cats ",
    "dogs",
    "éclair",
    "",
    "quiet",
    "owls",
    "newts",
]
LISTINGS = ["rising", "hot", "controversial", "top", "new"]
AUTHORS = ["Ann", "ann", " Bob ", "", "AutoModerator", "xMODERATORx", "mod_team", "Жук"]
WORDS = [
    "good",
    "GOOD",
    "bad",
    "Meh",
    "joy",
    "wow",
    "a.b",
    "OK!",
    "I",
    "ÉTÉ",
    "ǅA",
    "😀",
]
WORDS += [
    "http://x.example/a",
    "https://",
    '"q"',
    "\\",
    ",",
    "42",
    "badé",
    "good\N{KELVIN SIGN}",
]
WORD_SEPARATORS = [
    " ",
    " ",
    " ",
    "  ",
    "\n",
    "\r\n",
    "\r",
    "\t",
    "\x0b",
    "\x0c",
    "\xa0",
    "\u3000",
    "",
]
LABELS = [*schemas.SENTIMENTS * 3, None, None, "Positive", ""]
BOUNDARY_EPOCHS = [
    NOW_EPOCH - days * DAY + offset
    for days in (0, 4, 7, 30, 90, 365)
    for offset in (-1, 0)
]


def write_tables(data_dir, seed):
    """Write each table as two Parquet files of shuffled rows and return the data directory."""
    generator = _TableGenerator(seed)
    for name in schemas.TABLES:
        rows = getattr(generator, name)()
        generator.shuffle(rows)
        support.add_parquet_file(data_dir, name, rows[::2])
        support.add_parquet_file(data_dir, name, rows[1::2])
    return str(data_dir)


class _TableGenerator(random.Random):
    def maybe(self, value, probability=0.88):
        return value if self.random() < probability else None

    def with_copies(self, rows):
        return rows + self.choices(rows, k=len(rows) // 5)

    def text(self):
        length = self.choices([0, 1, 3, 9, 700], [5, 10, 40, 44, 1])[0]
        words = (
            self.choice(WORDS) + self.choice(WORD_SEPARATORS) for _ in range(length)
        )
        return self.choice(WORD_SEPARATORS) + "".join(words)

    def epoch(self):
        age_seconds = self.randint(-DAY, self.choice([2, 20, 20, 500]) * DAY)
        return (
            self.choice(BOUNDARY_EPOCHS)
            if self.random() < 0.1
            else NOW_EPOCH - age_seconds
        )

    def padded(self, value):
        dirty_values = [f" {value}  ", f"\t{value}", value.upper(), " ", "", None]
        return self.choice([value] * 12 + dirty_values)

    def communities(self):
        return [
            support.community(name, self.choice([0, 1, 2, 2, 2]))
            for name in SUBREDDIT_NAMES
        ]

    def forum_posts(self):
        subreddits = self.choices(SUBREDDIT_NAMES[:6], [10, 1, 1, 5, 3, 1], k=60)
        return [
            support.post(
                f"p{n}", subreddit, self.choice([*LISTINGS, "Hot"]), title=self.text()
            )
            for n, subreddit in enumerate(subreddits)
        ]

    def forum_comments(self):
        def random_score():
            return self.maybe(
                self.choices([self.random(), 0.0, 1.0, 1.5], [40, 1, 1, 1])[0]
            )

        return [
            support.comment(
                f"c{n}",
                f"p{self.choice([0, self.randrange(40), self.randrange(40)])}",
                self.choice(LABELS),
                (random_score(), random_score(), random_score()),
                self.epoch(),
                body=self.text(),
                author=self.choice(AUTHORS),
            )
            for n in range(400)
        ]

    def listing_entries(self):
        id_offsets = {
            "cats": 0,
            "CATS": 0,
            "Dogs": 1,
            "Éclair": 2,
            "owls": 3,
            "unknown": 4,
        }
        return self.with_copies(
            [
                support.make_listing_entry(
                    self.choice("pP") + str(self.randrange(8, 22) * 5 + id_offset),
                    listing,
                    rank + (subreddit == "CATS"),
                    subreddit,
                    run_no,
                    title=self.text(),
                    selftext=self.maybe(self.text()),
                    author=self.maybe(self.choice(AUTHORS)),
                    score=self.randint(-5, 5),
                    created_utc=self.epoch() + self.choice([0, 0.75]),
                )
                for run_no in (2, 3, 10)
                for subreddit, id_offset in id_offsets.items()
                for listing in self.sample([*LISTINGS, "HOT"], 4)
                for rank in self.sample(range(2, 16, 2), self.randint(1, 3))
            ]
        )

    def thread_nodes(self):
        nodes = []
        for n in range(380, 900):
            post_id = f"p{self.choice([45, self.randrange(35, 110)])}"
            node_ids = [node["id"] for node in nodes if node["post_id"] == post_id]
            parent = self.choice(
                [None] * 5 + node_ids[-2:] + [f"c{self.randrange(n - 2, n + 3)}"]
            )
            fields = {
                "kind": self.choice(["comment"] * 9 + ["more"]),
                "author": self.maybe(self.choice(AUTHORS)),
                "body": self.maybe(self.text()),
                "score": self.maybe(1),
                "created_utc": self.maybe(self.epoch() + 0.5),
            }
            nodes.append(
                support.node(f"c{n}", post_id, parent, self.randint(1, 90), **fields)
            )
        return self.with_copies(nodes)

    def raw_fields(self):
        return {
            "author": self.padded("Ann"),
            "score": self.maybe(self.randint(0, 1)),
            "created_utc": self.maybe(self.choice(BOUNDARY_EPOCHS[:3])),
            "author_link_karma": self.maybe(self.randint(-9, 9)),
        }

    def raw_posts(self):
        return self.with_copies(
            [
                self.raw_fields()
                | {
                    "post_id": self.padded(f"p{self.randrange(50, 80)}"),
                    "subreddit": self.padded(
                        self.choice(["cats", "Éclair", "unknown"])
                    ),
                    "title": self.maybe(self.text()),
                    "selftext": self.maybe(self.text()),
                    "fetch_type": self.padded("hot"),
                }
                for _ in range(100)
            ]
        )

    def raw_comments(self):
        return self.with_copies(
            [
                self.raw_fields()
                | {
                    "comment_id": self.padded(f"c{self.randrange(380, 480)}"),
                    "post_id": self.padded(f"p{self.randrange(40, 85)}"),
                    "parent_id": self.padded("t3_p1"),
                    "body": self.maybe(self.text()),
                }
                for _ in range(250)
            ]
        )

    def model_logits(self):
        logits = [0.0, 0.0, 1.5, -2.0, 900.0, -900.0] * 5 + [None, math.nan, math.inf]
        return self.with_copies(
            [
                support.output(
                    2**40 + n,
                    f"c{self.randrange(300, 420)}",
                    self.maybe(
                        self.choices(logits, k=self.choice([3] * 9 + [0, 2, 4]))
                    ),
                )
                for n in range(200)
            ]
        )

    def community_requests(self):
        names = [*SUBREDDIT_NAMES, "bees", "Bees", " bees", "ants", None]
        actions = ["add"] * 3 + ["delete"] * 2 + ["rename"]
        ids = range(2**40, 2**40 + 45)
        return [
            support.make_request(n, self.choice(actions), self.choice(names))
            for n in ids
        ]

    def model_weights(self):
        labels = {
            "sentiment": schemas.SENTIMENTS,
            "emotion": (*schemas.EMOTIONS, "boredom"),
        }
        return [
            support.weight(token, label, self.randint(-16, 16) / 8, model)
            for model in labels
            for token in ("good", "bad", "meh", "joy", "wow", "t", "goodk")
            for label in self.sample(labels[model], 2)
        ]

    def watch_keywords(self):
        event_times = [
            None,
            support.at(NOW_EPOCH - 7 * DAY),
            support.at(NOW_EPOCH - 86 * DAY),
        ]
        keywords = [
            "Good",
            "good",
            "a.b",
            "été",
            "",
            "ad j",
            "\\",
            "%",
            "😀",
            "absent",
            " wow",
        ]
        return [
            {
                "keyword": keyword,
                "topic": topic,
                "event_time": self.choice(event_times[:n_choices]),
            }
            for topic, n_choices in (("pets", 3), ("Pets", 2), ("food", 1), ("", 3))
            for keyword in self.choices(keywords, k=4)
        ]
