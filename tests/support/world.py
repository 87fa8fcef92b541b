"""Generate a small dataset of edge cases for all input tables.

All names, texts and malformed lines are synthetic. Timestamps use coarse intervals so that they
often tie or fall exactly on a boundary, and one hot key holds about a third of each table.
"""

import json
import random
from datetime import timedelta, timezone

import pyarrow.parquet as pq

from feedlens.sources.schemas import INPUT_TABLES
from tests.support.frames import make_arrow_table, at

HUB_USERNAME = "star"
_CONFUSABLE_USERNAMES = ["", " ", "Star", "star ", "é", "e\u0301"]
_EDGE_CASE_USERNAMES = ["\uffee", "😀", ">u1", "<u1", "0 0 u1", "o'x"]
_REGISTERED_USERNAMES = [
    HUB_USERNAME,
    *_CONFUSABLE_USERNAMES,
    *_EDGE_CASE_USERNAMES,
    *(f"u{i}" for i in range(70)),
]
_UNREGISTERED_USERNAMES = ["ghost", "Ghost", "u1\t", None]

_EDGE_CASE_TAGS = [
    "#",
    "#A",
    "#a,",
    "#a\n#b",
    "#ａ",
    "#é",
    "#e\u0301",
    "#😀",
    "#\uffee",
    "##",
    "#it's",
]
_TAGS = [*_EDGE_CASE_TAGS, *(f"#t{i}" for i in range(14))]
_WORDS = [
    "hi",
    "",
    "x#a",
    "(#b)",
    "so\t#a",
    "\xa0#a",
    "＃a",
    "@star",
    "@u1",
    "@u1,",
    "@",
    "😀" * 71,
]

_INVALID_TIMESTAMPS = [
    None,
    "",
    "1704067200",
    "Mon Jan 01 00",
    "Fri Feb 30 00:00:07 +0000 2024",
    "Mon Jan 01 24:00:00 +0000 2024",
    "Mon Jan 01 00:00:07 +18:01 2024",
    "2024-01-01T00:00:07",
    "2024-01-01T00:00:07Z\n",
]

_MALFORMED_LINES = [
    "",
    " \t",
    "{bad",
    "{'username': 'q'}",
    '{"username": "q",}',
    '{"username": "q"} x',
    '{"username": "q"}]',
    '{"username": "q"},{"username": "r"}',
    '{"username": "q", "x": NaN}',
    '[{"username": "q"}]',
    "null",
    "42",
    "{}",
    '{"username": 7}',
    '{"Username": "q"}',
    '{"username": "q", "following": "a", "text": ["a"]}',
    '{"username": "q", "followers": ["a", 1], "created_at": 1704067200}',
    '{"username": 7, "username": "twice", "x": {"y": 1, "y": 2.5}, "ok": true}',
]


class _DatasetGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)

    def pick(self, values, hot_value):
        return hot_value if self.random.random() < 1 / 3 else self.random.choice(values)

    def name(self, num_registered=30):
        return self.pick(
            _REGISTERED_USERNAMES[:num_registered] + _UNREGISTERED_USERNAMES,
            HUB_USERNAME,
        )

    def names(self):
        if self.random.random() < 0.1:
            return None
        return [
            self.name(len(_REGISTERED_USERNAMES))
            for _ in range(self.random.choice([0, 2, 5, 9, 14, 120]))
        ]

    def full_name(self):
        return self.random.choice([None, "", "Ada", "Bo "])

    def text(self):
        if self.random.random() < 0.05:
            return None
        tokens = [
            self.pick(_TAGS, "#a")
            for _ in range(self.random.choice([0, 1, 1, 2, 3, 25]))
        ]
        tokens += self.random.choices(_WORDS, k=self.random.randrange(4))
        return " ".join(self.random.sample(tokens, len(tokens)))

    def instant(self, step_minutes, num_steps):
        minutes = step_minutes * self.random.randrange(num_steps)
        return at(minutes, self.random.choice([0, 0, 0, 59.999]))

    def created_at(self):
        offset = timedelta(minutes=self.random.choice([0, 0, -210, 1080, -1080]))
        ts = self.pick([self.instant(3, 10), self.instant(360, 40)], at())
        ts = ts.astimezone(timezone(offset))
        formatted = [
            f"{ts:%a %b %d %H:%M:%S %z %Y}",
            f"{ts:%a %b %d %H:%M:%S %:z %Y}",
            ts.isoformat(),
        ]
        return self.random.choice(
            [*formatted, *formatted, self.random.choice(_INVALID_TIMESTAMPS)]
        )

    def message(self, index):
        text = self.text()
        value = (
            text
            if text is None
            else text.encode()[: self.random.choice([None, None, -1, 5])]
        )
        lateness = self.random.choice([0] * 9 + [2, 6, 40])
        minute = index // 3 + (20 if index > 150 else 0) - lateness
        return "tweets", 0, None, value, at(minute, self.random.choice([0, 30, 59.999]))

    def follow_request(self):
        edge = self.pick([(self.name(16), self.name(16))], ("u1", HUB_USERNAME))
        op = self.random.choice(["follow"] * 6 + ["unfollow"] * 5 + ["Follow"])
        return *edge, op, self.pick([self.instant(5, 40)], self.instant(720, 5))

    def page_request(self):
        routes = ["home", "home", "profile", "profile", "following", "followers", "x"]
        route = self.random.choice(routes)
        return self.pick([self.name()], "u1"), route, self.name(), self.instant(5, 60)

    def line(self, record):
        if self.random.random() < 0.3:
            record.pop(self.random.choice(list(record)))
            record["place"] = self.random.choice([None, 1.5, "7", [1], {"name": 3}])
        line = json.dumps(record, ensure_ascii=self.random.random() < 0.5)
        return line + self.random.choice(["", " "])

    def numbered(self, rows):
        """Prefix each row with a unique, increasing ID. IDs have gaps and some are negative."""
        return [(7 * index - 50, *row) for index, row in enumerate(rows)]

    def shuffled(self, rows):
        return self.random.sample(rows, len(rows))

    def log(self, rows):
        """Build an out-of-order request log with duplicate rows to simulate redelivery."""
        rows = self.numbered(rows)
        return self.shuffled(rows + self.random.choices(rows, k=len(rows) // 5))

    def dump(self, records):
        lines = self.shuffled(
            [self.line(record) for record in records] + _MALFORMED_LINES * 2
        )
        return self.numbered((line,) for line in lines)


def generate_edge_case_tables(seed):
    """Generate rows for every input table, keyed by table name."""
    gen = _DatasetGenerator(seed)
    usernames = gen.shuffled(
        _REGISTERED_USERNAMES + [HUB_USERNAME] * 20 + ["u1", "u2", None, None]
    )
    joined_times = [
        "January 1st 2024, 12:00:07 am",
        "November 22nd 2023, 3:04:05 pm",
        "yesterday",
    ]
    accounts = [
        (
            username,
            gen.full_name(),
            gen.names(),
            gen.names(),
            gen.random.choice(joined_times),
        )
        for username in usernames
    ]
    accounts += [
        (f"twin{n}", None, [], _REGISTERED_USERNAMES[n : 14 + 2 * n], joined_times[0])
        for n in range(4)
    ]
    accounts += [
        (f"isle{n}", None, [], [f"isle{(n + 1) % 3}"], joined_times[0])
        for n in range(4)
    ]
    accounts += [("hermit", None, None, None, joined_times[0])]
    posts = [
        (gen.name(60), gen.full_name(), gen.text(), gen.created_at())
        for _ in range(400)
    ]
    signup_usernames = [None, "", "new", "New", "u1", *(f"fresh{i}" for i in range(30))]
    return {
        "accounts": gen.shuffled(gen.numbered(accounts)),
        "posts": gen.numbered(posts + posts[:20]),
        "post_messages": gen.numbered(gen.message(i) for i in range(300)),
        "post_drafts": gen.log(
            [(gen.name(), gen.text(), gen.instant(5, 50)) for _ in range(200)]
        ),
        "follow_requests": gen.log([gen.follow_request() for _ in range(500)]),
        "page_requests": gen.log([gen.page_request() for _ in range(500)]),
        "signups": gen.log(
            (gen.pick(signup_usernames, "new"), gen.full_name(), gen.instant(360, 130))
            for _ in range(90)
        ),
        "account_lines": gen.dump(
            {
                "username": gen.pick(signup_usernames, "new"),
                "name": gen.full_name(),
                "followers": gen.names(),
                "following": gen.names(),
            }
            for _ in range(60)
        ),
        "post_lines": gen.dump(
            {"created_at": gen.created_at(), "text": gen.text(), "username": gen.name()}
            for _ in range(60)
        ),
    }


def write_tables(tables, output_dir):
    """Write all input tables to ``output_dir`` and return its path. Omitted tables are empty."""
    for name in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def account(row_id, username, following=(), followers=(), name=None):
    """Build a row for the accounts table."""
    return (
        row_id,
        username,
        name,
        list(followers),
        list(following),
        "January 1st 2024, 12:00:07 am",
    )
