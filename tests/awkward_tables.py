"""Small synthetic input tables covering ties, duplicates, nulls and malformed text."""

import json
import random

from tests.support import make_timestamp

HOT_VIDEO_ID = "Hot_video-1"
VIDEO_IDS = [HOT_VIDEO_ID] * 6 + ["hot_video-1", "AAAAAAAAAAA", "zzzzzzzzzzz"]

STOP_WORDS = [
    "the",
    "a",
    "i",
    "can",
    "s",
    "don't",
    "not",
    "but",
    "however",
    "no",
    "yet",
    "does",
]
LEMMAS = {"dogs": "dog", "cans": "can", "lenses": "lens", "lens": "len", "does": "doe"}

TEXT_FRAGMENTS = [
    *"the THE the, a b I don't not but yet dogs dogs. dog cans lenses lens does cat cats".split(),
    *"glass glas glasses boxes box women woman stories story wolves wolf 42 42s 4k s".split(),
    *[
        "café",
        "İstanbul",
        "\u212aelvin",
        "😀",
        "!!!",
        'say "so"',
        "back\\slash",
        "a,b",
        "null",
    ],
]
SEPARATORS = [" ", " ", " ", "  ", "\r\n", *"\n\t\x1f\x85\xa0\ufeff\u200b\u3000"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\x1c\u2003",
    "NA",
    " NA",
    "null",
    "Null",
    "#N/A N/A",
    "the a",
    "\\",
]

TIMESTAMPS = [
    None,
    "",
    "last week",
    "2024-02-30T10:00:00Z",
    "2024-01-01T25:00:00Z",
    "2024-01-01T24:00:00Z",
    "2024-01-01T10:00:00",
    "2024-01-01T10:00:00Z\n",
    " 2024-01-01T10:00:00Z",
    "2024-01-31T23:59:59.9999999Z",
    "2024-01-31T20:00:00-08:00",
    "2024-02-01T01:00:00+05:30",
    "2024-02-29T00:00:00.5Z",
    "2023-10-01T00:00:00Z",
]

LABEL_FILES = [
    "",
    "\n",
    "clean_comment,category",
    "clean_comment,category\r\n\r\n\n",
    "\nclean_comment,category\ncat,1\n",
    "Clean_comment,category\ncat,1\n",
    "clean_comment,category,extra\ncat,1\n",
    'clean_comment,category\ncat,1\n"cut off',
    'clean_comment,category\n"two\r\n\nlines",1\r\n"say ""so""",-1\n 5" or 6" ,0\nback\\,1',
    'clean_comment,category\n"NA",1\n"",0\n,\n  ,1\n \none\none,two,three\n""\n"quoted","1.0"\n',
    "clean_comment,category\nhalf,0.5\nword,positive\nstray,2\nlong,1234567890\npad, 1\nzero,-0\n",
    "clean_comment,category\nlone\rreturn,1\ncat,1\ncat,1\ncat,0\n",
]

REQUEST_BODIES = [
    None,
    "",
    "null",
    "[]",
    "{}",
    '"text"',
    '{"comments": ["a"]} x',
    '{"comments": ["a"]',
]
COMMENT_LISTS = [
    None,
    [],
    {},
    "",
    0,
    {"a": 1},
    [None],
    ["cat", 1],
    [["cat"]],
    [""],
    ["the 42"],
    ["Cats and a cat", "DOGS, not cats", "Cats and a cat"],
    [{"text": "cat", "timestamp": None}, {"text": "", "timestamp": 17, "more": True}],
    [{"text": "cat"}],
    [{"text": None, "timestamp": "x"}],
]
SENTIMENT_COUNTS = [
    None,
    {},
    [],
    [1],
    {"2": 5},
    {"1": 1, "0": 15},
    {"1": "007", "0": 2.9, "-1": -0.5},
] + [
    {"1": value, "0": 1}
    for value in (None, -1, "-1", "1.5", "", " 1", True, [1], 10**15)
]


def make_page_body(comments, next_token=None, **extra_fields):
    """Build the JSON body of a comment page from ``(id, text, published_at, author)`` tuples."""
    items = [
        {
            "id": comment_id,
            "snippet": {
                "topLevelComment": {
                    "snippet": {
                        "textOriginal": text,
                        "publishedAt": published_at,
                        "authorChannelId": {"value": author},
                    }
                }
            },
        }
        for comment_id, text, published_at, author in comments
    ]
    return json.dumps({"items": items, "nextPageToken": next_token, **extra_fields})


def build():
    rng = random.Random(7)

    def random_text():
        if rng.random() < 0.15:
            return rng.choice(EDGE_CASE_TEXTS)
        return "".join(
            rng.choice(TEXT_FRAGMENTS) + rng.choice(SEPARATORS)
            for _ in range(rng.randint(1, 6))
        )

    def random_timestamp(day):
        timestamp = make_timestamp(
            day - rng.randint(-1, 3), hours=rng.choice([0, 12, 23])
        )
        return (
            rng.choice(TIMESTAMPS)
            if rng.random() < 0.2
            else timestamp.strftime("%Y-%m-%dT%H:%M:%SZ")
        )

    def random_author():
        return rng.choice(
            [None, "", "Unknown", "unknown", *(f"author-{n}" for n in range(30))]
        )

    def random_label():
        return rng.choice([-1, 0, 0, 1, 1, 1, 1, -1, 0, 2, None])

    def add_duplicates(rows):
        return rows + rng.choices(rows, k=50) + [rows[0]] * (len(rows) // 2)

    def make_items(n):
        return [
            (
                f"c{rng.randint(900, 1100)}",
                random_text(),
                random_timestamp(40),
                random_author(),
            )
            for _ in range(n)
        ]

    days = [rng.randint(25, 65) for _ in range(1000)]
    comments = [
        (
            f"c{n}",
            rng.choice(VIDEO_IDS),
            random_author(),
            random_timestamp(day),
            random_text(),
            make_timestamp(day),
        )
        for n, day in enumerate(days)
    ]
    points = [
        (
            n,
            rng.choice(VIDEO_IDS),
            random_timestamp(d),
            random_label(),
            make_timestamp(d),
        )
        for n, d in enumerate(days * 2)
    ]

    pages = [
        (HOT_VIDEO_ID, "", make_page_body(make_items(3), "gone")),
        (HOT_VIDEO_ID, "", make_page_body(make_items(100), "t1")),
        (HOT_VIDEO_ID, "", make_page_body(make_items(2))[:-5]),
        *(
            (
                HOT_VIDEO_ID,
                f"t{n}",
                make_page_body(make_items(100 - (n == 2)), f"t{n + 1}"),
            )
            for n in range(1, 8)
        ),
        ("AAAAAAAAAAA", "", make_page_body(make_items(2), "t1")),
        ("AAAAAAAAAAA", "t1", '{"nextPageToken": "t2"}'),
        ("AAAAAAAAAAA", "t2", make_page_body(make_items(1), "t3")),
        ("AAAAAAAAAAA", "t3", make_page_body(make_items(1), "t2")),
        (
            "hot_video-1",
            "",
            make_page_body([(None, 12, True, ""), (5, [1], {"a": 1}, None)], "T1"),
        ),
        ("hot_video-1", "t1", make_page_body(make_items(1))),
        (
            "zzzzzzzzzzz",
            "",
            '{"items": [null, 1, "x", {}, {"id": "c1", "snippet": 3}]}',
        ),
        ("zzzzzzzzzzz", "t1", None),
        ("Unvisited00", "", make_page_body(make_items(2), "")),
        ("Unvisited00", "", '{"error": {"code": 403}, "items": {"id": "c2"}}'),
        ("Unvisited00", "", f"[{make_page_body(make_items(1))}]"),
        ("Unvisited00", "", make_page_body(make_items(1)) + "]"),
    ]

    watch_url = "https://www.tube.example/watch?v="
    urls = [
        None,
        "",
        f" {watch_url}{HOT_VIDEO_ID}",
        f"{watch_url}short",
        f"{watch_url}Hot_vidéo-1",
    ]
    urls += [
        f"https://tubeXexample/watch?v={HOT_VIDEO_ID}",
        f"{watch_url}{HOT_VIDEO_ID}0&t=1",
    ]
    urls += [
        f"{watch_url}NoComments0",
        *(f"https://tube.example/watch?v={v}" for v in VIDEO_IDS),
    ]

    series = [[{"timestamp": timestamp, "sentiment": 1}] for timestamp in TIMESTAMPS]
    series += [
        [
            {"timestamp": TIMESTAMPS[-1], "sentiment": 0},
            {"timestamp": TIMESTAMPS[-1], "sentiment": value},
        ]
        for value in (None, "-1", "+1", "1.0", -1.9, 0.9, 2, True, 1e30, "9" * 25)
    ]
    comment_routes = ["/predict", "/predict_with_timestamps", "/generate_wordcloud"]
    payloads = [
        (route, {"comments": c}) for route in comment_routes for c in COMMENT_LISTS
    ]
    payloads += [
        ("/generate_chart", {"sentiment_counts": counts}) for counts in SENTIMENT_COUNTS
    ]
    payloads += [
        ("/generate_trend_graph", {"sentiment_data": s})
        for s in [*series, [], [1], [{}]]
    ]
    requests = [
        (route, json.dumps(body, indent=rng.choice([None, 1])))
        for route, body in payloads
    ]
    requests += [
        (route, body)
        for route in ("/predict", "/Predict", "")
        for body in REQUEST_BODIES
    ]

    predictors = {
        "r0": random_label,
        "r1": lambda: 1,
        "r2": lambda: None,
        "unlisted": random_label,
    }
    pairs = [
        (run_id, random_label(), predict())
        for run_id, predict in predictors.items()
        for _ in range(40)
    ]
    return {
        "stop_words": [(word,) for word in STOP_WORDS],
        "noun_lemmas": list(LEMMAS.items()),
        "labelled_comments": [
            (900 - n, random_text(), random_label()) for n in range(900)
        ],
        "label_files": [
            (n, "same.csv", make_timestamp(-n // 3), content)
            for n, content in enumerate(LABEL_FILES * 2)
        ],
        "video_comments": add_duplicates(comments),
        "sentiment_points": add_duplicates(points),
        "comment_pages": [
            (n, video_id, token, make_timestamp(40 + n // 2), body)
            for n, (video_id, token, body) in enumerate(pages)
        ],
        "tab_visits": [
            (n, make_timestamp(rng.randint(20, 70)), url)
            for n, url in enumerate(urls * 3)
        ],
        "api_requests": [
            (n, make_timestamp(hours=n), *request) for n, request in enumerate(requests)
        ],
        "model_runs": [
            (
                f"r{n}",
                rng.choice(["m", "M"]),
                make_timestamp(n % 3),
                None,
                rng.choice([None, "", "p", "q"]),
            )
            for n in range(20)
        ],
        "holdout_pairs": [(n, *pair) for n, pair in enumerate([*pairs, ("r3", 0, 1)])],
    }
