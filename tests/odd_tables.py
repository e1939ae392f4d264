"""Small tables of edge cases: missing values, duplicates, ties, hot keys and oversized strings.

Everything here is synthetic test data, including the malformed JSON and HTML.
"""

import json
from random import Random

from tests.support import day, make_timestamp

HOT_ID = 7001
IDS = [*range(1, 60), 70_000, 2**31 + 5, 2**53 + 1]
MISSING_VALUES = [None, "", "N/A", "NaN", "-", " -", "[]"]
GENRES = [
    "Drama",
    "Drama",
    "Drama",
    "drama",
    "Heist",
    "Café Noir",
    "a/b=c",
    "",
    "N/A",
    "😀",
    "ﬁ",
]
LANGUAGES = ["Veltish", "Veltish", "Veltish", "Haskari", "Veltish; Haskari", "N/A"]
DIRECTORS = ["Ana Ruiz", "Ana Ruiz", "ana ruiz", "Bo Lund", "Đỗ Lâm", "N/A"]
TITLES = [
    "Alpha",
    "alpha ",
    "Alpha  II",
    "Alpha II",
    "Alhpa",
    "Café",
    "Café",
    "😀",
    "N/A",
]
WORDS = (
    "storm harbour lantern keeper river winter ghost train été 星 the the the a".split()
)
TASKS = ["craw_data", "convert_to_json", "load_to_datalake"]
STATES = [
    "running",
    "running",
    "success",
    "success",
    "success",
    "failed",
    "queued",
    "SUCCESS",
]

RAW_VALUES = {
    "name": [
        *TITLES,
        "Alpha(2024)",
        "1917(2019)",
        "Beta (2020)",
        "(1999) Gamma",
        "Delta(2001)\n",
        "(2024)",
        "😀" * 255 + "(2020)",
        "x" * 256,
    ],
    "release_year": [
        "05/02/2025 (XA",
        "01/01/2024 (XB",
        "2024-03-01",
        "123456",
        "soon",
        "٢٠٢٤",
    ],
    "genre": [
        "['Drama']",
        "['Drama', 'Heist']",
        "['Drama', 'Drama', '']",
        "['N/A']",
        "['drama','Café Noir' ]",
        "['']",
        "['Heist', '-', 'NaN']",
        f"['{'g' * 101}']",
        f"['Heist',   '{'g' * 100}']",
    ],
    "runtime": [
        "1h 36m",
        "2h 0m",
        " 1h  5m ",
        "0h 75m",
        "2h",
        "18m",
        "1h36m",
        "1H 2M",
        "1h 2m 3s",
    ],
    "score": [
        "77",
        "77.0",
        " 72 ",
        "0",
        "85.5",
        "100",
        "NR",
        "1e2",
        "-5",
        "7.",
        "70\n",
    ],
    "director": [*DIRECTORS, " Bo Lund", "d" * 100, "d" * 101],
    "status": ["Released"] * 6 + ["Shelved", "released", "s" * 50, "s" * 51],
    "language": [*LANGUAGES, *LANGUAGES, "Veltish; ; Veltish", "l" * 51],
    "budget": [
        "$1,000.00",
        "$449,326,618.00",
        "$0.00",
        " $5 ",
        "€1.000,5",
        "$3 million",
    ],
    "revenue": ["$2,000.00", "$2,000", "$9,999,999,999.99", "$0.00", "unknown"],
    "image": ["http://img.example/a.jpg?from=http://b", "https://img.example/b.jpg"],
    "overview": [
        'She said "go",\nthen \\ left.',
        "CR\r\nLF",
        " outer spaces ",
        "😀 été",
        '"',
        "#1",
    ],
}


def build(seed=1):
    """Generate rows for all twelve tables, keyed by table name."""
    random = Random(seed)
    generators = [
        listing_pages,
        detail_pages,
        crawl_rows,
        lake_files,
        notebook_movies,
        movie_info,
        director_info,
        movie_genres,
        etl_log,
        control_events,
        task_events,
        search_requests,
    ]
    return {generator.__name__: list(generator(random)) for generator in generators}


def movie_id(random):
    return HOT_ID if random.random() < 1 / 3 else random.choice(IDS)


def make_raw_fields(random):
    return {
        name: random.choice(MISSING_VALUES if random.random() < 0.15 else values)
        for name, values in RAW_VALUES.items()
    }


def duplicate_randomly(random, row):
    return [row] * random.choice([1, 1, 1, 1, 2, 3])


def make_fetch(random, fetch_id):
    crawl_day = random.choice([0, 1, 2])
    return {
        "fetch_id": fetch_id,
        "crawl_date": day(crawl_day),
        "url": "https://films.example/",
        "status_code": random.choice([200, 200, 200, 200, 404, None]),
        "fetched_at": make_timestamp(
            crawl_day, hours=23, minutes=random.randrange(35, 85, 5)
        ),
    }


def listing_pages(random):
    link_templates = [
        '<a href="/movie/{}">x</a>',
        "<A CLASS=card HREF='/movie/{}-film'>",
        "<a\nhref = &#x2F;movie&#47;00{}>",
        '<a title="a > b" data-href="/movie/9001" href="https://films.example/movie/{}/movie/3">',
        '<a title="href=\'/movie/9002\'" href="/movie/new/movie/{}">',
        '<!-- <a href="/movie/9003"> -->',
        "<script>x = '<a href=\"/movie/9004\">'</script>",
        '<abbr href="/movie/9005"><div title="<a href=\'/movie/9006\'>">',
        '<a href="/movie/1234567890123456789"> 1 < 2 <a>',
    ]
    for fetch_id in range(30):
        html = "".join(
            random.choice(link_templates).format(movie_id(random)) for _ in range(14)
        )
        html = None if random.random() < 0.1 else html
        yield {
            **make_fetch(random, fetch_id),
            "page": random.randint(1, 6),
            "html": html,
        }


def detail_pages(random):
    html_sections = [
        [
            '<div class="title large"><h2>\n <a href="/m"> Tom &amp; Co&nbsp;</a>\n'
            '<span class="tag release_date">(2024)</span></h2></div>',
            "<DIV CLASS='title'><H2><A>Caf&eacute;<!-- note --> noir</DIV>after",
            "<style>h2 > a {}</style><script>'<h2>no</h2>'</script><h2></h2>",
        ],
        [
            '<span class="release_note">no</span><span class="release">\n05/02/2025 (XA)</span>',
            "<span class='big release'>((<span>01/01/</span>2024))</span>",
        ],
        [
            '<span class="genres"><a>Drama</a>,&nbsp;<a><b>Song</b> &#38; Dance</a></span>',
            '<span class="genres"><a> Drama </a><a>Drama</a><a></a></span>',
            '<span class="genres">none</span>',
        ],
        ['<span class="runtime">\n 1h 36m\xa0</span>', "<span class=runtime>2h</span>"],
        [
            '<div class="user_score_chart" data-percent="77"></div>',
            "<div data-percent='85.0' class='ring user_score_chart'/>",
            '<div class="user_score_chart"></div>',
        ],
        [
            '<img class="poster_frame" src="/f.png"><img class="poster" src="http://i/a?b&amp;c">',
            '<img data-src="/lazy" alt="a > b" src="" class="wide poster"/>',
        ],
        [
            '<div class="overview"><p>She said "go",\nthen \\ left.</p><br><div>More</div> !</div>',
            '<main><div class="overview">N/A</i></main>outside',
        ],
        [
            '<ol><li class="profile"><p><a href=/ana/>Ana Ruiz</a><a>no</a>'
            '<li class="profile"><a>Bo</a></ol>',
            '<ol><li class="profile">nobody</li></ol>',
        ],
        [
            '<section class="facts"><p>Status no</p></section><section class="facts left_column">'
            "<p><b>Status</b> Released</p><p><b>Original Language</b> Veltish</p>"
            "<p>Budget&nbsp;$1,000.00</p><p>Revenue -</p>"
            "<p>Est. Revenue $5 Revenue $6</p></section>",
            '<section class="facts left_column"><p>Budget Status open<p>Revenue $2,000',
        ],
    ]
    for fetch_id in range(220):
        html = "".join(
            random.choice(variants)
            for variants in html_sections
            if random.random() < 0.9
        )
        html = None if random.random() < 0.05 else html
        yield {
            **make_fetch(random, fetch_id),
            "movie_id": movie_id(random),
            "html": html,
        }


def crawl_rows(random):
    base_fields = {movie: make_raw_fields(random) for movie in [*IDS, HOT_ID]}
    for crawl_day in (0, 1, 2, 4, 5, 12):
        for page in range(1, 9):
            for page_index in random.sample(range(1, 10), 7):
                movie, new_fields = movie_id(random), make_raw_fields(random)
                changed_columns = random.sample(
                    sorted(new_fields), random.choice([0, 0, 4])
                )
                row = {
                    **base_fields[movie],
                    **{name: new_fields[name] for name in changed_columns},
                    **({"budget": "-", "release_year": None} if crawl_day == 4 else {}),
                    "id": movie,
                    "page": page,
                    "page_index": page_index,
                    "time_craw": make_timestamp(
                        crawl_day,
                        hours=random.choice([1, 2, 2.5, 3, 25, 50]),
                        seconds=page % 3 / 2,
                    ),
                    "crawl_date": day(crawl_day),
                }
                yield from duplicate_randomly(random, row)


def document(random, load_day):
    movie = movie_id(random)
    payload = {
        "id": random.choice(
            [movie] * 8 + [str(movie), f"0{movie}", "m-1", None, 1.5, 10**18]
        ),
        **{
            name: float("nan") if v == "NaN" else v
            for name, v in make_raw_fields(random).items()
        },
        **random.choice([{}, {"score": 77}, {"score": 64.5}, {"extra": {"id": 1}}]),
        **({"budget": float("nan")} if load_day == 2 else {}),
        "metadata": {
            "page": random.choice([1, 2, "3", 1.5]),
            "index": random.choice([4, None]),
            "time_craw": random.choice(
                [str(make_timestamp(hours=random.randrange(3)))] * 4 + [None, 5]
            ),
        },
    }
    if random.random() < 0.2:
        del payload[random.choice(sorted(payload))]
    body = json.dumps(payload, indent=4, ensure_ascii=random.random() < 0.5)
    malformed_bodies = [
        None,
        "",
        body[:-1],
        body[:40],
        body + " x",
        f"[{body}]",
        "null",
        "{'id': 1}",
    ]
    return random.choice(malformed_bodies) if random.random() < 0.12 else body


def lake_files(random):
    for upload_id in range(400):
        load_day = random.randrange(4)
        suffix = random.choice([".json"] * 10 + [".JSON", ".json.tmp"])
        yield {
            "upload_id": upload_id,
            "load_date": day(load_day),
            "batch": random.randint(1, 6),
            "file_name": f"movie_{random.randrange(30)}{suffix}",
            "uploaded_at": make_timestamp(load_day, minutes=random.randrange(3000)),
            "body": document(random, load_day),
        }
    yield (
        400,
        day(-1),
        1,
        "convert.log",
        make_timestamp(hours=2.5),
        "a day without documents",
    )


def notebook_movies(random):
    for _ in range(150):
        year = random.choice(
            ["2024", "2024", "2023", "2025", "1999", " 2024", "24", None]
        )
        yield from duplicate_randomly(
            random, {**make_raw_fields(random), "released_year": year}
        )
    yield from [{}, {}, {"name": "N/A"}]


def movie_info(random):
    for movie in [HOT_ID, *IDS[15:], *range(100, 160)]:
        overview = " ".join(random.choices(WORDS, k=random.randint(0, 6))).capitalize()
        yield {
            "movie_id": movie,
            "name": random.choice([*TITLES, "", f"Solo {movie}"]),
            "release_year": random.choice(
                [2025, 2024, 2024, 2023, 2020, 1999, 1990, None]
            ),
            "runtime_minutes": random.choice([0.0, 0.5, 1.0, 1.5, 2.0, 2.01, 2.5]),
            "score": random.choice(
                [0.0, 49.9, 50.0, 69.99, 70.0, 70.0, 77.0, 85.0, 100.0]
            ),
            "status": random.choice(["Released"] * 5 + ["Shelved", "shelved"]),
            "language": random.choice(LANGUAGES),
            "budget": random.choice([0.0, 1000.0, 1 / 3, 449326618.0]),
            "revenue": random.choice([0.0, 2000.0, 5e9]),
            "image": random.choice(
                ["N/A", "", f"http://img.example/{random.randrange(50)}"]
            ),
            "overview": random.choice(
                [overview] * 4 + ["N/A", "No story yet.", f' "{overview}"\\\r\n']
            ),
        }


def director_info(random):
    for _ in range(220):
        movie = random.choice([*IDS[10:], HOT_ID, *range(100, 165)])
        yield from duplicate_randomly(random, (movie, random.choice(DIRECTORS)))


def movie_genres(random):
    for _ in range(280):
        movie = random.choice([*IDS[10:], HOT_ID, *range(100, 165)])
        yield from duplicate_randomly(random, (movie, random.choice(GENRES)))


def etl_log(random):
    attempts = [
        (-5, "FAILED"),
        (0, "FAILED"),
        (0, "success"),
        (1, "SUCCESS"),
        (1, "SUCCESS"),
    ]
    for log_id, (load_day, status) in enumerate(attempts):
        yield (10 * log_id, day(load_day), random.randrange(9), status, "nightly")


def control_events(random):
    for event_id in range(80):
        timestamp = str(make_timestamp(random.choice([3, 1, 0, 9]), hours=2.5))
        bad_timestamps = [
            "2025-02-30 10:00:00",
            "2025-03-11",
            "2025-03-11T10:00:00",
            timestamp + " ",
            None,
            5,
        ]
        payload = {
            "status": "new_data",
            "timestamp": random.choice([timestamp] * 8 + bad_timestamps),
        }
        body = json.dumps(
            payload | random.choice([{"source": "etl_process"}, {"attempt": 2}])
        )
        yield {
            "event_id": event_id,
            "topic": random.choice(["new_data"] * 4 + ["update_warehouse", "NEW_DATA"]),
            "msg_key": random.choice([None, "key"]),
            "msg_value": random.choice(
                [body] * 12 + [None, "", "42", body[:-1], body * 2, "{}"]
            ),
            "received_at": make_timestamp(event_id % 5),
        }


def task_events(random):
    for event_id in range(260):
        run_id = 1 if random.random() < 1 / 3 else random.choice([*range(2, 60), 2**40])
        row = {
            "event_id": event_id,
            "run_id": run_id,
            "task_id": random.choice(TASKS),
            "status": random.choice(STATES),
            "ts": make_timestamp(
                run_id % 2, minutes=30 * random.randrange(8), seconds=event_id % 2 / 4
            ),
            "error": random.choice([None, "timed out"]),
        }
        yield from duplicate_randomly(random, row)


def search_requests(random):
    for request_id in range(500):
        row = {
            "request_id": request_id,
            "visitor_id": (
                1 if random.random() < 1 / 3 else random.choice([None, *range(2, 14)])
            ),
            "requested_at": make_timestamp(
                minutes=15 * random.randrange(200), seconds=request_id % 3 // 2
            ),
            "genre": random.choice([None, "", "Drama", "DRAMA", "Heist", "N/A"]),
            "release_year": random.choice([None, None, 0, 2024, 1800]),
            "language": random.choice([None, "", "Veltish", "Haskari"]),
            "score": random.choice([None, 0, 50, 70, 101, -1]),
            "runtime_minutes": random.choice([None, 0, 1, 2, 3, -1]),
            "opened_movie_id": random.choice(
                [None, movie_id(random), movie_id(random)]
            ),
        }
        yield from duplicate_randomly(random, row)
