"""Generate a small edge-case dataset: ties, duplicates, nulls, hot keys and malformed markup.

All names, phone numbers, addresses and corrupted texts here are synthetic test data.
"""

import json
from random import Random

from tests.support import NBSP, add_rows, timestamp_at

OVERFLOW_NUMBER = "9" * 20
PLACE_IDS = [
    *map(str, range(1, 26)),
    *["7"] * 12,
    "007",
    "0",
    str(2**63 - 1),
    OVERFLOW_NUMBER,
    "",
    "x1",
]
CRAWL_IDS_BY_KIND = {
    "list": range(1, 15),
    "collect": range(20, 25),
    "download": range(30, 34),
    "saved": range(40, 49),
    "probe": range(50, 55),
}
UNKNOWN_CRAWL_ID = 99

# Two crawls, each with a unique search ID, that share exactly half of their combined places.
HALF_OVERLAP_PLACES = {5: (1, 2, 7), 6: (2, 7, 3)}

TITLES = [
    "Плов, кафе, улица Мира, 5, Тальмирск — Зорвия",
    "ПЛОВ!, кафе, Улица Мира, 5, Тальмирск – зорвия",
    "Плов, кафе, улица Мира, 15, Тальмирск -ЗОРВИЯ",
    f" Чай &amp; кофе{NBSP},бар ,, 12 ,Тальмирск",
    "Улица, 7 — Зорвия — Зорвия",
    "Ложка, подворье-ЖК, 3\r\n этаж, ",
    'A &quot;b&quot;\\, <b>c</b> < d, "e"',
    "Имя,",
    ", шағын ауданы",
    "— Зорвия",
    "Неизвестно",
    "я, ы",
    "",
]
DESCRIPTIONS = [
    "меню и как доехать. Кафе, Бары, , кафе, Пабы, Суши, Пицца. Оценка 4,5, 9 фото, 1 207 отзывов",
    f"КАК ДОЕХАТЬ. Бары. оценка 4.1 27 отзывов, чек 2{NBSP}500 тг",
    "как доехать. , . Оценка 5, Чек 1500-3000 тнг, чек 900 ₸",
    f"Оценка 3.0, {OVERFLOW_NUMBER} отзывов, ٣ фото, чек 2 500 тнг",
    f"Оценка ٤.٥, {2**63 - 1} отзывов, чек {2**63 - 1}тнг",
    "Оценка 4.5, 0 фото, 1207 отзывов, чек 800 тнг",
    "Оценка&nbsp;4.9, 40&#32;отзывов, it's &copy 2025" + " и ещё" * 30,
    "",
]
HEAD_PARTS = [
    '<meta name="description" content="{facts}">',
    '<meta name="description" content="{facts}">',
    '<meta name="Description" content="{facts}">',
    '<meta property="og:description" content="{facts}">',
    '<META content="{facts}" name=x PROPERTY=og:description />',
    '<!-- <meta property="og:description"\n content="{facts}"> -->',
    "<meta property='og:description'><meta charset=utf-8><meta property='' name=robots>",
    '<meta property="og:image" content="/map?z=1&amp;center=71.5%2c-51#x">',
    '<meta property="og:image" content="/map?center=-180,90.0">',
    '<meta property="og:image" content="/map?center=181,5&amp;center=1,2">',
    '<link rel="Canonical" href="/firm/3"><link rel="canonicalx" href="/firm/4">',
    "<script>var a = '<h1>x</h1><a href=\"tel:0\">вс';</script><style/>",
]
BODY_PARTS = [
    "<h1>Плов</h1>",
    "<H1 id=a>\n A <span>b &amp;\tc < d</span> </H1>",
    "<h1></h1>",
    '<a href="tel:+7 (000) 12-3">звонок</a>',
    '<a href="tel:{place}">x</a>',
    '<a href="tel&#58; tel:+-">позвонить</a><a href=tel:1>',
    '<a href="/hotel:5"></a>',
    '<a href="mailto: Info{place}@Plov.example?subject=mailto:x">почта</a>',
    '<a href="mailto:?x">почта</a>',
    '<a href="#" href="https://plov.example/a>b">сайт</a>',
    '<a href="https://zorvia.example/"></a><a href="HTTP://x.example">',
    '<a href="https://fotolenta.example/plov">',
    '<a href="/t/firm/{place}">рядом</a>',
    '<a href="/t/firm/{place}/firm/2">рядом</a>',
    '<a href="/directions/to">улица Мира, 5, Тальмирск</a>',
    '<div class="x  Address x"><span>улица Мира, </span> 5</div>',
    '<div class="address"/>',
    "<p>ТАЛЬМИРСК, Проспект Абая</p>",
    "<p>Тальмирск,\nулица Мира</p><!-- Св. Град (юг), 2-й микрорайон --><p>Св1 Град юг, улица",
    '<div class="stars rating"><b>4,5</b> из 5</div>',
    '<section><div class="Rating-box">нет</section>5</div><div class="rating">4</div>',
    '<div class="rubric">Кафе</i> и <b>бар</div>',
    '<div class="work-hours">10–22</div>',
    "<p>Ежедневно с 8:00 до 24:00</p>",
    "<p>с 25:00 до 26:00</p><p>ПТ – вт 18:30–02:00</p>",
    "<p>сб 10:00-10:00</p>",
    "<b>Круглосуточно</b>",
    "<span>12 фото, 1207 ОТЗЫВОВ</span>",
    "<p>Средний чек 2 500 &#8376; на гостя без напитков и без платы за музыку",
    "<!-- раньше Круглосуточно -->",
    '<div class="about"><p><b>О нас<br>' + "🍵 чай " * 40 + "<script>x</script></div>",
]
HREFS = [
    "/t/firm/{place}",
    "/t/firm/{place}",
    "/t/firm/{place}",
    f" /t/firm/{{place}}?stat=1&amp;a=./b{NBSP}",
    "//zorvia.example/t/./firm/{place}#map",
    "../../../firm/{place}/..",
    "a/firm/{place}",
    "?to=/firm/{place}",
    "#/firm/{place}",
    "HTTPS://Zorvia.example/../firm/{place}",
    "/t/FIRM/{place}",
]
METADATA_ENTRY = {
    "id": 1,
    "filename": "cafe_0001.html",
    "url": "/firm/1",
    "quick_name": "Плов",
}
JSON_TEXTS = [
    None,
    "",
    "null",
    " [ ]\n",
    json.dumps(METADATA_ENTRY),
    json.dumps([METADATA_ENTRY, METADATA_ENTRY])[:-20],
    json.dumps([METADATA_ENTRY]) + "]",
    json.dumps([METADATA_ENTRY]) + " []",
    json.dumps([METADATA_ENTRY]) + ', ["x"]',
    json.dumps([METADATA_ENTRY]).replace('"', "'"),
    json.dumps([METADATA_ENTRY]).replace("{", '{"id": 5, "ID": 6, '),
    json.dumps([METADATA_ENTRY | {"id": float("nan")}]),
    json.dumps(
        [
            None,
            5,
            "x",
            [METADATA_ENTRY],
            {},
            json.dumps(METADATA_ENTRY),
            True,
            METADATA_ENTRY,
        ],
        indent=2,
    ),
    json.dumps(
        [
            METADATA_ENTRY | {"id": n}
            for n in ("1", 1.0, 1e22, 2**63, -(2**63), True, None, 10**50)
        ]
    ),
    json.dumps(
        [
            METADATA_ENTRY | {"url": value}
            for value in (5, None, [], {"a": "b"}, 'a"\\\n🍵')
        ]
    ),
    json.dumps(
        [METADATA_ENTRY | {"quick_name": "", "more": {"id": [1, {"id": 2}]}}],
        ensure_ascii=False,
    ),
    json.dumps(
        [
            METADATA_ENTRY | {"id": n, "collected_at": timestamp}
            for n, timestamp in enumerate(
                [
                    "2025-03-01T10:00:00Z",
                    "2025-02-30T10:00:00Z",
                    "2025-03-01T25:00:00Z",
                    "2025-03-01T10:00:60Z",
                    "2025-03-01 10:00:00",
                    "2025-03-01T10:00:00Z\n",
                    1740823200,
                ]
            )
        ]
    ),
]


def write_edge_case_tables(data_dir, seed: int = 0) -> str:
    generator = _TableGenerator(seed)
    tables = {
        "cities": [
            {"city_id": n, "slug": f"city-{n}", "city_name": name}
            for n, name in enumerate(["Тальмирск", "Св. Град (юг)", "Пустошь"], 1)
        ],
        "crawls": generator.crawls(),
        "listing_pages": generator.with_repeats(generator.listing_pages()),
        "probe_pages": generator.with_repeats(generator.probe_pages()),
        "url_lines": generator.url_lines(),
        "fetch_log": generator.with_repeats(generator.fetch_log()),
        "page_files": generator.page_files(),
        "page_metadata": generator.with_repeats(generator.page_metadata()),
        "metadata_files": generator.metadata_files(),
        "pages": [
            {"page_id": n, "html": generator.page() if n else None} for n in range(30)
        ],
        "folder_files": generator.folder_files(),
        "hours_pages": generator.hours_pages(),
    }
    for name, generated_rows in tables.items():
        rows = list(generated_rows)
        generator.shuffle(rows)
        add_rows(data_dir, name, rows[::2])
        add_rows(data_dir, name, rows[1::2])
    return str(data_dir)


class _TableGenerator(Random):
    def with_repeats(self, rows):
        rows = list(rows)
        return rows + self.choices(rows, k=len(rows) // 5)

    def time(self):
        """Pick from a small set of timestamps to force ties, including week and month boundaries."""
        return timestamp_at(
            days=self.choice([0, 7, 26, 54, 56, 86]), microseconds=self.choice([-1, 0])
        )

    def fill(self, templates, count):
        sampled = self.choices(templates, k=count)
        return [
            template.format(
                facts=self.choice(DESCRIPTIONS), place=self.choice(PLACE_IDS)
            )
            for template in sampled
        ]

    def hours_pages(self):
        days = ["", "Пн", "Сб–Вт", "Ср Чт", "ПТ, ВС:"]
        times = [
            "9:00–13:00",
            "с 12:00 до 02:30",
            "13:00–24:00",
            "1:15–1:15",
            "10:00–25:00",
        ]
        for file_id in range(-60, 0):
            ranges = [
                ", ".join(self.sample(times[:-1], 2)),
                *times,
                "выходной",
                "по записи",
            ]
            hours = "; ".join(
                f"{self.choice(days)} {self.choice(ranges)}" for _ in range(3)
            )
            page = f'<link rel="canonical" href="{self.url()}"><p>{hours}'.encode()
            content = self.choice([page] * 8 + [None, page + b"\xff"])
            yield {
                "file_id": file_id,
                "crawl_id": 0,
                "content": content,
                "saved_at": self.time(),
            }

    def url(self):
        return f"https://zorvia.example/t/firm/{self.choice(PLACE_IDS)}"

    def page(self):
        head = self.fill(HEAD_PARTS, self.randrange(8))
        if self.random() < 0.9:
            head.append(f"<title>{self.choice(TITLES[:3] * 3 + TITLES)}</title>")
        if self.random() < 0.9:
            head.append(f'<link href="{self.url()}" rel="alternate\tcanonical">')
        body = "".join(self.fill(BODY_PARTS, self.randrange(12)))
        html = f"<!DOCTYPE html><html><head>{''.join(head)}</head><body>{body}</body></HTML>"
        return html[: self.choice([0, 150, 400])] if self.random() < 0.1 else html

    def result_page(self, active_page, first_href=None, advance_probability=0.9):
        hrefs = [first_href] if first_href else []
        hrefs += self.fill(HREFS, self.randrange(5))
        links = "".join(f'<li><a href="{href}">место</a>' for href in hrefs)
        next_page_controls = [
            '<a class="x _12164l30"><b>{next}</b></a>',
            "{grey}{live}{grey}",
            "{live}",
        ]
        last_page_controls = [
            "{live}{grey}",
            '<i class="_n5hmn94 _7q94tr"/>',
            "<b class=_12164l30>{next}",
            "",
        ]
        controls = self.choice(
            next_page_controls
            if self.random() < advance_probability
            else last_page_controls
        ).format(
            next=active_page + 1,
            live='<i class="_n5hmn94"></i>',
            grey="<i class=_7q94tr></i>",
        )
        pager = f'<div class="_1x4k6z7"><b class="_l934xo5"> {active_page} </b>{controls}</div>'
        return f'<!-- <a href="/firm/1"> --><ul>{links}</ul>{pager}<i class="_n5hmn94">'

    def crawls(self):
        for kind, crawl_ids in CRAWL_IDS_BY_KIND.items():
            for crawl_id in crawl_ids:
                shared_search_ids = (
                    [] if crawl_id in HALF_OVERLAP_PLACES else [1, 1, 1, 1, 2, 2, 3]
                )
                yield {
                    "crawl_id": crawl_id,
                    "search_id": self.choice([*shared_search_ids, crawl_id + 10]),
                    "city_id": self.choice([1, 1, 1, 2, 2, 8]),
                    "kind": kind,
                    "base_url": "https://zorvia.example/t/search/еда",
                    "started_at": self.time(),
                }

    def listing_pages(self):
        edge_case_pages = {
            1: [self.result_page(n, f"/t/firm/{n % 9}", 1) for n in range(800)],
            2: [
                self.result_page(n, f"/t/firm/{place_id}", 1)
                for n, place_id in enumerate("1222234")
            ],
            3: [self.result_page(1, "/t/firm/5", 1) for _ in range(5)],
            4: [
                None,
                "",
                '<b class="_l934xo5">1234567890</b>',
                '<a class="_1x4k6z7x">',
            ],
        }
        for crawl_id, place_ids in HALF_OVERLAP_PLACES.items():
            edge_case_pages[crawl_id] = [
                f'<a href="/t/firm/{place_id}">' for place_id in place_ids
            ]
        urls = ["https://zorvia.example/t/search/x?p=1#top"] * 4 + [
            "https://zorvia.example",
            "t/x",
        ]
        for crawl_id in [
            *CRAWL_IDS_BY_KIND["list"][:-1],
            *CRAWL_IDS_BY_KIND["collect"][:-1],
            UNKNOWN_CRAWL_ID,
        ]:
            default_pages = [self.result_page(n) for n in range(self.randrange(3, 9))]
            page_no = 0
            for html in edge_case_pages.get(crawl_id, default_pages):
                page_no += self.choice([1, 1, 1, 3])
                yield {
                    "crawl_id": crawl_id,
                    "page_no": page_no,
                    "url": (
                        urls[0] if crawl_id in edge_case_pages else self.choice(urls)
                    ),
                    "html": html,
                    "captured_at": self.time(),
                }

    def probe_pages(self):
        suffixes = [
            *(f"/page/{n}" for n in range(23)),
            *(f"?p={n}" for n in range(6)),
            "/page/01",
        ]
        for crawl_id in [*CRAWL_IDS_BY_KIND["probe"][:-1], UNKNOWN_CRAWL_ID]:
            for suffix in suffixes:
                html = self.result_page(1, "/firm/1" if crawl_id == 50 else None)
                yield {
                    "crawl_id": crawl_id,
                    "url": f"https://zorvia.example/t/search/еда{suffix}",
                    "html": None if crawl_id != 50 and self.random() < 0.15 else html,
                    "captured_at": self.time(),
                }

    def url_lines(self):
        templates = ["{n}. {url}"] * 14 + [
            f" 00{{n}}.{NBSP}\t{{url}}{NBSP}",
            "{n}.\n{url}",
            "{n}. {url}\nx",
            "{n}. not a url. really",
            "12345. {url}",
            f"{OVERFLOW_NUMBER}. {{url}}",
            "{n}.{url}",
            "-{n}. {url}",
            "{n}) {url}",
            "{n}. ",
            f" {NBSP}",
        ]
        for crawl_id in [
            *CRAWL_IDS_BY_KIND["download"][:-1],
            *CRAWL_IDS_BY_KIND["saved"],
            UNKNOWN_CRAWL_ID,
        ]:
            for line_no in range(0, 120 if crawl_id == 30 else 40, 2):
                text = self.choice(templates).format(
                    n=self.randrange(16), url=self.url()
                )
                yield {"crawl_id": crawl_id, "line_no": line_no, "line_text": text}

    def fetch_log(self):
        failures = [
            {"http_status": 403, "body": "<h1>Стоп</h1>"},
            {"http_status": 503, "error": ""},
            {"http_status": 404, "body": ""},
            {"http_status": 200},
            {"http_status": 204, "body": ""},
            {"http_status": 200, "body": "x", "error_kind": "other"},
            {"http_status": 429, "error_kind": "timeout", "error": "timed out"},
            {"error_kind": "connection", "error": "🔌 обрыв " * 20},
            {"body": "<h1>no status</h1>"},
        ]
        crawl_ids = [30] * 4 + [
            *CRAWL_IDS_BY_KIND["download"],
            *CRAWL_IDS_BY_KIND["collect"],
            UNKNOWN_CRAWL_ID,
        ]
        for fetch_id in range(700):
            url = self.url()
            if self.random() < 0.25:
                response = {
                    "client": "browser",
                    "body": self.choice([None, *[self.page()] * 3]),
                }
            elif self.random() < 0.5:
                response = {"client": "http", "http_status": 200, "body": self.page()}
            else:
                response = {"client": "http", **self.choice(failures)}
            log_entry = response | {
                "fetch_id": fetch_id,
                "crawl_id": self.choice(crawl_ids),
                "url": url,
                "final_url": (
                    self.url() if self.random() < 0.06 else self.choice([url, None])
                ),
                "fetched_at": timestamp_at(
                    minutes=5 * self.randrange(-8, 9), microseconds=self.randrange(2)
                ),
                "logged_at": self.time(),
            }
            gone_response = {
                "client": "http",
                "http_status": 410,
                "fetched_at": timestamp_at(minutes=40),
            }
            yield log_entry | gone_response if fetch_id % 100 == 99 else log_entry

    def page_files(self):
        invalid_filenames = [
            "cafe_00012.html",
            "Cafe_0001.html",
            "cafe_0001.html\n",
            f"cafe_{OVERFLOW_NUMBER}.html",
        ]
        file_id = 0
        for crawl_id in [*CRAWL_IDS_BY_KIND["saved"][:-1], UNKNOWN_CRAWL_ID]:
            count = 120 if crawl_id == 40 else 20
            numbers = [12345, *self.sample(range(count), count - 4)]
            for filename in [
                *invalid_filenames,
                *(f"cafe_{number:04d}.html" for number in numbers),
            ]:
                unreadable_content = self.choice(
                    [None, b"\xff\xfe", b"<h1>\xed\xa0\x80</h1>", b"\xd0"]
                )
                file_id += 1
                yield {
                    "file_id": file_id,
                    "crawl_id": crawl_id,
                    "filename": filename,
                    "content": (
                        unreadable_content
                        if self.random() < 0.1
                        else self.page().encode()
                    ),
                    "saved_at": self.time(),
                }

    def page_metadata(self):
        yield METADATA_ENTRY | {"crawl_id": 7}
        for crawl_id in [40, 40, 40, 41, 42, 43, 44, 48, UNKNOWN_CRAWL_ID]:
            for _ in range(25):
                number = self.randrange(125 if crawl_id == 40 else 22)
                yield {
                    "crawl_id": crawl_id,
                    "id": self.choice([number] * 5 + [1]),
                    "filename": f"cafe_{number:04d}.html",
                    "url": self.url() + self.choice(["", "", "?stat=1"]),
                    "quick_name": self.choice(["", "Плов"]),
                    "collected_at": self.choice([None, None, self.time()]),
                }

    def metadata_files(self):
        yield {
            "upload_id": 0,
            "crawl_id": 7,
            "json_text": json.dumps([METADATA_ENTRY]),
            "written_at": timestamp_at(),
        }
        for upload_id, text in enumerate(JSON_TEXTS * 2, 1):
            yield {
                "upload_id": upload_id,
                "crawl_id": self.choice([40, 41, 45]),
                "json_text": text,
                "written_at": self.time(),
            }

    def folder_files(self):
        url_lists = ["1. a\r\n\r2. b\n\n", "\ufeff1. a\u2028b\f\x85c", "\n", "", "x\r"]
        url_lists = [
            None,
            "1. еда".encode("cp1251"),
            *(text.encode() for text in url_lists),
        ]
        json_texts = [*filter(None, JSON_TEXTS), "", "\ufeff[]"]
        metadata_contents = [
            None,
            "[]".encode("utf-16"),
            *(text.encode() for text in json_texts),
        ]
        other_paths = [
            "cafe_0001.html",
            ".cafe_0001.html",
            "_a",
            "ALL_URLS.txt",
            "old/all_urls.txt",
        ]
        for index, metadata_content in enumerate(metadata_contents):
            files = {
                "all_urls.txt": url_lists[index % len(url_lists)],
                "metadata.json": metadata_content,
            }
            for path in self.sample(other_paths, 3):
                files[path] = self.choice(
                    [None, b"", b"\xff", *[self.page().encode()] * 3]
                )
            for path, content in files.items():
                file_key = {"crawl_id": 100 + index, "path": path}
                yield file_key | {"content": content, "modified_at": self.time()}
