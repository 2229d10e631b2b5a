"""Generate small random tables with ties, duplicates, nulls, skewed keys and edge-case strings.

All data is synthetic, including the intentionally malformed HTML, JSON, CSV and log lines.
"""

import csv
import io
import json
from datetime import datetime, timedelta
from random import Random

from casario.operators.archive import LAYOUTS
from tests.support import ORIGIN, SEARCH

RUNS = [f"2024-03-{day:02d}T08-00-00" for day in range(1, 8)] + ["x 1/2=%"]
CITIES = ["alfa", "alfa", "Alfa", "évora", "𝔞", "ﬁm"]

# Shortly before daylight saving time (DST) starts in the test session's time zone.
START = datetime(2024, 3, 31, 0, 40)

PRICES = [
    None,
    "",
    " \xa0",
    "0 €",
    "1 €",
    "From 9 €",
    "12,34 €",
    "1.234.567\xa0€",
    "\n 900€/month",
    "1 000 €",
    "１２ €",
]
PRICES += [
    "999,999,999,999 €",
    "1,000,000,000,000 €",
    "0000000000007 €",
    "1234,567 €",
    "100000 $",
]
AREAS = [
    None,
    "",
    "0 m²",
    "85.5 m²",
    "1,400 m²",
    "93\xa0m² built",
    "93 m2",
    "Flat, 70 m²",
]
LOCATIONS = [
    None,
    "",
    ",",
    "Sé",
    "Se\u0301",
    "SÉ",
    "a, b , Sé\xa0",
    "Alto,",
    "São  João",
    "são\xa0joão",
    "a\nb,c",
]
TITLES = [
    None,
    "",
    "T2 Flat for sale in Rua A, 7 B",
    "T123 x for rent , Rua, B, ",
    " for sale in ",
]
TITLES += ["Óptima for rent in , 3", "T1  for sale , a for rent in b,\xa09", "Casa"]
TITLES += ["T0 studio for sale in Largo\n1, c"]
NOTES = [
    None,
    "",
    "Listing updated on 29 February",
    "Listing updated on 31 April",
    "Listing updated on 0 May",
]
NOTES += [
    "Listing updated on 07 April",
    "Listing updated on 31 March",
    "Listing updated on 1 march",
]
NOTES += ["Listing updated on 1 March\n", "Listing updated on 25 December"]
TEXTS = [
    None,
    "",
    " a ",
    'say "hi", \\"',
    "one\r\ntwo\rthree\n",
    "#first",
    "🏠\t\\",
    "null",
    "\ufeffa\x00",
]

HTML_FRAGMENTS = [
    '<span class="main-info__title-main">\xa0T2 &amp; more\n</span>',
    '<SPAN CLASS="x main-info__title-main" hidden></SPAN>',
    '<!-- <span class="info-data-price">9 €</span> -->',
    "<span class=info-data-price><b>1,000</b> &euro;</span>",
    f'<div class="askingPrice price"><i class="preco price">{"🏠" * 60}</i></div>',
    '<span class="info-data-price-old">5 €</span>',
    "<script>var a = '<p class=\"stats-text\">7 m²</p>';</script>",
    "<p>Area <b>90</b> m²</p>",
    "<span>85 m&sup2;</span>",
    '<div class="adCommentsLanguage">CERTIFICADO ENERGÉTICO:\xa0b- Energy Certificate: exempt</div>',
    f'<div class="adCommentsLanguage"><p>{"é🏠" * 97}<br>Energy Rating: A</div>',
    '<div class="adCommentsLanguage">Quiet.</div>',
    "<div>Certificado pending</div>",
    "<div>Certificado Energético: <b>C+</b></div>",
    "<div>Energy Rating: D</div>",
    '<div class="details-property_features"> </div>',
    '<ul class="details-property_features"><li>Penthouse<li>lift2 bathrooms<li>1200 m² 1990</ul>',
    '<div class="info-features">T3 99999999999 wc 2\xa0baths Brand new home 2029</div>',
    '<div class="details-property">3 Quartos 1 casa de banho, village, to renovate 1900</div>',
    '<p class="stats-text">Listing updated on 3 May<p class="stats-text">Seen</p>',
    '<div class="professional-name"><div><span class="name"> Agência </span></div></div>',
    '<span class="name">Guest</span></span></div>',
]


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows)
    return rows


def _random_market(rng: Random) -> dict:
    return {
        "operation": rng.choice(["sale", "sale", "rent", "Sale"]),
        "property_type": rng.choice(["homes", "homes", "homes", "land"]),
        "city": rng.choice(CITIES),
    }


def _generate_bronze_listings(rng: Random) -> list[dict]:
    def sample_value(default, edge_cases):
        return default if rng.random() < 0.8 else rng.choice(edge_cases)

    rows = {}
    for listing_id in [
        *map(str, range(1, 400)),
        *["7"] * 150,
        "007",
        "imovel",
        "12\n",
        "١٢",
        "",
    ]:
        market = SEARCH if rng.random() < 0.5 else _random_market(rng)
        price = rng.randrange(100, 160) * 1000
        area = rng.randrange(50, 80)
        first_run = rng.randrange(len(RUNS))
        for run in range(
            first_run, min(first_run + rng.choice([1, 1, 2, 6]), len(RUNS))
        ):
            if rng.random() < 0.15:
                continue
            price = sample_value(
                price, [price * 2, price // 2, price - 3000, price * 2 + 1]
            )
            scraped_at = START + timedelta(
                days=sample_value(7 * run, [-60, 70]), seconds=rng.randrange(4) * 900.5
            )
            scraped_at += timedelta(
                minutes=rng.randrange(300) if listing_id == "7" else 0
            )
            rows[listing_id, scraped_at] = {
                "run_id": RUNS[run],
                "listing_id": listing_id,
                "url": sample_value(
                    f"{ORIGIN}/en/imovel/{listing_id}/", ["shared", "Shared"]
                ),
                "scraped_at": scraped_at,
                **sample_value(market, [market, _random_market(rng)]),
                "title": sample_value("T2 flat for sale in Rua Nova, 1", TITLES),
                "price": sample_value(f"{price:,} €", PRICES),
                "area": sample_value(f"{area} m²", AREAS),
                "bedrooms": sample_value(2, [None, 0, 2_000_000_000]),
                "bathrooms": sample_value(1, [None, 0]),
                "location": sample_value("Centro, Sé", LOCATIONS),
                "description": rng.choice(TEXTS),
                "property_type_detail": rng.choice([None, "flat", "house"]),
                "update_date": rng.choice(NOTES),
                "agency": rng.choice(
                    [None, " ", "ÁGORA", "ágora ", "agora", "a b", "a  b"]
                ),
                "energy_certificate": rng.choice([None, "", "A+"]),
            }
    return _with_duplicates(rng, list(rows.values()))


def _random_href(rng: Random) -> str:
    path = (
        f"/en/{rng.choice(['imovel', 'imovel', 'empreendimento'])}/{rng.randrange(40)}/"
    )
    variants = [
        path,
        ORIGIN + path,
        f"//listings.example{path}",
        path[:-1],
        f"{path}?a=1&b=2",
        "advert-é",
    ]
    return rng.choice([*variants, "/en/imovel/7/", "/en/imovel/7/", "/en/imovel/7/"])


def _to_absolute_url(href: str) -> str:
    return (
        "https:" + href
        if href.startswith("//")
        else ORIGIN + href if href.startswith("/") else href
    )


def _random_result_html(rng: Random, next_href: str) -> str:
    card_templates = [
        '<article class="item"><a class="item-link" href="{}">Home</a><a class="item-link" href="/2">2</a></article>',
        "<ARTICLE CLASS='wide item'><a href=/p><img></a><div><A class=item-link HREF='{}'>Home</A></div>"
        f"<i class=item-price>{rng.choice(['1,000 €', '900 €', 'ask'])}</i></ARTICLE>",
        '<article class="item"><a class="item-link">none</a><a class="item-link" href="{}">Home</a></article>',
        '<article class="item-banner"><a class="item-link" href="{}">Advert</a></article>',
        '<article class="item"></article>',
    ]
    pagination_templates = [
        '<ul><li class="next"><a href="{}">on</a><li><a href="/other">Next</a></ul>',
        '<ul><li class="next"><a href=""></a></li></ul><a class="btn icon-arrow-right-after" href="{}"></a>',
        '<ul><li class="next"><li><a href="/other"><b>Next</b></a><a href="{}">Página Seguinte</a></ul>',
    ]
    cards = rng.choices(card_templates, [6, 3, 1, 1, 1], k=rng.randrange(6))
    body = "".join(
        card.format(_random_href(rng).replace("&", "&amp;")) for card in cards
    )
    return body + (
        rng.choice(pagination_templates).format(next_href) if next_href else ""
    )


def _generate_captures(rng: Random, pages: list[dict]) -> list[dict]:
    ids = rng.sample(range(-5, 10 * len(pages)), len(pages))
    offsets = [
        rng.randrange(40) * 300 + rng.choice([0, 0, 0, 1e-6, 7.999999, 8])
        for _ in pages
    ]
    timestamps = [START + timedelta(seconds=offset) for offset in offsets]
    rows = [
        page | {"capture_id": capture_id, "fetched_at": ts}
        for page, capture_id, ts in zip(pages, ids, timestamps)
    ]
    return _with_duplicates(rng, rows)


def _generate_result_pages(rng: Random) -> list[dict]:
    pages = []
    for _ in range(130):
        html = _random_result_html(
            rng, rng.choice([f"/s/{rng.randrange(24)}"] * 5 + [""])
        )
        url = rng.choice(
            [f"{ORIGIN}/s/{rng.randrange(24)}"] * 6
            + [f"{ORIGIN}/en/venda-apartamento/lisboa/"]
        )
        pages.append(
            {
                "run_id": rng.choice(RUNS[-3:]),
                "url": url,
                "html": rng.choice([html] * 8 + [None, ""]),
            }
        )
    pagination_chains = [
        ("long", 104, ""),
        ("full", 100, ""),
        ("ring", 100, "/ring/50"),
        ("cut", 100, "/x"),
    ]
    for name, length, last_href in pagination_chains:
        hrefs = [f"/{name}/{page_number}" for page_number in range(length)]
        for href, next_href in zip(hrefs, [*hrefs[1:], last_href]):
            pages.append(
                {
                    "run_id": RUNS[-2],
                    "url": ORIGIN + href,
                    "html": _random_result_html(rng, next_href),
                }
            )
    return _generate_captures(rng, pages)


def _random_listing_html(rng: Random) -> str:
    title = rng.choice(
        ["", "<title> A &amp; <b> </title>", "<title>Flat, 70 m²</title>"]
    )
    body = "".join(rng.sample(HTML_FRAGMENTS, rng.randrange(12)))
    return rng.choice(
        [f"<html><head>{title}</head><body><h1>\nHome </h1>{body}</body></html>", body]
    )


def _generate_site_configs(rng: Random) -> list[dict]:
    invalid_contents = [
        None,
        "",
        "null",
        "[1]",
        '["a", null]',
        '["a",]',
        "['a']",
        '["a"] x',
        '[["a"]]',
        '"a"',
        '["a\nb"]',
    ]
    invalid_contents += [
        '{"cities": null}',
        '{"cities": {"a": 1}}',
        '{"cities": ["a"]}',
        '{"cities": {"a": "b"}',
        "[{}]",
    ]
    valid_contents = {
        "operations.json": ['["sale", "rent", "sale"]', '\n[ "venda" ]\r\n', "[]"],
        "property_types.json": ['["apartamento", "homes"]', '["apartments", ""]'],
        "cities.json": [
            '["lisboa", "lisbon", "\\u00e9vora \\"%s\\""]',
            '["lisbon", "sale"]',
        ],
        "url_mapping.json": [
            json.dumps(
                {
                    "operations": {"sale": "venda", "rent": "venda"},
                    "cities": {"lisbon": "lisboa"},
                },
                indent=2,
            ),
            '{"cities": {"lisboa": "x"}, "cities": {"lisbon": "y", "lisbon": "a/b"}, "other": {"homes": ""}}',
            "{}",
        ],
        "Cities.json": ['["stray"]'],
    }
    return [
        {
            "profile": f"p{n}",
            "file_name": name,
            "content": rng.choice(contents if rng.random() < 0.8 else invalid_contents),
        }
        for n in range(70)
        for name, contents in valid_contents.items()
        if rng.random() < 0.95
    ]


def _generate_bronze_files(rng: Random) -> list[dict]:
    timestamps = [
        "2024-03-31T01:30:00",
        "2024-01-02T03:04:05.5",
        "2024-01-02T03:04:05.123456",
    ] * 6
    timestamps += [
        "",
        "2023-02-29T00:00:00",
        "2024-01-02 03:04:05",
        "2024-01-02T24:00:00",
        "2024-01-02T03:04:05.1234567",
    ]
    numbers = ["", "3", "007", "999999999"] * 9 + [
        "1000000000",
        "-1",
        " 2",
        "2\n",
        "T2",
    ]
    column_values = {"listing_id": ["7", "12", "x", ""], "scraped_at": timestamps}
    column_values |= dict.fromkeys(
        ("bedrooms", "bathrooms", "completion_year"), numbers
    )
    headers = [*LAYOUTS.values(), [*LAYOUTS[17], ""], list("abcde"), ["a"]]
    files = []
    for file_index in range(60):
        buffer = io.StringIO()
        line_terminator = rng.choice(["\n", "\r\n"])
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(buffer, lineterminator=line_terminator, quoting=quoting)
        writer.writerows([[]] * rng.randrange(2) + [rng.choice(headers)])
        for _ in range(rng.randrange(8)):
            record = [
                rng.choice(column_values.get(name, TEXTS))
                for name in rng.choice(list(LAYOUTS.values()))
            ]
            writer.writerows(
                [rng.choice([record] * 8 + [record[:9], [], [""]])]
                * rng.choice([1, 1, 2])
            )
        content = buffer.getvalue()
        truncated = content[: max(0, len(content) - rng.randrange(12))].rstrip("\r")
        folder = rng.choice(
            [f"run_{RUNS[0]}", f"run_{RUNS[1]}", "run_a/old", "rerun_b"]
        )
        content = rng.choice(
            [content, content, truncated, truncated, content + '5" pipe,"a"b"c,d', ""]
        )
        files.append(
            {"file_path": f"data/{folder}/{file_index}.csv", "content": content}
        )
    return files


def _generate_scraper_logs(rng: Random) -> list[dict]:
    messages = [
        "Logger setup completed for a",
        "CSV created: x/run_1//run_2/a.csv",
        "CSV created: x/run_",
    ]
    messages += [
        "CSV file closed",
        "CSV created: /run_/",
        "",
        "a - b - c ",
        "csv created: x",
    ]
    messages += [
        "CSV created:  data\\run_a//old/{}.csv ",
        "CSV created: data/rerun_b/{}.csv",
        "CSV created: ",
    ]
    messages += ["Logger setup completed", "CSV file closed"]
    malformed_lines = [
        "",
        "  a/b",
        "2024-03-31 01:",
        "2023-02-29 00:00:00,000 - a - INFO - x",
    ]
    malformed_lines += ["2024-01-01 00:00:00,000 - a b - c - d"]
    rows = []
    for path, line_count in (("big.log", 400), ("small.log", 30), ("one.log", 1)):
        for line_no in rng.sample(range(1, 2_000_000), line_count):
            logged_at = START + timedelta(milliseconds=rng.randrange(9_000_000))
            timestamp = logged_at.isoformat(" ", "milliseconds").replace(".", ",")
            record = f"{timestamp} - crawler - {rng.choice(['INFO', 'ERROR', 'error'])} - {rng.choice(messages)}"
            record = record.format(line_no % 60)
            rows.append(
                {
                    "log_path": path,
                    "line_no": line_no,
                    "line": rng.choice([record] * 9 + malformed_lines),
                }
            )
    return _with_duplicates(rng, rows)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    detail_pages = [
        {
            "run_id": rng.choice(RUNS[-4:]),
            "url": _to_absolute_url(_random_href(rng)),
            **_random_market(rng),
        }
        | {"html": _random_listing_html(rng) if rng.random() < 0.7 else None}
        for _ in range(700)
    ]
    start_pages = [
        (rng.choice(RUNS[-3:]), f"/s/{rng.randrange(26)}") for _ in range(50)
    ]
    start_pages += [
        (RUNS[-2], path)
        for path in ("/long/0", "/long/30", "/full/0", "/ring/0", "/cut/0")
    ]
    start_pages += [(RUNS[0], "/s/1")]
    targets = [
        {"run_id": run, "search_url": ORIGIN + path, **_random_market(rng)}
        for run, path in start_pages
    ]
    seen_links = [
        {"run_id": rng.choice(RUNS[-2:]), "url": _to_absolute_url(_random_href(rng))}
        for _ in range(80)
    ]
    path_templates = [
        "a/run_1/sale/homes/alfa/listings/{}.html",
        "run_2\\rent/land\\é\\listings\\{}.html",
    ]
    path_templates += [
        "run_/a/b/c/listings/{}.html",
        "a/rerun_1/a/b/c/listings/{}.html",
    ]
    path_templates += [
        "run_1/a/b/c/listings/{}.HTML",
        "run_1/a/b/c/listings/{}.html.html",
    ]
    urls = [
        None,
        "no-scheme/x",
        "HTTP://Host",
        "https://a.example?x=/y",
        "ftp://a.example:21/b://c",
        "://#",
    ]
    menu = '<ul><li><a href="/a">a</a><li>none<li><a href="//b/c">b</a>'
    menu += '<ul><li><a href=" d">d</a></ul><li><a href=""></a></ul>'
    advert = f'<div class="ad">{"ad " * 30}</div>'
    articles = [
        None,
        "",
        f"{menu}{advert}<article><h1> </h1>{'é' * 201}</article><footer>End",
    ]
    return {
        "crawl_runs": [
            {"run_id": run, "started_at": START} for run in RUNS if run != RUNS[-3]
        ],
        "site_configs": _generate_site_configs(rng),
        "search_targets": _with_duplicates(rng, targets),
        "result_pages": _generate_result_pages(rng),
        "detail_pages": _generate_captures(rng, detail_pages),
        "seen_links": _with_duplicates(rng, seen_links),
        "saved_pages": [
            {
                "file_path": rng.choice(path_templates).format(n),
                "url": rng.choice(urls),
                "html": _random_listing_html(rng),
            }
            for n in range(40)
        ],
        "bronze_files": _generate_bronze_files(rng),
        "bronze_listings": _generate_bronze_listings(rng),
        "scraper_logs": _generate_scraper_logs(rng),
        "pages": [
            {"page_id": n, "url": urls[n % 6], "html": articles[n // 6]}
            for n in range(18)
        ],
    }
