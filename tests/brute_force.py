"""Row-by-row Python reference implementations of the HTML, JSON and CSV queries. Each takes a data directory."""

import csv
import hashlib
import io
import json
import re
import tempfile
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from functools import cache
from html import escape
from itertools import pairwise, product
from operator import itemgetter
from pathlib import Path

from casario.schemas import BRONZE_SCHEMA
from casario.site import PORTAL
from tests.plain_html import parse
from tests.support import ORIGIN, run_reference_sql, table_rows, write_tables

FIELD_SELECTORS = {
    "title": ".main-info__title-main",
    "price": ".info-data-price",
    "location": ".main-info__title-minor",
    "description": ".adCommentsLanguage",
    "update_date": ".stats-text",
    "agency": ".professional-name .name",
}
FEATURE_BLOCK_SELECTORS = (
    ".details-property_features",
    ".info-features",
    ".details-property",
)
PRICE_PROBE_SELECTORS = ("[class*='price']", "[class*='Price']", ".price", ".preco")
PROPERTY_TYPES = ("terraced house", "apartment", "studio", "villa", "house", "flat")
PROPERTY_CONDITIONS = (
    "new build",
    "new construction",
    "renovated",
    "to renovate",
    "new home",
    "brand new",
)
ENERGY_LABELS = (
    "Energy Rating",
    "Energy Certificate",
    "Energy certification",
    "Certificado Energético",
    "Classificação Energética",
)
MARKET_KEYS = ("operation", "property_type", "city")
capture_order_key = itemgetter("fetched_at", "capture_id")
page_key = itemgetter("run_id", "url")


def group_rows(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[itemgetter(*keys)(row)].append(row)
    return groups


def attempts(data_dir, table):
    return sorted(
        {row["capture_id"]: row for row in table_rows(data_dir, table)}.values(),
        key=capture_order_key,
    )


def successful_captures(data_dir, table):
    return [row for row in attempts(data_dir, table) if row["html"] is not None]


@cache
def standing(data_dir, table):
    return {page_key(row): row for row in successful_captures(data_dir, table)}


def shorten(text):
    return text if len(text) <= 200 else f"{text[:200]}..."


def resolve_url(href, origin=ORIGIN):
    if not origin or not href.startswith("/"):
        return href
    return (
        f"{origin.partition('://')[0]}:{href}"
        if href.startswith("//")
        else origin + href
    )


def first(values):
    return next((value for value in values if value), None)


def match_count(text, *patterns):
    match = first(
        re.search(pattern.replace("N ", r"N\s*").replace("N", "([0-9]+)"), text)
        for pattern in patterns
    )
    return int(match[1]) if match and int(match[1]) < 2**31 else None


def match_energy_grade(text):
    match = first(
        re.search(rf"(?i:{label}):\s*([A-Za-z][-+]?)", text) for label in ENERGY_LABELS
    )
    return match and match[1]


def listing_id_from_url(url):
    return (
        url.rsplit("/", 2)[-2]
        if "/" in url
        else "temp_" + hashlib.md5(url.encode()).hexdigest()
    )


def extract_listing_row(capture):
    page = parse(capture["html"])
    row = capture | {
        name: page.first_text(css) for name, css in FIELD_SELECTORS.items()
    }
    description = shorten(row["description"])
    text = page.first_text(*FEATURE_BLOCK_SELECTORS).lower()
    energy_nodes = (
        page.mentioning("Energy Rating", "Certificado") if description else []
    )
    grades = {
        "description": match_energy_grade(description),
        "page": first(match_energy_grade(node.text) for node in energy_nodes),
    }
    year = int(first(re.findall("[0-9]{4}", text)) or 0)
    return row | {
        "listing_id": listing_id_from_url(capture["url"]),
        "scraped_at": capture["fetched_at"],
        "area": first(node.text.strip() for node in page.mentioning("m²")) or "",
        "full_description": row["description"],
        "description": description,
        "feature_text": text,
        "bedrooms": match_count(text, "N bedroom", "N quarto", "tN", "N room", "N hab"),
        "bathrooms": match_count(
            text, "N bathroom", "N banho", "N casa de banho", "N wc", "N bath"
        ),
        "property_type_detail": first(
            keyword for keyword in PROPERTY_TYPES if keyword in text
        ),
        "status": first(keyword for keyword in PROPERTY_CONDITIONS if keyword in text),
        "completion_year": year if year in range(1901, 2030) else None,
        "energy_certificate": first(grades.values()),
        "source": first(source for source, grade in grades.items() if grade),
    }


@cache
def extract_listings(data_dir):
    return [
        extract_listing_row(capture)
        for capture in successful_captures(data_dir, "detail_pages")
    ]


def capture_outcomes(data_dir):
    return [
        row | {"is_loaded": row["html"] is not None}
        for row in attempts(data_dir, "detail_pages")
    ]


def find_elements_by_text(data_dir):
    for row in successful_captures(data_dir, "detail_pages"):
        for match_num, node in enumerate(
            parse(row["html"]).mentioning("m²", "Energy Rating", "Certificado"), 1
        ):
            yield row | {
                "match_num": match_num,
                "tag": node.tag,
                "text": node.text.strip(),
            }


def probe_price_selectors(data_dir):
    for row, css in product(
        successful_captures(data_dir, "detail_pages"), PRICE_PROBE_SELECTORS
    ):
        page = parse(row["html"])
        if texts := [node.text.strip()[:50] for node in page.select(css)]:
            samples = dict(zip(("first_text", "second_text"), [*texts, None]))
            yield row | samples | {
                "selector": css,
                "page_title": page.first_text("title"),
                "matches": len(texts),
            }


def markup_changes(data_dir):
    captures = [
        *standing(data_dir, "detail_pages").values(),
        *standing(data_dir, "redesigned_pages").values(),
    ]
    captures.sort(key=lambda row: (row["fetched_at"], row["capture_id"]))
    shares = {}
    for run_id, rows in group_rows(
        {(row["run_id"], row["url"]): row for row in captures}.values(), "run_id"
    ).items():
        page_classes = (
            [
                node.attributes.get("class") or ""
                for node in parse(row["html"]).descendants()
            ]
            for row in rows
        )
        counts = Counter(
            name for classes in page_classes for name in set(" ".join(classes).split())
        )
        shares[run_id] = {name: count / len(rows) for name, count in counts.items()}
    fields = [*PORTAL.fields.values(), PORTAL.feature_text]
    selectors = " ".join(
        selection.css for field in fields for selection in field.selections
    ).split()
    for previous_run_id, run_id in pairwise(sorted(shares)):
        for name in shares[previous_run_id].keys() | shares[run_id].keys():
            old = shares[previous_run_id].get(name, 0.0)
            new = shares[run_id].get(name, 0.0)
            change = (
                "appeared"
                if not old
                else "vanished" if not new else "rose" if new > old else "fell"
            )
            row = {
                "run_id": run_id,
                "previous_run_id": previous_run_id,
                "class_name": name,
                "change": change,
            }
            if abs(new - old) >= 0.05:
                yield row | {
                    "share_before": old,
                    "share": new,
                    "is_selected": f".{name}" in selectors,
                }


def feature_phrases(data_dir):
    def is_parseable(item):
        row = extract_listing_row(
            pages[0] | {"html": f"<div class=info-features>{escape(item)}"}
        )
        feature_columns = (
            "bedrooms",
            "bathrooms",
            "property_type_detail",
            "completion_year",
            "status",
        )
        return any(row[name] is not None for name in feature_columns)

    pages = list(standing(data_dir, "detail_pages").values())
    phrases = defaultdict(list)
    for node in (
        node
        for page in pages
        for node in parse(page["html"]).select(".details-property_features li")
    ):
        if item := " ".join(node.text.lower().split()):
            phrases[re.sub("[0-9]+", "#", item)].append(item)
    for phrase, items in phrases.items():
        parsed_count = sum(
            count for item, count in Counter(items).items() if is_parseable(item)
        )
        yield {
            "phrase": phrase,
            "items": len(items),
            "understood": parsed_count,
            "example": min(items),
        }


def selector_coverage(data_dir):
    for run_id, rows in group_rows(
        standing(data_dir, "detail_pages").values(), "run_id"
    ).items():
        for css in (*FIELD_SELECTORS.values(), *FEATURE_BLOCK_SELECTORS):
            texts = [
                node.text.strip()
                for row in rows
                for node in parse(row["html"]).select(css)[:1]
            ]
            counts = {
                "pages": len(rows),
                "matched": len(texts),
                "with_text": sum(map(bool, texts)),
            }
            yield counts | {
                "run_id": run_id,
                "selector": css,
                "coverage": counts["with_text"] / len(rows),
            }


def soft_failures(data_dir):
    for rows in group_rows(extract_listings(data_dir), "run_id", "url").values():
        valid_capture_ids = [None] + [
            row["capture_id"] for row in rows if row["title"] or row["price"]
        ]
        if valid_capture_ids[-1] != rows[-1]["capture_id"]:
            notice = parse(rows[-1]["html"]).first_text("h1", "title")
            yield rows[-1] | {
                "notice": notice,
                "last_good_capture_id": valid_capture_ids[-1],
            }


def parse_euros(text):
    match = re.match(r"([0-9]+|[0-9]{1,3}([,. \xa0][0-9]{3})+)\s*€", text)
    return match and int(re.sub("[^0-9]", "", match[1])) or None


def card_price_checks(data_dir):
    cards = defaultdict(list)
    for link in listing_links(data_dir):
        if price := parse_euros(
            parse(link["html"])
            .select("article.item")[link["position"]]
            .first_text(".item-price")
        ):
            cards[page_key(link)].append((link["fetched_at"], -price))
    for key, page in standing(data_dir, "detail_pages").items():
        page_price = parse_euros(extract_listing_row(page)["price"])
        if key in cards and (card_price := -max(cards[key])[1]) != page_price:
            finding = "different" if page_price else "missing"
            yield page | {
                "finding": finding,
                "card_price_eur": card_price,
                "page_price_eur": page_price,
            }


def other_site_fields(data_dir):
    for row in table_rows(data_dir, "pages"):
        get_text = parse(row["html"]).first_text
        texts = (
            get_text("title"),
            get_text("article h1", "title", "footer"),
            get_text("div.ad")[:50],
            shorten(get_text("article")),
        )
        yield row | dict(zip(("title", "heading", "advert", "summary"), texts))


def extract_card_hrefs(html, card="article.item", link_selector="a.item-link"):
    return [
        first(a.attributes.get("href") for a in node.select(link_selector)[:1])
        for node in parse(html).select(card)
    ]


def other_site_links(data_dir):
    for row in table_rows(data_dir, "pages"):
        scheme, separator, rest = (row["url"] or "").partition("://")
        origin = separator and scheme + separator + re.split("[/?#]", rest)[0]
        for position, href in enumerate(extract_card_hrefs(row["html"], "li", "a")):
            if href:
                yield row | {
                    "position": position,
                    "href": href,
                    "link_url": resolve_url(href, origin),
                }


def index_saved_pages(data_dir):
    for row in table_rows(data_dir, "saved_pages"):
        run_dir, *market, folder, file_name = (
            [""] * 6 + re.split(r"[/\\]", row["file_path"])
        )[-6:]
        parts = dict(
            zip(
                ("run_id", *MARKET_KEYS, "listing_id"),
                (run_dir[4:], *market, file_name[:-5]),
            )
        )
        if (
            run_dir[:4] == "run_"
            and folder == "listings"
            and file_name[-5:] == ".html"
            and all(parts.values())
        ):
            texts = [
                "".join(node.text for node in parse(row["html"]).select(tag)[:1])
                for tag in ("title", "h1")
            ]
            yield row | parts | {"title_tag": texts[0], "h1_text": texts[1]}


def iter_page_links(page):
    for position, href in enumerate(extract_card_hrefs(page["html"])):
        if href:
            url = resolve_url(href)
            type_flags = {
                "is_regular": "/imovel/" in url,
                "is_development": "/empreendimento/" in url,
            }
            yield page | type_flags | {
                "page_url": page["url"],
                "position": position,
                "href": href,
                "url": url,
            }


def resolved_hrefs(data_dir):
    links = [
        link
        for page in successful_captures(data_dir, "result_pages")
        for link in iter_page_links(page)
    ]
    return {
        link["href"]: link | {"listing_id": listing_id_from_url(link["url"])}
        for link in links
    }.values()


def listing_links(data_dir):
    return [
        link
        for page in standing(data_dir, "result_pages").values()
        for link in iter_page_links(page)
    ]


def first_links_per_page(data_dir):
    pages = standing(data_dir, "result_pages").values()
    return [
        link | {"link_num": link_num}
        for page in pages
        for link_num, link in zip((1, 2), iter_page_links(page))
    ]


def with_next_link(capture):
    page = parse(capture["html"])
    text_matches = [
        node for node in page.mentioning("Next", "Seguinte") if node.tag == "a"
    ]
    for rule_num, nodes in enumerate(
        (
            page.select("li.next a"),
            page.select("a.icon-arrow-right-after"),
            text_matches,
        ),
        1,
    ):
        if nodes and (href := nodes[0].attributes.get("href")):
            return capture | {
                "page_url": capture["url"],
                "next_url": resolve_url(href),
                "rule_num": rule_num,
            }
    return capture | {"page_url": capture["url"], "next_url": None, "rule_num": None}


def next_page_links(data_dir):
    return map(with_next_link, standing(data_dir, "result_pages").values())


@cache
def walks(data_dir):
    pages = {page_key(page): page for page in next_page_links(data_dir)}
    visits_by_search = {}
    for run_id, search_url in sorted(
        group_rows(table_rows(data_dir, "search_targets"), "run_id", "search_url")
    ):
        visited, url = {}, search_url
        while (run_id, url) in pages and url not in visited and len(visited) < 100:
            visited[url] = pages[run_id, url] | {
                "search_url": search_url,
                "page_num": len(visited) + 1,
            }
            url = visited[url]["next_url"]
        visits_by_search[run_id, search_url] = list(visited.values())
    return visits_by_search


def walk_pagination(data_dir):
    return [visit for visits in walks(data_dir).values() for visit in visits]


def pagination_outcomes(data_dir):
    for (run_id, search_url), visits in walks(data_dir).items():
        last_page = visits[-1] if visits else defaultdict(lambda: None)
        stop_conditions = {
            "not_started": not visits,
            "end": last_page["next_url"] is None,
            "loop": any(visit["url"] == last_page["next_url"] for visit in visits),
            "cap": len(visits) == 100,
            "uncaptured": True,
        }
        outcome = {
            "pages": len(visits),
            "last_page_url": last_page["url"],
            "stop_reason": first(filter(stop_conditions.get, stop_conditions)),
        }
        yield outcome | {"run_id": run_id, "search_url": search_url}


@cache
def discovered_links(data_dir):
    link_groups = group_rows(
        (
            link
            for visit in walk_pagination(data_dir)
            for link in iter_page_links(visit)
        ),
        "run_id",
        "url",
    )
    return [
        rows[0]
        | {"occurrences": len(rows), "searches": len(group_rows(rows, "search_url"))}
        for rows in link_groups.values()
    ]


def failed_links(data_dir):
    attempts_by_page = group_rows(attempts(data_dir, "detail_pages"), "run_id", "url")
    for link in discovered_links(data_dir):
        if page_key(link) not in standing(data_dir, "detail_pages"):
            fetch_times = [
                row["fetched_at"] for row in attempts_by_page[page_key(link)]
            ]
            reason = "load_failed" if fetch_times else "not_captured"
            yield link | {
                "reason": reason,
                "attempts": len(fetch_times),
                "last_attempt_at": max(fetch_times, default=None),
            }


def filter_unseen_rows(data_dir, rows):
    seen = set(map(page_key, table_rows(data_dir, "seen_links")))
    return [row for row in rows if page_key(row) not in seen]


def unseen_links(data_dir):
    return filter_unseen_rows(data_dir, listing_links(data_dir))


def page_link_stats(data_dir):
    scraped_keys = set()
    for visit in walk_pagination(data_dir):
        links = list(iter_page_links(visit))
        new_keys = [
            key
            for key in dict.fromkeys(map(page_key, links))
            if key not in scraped_keys
        ]
        scraped_keys.update(standing(data_dir, "detail_pages").keys() & new_keys)
        type_counts = {
            f"{kind}_links": sum(link[f"is_{kind}"] for link in links)
            for kind in ("regular", "development")
        }
        counts = {
            "cards": len(extract_card_hrefs(visit["html"])),
            "links": len(links),
            "new_links": len(new_keys),
        }
        yield visit | type_counts | counts | {"fresh": new_keys}


def running_progress(data_dir):
    totals = Counter()
    for visit in page_link_stats(data_dir):
        search_key = visit["run_id"], visit["search_url"]
        for index, key in enumerate(visit["fresh"], 1):
            if key in standing(data_dir, "detail_pages"):
                totals[search_key] += 1
                yield visit | {
                    "url": key[1],
                    "link_index": index,
                    "running_total": totals[search_key],
                }


def run_totals(data_dir):
    for run in table_rows(data_dir, "crawl_runs"):
        search_visits = [
            visits
            for (run_id, _), visits in walks(data_dir).items()
            if run_id == run["run_id"]
        ]
        links = {
            page_key(link)
            for visits in search_visits
            for visit in visits
            for link in iter_page_links(visit)
        }
        failed = len(links - standing(data_dir, "detail_pages").keys())
        crawl_counts = {
            "searches": len(search_visits),
            "pages": len(
                {visit["url"] for visits in search_visits for visit in visits}
            ),
        }
        yield run | crawl_counts | {
            "links": len(links),
            "listings": len(links) - failed,
            "failed": failed,
        }


def orphan_captures(data_dir):
    for kind, reachable in (
        ("result", walk_pagination(data_dir)),
        ("detail", discovered_links(data_dir)),
    ):
        pages = group_rows(
            successful_captures(data_dir, f"{kind}_pages"), "run_id", "url"
        )
        for rows in map(pages.get, pages.keys() - set(map(page_key, reachable))):
            yield rows[0] | {
                "kind": kind,
                "captures": len(rows),
                "last_fetched_at": rows[-1]["fetched_at"],
            }


def search_rank_moves(data_dir):
    last_ranking = {}
    for (run_id, search_url), visits in walks(data_dir).items():
        urls = dict.fromkeys(
            link["url"] for visit in visits for link in iter_page_links(visit)
        )
        ranks = {url: rank for rank, url in enumerate(urls, 1)}
        previous_run_id, previous_ranks = last_ranking.get(search_url, (None, {}))
        for url, rank in ranks.items():
            last_ranking[search_url] = run_id, ranks
            rank_change = {
                "previous_rank": previous_ranks.get(url),
                "places_gained": (
                    previous_ranks[url] - rank if url in previous_ranks else None
                ),
            }
            yield visits[0] | rank_change | {
                "url": url,
                "result_rank": rank,
                "previous_run_id": previous_run_id,
            }


def links_with_search(data_dir, targets):
    pages = {page_key(page): page for page in next_page_links(data_dir)}
    links_by_key = {}
    for target in sorted(targets, key=itemgetter("search_url", *MARKET_KEYS)):
        page = pages.get((target["run_id"], target["search_url"]))
        for _ in range(100):
            if page:
                for link in iter_page_links(page):
                    links_by_key.setdefault(
                        (target.get("profile"), *page_key(link)),
                        target | {"url": link["url"]},
                    )
                page = pages.get((page["run_id"], page["next_url"]))
    return links_by_key.values()


def linked_captures(data_dir):
    pages = standing(data_dir, "detail_pages")
    null_capture = {"capture_id": None, "fetched_at": None}
    links = links_with_search(data_dir, table_rows(data_dir, "search_targets"))
    return [pages.get(page_key(link), null_capture) | link for link in links]


def harvested_listing_rows(data_dir, targets):
    rows = {page_key(row): row for row in extract_listings(data_dir)}
    return [
        rows[page_key(link)] | link
        for link in links_with_search(data_dir, targets)
        if page_key(link) in rows
    ]


def harvest_run(data_dir):
    return harvested_listing_rows(data_dir, table_rows(data_dir, "search_targets"))


def resume_harvest(data_dir):
    return filter_unseen_rows(data_dir, harvest_run(data_dir))


def harvest_from_config(data_dir):
    pairs = product(plan_searches(data_dir), table_rows(data_dir, "crawl_runs"))
    return harvested_listing_rows(data_dir, [search | run for search, run in pairs])


def matches_nested_types(value, *types):
    items = value.values() if isinstance(value, dict) else value
    return isinstance(value, types[0]) and (
        len(types) == 1 or all(matches_nested_types(item, *types[1:]) for item in items)
    )


def try_parse_json(text):
    try:
        return json.loads(text or "")
    except ValueError:
        return None


def iter_site_profiles(data_dir):
    sections = ("operations", "property_types", "cities")
    defaults = dict(
        zip(
            sections,
            ({"sale": "venda"}, {"apartments": "apartamento"}, {"lisbon": "lisboa"}),
        )
    )
    for profile, rows in group_rows(
        table_rows(data_dir, "site_configs"), "profile"
    ).items():
        files = {row["file_name"]: try_parse_json(row["content"]) for row in rows}
        lists, slugs = {
            name: files.get(f"{name}.json") for name in sections
        }, files.get("url_mapping.json")
        lists_invalid = not all(
            matches_nested_types(entries, list, str) for entries in lists.values()
        )
        slugs_invalid = not matches_nested_types(slugs, dict, dict, str)
        flags = {
            "profile": profile,
            "default_lists": lists_invalid,
            "default_slugs": slugs_invalid,
        }
        yield flags, defaults if lists_invalid else lists, (
            defaults if slugs_invalid else slugs
        )


def configured_slugs(data_dir):
    for flags, _, slugs in iter_site_profiles(data_dir):
        for name, section in slugs.items():
            yield from (
                flags | {"dimension": name, "value": value, "slug": slug}
                for value, slug in section.items()
            )


def translated_values(data_dir):
    for flags, lists, slugs in iter_site_profiles(data_dir):
        for name, entries in lists.items():
            for position, value in enumerate(entries):
                slug = slugs.get(name, {}).get(value, value)
                yield flags | {
                    "dimension": name,
                    "position": position,
                    "value": value,
                    "slug": slug,
                }


def plan_searches(data_dir):
    for flags, lists, slugs in iter_site_profiles(data_dir):
        for combination in set(product(*lists.values())):
            parts = [
                slugs.get(name, {}).get(value, value)
                for name, value in zip(lists, combination)
            ]
            yield flags | dict(zip(MARKET_KEYS, combination)) | {
                "search_url": ORIGIN + "/en/{}-{}/{}/".format(*parts)
            }


def search_coverage(data_dir):
    attempted = group_rows(attempts(data_dir, "result_pages"), "url")
    loaded = group_rows(successful_captures(data_dir, "result_pages"), "url")
    for search in plan_searches(data_dir):
        attempted_runs, loaded_runs = (
            group_rows(rows[search["search_url"]], "run_id")
            for rows in (attempted, loaded)
        )
        last_run_id = max(loaded_runs, default=None)
        yield search | {
            "runs_tried": len(attempted_runs),
            "runs_loaded": len(loaded_runs),
            "last_loaded_run_id": last_run_id,
        }


def split_csv(file):
    records = [
        record
        for record in csv.reader(io.StringIO(file["content"], newline=""))
        if record
    ]
    return records[0] if records else [], records[1:]


def audit_csv_layouts(data_dir):
    for file in table_rows(data_dir, "bronze_files"):
        header, records = split_csv(file)
        widths = [len(record) for record in records]
        layout_by_width = {0: "empty", 5: "A", 19: "B"}
        layout_by_width |= {
            18: "D1" if header[-1:] == [""] else "C",
            17: "D2" if 18 in widths else "E",
        }
        yield file | {
            "layout": layout_by_width.get(len(header), "unknown"),
            "header_width": len(header),
            "records": len(widths),
            "mismatched": len(widths) - widths.count(len(header)),
            "min_width": min(widths, default=None),
            "max_width": max(widths, default=None),
        }


def parse_archived_row(record, header):
    trailing_columns = {
        17: "update_date agency energy_certificate",
        18: "update_date completion_year agency energy_certificate",
        19: "status completion_year agency",
    }
    if len(record) not in trailing_columns or len(record) < len(header):
        return None
    row = dict.fromkeys([*BRONZE_SCHEMA.names, "completion_year", "status"])
    row |= {
        name: text
        for name, text in zip(
            BRONZE_SCHEMA.names[:14] + trailing_columns[len(record)].split(), record
        )
        if text
    }
    numeric_fields = {
        name: row[name]
        for name in ("bedrooms", "bathrooms", "completion_year")
        if row[name]
    }
    if not all(re.fullmatch("[0-9]{1,9}", text) for text in numeric_fields.values()):
        return None
    try:
        row["scraped_at"] = datetime.strptime(
            record[2], "%Y-%m-%dT%H:%M:%S" + (".%f" if "." in record[2] else "")
        )
    except ValueError:
        return None
    return row | {name: int(text) for name, text in numeric_fields.items()}


def stream_archive_ingest(data_dir):
    for file in table_rows(data_dir, "bronze_files"):
        header, records = split_csv(file)
        rows = list(
            filter(None, (parse_archived_row(record, header) for record in records))
        )
        folder = file["file_path"].split("/")[-2]
        yield file | {
            "run_id": folder[4:] if folder.startswith("run_") else None,
            "rows": rows,
            "accepted": len(rows),
            "rejected": len(records) - len(rows),
            "last_scraped_at": max((row["scraped_at"] for row in rows), default=None),
        }


def load_bronze_archive(data_dir):
    return [
        file | row for file in stream_archive_ingest(data_dir) for row in file["rows"]
    ]


def filter_valid_id_rows(rows):
    return [
        row
        for row in rows
        if re.fullmatch("[0-9]+", row["listing_id"] or "") and row["run_id"] is not None
    ]


def reconcile_archive(data_dir):
    def normalise_path(path):
        return re.sub(r"[/\\]+", "/", path)

    records = sorted(
        run_reference_sql(data_dir, "parse_scraper_logs").to_pylist(),
        key=itemgetter("line_no"),
    )
    csv_created_events = group_rows(
        (row for row in records if row["message"].startswith("CSV created:")),
        "log_path",
    )
    sessions = defaultdict(list)
    record_counts = defaultdict(list)
    for session in run_reference_sql(data_dir, "log_sessions").to_pylist():
        if session["outcome"] != "not_opened":
            message = next(
                row["message"]
                for row in csv_created_events[session["log_path"]]
                if row["line_no"] > session["line_no"]
            )
            sessions[
                normalise_path(
                    message.split("\n")[0].removeprefix("CSV created:").strip(" ")
                )
            ].append(session)
    for file in audit_csv_layouts(data_dir):
        record_counts[normalise_path(file["file_path"])].append(file["records"])
    for path in {*sessions, *record_counts} - {""}:
        latest = max(
            sessions[path],
            key=itemgetter("started_at", "log_path", "line_no"),
            default={},
        )
        total = sum(record_counts[path]) if record_counts[path] else None
        work_s = latest.get("work_s")
        failure_conditions = {
            "unlogged": not latest,
            "no_file": total is None,
            "unfinished": work_s is None,
            "empty": total == 0,
        }
        status = (
            first(name for name, applies in failure_conditions.items() if applies)
            or "complete"
        )
        yield {
            "path": path,
            "status": status,
            "sessions": len(sessions[path]),
            "started_at": latest.get("started_at"),
            "work_s": work_s,
            "records": total,
            "seconds_per_record": work_s / total if status == "complete" else None,
        }


def backfill_history(data_dir):
    run_start_times = {
        run["run_id"]: run["started_at"] for run in table_rows(data_dir, "crawl_runs")
    }
    saved_rows = [
        extract_listing_row(
            file | {"url": "", "fetched_at": run_start_times.get(file["run_id"])}
        )
        | file
        for file in index_saved_pages(data_dir)
    ]
    sources = {
        "bronze": table_rows(data_dir, "bronze_listings"),
        "captured": harvest_run(data_dir),
        "csv": load_bronze_archive(data_dir),
        "saved": saved_rows,
    }
    rows = [
        {
            name: None if row[name] == "" else row[name]
            for name in ("run_id", *BRONZE_SCHEMA.names)
        }
        | {"source": source}
        for source, source_rows in sources.items()
        for row in source_rows
    ]

    def sort_key(row):
        age = datetime.max - (row["scraped_at"] or datetime.min)
        return (
            age,
            row["source"],
            [(row[name] is None, row[name]) for name in BRONZE_SCHEMA.names],
        )

    latest_rows = {
        key: min(group, key=sort_key)
        for key, group in group_rows(
            filter_valid_id_rows(rows), "run_id", "listing_id"
        ).items()
    }
    with tempfile.TemporaryDirectory() as temp_dir:
        silver_rows = run_reference_sql(
            write_tables(Path(temp_dir), bronze_listings=latest_rows.values()),
            "silver_listings",
        ).to_pylist()
    return [
        row | {"source": latest_rows[row["run_id"], row["listing_id"]]["source"]}
        for row in silver_rows
    ]


def listing_timeline(data_dir):
    sources = {
        "saved_runs": index_saved_pages(data_dir),
        "csv_runs": load_bronze_archive(data_dir),
        "bronze_runs": table_rows(data_dir, "bronze_listings"),
        "captured_runs": extract_listings(data_dir),
    }
    observations = [
        row | {"from": name}
        for name, rows in sources.items()
        for row in filter_valid_id_rows(rows)
    ]
    for listing_id, rows in group_rows(observations, "listing_id").items():
        runs = group_rows(rows, "run_id")
        counts = {
            name: len({row["run_id"] for row in rows if row["from"] == name})
            for name in sources
        }
        run_range = {
            "first_run_id": min(runs),
            "last_run_id": max(runs),
            "runs": len(runs),
        }
        yield counts | run_range | {"listing_id": listing_id}


def merge_new_captures(data_dir):
    bronze = sorted(
        filter_valid_id_rows(table_rows(data_dir, "bronze_listings")),
        key=itemgetter("scraped_at"),
    )
    target = {row["listing_id"]: row | {"action": "kept"} for row in bronze}
    pages = filter_valid_id_rows(extract_listings(data_dir))
    incoming = {row["listing_id"]: row for row in pages if row["title"] or row["price"]}
    for listing_id, row in incoming.items():
        if (
            listing_id not in target
            or row["scraped_at"] > target[listing_id]["scraped_at"]
        ):
            target[listing_id] = row | {
                "action": "updated" if listing_id in target else "inserted"
            }
    return target.values()


def stream_listings(data_dir):
    return [
        rows[0]
        for rows in group_rows(extract_listings(data_dir), "run_id", "url").values()
    ]


def stream_new_links(data_dir):
    links = group_rows(
        (
            link
            for page in successful_captures(data_dir, "result_pages")
            for link in iter_page_links(page)
        ),
        "run_id",
        "url",
    )
    return [
        rows[0] | {"first_seen_at": rows[0]["fetched_at"]} for rows in links.values()
    ]


def stream_link_latency(data_dir):
    pages = group_rows(successful_captures(data_dir, "detail_pages"), "run_id", "url")
    for link in stream_new_links(data_dir):
        first_seen_at = link["first_seen_at"]
        fetch_times = [row["fetched_at"] for row in pages[page_key(link)]]
        loaded_at = first(
            time
            for time in fetch_times
            if first_seen_at <= time <= first_seen_at + timedelta(hours=1)
        )
        yield link | {
            "loaded_at": loaded_at,
            "wait_s": loaded_at and (loaded_at - first_seen_at).total_seconds(),
        }


def stream_capture_health(data_dir):
    prices_by_window = defaultdict(list)
    for row in attempts(data_dir, "detail_pages"):
        time = row["fetched_at"]
        price = None if row["html"] is None else extract_listing_row(row)["price"]
        prices_by_window[
            row["run_id"],
            time.replace(minute=time.minute // 10 * 10, second=0, microsecond=0),
        ].append(price)
    for (run_id, window_start), prices in prices_by_window.items():
        counts = {
            "captures": len(prices),
            "failed": prices.count(None),
            "no_price": prices.count(""),
        }
        yield counts | {
            "run_id": run_id,
            "period_start": window_start,
            "failure_rate": counts["failed"] / len(prices),
        }
