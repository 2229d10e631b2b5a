"""Site-specific scraping configuration: URLs, selectors and vocabulary.

Operators take a ``SiteProfile`` as an argument. To support a redesign or another portal, derive a profile with
``dataclasses.replace(PORTAL, ...)``.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from casario.functions.selection import Selection


@dataclass(frozen=True)
class TextField:
    """A field that takes the first non-empty trimmed text matched by ``candidates`` (CSS selectors or selections).

    Text longer than ``max_chars`` is truncated and has ``ellipsis`` appended.
    """

    candidates: tuple[str | Selection, ...]
    max_chars: int | None = None
    ellipsis: str = ""

    @property
    def selections(self) -> list[Selection]:
        return [
            Selection(candidate) if isinstance(candidate, str) else candidate
            for candidate in self.candidates
        ]


@dataclass(frozen=True)
class Vocabulary:
    """English and Portuguese terms for listing features. Each list is in priority order: the first match is used.

    ``bathrooms`` and ``bedrooms`` are regexes that capture the count; all other terms are literal text.
    """

    bathrooms: tuple[str, ...] = (
        r"([0-9]+)\s*bathroom",
        r"([0-9]+)\s*banho",
        r"([0-9]+)\s*casa de banho",
        r"([0-9]+)\s*wc",
        r"([0-9]+)\s*bath",
    )
    bedrooms: tuple[str, ...] = (
        r"([0-9]+)\s*bedroom",
        r"([0-9]+)\s*quarto",
        r"t([0-9]+)",
        r"([0-9]+)\s*room",
        r"([0-9]+)\s*hab",
    )
    dwelling_types: tuple[str, ...] = (
        "terraced house",
        "apartment",
        "studio",
        "villa",
        "house",
        "flat",
    )
    conditions: tuple[str, ...] = (
        "new build",
        "new construction",
        "renovated",
        "to renovate",
        "new home",
        "brand new",
    )
    completion_years: tuple[int, int] = (1901, 2029)
    energy_labels: tuple[str, ...] = (
        "Energy Rating",
        "Energy Certificate",
        "Energy certification",
        "Certificado Energético",
        "Classificação Energética",
    )
    energy_markers: tuple[str, ...] = ("Energy Rating", "Certificado")


@dataclass(frozen=True)
class SiteProfile:
    """The URL patterns and selectors that describe a site's layout.

    :param card: selector for the listing cards on a result page.
    :param card_link: selector for the link inside a card.
    :param card_price: selector for the price inside a card.
    :param fields: the text fields of a listing page, keyed by column name.
    :param origin: the scheme and host used to resolve relative links; ``None`` takes them from each page's own URL.
    :param search_path: search path template, formatted with the operation, property type and city slugs.
    :param next_links: selections for the next-page link of a result page, in priority order.
    :param max_pages: the maximum number of result pages to follow per search.
    :param feature_text: the text block that lists rooms, dwelling type and condition.
    :param feature_items: selector for the individual items in a listing's feature lists.
    :param price_probes: candidate selectors to try when the price selector stops matching.
    """

    card: str
    card_link: str
    fields: Mapping[str, TextField]
    origin: str | None = None
    card_price: str | None = None
    search_path: str = "/en/%s-%s/%s/"
    regular_path: str = "/imovel/"
    development_path: str = "/empreendimento/"
    next_links: tuple[Selection, ...] = ()
    max_pages: int = 100
    feature_text: TextField = TextField(())
    feature_items: str = "li"
    price_probes: tuple[str, ...] = ()
    vocabulary: Vocabulary = field(default_factory=Vocabulary)


# Profile for the property portal.
PORTAL = SiteProfile(
    origin="https://listings.example",
    card="article.item",
    card_link="a.item-link",
    card_price=".item-price",
    next_links=(
        Selection("li.next a", read="@href"),
        Selection("a.icon-arrow-right-after", read="@href"),
        Selection("a", containing=("Next", "Seguinte"), read="@href"),
    ),
    fields={
        "title": TextField((".main-info__title-main",)),
        "price": TextField((".info-data-price",)),
        "area": TextField((Selection(containing=("m²",)),)),
        "location": TextField((".main-info__title-minor",)),
        "description": TextField(
            (".adCommentsLanguage",), max_chars=200, ellipsis="..."
        ),
        "update_date": TextField((".stats-text",)),
        "agency": TextField((".professional-name .name",)),
    },
    feature_text=TextField(
        (".details-property_features", ".info-features", ".details-property")
    ),
    feature_items=".details-property_features li",
    price_probes=("[class*='price']", "[class*='Price']", ".price", ".preco"),
)

# Profile for generic article pages from multiple hosts. Menu items are treated as cards.
ARTICLE_SITE = SiteProfile(
    card="li",
    card_link="a",
    fields={
        "title": TextField(("title",)),
        "heading": TextField(("article h1", "title", "footer")),
        "advert": TextField(("div.ad",), max_chars=50),
        "summary": TextField(("article",), max_chars=200, ellipsis="..."),
    },
)
