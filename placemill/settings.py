"""Site-specific configuration for a directory site: keywords, patterns and CSS class names."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Site:
    """Parsing rules for a directory site. Patterns are Java regular expressions in Unicode mode."""

    # Names and URL fragments.
    title_suffix: str = "Зорвия"
    own_host: str = "zorvia"
    social_host: str = "fotolenta.example"
    link_marker: str = "/firm/"
    directions_marker: str = "directions"
    file_prefix: str = "cafe_"

    # Russian and Kazakh keywords that mark where the address starts in a page title.
    address_words: tuple[str, ...] = (
        "улица",
        "проспект",
        "переулок",
        "бульвар",
        "шоссе",
        "тупик",
        "микрорайон",
        "мкр",
        "район",
        "квартал",
        "площадь",
        "набережная",
        "аллея",
        "проезд",
        "жилой комплекс",
        "жк",
        "ул.",
        "пр.",
        "пр-т",
        "көшесі",
        "даңғылы",
        "шағын ауданы",
    )

    # Patterns for fields in the description and og tags; group 1 captures the value. Only the
    # description uses spaces as thousands separators. To avoid rescanning long numbers, the
    # patterns use a lookbehind or skip each non-matching number in full.
    rating_pattern: str = r"[Оо]ценка\s*(\d+[.,]\d+)"
    report_rating_pattern: str = r"Оценка\s*(\d+[.,]\d+)"
    photos_pattern: str = r"(?<!\d)(\d+)\s*фото"
    reviews_pattern: str = r"(?<!\d)(\d+)\s*отзыв"
    spaced_reviews_pattern: str = (
        r"\A(?:\D*+\d++(?:\s++\d++)*+(?!\s*+отзыв))*+\D*+(\d++(?:\s++\d++)*+)"
    )
    bill_pattern: str = r"[Чч]ек\s*(\d+)\s*(?:тнг|тг)"
    spaced_bill_pattern: str = r"[Чч]ек\s*(\d+(?:\s+\d+)*+)\s*(?:тнг|тг|₸)"
    categories_pattern: str = r"(?i)как доехать\.\s*([^.]+)"
    currency: str = "тнг"
    max_categories: int = 5

    # Case-insensitive keywords that identify fields in the page body.
    street_words: tuple[str, ...] = ("улица", "проспект", "микрорайон")
    always_open_words: tuple[str, ...] = ("круглосуточно",)
    closed_words: tuple[str, ...] = ("выходной", "выходные", "закрыто")
    weekday_words: tuple[str, ...] = ("пн", "вт", "ср", "чт", "пт", "сб", "вс")
    review_words: tuple[str, ...] = ("отзыв",)
    price_words: tuple[str, ...] = ("средний чек", "₸")

    # Case-insensitive substrings of the CSS class names of elements in the page body.
    address_classes: tuple[str, ...] = ("address",)
    rating_classes: tuple[str, ...] = ("rating",)
    schedule_classes: tuple[str, ...] = ("schedule", "hours")
    category_classes: tuple[str, ...] = ("rubric", "category")
    about_classes: tuple[str, ...] = ("description", "about")

    # CSS class names of the pagination controls on result pages.
    pager_class: str = "_1x4k6z7"
    active_page_class: str = "_l934xo5"
    page_link_class: str = "_12164l30"
    live_button_class: str = "_n5hmn94"
    grey_button_class: str = "_7q94tr"

    # Default CSS selectors for the selector search.
    selectors: tuple[str, ...] = (
        'a[href*="/firm/"]',
        "._1x4k6z7 button, ._1x4k6z7 ._n5hmn94, ._1x4k6z7 ._7q94tr",
        "._l934xo5 + a._12164l30",
        "._8hh56jx > div:nth-child(-n+3) > a",
        'h1 ~ div[class*="rating" i] b',
        'main > a[href^="http"]:not([href*="zorvia"])',
        'link[rel~="canonical"][href], #top',
        "main div span:first-child",
    )

    # Placeholders for missing values in the published tables.
    unknown_name: str = "Неизвестно"
    not_given: str = "Не указано"
    no_rating: str = "Нет рейтинга"
    default_category: str = "Кафе"


@dataclass(frozen=True)
class WalkLimits:
    """Limits at which the crawler stops paginating through search results."""

    max_pages: int = 500
    stall_repeats: int = 3

    def __post_init__(self) -> None:
        if self.max_pages < 1 or self.stall_repeats < 1:
            raise ValueError("max_pages and stall_repeats must be at least 1")


DEFAULT_SITE = Site()
DEFAULT_LIMITS = WalkLimits()
