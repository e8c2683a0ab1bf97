"""Fields extracted from a results page: place links and pagination state."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from placemill.functions.selectors import (
    Field,
    Selector,
    combine,
    contains,
    element,
    has_token,
)
from placemill.functions.text import first_group
from placemill.settings import Site


def place_links(site: Site) -> Selector:
    return element("a", href=contains(site.link_marker))


def pager_fields(site: Site) -> dict[str, Field]:
    pager = element(class_=has_token(site.pager_class))
    page_links = element("a", class_=has_token(site.page_link_class)).inside(pager)
    buttons = element(class_=has_token(site.live_button_class, site.grey_button_class))

    active_page = (
        element(class_=has_token(site.active_page_class))
        .text()
        .then(_parse_active_page)
    )
    has_next_link = combine(_has_next_page_link, page_links.all_texts(), active_page)
    forward_state = (
        buttons.inside(pager).all_attrs("class").then(_forward_button_state, site)
    )
    return {
        "active_page": active_page,
        "has_pager": pager.exists(),
        "next_linked": has_next_link,
        "forward_state": forward_state,
        "can_advance": combine(
            lambda state, has_link: (state == "enabled") | has_link,
            forward_state,
            has_next_link,
        ),
    }


def _parse_page_number(text: Column) -> Column:
    return first_group(text, r"\A([0-9]{1,9})\z").cast("int")


def _parse_active_page(text: Column) -> Column:
    return F.coalesce(_parse_page_number(text), F.lit(1))


def _has_next_page_link(link_texts: Column, active_page: Column) -> Column:
    page_numbers = F.transform(link_texts, _parse_page_number)
    return F.coalesce(F.array_contains(page_numbers, active_page + 1), F.lit(False))


def _forward_button_state(button_classes: Column, site: Site) -> Column:
    """Return the state of the forward button (the second button, or the first if only one)."""
    forward_classes = F.coalesce(F.get(button_classes, 1), F.get(button_classes, 0))
    is_disabled = F.array_contains(
        F.split(forward_classes, r"(?U)\s+"), site.grey_button_class
    )
    return (
        F.when(F.isnull(forward_classes), "none")
        .when(is_disabled, "disabled")
        .otherwise("enabled")
    )
