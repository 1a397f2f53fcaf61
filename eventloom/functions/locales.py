"""Page type, domain and country derived from URL and language properties."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact language tag -> country name, used by the country breakdown.
LANGUAGE_COUNTRIES = {
    "en": "United States", "en-US": "United States", "en-GB": "United Kingdom",
    "en-AU": "Australia", "en-CA": "Canada", "fr-CA": "Canada", "en-IN": "India",
    "hi": "India", "es": "Spain", "es-MX": "Mexico", "es-AR": "Argentina",
    "fr": "France", "fr-BE": "Belgium", "de": "Germany", "de-AT": "Austria",
    "de-CH": "Switzerland", "pt": "Portugal", "pt-BR": "Brazil", "ru": "Russia",
    "zh": "China", "zh-CN": "China", "ja": "Japan", "ko": "South Korea",
    "ar": "Saudi Arabia", "it": "Italy", "nl": "Netherlands", "pl": "Poland",
    "tr": "Turkey", "sv": "Sweden", "da": "Denmark", "fi": "Finland", "no": "Norway",
    "cs": "Czech Republic", "ro": "Romania", "hu": "Hungary", "th": "Thailand",
    "vi": "Vietnam", "he": "Israel", "id": "Indonesia", "ms": "Malaysia",
    "bn": "Bangladesh", "uk": "Ukraine", "el": "Greece",
}


ABSOLUTE_URL = "^[A-Za-z][A-Za-z0-9+.-]*://"


def url_path(url: Column) -> Column:
    """The path of an absolute URL (scheme://host/...), else the text itself."""
    absolute = url.rlike(ABSOLUTE_URL)
    path = F.regexp_extract(url, ABSOLUTE_URL + "[^/?#]*([^?#]*)", 1)
    return F.when(absolute, path).otherwise(url)


def page_type_of(url: Column) -> Column:
    """First path segment; 'home' for the root; 'other' for a missing URL."""
    path = url_path(url)
    no_query = F.split_part(path, F.lit("?"), F.lit(1))
    stripped = F.regexp_replace(no_query, "^/+|/+$", "")
    first = F.split_part(stripped, F.lit("/"), F.lit(1))
    return (F.when(url.isNull() | (url == ""), "other")
            .when(first == "", "home")
            .otherwise(first))


def domain_of(url: Column) -> Column:
    """URL host without a leading ``www.``; the URL itself when it has no host."""
    host = F.regexp_extract(url, "^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]*)", 1)
    return F.when(host != "", F.regexp_replace(host, "^www\\.", "")).otherwise(url)


def country_code_of(language: Column) -> Column:
    """Second '-' part of the tag as written; an undivided tag upper-cased."""
    return (F.when(language.isNull() | (language == ""), "UNKNOWN")
            .when(language.contains("-"), F.split_part(language, F.lit("-"), F.lit(2)))
            .otherwise(F.upper(language)))


def country_name_of(language: Column) -> Column:
    """Exact lookup of the tag; unknown tags give their part before the first '-'."""
    mapping = F.create_map(*[F.lit(x) for kv in LANGUAGE_COUNTRIES.items() for x in kv])
    return F.coalesce(mapping[language], F.split_part(language, F.lit("-"), F.lit(1)))
