"""Declarative feed formats: each job board's source schema and the mapping from stored fields to model columns."""

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from enum import Enum, auto
from hashlib import sha256

from pyspark.sql import Column

from demandlens.functions import values


class Presence(Enum):
    """How a missing or null field is handled."""

    REQUIRED = auto()  # missing and null are both invalid
    NULLABLE = auto()  # missing and null are both read as null
    EMPTY_TEXT = auto()  # missing defaults to '', null is invalid
    EMPTY_LIST = auto()  # missing defaults to [], null is invalid


@dataclass(frozen=True)
class Field:
    """One field of a normalized record.

    `read` parses the JSON value into a typed value, or null if it is invalid. `sent_as` lists the source keys in
    order of precedence and defaults to `name`. `unknown_if` matches the sentinel values that a job board sends
    instead of null.
    """

    name: str
    read: Callable[[Column], Column]
    presence: Presence = Presence.REQUIRED
    sent_as: tuple[str, ...] = ()
    unknown_if: Callable[[Column], Column] | None = None

    @property
    def keys(self) -> tuple[str, ...]:
        return self.sent_as or (self.name,)


@dataclass(frozen=True, eq=False)
class Feed:
    """A feed and its format.

    A `paginated` feed returns pages of `{"jobs": [...], "totalCount": n}`; other feeds return a single array that
    mixes records and metadata. `payload_keys` maps each shared model column name to its key in the stored
    payload, and `staging_columns` lists the columns exposed by the feed's staging view.
    """

    name: str
    paginated: bool
    fields: tuple[Field, ...]
    payload_keys: Mapping[str, str]
    staging_columns: tuple[str, ...]

    @property
    def field_names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def format(self) -> "Feed":
        """The built-in feed whose stored payloads have the same keys."""
        for feed in FEEDS:
            if feed.payload_keys == self.payload_keys:
                return feed
        raise ValueError(
            f"The models cannot read the payloads of feed {self.name!r}: use the keys of a built-in feed"
        )

    @property
    def identifier(self) -> str:
        """The identifier for the feed's tables and directories: its name, hashed if it is not path-safe."""
        is_safe = re.fullmatch("[a-z][a-z0-9_]{0,63}", self.name)
        return (
            self.name if is_safe else f"feed_{sha256(self.name.encode()).hexdigest()}"
        )

    def named(self, name: str) -> "Feed":
        """Return a copy of this feed with the given name."""
        return replace(self, name=name)


_PAGED_FIELDS = (
    Field("guid", values.text),
    Field("title", values.text),
    Field("company_name", values.text, sent_as=("companyName", "company_name")),
    Field("company_slug", values.text, sent_as=("companySlug", "company_slug")),
    Field(
        "company_logo", values.text, Presence.NULLABLE, ("companyLogo", "company_logo")
    ),
    Field(
        "employment_type",
        values.text,
        Presence.NULLABLE,
        ("employmentType", "employment_type"),
    ),
    Field("seniority", values.text_list, Presence.EMPTY_LIST),
    Field("min_salary", values.number, Presence.NULLABLE, ("minSalary", "min_salary")),
    Field("max_salary", values.number, Presence.NULLABLE, ("maxSalary", "max_salary")),
    Field(
        "salary_period",
        values.text,
        Presence.NULLABLE,
        ("salaryPeriod", "salary_period"),
    ),
    Field("currency", values.text, Presence.NULLABLE),
    Field("categories", values.text_list, Presence.EMPTY_LIST),
    Field(
        "parent_categories",
        values.text_list,
        Presence.EMPTY_LIST,
        ("parentCategories", "parent_categories"),
    ),
    Field(
        "location_restrictions",
        values.text_list,
        Presence.EMPTY_LIST,
        ("locationRestrictions", "location_restrictions"),
    ),
    Field(
        "timezone_restrictions",
        values.number_list,
        Presence.EMPTY_LIST,
        ("timezoneRestrictions", "timezone_restrictions"),
    ),
    Field("excerpt", values.text, Presence.NULLABLE),
    Field(
        "description_html",
        values.text,
        Presence.NULLABLE,
        ("description", "description_html"),
    ),
    Field(
        "application_link", values.text, sent_as=("applicationLink", "application_link")
    ),
    Field("pub_date", values.unix_time, sent_as=("pubDate",)),
    Field(
        "expiry_date",
        values.unix_time,
        Presence.NULLABLE,
        ("expiryDate", "expiry_date"),
    ),
)

PAGED = Feed(
    name="paged",
    paginated=True,
    fields=_PAGED_FIELDS,
    payload_keys={
        **{field.name: field.name for field in _PAGED_FIELDS},
        "description": "description_html",
        "apply_link": "application_link",
    },
    staging_columns=(
        "title",
        "company_name",
        "company_slug",
        "employment_type",
        "salary_period",
        "min_salary",
        "max_salary",
        "currency",
        "categories",
        "seniority",
        "location_restrictions",
        "excerpt",
        "application_link",
        "pub_date",
    ),
)

ARRAY = Feed(
    name="array",
    paginated=False,
    fields=(
        Field("guid", values.text, sent_as=("id",)),
        Field("slug", values.text),
        Field("position", values.text),
        Field("company", values.text),
        Field("tags", values.text_list, Presence.EMPTY_LIST),
        Field("date", values.iso_time),
        Field("location", values.text, Presence.EMPTY_TEXT),
        Field("description", values.text, Presence.EMPTY_TEXT),
        Field("apply_url", values.text),
        Field("url", values.text),
        Field(
            "salary_min", values.number, Presence.NULLABLE, unknown_if=values.is_zero
        ),
        Field(
            "salary_max", values.number, Presence.NULLABLE, unknown_if=values.is_zero
        ),
    ),
    payload_keys={
        "title": "position",
        "company_name": "company",
        "company_slug": "slug",
        "categories": "tags",
        "min_salary": "salary_min",
        "max_salary": "salary_max",
        "location": "location",
        "application_link": "url",
        "pub_date": "date",
        "description": "description",
        "apply_link": "apply_url",
    },
    staging_columns=(
        "title",
        "company_name",
        "company_slug",
        "categories",
        "min_salary",
        "max_salary",
        "location",
        "application_link",
        "pub_date",
    ),
)

FEEDS = (PAGED, ARRAY)
FEED_NAMES = [feed.name for feed in FEEDS]


def get_builtin_feed(name: str) -> Feed:
    return FEEDS[FEED_NAMES.index(name)]
