"""Declared schemas, keys, references, column rules and defaults.

Spark's file tables do not enforce keys or checks, so they are kept here as
plain data and enforced by the validation and maintenance jobs.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql.types import StructType

ADDRESS = ("struct<address_id:bigint,address:string,address2:string,district:string,"
           "city_id:bigint,city:string,country_id:bigint,country:string,"
           "postal_code:string,phone:string>")

# Declared column types of every table, used when reading files.
DDL = {
    "students": "id bigint, birthday string, name string, room bigint, sex string",
    "rooms": "id bigint, name string",
    "film": ("film_id bigint, title string, description string, release_year int, "
             "language_id bigint, original_language_id bigint, rental_duration smallint, "
             "rental_rate decimal(4,2), length smallint, replacement_cost decimal(5,2), "
             "rating string, special_features array<string>, last_update timestamp_ntz"),
    "actor": "actor_id bigint, first_name string, last_name string, last_update timestamp_ntz",
    "film_actor": "actor_id bigint, film_id bigint, last_update timestamp_ntz",
    "film_category": ("film_id bigint, category_id bigint, category_name string, "
                      "last_update timestamp_ntz"),
    "inventory": "inventory_id bigint, film_id bigint, store_id bigint, last_update timestamp_ntz",
    "rental": ("rental_id bigint, rental_date timestamp_ntz, inventory_id bigint, "
               "customer_id bigint, return_date timestamp_ntz, staff_id bigint, "
               "last_update timestamp_ntz"),
    "payment": ("payment_id bigint, customer_id bigint, staff_id bigint, rental_id bigint, "
                "amount decimal(5,2), payment_date timestamp_ntz"),
    "patron": (f"customer_id bigint, store_id bigint, first_name string, last_name string, "
               f"email string, address {ADDRESS}, activebool boolean, create_date date, "
               f"active int, last_update timestamp_ntz"),
    "staff": (f"staff_id bigint, first_name string, last_name string, address {ADDRESS}, "
              f"email string, store_id bigint, active boolean, username string, "
              f"password string, last_update timestamp_ntz"),
    "store": (f"store_id bigint, manager_staff_id bigint, address {ADDRESS}, "
              f"last_update timestamp_ntz"),
}


def schema_of(table: str) -> StructType:
    return StructType.fromDDL(DDL[table])


@dataclass(frozen=True)
class Key:
    table: str
    columns: tuple[str, ...]
    primary: bool = True


# Primary keys and unique column sets.
KEYS = (
    Key("students", ("id",)), Key("rooms", ("id",)), Key("film", ("film_id",)),
    Key("actor", ("actor_id",)), Key("film_actor", ("actor_id", "film_id")),
    Key("film_category", ("film_id", "category_id")), Key("inventory", ("inventory_id",)),
    Key("rental", ("rental_id",)),
    Key("rental", ("rental_date", "inventory_id", "customer_id"), primary=False),
    Key("payment", ("payment_date", "payment_id")), Key("patron", ("customer_id",)),
    Key("staff", ("staff_id",)), Key("store", ("store_id",)),
    Key("store", ("manager_staff_id",), primary=False),
)


@dataclass(frozen=True)
class Reference:
    table: str
    column: str
    parent: str
    parent_column: str


# Foreign keys: child column -> parent key.
REFERENCES = (
    Reference("students", "room", "rooms", "id"),
    Reference("film_actor", "actor_id", "actor", "actor_id"),
    Reference("film_actor", "film_id", "film", "film_id"),
    Reference("film_category", "film_id", "film", "film_id"),
    Reference("inventory", "film_id", "film", "film_id"),
    Reference("inventory", "store_id", "store", "store_id"),
    Reference("patron", "store_id", "store", "store_id"),
    Reference("staff", "store_id", "store", "store_id"),
    Reference("rental", "inventory_id", "inventory", "inventory_id"),
    Reference("rental", "customer_id", "patron", "customer_id"),
    Reference("payment", "customer_id", "patron", "customer_id"),
    Reference("rental", "staff_id", "staff", "staff_id"),
    Reference("payment", "staff_id", "staff", "staff_id"),
    Reference("payment", "rental_id", "rental", "rental_id"),
)


@dataclass(frozen=True)
class Rule:
    table: str
    column: str
    kind: str          # not_null, max_length, year_range, time_range, enum, date_form
    arg: object = None


MPAA_RATINGS = ("G", "PG", "PG-13", "R", "NC-17")
YEAR_RANGE = (1901, 2155)
# Payments the payment table accepts, as [first, stop).
PAYMENT_RANGE = (dt.date(2022, 1, 1), dt.date(2022, 8, 1))

COLUMN_RULES = (
    *(Rule("film", c, "not_null") for c in
      ("title", "language_id", "rental_duration", "rental_rate", "replacement_cost")),
    *(Rule("patron", c, "not_null") for c in
      ("store_id", "first_name", "last_name", "activebool", "create_date")),
    *(Rule("staff", c, "not_null") for c in ("first_name", "last_name", "username")),
    Rule("students", "sex", "max_length", 1),
    Rule("rooms", "name", "max_length", 12),
    Rule("film", "release_year", "year_range", YEAR_RANGE),
    Rule("film", "rating", "enum", MPAA_RATINGS),
    Rule("students", "birthday", "date_form"),
)

# Column defaults filled in when a new row omits the column. ``"now"`` and
# ``"today"`` stand for the load time.
FILM_DEFAULTS = {
    "rental_duration": ("3", "smallint"),
    "rental_rate": ("4.99", "decimal(4,2)"),
    "replacement_cost": ("19.99", "decimal(5,2)"),
    "rating": ("G", "string"),
    "last_update": ("now", "timestamp_ntz"),
}
PATRON_DEFAULTS = {
    "activebool": ("true", "boolean"),
    "create_date": ("today", "date"),
    "last_update": ("now", "timestamp_ntz"),
}

# Parents before children: the order in which tables load.
LOAD_ORDER = ("store", "staff", "film", "actor", "film_actor", "film_category",
              "inventory", "patron", "rental", "payment")


def first_column(table: str) -> str:
    """Name of the table's first column, which identifies its rows in reports."""
    return DDL[table].split(" ", 1)[0]
