"""Classify landed responses and decode their JSON bodies into typed columns.

Each landed attempt gets a ``reason`` that is NULL when the response is
usable, or the first problem found, in this order:

* ``no_response``    - no HTTP response arrived (status NULL);
* ``http_status``    - a status other than 200;
* ``bad_json``       - the body is not a JSON object (HTML, truncated, empty);
* ``error_document`` - a listing or review body without a ``data`` array,
  or a page 1 without an integer ``paging.last_page`` of at most
  :data:`MOST_PAGES`; a product body with a missing or null ``id``;
* ``bad_type``       - a declared product field holds a value of the wrong
  JSON type (a price sent as text, a fractional id, ...).

Bodies are parsed once per row into a VARIANT and immediately projected to
typed columns, so the raw text never travels through a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions import json as J
from marketlake.functions.dates import epoch_to_utc_timestamp

# Top-level fields of a product document that the warehouse reads.
PRODUCT_FIELDS = (
    "id", "name", "price", "list_price", "original_price", "description",
    "brand", "categories", "current_seller", "stock_item", "quantity_sold",
)

# Pages that one listing or review sequence may have; a larger count is an error of the sender.
MOST_PAGES = 1_000_000

PRODUCT_DETAIL_COLUMNS = (
    "response_id", "run_date", "fetched_at", "id", "name", "price", "list_price",
    "original_price", "description", "brand", "categories", "current_seller",
    "stock_qty", "quantity_sold",
)

REVIEW_RECORD_COLUMNS = (
    "run_date", "key", "page", "position", "review_id", "customer_id", "product_id",
    "seller_id", "rating", "thank_count", "created_at", "customer_ref", "name",
    "full_name", "region", "created_time", "fetched_at",
)


def _wrapped(body: str) -> Column:
    """The body parsed as the first element of an array that a marker closes.

    The parser alone stops after the first value and accepts any junk behind
    it.  Within the array, junk makes the parse fail or moves the marker,
    and no body can hold its own marker, which is its digest.
    """
    return J.parse_body(F.concat(F.lit("["), F.col(body), F.lit(',"'), F.md5(body), F.lit('"]')))


def _one_object(wrapped: Column, body: str) -> Column:
    """True when the whole body is one JSON object."""
    return (
        J.is_object(wrapped, "$[0]")
        & (F.try_variant_get(wrapped, "$[1]", "string") == F.md5(body))
        & J.field(wrapped, "$[2]").isNull()
    )


def parsed_bodies(responses: DataFrame) -> DataFrame:
    """Attempts with the value of their body (``_v``) and whether it is one object (``_brace``)."""
    attempt = ["response_id", "run_date", "key", "page", "status", "fetched_at"]
    wrapped = responses.select(*attempt, "body", _wrapped("body").alias("_w"))
    return wrapped.select(*attempt, J.field(F.col("_w"), "$[0]").alias("_v"), _one_object(F.col("_w"), "body").alias("_brace"))


def decoded_once(df: DataFrame) -> DataFrame:
    """Pass decoded rows through a generator so later filters stay above it.

    Catalyst pushes a filter below a projection by substituting each
    projected column with its expression.  For columns decoded from a JSON
    body that would copy the parse into the filter once per referenced
    column.  Filters are not pushed into the output of a generator
    (``inline``), so the body is parsed exactly once per row, whatever
    filters follow.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def _status_reason(status: Column, is_obj: Column) -> Column:
    return (
        F.when(status.isNull(), F.lit("no_response"))
        .when(status != 200, F.lit("http_status"))
        .when(~F.coalesce(is_obj, F.lit(False)), F.lit("bad_json"))
    )


def is_object_body(body: str) -> Column:
    """True when the body is a JSON object and nothing else; false for null."""
    return F.coalesce(_one_object(_wrapped(body), body), F.lit(False))


def is_ok_object(status: Column, body: str = "body") -> Column:
    """Status 200 and a body that is a JSON object."""
    return F.coalesce(status == 200, F.lit(False)) & is_object_body(body)


PRODUCT_PATHS = (
    "$.id", "$.name", "$.description", "$.price", "$.list_price", "$.original_price",
    "$.brand", "$.brand.name", "$.categories", "$.categories.id", "$.categories.name",
    "$.current_seller", "$.current_seller.id", "$.current_seller.link", "$.current_seller.logo",
    "$.current_seller.name", "$.current_seller.store_id", "$.stock_item", "$.stock_item.qty",
    "$.quantity_sold", "$.quantity_sold.value",
)


def _product_types_ok(k: J.Kinds) -> Column:
    opt = k.optional

    def obj_of(path, *checks):
        inner = F.lit(True)
        for c in checks:
            inner = inner & c
        return k.missing(path) | (k.obj(path) & inner)

    return (
        k.integer("$.id")
        & opt("$.name", k.text)
        & opt("$.description", k.text)
        & opt("$.price", k.number)
        & opt("$.list_price", k.number)
        & opt("$.original_price", k.number)
        & obj_of("$.brand", opt("$.brand.name", k.text))
        & obj_of("$.categories", opt("$.categories.id", k.integer), opt("$.categories.name", k.text))
        & obj_of(
            "$.current_seller",
            opt("$.current_seller.id", k.integer),
            opt("$.current_seller.link", k.text),
            opt("$.current_seller.logo", k.text),
            opt("$.current_seller.name", k.text),
            opt("$.current_seller.store_id", k.integer),
        )
        & obj_of("$.stock_item", opt("$.stock_item.qty", k.integer))
        & (
            k.missing("$.quantity_sold")
            | k.whole("$.quantity_sold")
            | (k.obj("$.quantity_sold") & k.present("$.quantity_sold.value") & opt("$.quantity_sold.value", k.whole))
        )
    )


def decode_products(responses: DataFrame, fields: Sequence[str] | None = None) -> DataFrame:
    """Product responses with ``reason`` and the declared typed fields.

    ``fields`` names those that the caller reads; the types of all others are
    checked, since they decide whether a response is valid, but their values
    are never taken out of the body.

    Input: landed product attempts.  Output keeps ``response_id, run_date,
    key, page, status, fetched_at`` and adds ``reason`` (NULL when valid) and
    ``id, name, price, list_price, original_price, description, brand,
    categories, current_seller, stock_qty, quantity_sold``.  Callers keep
    the rows with a NULL reason.

    The body is parsed once; the JSON type of every declared path is then
    computed once, in a projection of its own, and every check and typed
    value reads those columns.
    """
    parsed = parsed_bodies(responses)
    v = F.col("_v")
    k = J.Kinds(v, PRODUCT_PATHS)
    typed = parsed.select("*", *k.columns())
    is_obj = v.isNotNull() & F.coalesce(F.col("_brace"), F.lit(False))
    reason = (
        _status_reason(F.col("status"), is_obj)
        .when(k.missing("$.id"), F.lit("error_document"))
        .when(~_product_types_ok(k), F.lit("bad_type"))
    )
    seller = F.when(
        k.obj("$.current_seller"),
        F.struct(
            k.long("$.current_seller.id").alias("id"),
            k.string("$.current_seller.link").alias("link"),
            k.string("$.current_seller.logo").alias("logo"),
            k.string("$.current_seller.name").alias("name"),
            k.long("$.current_seller.store_id").alias("store_id"),
        ),
    )
    values = {
        "id": k.long("$.id"),
        "name": k.string("$.name"),
        "price": k.double("$.price"),
        "list_price": k.double("$.list_price"),
        "original_price": k.double("$.original_price"),
        "description": k.string("$.description"),
        "brand": F.when(k.obj("$.brand"), F.struct(k.string("$.brand.name").alias("name"))),
        "categories": F.when(
            k.obj("$.categories"),
            F.struct(k.long("$.categories.id").alias("id"), k.string("$.categories.name").alias("name")),
        ),
        "current_seller": seller,
        "stock_qty": k.long("$.stock_item.qty"),
        "quantity_sold": F.coalesce(k.whole_value("$.quantity_sold"), k.whole_value("$.quantity_sold.value")),
    }
    return decoded_once(typed.select(
        "response_id", "run_date", "key", "page", "status", "fetched_at",
        reason.alias("reason"),
        *[values[name].alias(name) for name in (values if fields is None else fields)],
    ))


def _review_item(e: Column, with_text: bool) -> Column:
    fields = [
        J.get_long(e, "$.id").alias("review_id"),
        J.get_long(e, "$.customer_id").alias("customer_id"),
        J.get_long(e, "$.product_id").alias("product_id"),
        J.get_long(e, "$.seller.id").alias("seller_id"),
        J.get_long(e, "$.rating").alias("rating"),
        J.get_long(e, "$.thank_count").alias("thank_count"),
        J.get_long(e, "$.created_at").alias("created_at"),
        J.get_long(e, "$.created_by.id").alias("customer_ref"),
        J.get_text(e, "$.created_by.name").alias("name"),
        J.get_text(e, "$.created_by.full_name").alias("full_name"),
        J.get_text(e, "$.created_by.region").alias("region"),
        J.get_long(e, "$.created_by.created_time").alias("created_time_epoch"),
    ]
    if with_text:
        fields += [
            J.get_text(e, "$.title").alias("title"),
            J.get_text(e, "$.content").alias("content"),
        ]
    return F.struct(*fields)


def decode_pages(responses: DataFrame, kind: str, with_text: bool = False) -> DataFrame:
    """Listing or review page attempts, classified and with their items.

    Output columns: ``response_id, run_date, key, page, status, fetched_at,
    reason`` (as in the module docstring), ``page_valid`` (status 200, JSON
    object, ``data`` array), ``last_page`` (the integer ``paging.last_page``
    of a status-200 object, else NULL) and ``items``: for listings an
    array of ``struct<product_id>``, for reviews an array of typed review
    structs; NULL unless ``page_valid``.
    """
    parsed = parsed_bodies(responses)
    v = F.col("_v")
    is_obj = v.isNotNull() & F.coalesce(F.col("_brace"), F.lit(False))
    ok = F.coalesce((F.col("status") == 200) & is_obj, F.lit(False))
    has_data = J.is_array(v, "$.data")
    last_page = J.get_long(v, "$.paging.last_page")
    last_page = F.when(last_page <= MOST_PAGES, last_page)
    reason = (
        _status_reason(F.col("status"), is_obj)
        .when(~has_data, F.lit("error_document"))
        .when((F.col("page") == 1) & last_page.isNull(), F.lit("error_document"))
    )
    elements = F.variant_get(v, "$.data", "array<variant>")
    if kind == "listing":
        items = F.transform(elements, lambda e: F.struct(J.get_long(e, "$.id").alias("product_id")))
    elif kind == "review":
        items = F.transform(elements, lambda e: _review_item(e, with_text))
    else:
        raise ValueError(f"unknown page kind {kind!r}")
    page_valid = ok & F.coalesce(has_data, F.lit(False))
    return decoded_once(parsed.select(
        "response_id", "run_date", "key", "page", "status", "fetched_at",
        reason.alias("reason"),
        page_valid.alias("page_valid"),
        F.when(ok, last_page).alias("last_page"),
        F.when(page_valid, items).alias("items"),
    ))


def review_item_columns(item: str = "item", with_text: bool = False) -> list[Column]:
    """Flatten a review struct produced by :func:`decode_pages` to output columns."""
    cols = [
        F.col(f"{item}.review_id").alias("review_id"),
        F.col(f"{item}.customer_id").alias("customer_id"),
        F.col(f"{item}.product_id").alias("product_id"),
        F.col(f"{item}.seller_id").alias("seller_id"),
        F.col(f"{item}.rating").alias("rating"),
        F.col(f"{item}.thank_count").alias("thank_count"),
        F.col(f"{item}.created_at").alias("created_at"),
        F.col(f"{item}.customer_ref").alias("customer_ref"),
        F.col(f"{item}.name").alias("name"),
        F.col(f"{item}.full_name").alias("full_name"),
        F.col(f"{item}.region").alias("region"),
        epoch_to_utc_timestamp(F.col(f"{item}.created_time_epoch")).alias("created_time"),
    ]
    if with_text:
        cols += [F.col(f"{item}.title").alias("title"), F.col(f"{item}.content").alias("content")]
    return cols
