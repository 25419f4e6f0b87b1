"""Rendering bars and requests as text.

Prices are written in the JVM's ``Double.toString`` form (``11.0``, ``9.75``,
``1.0E7``, ``1.0E-4``), which is what Spark's own double-to-string cast and
``to_json`` produce; ``to_json`` writes NaN and the infinities as the strings
``"NaN"``, ``"Infinity"`` and ``"-Infinity"``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_FIELDS = ["open", "high", "low", "close"]


def bar_struct(has_quantity: bool) -> Column:
    """The typed bar in wire order: date, [quantity,] open, high, low, close."""
    cols = [F.col("date")]
    if has_quantity:
        cols.append(F.col("quantity"))
    cols += [F.col(c) for c in PRICE_FIELDS]
    return F.struct(*cols)


def bar_json(has_quantity: bool) -> Column:
    """One bar as a compact JSON object (fields in wire order)."""
    return F.to_json(bar_struct(has_quantity))


def json_array(elements: Column) -> Column:
    """An array of JSON texts joined into one compact JSON array."""
    return F.concat(F.lit("["), F.array_join(elements, ","), F.lit("]"))


def quoted_bar_json(has_quantity: bool) -> Column:
    """The bar model's own text form: prices quoted, two spaces before "high".

    The date is inserted raw, without escaping.
    """
    price = {c: F.col(c).cast("string") for c in PRICE_FIELDS}
    parts = [F.lit('{"date": "'), F.col("date"), F.lit('", ')]
    if has_quantity:
        parts += [F.lit('"quantity": '), F.col("quantity").cast("string"), F.lit(", ")]
    parts += [
        F.lit('"open": "'), price["open"],
        F.lit('",  "high": "'), price["high"],
        F.lit('", "low": "'), price["low"],
        F.lit('", "close": "'), price["close"],
        F.lit('"}'),
    ]
    return F.concat(*parts)


def endpoint_url(host_prefix: str, port: int, path: str, key: Column) -> Column:
    """``http://<prefix><key>:<port><path>`` with the key in plain decimal."""
    return F.concat(
        F.lit("http://" + host_prefix), key.cast("string"), F.lit(f":{int(port)}{path}")
    )


def utf8_length(text: Column) -> Column:
    """Length of a text in UTF-8 bytes."""
    return F.octet_length(text).cast("bigint")
