"""Records inside JSON documents, as a table.

``json_records`` walks a key path in every document, takes the array found
there (a lone object counts as one record), keeps the records a filter
accepts and returns them as text columns named by the keys of the first
surviving record, in that record's key order.  Keys a later record lacks are
NULL; extra keys are dropped.  A rename map can rename columns.

Records are handled as Variant values, so JSON numbers keep their exact
decimal value when read as text.  Only the first record's key list reaches
the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _variant_path(path: str) -> str:
    return "$" + "".join(f"['{part}']" for part in path.split(".") if part)


def records_at(doc: Column, path: str) -> Column:
    """The value at ``path`` as an array of Variant records; a lone object is one record."""
    vpath = _variant_path(path)
    as_array = F.try_variant_get(doc, vpath, "array<variant>")
    lone = F.try_variant_get(doc, vpath, "variant")
    return F.when(as_array.isNotNull(), as_array).when(lone.isNotNull(), F.array(lone))


def explode_records(
    docs: DataFrame,
    body: str,
    path: str,
    keep: Sequence[str] = (),
    where: Callable[[Column], Column] | None = None,
    parsed: str | None = None,
) -> DataFrame:
    """One row per record: the ``keep`` columns, ``pos`` (position in its array) and ``record``.

    ``parsed`` names a column already holding the body as Variant, to avoid
    parsing it again.
    """
    doc = F.col(parsed) if parsed else F.try_parse_json(body)
    rows = docs.select(*keep, F.posexplode(records_at(doc, path)).alias("pos", "record"))
    if where is not None:
        rows = rows.where(where(F.col("record")))
    return rows


def first_record_keys(
    docs: DataFrame, records: DataFrame, body: str, path: str, order: Sequence[str]
) -> list[str] | None:
    """Keys of the first record under ``order`` (then position), in document order.

    The first record is located by its document's ``order`` values and its
    position; its keys are then read from that document's text, since Variant
    keeps object keys sorted.  ``order`` must identify a document.
    """
    first = records.orderBy(*order, "pos").select(*order, "pos").limit(1).collect()
    if not first:
        return None
    row = first[0]
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.lit(row[c])) for c in order], F.lit(True))
    text = F.get_json_object(body, f"$.{path}")
    record = F.when(F.ltrim(text).startswith("{"), text).otherwise(
        F.get_json_object(body, f"$.{path}[{row['pos']}]")
    )
    keys = docs.where(same).select(F.json_object_keys(record).alias("keys")).limit(1).collect()
    return list(dict.fromkeys(keys[0]["keys"] or [])) if keys else None


def record_columns(records: DataFrame, keys: Sequence[str], keep: Sequence[str] = (),
                   rename: dict[str, str] | None = None) -> DataFrame:
    """The records as text columns ``keys`` (renamed through ``rename``)."""
    rename = rename or {}

    def leaf(key: str) -> Column:
        vpath = "$['" + key.replace("'", "\\'") + "']"
        return F.try_variant_get(F.col("record"), vpath, "string").alias(rename.get(key, key))

    return records.select(*keep, *[leaf(k) for k in keys])


def json_records(
    docs: DataFrame,
    body: str,
    path: str,
    order: Sequence[str],
    rename: dict[str, str] | None = None,
    where: Callable[[Column], Column] | None = None,
    parsed: str | None = None,
    ordered: bool = True,
    keep: Sequence[str] = (),
) -> DataFrame | None:
    """Records at ``path`` of every document as a text table (see the module docstring).

    ``order`` names columns that identify and order the documents; with
    ``ordered`` the records come out in that order, then by position.
    ``keep`` names columns among ``order`` and ``pos`` to return before the keys.
    Returns None when no document holds a record.
    """
    rows = explode_records(docs, body, path, keep=order, where=where, parsed=parsed)
    keys = first_record_keys(docs, rows, body, path, order)
    if keys is None:
        return None
    if ordered:
        rows = rows.orderBy(*order, "pos")
    return record_columns(rows, keys, keep, rename)
