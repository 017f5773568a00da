"""Expressions over JSON values whose type varies from record to record.

Values are parsed as VARIANT so each can be tested for its JSON type and read
as text, list or object without a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def vkind(v: Column) -> Column:
    """JSON type of a variant value: null, array, object, string or scalar (number, boolean)."""
    s = F.schema_of_variant(v)
    return (F.when(v.isNull() | (s == "VOID"), F.lit("null"))
            .when(s.startswith("ARRAY"), F.lit("array"))
            .when(s.startswith("OBJECT"), F.lit("object"))
            .when(s == "STRING", F.lit("string"))
            .otherwise(F.lit("scalar")))


def vtext(v: Column) -> Column:
    """A string as is; any other non-null value as its JSON text."""
    return F.when(~F.is_variant_null(v), F.try_variant_get(v, "$", "string"))


def vfield(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "string")


def license_text(v: Column) -> Column:
    """A string licence as is; an object's ``uri``, else its ``name``; otherwise ``''``."""
    schema = F.schema_of_variant(v)
    uri, name = vfield(v, "$.uri"), vfield(v, "$.name")
    from_obj = F.coalesce(F.when(uri != "", uri), F.when(name != "", name), F.lit(""))
    return F.when(schema == "STRING", vtext(v)).when(schema.startswith("OBJECT"), from_obj).otherwise(F.lit(""))


def list_or_scalar_text(v: Column, sep: str = "; ") -> Column:
    """A list's non-null elements as text joined by ``sep``; a string as is; a number or boolean as JSON text.

    Whether a value is a list shows when it is read as one; working out the schema of a long list costs more than reading it.
    """
    elems = F.transform(F.try_variant_get(v, "$", "array<variant>"), lambda e: vtext(e))
    joined = F.array_join(F.filter(elems, lambda x: x.isNotNull()), sep)
    return F.coalesce(joined, F.when(vkind(v).isin("string", "scalar"), vtext(v)), F.lit(""))


def author_list(v: Column) -> Column:
    """Authors as ``last, first`` (commas and spaces stripped at both ends), joined by ``'; '``.

    Only author objects count; a missing or null name part is ``''``. A value
    that is not a list gives ``''``.
    """
    elems = F.transform(F.try_variant_get(v, "$", "array<variant>"),
                        lambda e: F.try_variant_get(e, "$", "struct<lastName: string, firstName: string>"))
    names = F.transform(F.filter(elems, lambda e: e.isNotNull()), lambda e: F.btrim(
        F.concat(F.coalesce(e["lastName"], F.lit("")), F.lit(", "), F.coalesce(e["firstName"], F.lit(""))), F.lit(", ")))
    return F.coalesce(F.array_join(names, "; "), F.lit(""))
