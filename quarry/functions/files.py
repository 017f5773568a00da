"""File-name expressions: extension, file class and storage-safe path segments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry import vocab


def file_type(name: Column) -> Column:
    """Lower-cased text after the last dot; ``''`` without a dot (``.csv`` gives ``csv``)."""
    n = F.coalesce(name, F.lit(""))
    return F.when(n.contains("."), F.lower(F.substring_index(n, ".", -1))).otherwise(F.lit(""))


def file_class_flags(ftype: Column, qda: list[str] | None = None,
                     primary: list[str] | None = None) -> tuple[Column, Column, Column]:
    """``(is_qda, is_primary, is_additional)``: exactly one is true, in that priority."""
    qda = qda or vocab.QDA_EXTENSIONS
    primary = primary or vocab.PRIMARY_EXTENSIONS
    t = F.coalesce(ftype, F.lit(""))
    is_qda = t.isin(qda)
    is_primary = ~is_qda & t.isin(primary)
    is_additional = ~is_qda & ~is_primary
    return is_qda, is_primary, is_additional


def file_class(ftype: Column) -> Column:
    is_qda, is_primary, _ = file_class_flags(ftype)
    return F.when(is_qda, "qda").when(is_primary, "primary").otherwise("additional")


_UNSAFE = r"[^A-Za-z0-9._ ()\-]"


def safe_segment(c: Column, max_len: int = 100, stem_len: int = 95) -> Column:
    """A path segment safe on any file system.

    Every character outside ``[A-Za-z0-9._ ()-]`` becomes ``_``. A name with a
    dot keeps ``stem_len`` characters before its last dot plus the whole
    extension; one without keeps ``max_len``. ``.`` and ``..`` become ``_``.
    """
    s = F.regexp_replace(F.coalesce(c, F.lit("")), _UNSAFE, "_")
    ext = F.substring_index(s, ".", -1)
    stem = F.substring(s, F.lit(1), F.length(s) - F.length(ext) - F.lit(1))
    cut = F.when(s.contains("."), F.concat(F.substring(stem, 1, stem_len), F.lit("."), ext)).otherwise(
        F.substring(s, 1, max_len))
    return F.when(cut.isin(".", ".."), F.lit("_")).otherwise(cut)


def safe_file_name(c: Column) -> Column:
    """A safe segment for a file name; an empty name becomes ``file``."""
    seg = safe_segment(c)
    return F.when(seg == "", F.lit("file")).otherwise(seg)


def storage_path(source: Column, folder: Column, name: Column) -> Column:
    """``source/folder/name`` with every segment made safe."""
    return F.concat_ws("/", safe_segment(source), safe_segment(folder), safe_file_name(name))
