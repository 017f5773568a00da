"""What downloaded archives hold: their members, unpacked and classified."""

from __future__ import annotations

import hashlib
import io
import zipfile
import zlib
from collections.abc import Iterator
from lzma import LZMAError

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.files import file_class, file_type, safe_file_name
from quarry.operators.fetches import latest_contents, succeeded_bodies

ARCHIVE_NAME = r"(?i)\.(zip|qdpx)\z"
PIECE = 1 << 24             # bytes of a member that are held and stored in one row
DAMAGE = (zipfile.BadZipFile, zlib.error, LZMAError, RuntimeError, EOFError, OSError, ValueError, NotImplementedError, UnicodeError)
SCHEMA = "archive string, reason string, member_pos int, member_name string, bytes bigint, sha256 string, piece_no int, piece binary"


def _pieces(archive: zipfile.ZipFile, member: zipfile.ZipInfo) -> Iterator[bytes]:
    with archive.open(member) as stream:
        yield stream.read(PIECE)
        while piece := stream.read(PIECE):
            yield piece


def unpacked(digest: str, body: bytes) -> Iterator[tuple]:
    """Rows of ``SCHEMA`` for every piece of every member, or a single one with the reason why the archive can't be unpacked.

    All members are read to their end before the first one is handed on, so a damaged archive gives no members.
    """
    members = []
    try:
        with zipfile.ZipFile(io.BytesIO(body)) as archive:
            for member in archive.infolist():
                if not member.is_dir():
                    size, sha = 0, hashlib.sha256()
                    for piece in _pieces(archive, member):
                        size += len(piece)
                        sha.update(piece)
                    members.append((member, size, sha.hexdigest()))
    except DAMAGE as damage:
        yield digest, str(damage) or type(damage).__name__, None, None, None, None, 0, None
        return
    with zipfile.ZipFile(io.BytesIO(body)) as archive:
        for pos, (member, size, sha) in enumerate(members):
            for n, piece in enumerate(_pieces(archive, member)):
                yield digest, None, pos, member.orig_filename, size, sha, n, piece


def archive_unpack(fetches: DataFrame, out: str) -> DataFrame:
    """Unpack all downloaded ``.zip`` and ``.qdpx`` files; one row per file and member, with the member's type and class.

    Writes ``<out>/rejected=false`` (each distinct archive once: its members' bytes in pieces, under a ``path`` that starts with the archive's
    SHA-256 and the member's position, whatever its name) and ``<out>/rejected=true`` (archives that can't be unpacked, with the reason).
    """
    spark = fetches.sparkSession
    files = latest_contents(fetches).filter(F.col("file_name").rlike(ARCHIVE_NAME)).select("file_url", "file_name", F.col("sha256").alias("archive"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in SCHEMA.split(", ")]
        for batch in batches:
            for digest, body in zip(batch["sha256"], batch["body"]):
                rows, held = [], 0
                for row in unpacked(digest, body):
                    rows.append(row)
                    held += len(row[-1] or b"")
                    if held >= PIECE or len(rows) == 10_000:
                        yield pd.DataFrame(rows, columns=names, dtype=object)
                        rows, held = [], 0
                if rows:
                    yield pd.DataFrame(rows, columns=names, dtype=object)

    bodies = succeeded_bodies(fetches.filter(F.col("file_name").rlike(ARCHIVE_NAME)))
    found = bodies.mapInPandas(run, SCHEMA).join(files.select("archive").distinct(), "archive", "left_semi").dropDuplicates(["archive", "member_pos", "piece_no"])
    last = F.substring_index("member_name", "/", -1)
    place = F.concat_ws("/", "archive", F.col("member_pos").cast("string"), safe_file_name(last))
    found.withColumn("path", F.when(F.col("reason").isNull(), place)).withColumn("rejected", F.col("reason").isNotNull()).write.partitionBy("rejected").parquet(out)
    members = spark.read.schema(f"{SCHEMA}, path string, rejected boolean").parquet(out).filter("NOT rejected AND piece_no = 0")
    return files.join(members.select("archive", "member_pos", "member_name", "bytes", "sha256"), "archive").select(
        "file_url", "file_name", "member_pos", "member_name", "bytes", "sha256", file_type(last).alias("file_type"), file_class(file_type(last)).alias("file_class"))
