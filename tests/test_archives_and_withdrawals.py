"""Unpacked archives and withdrawn studies, on archives and OAI pages made up for the tests."""

import hashlib
import io
import zipfile

from landed_rows import FETCH_SCHEMA, T0, response, responses_df
from quarry.operators import archives
from quarry.operators.withdrawals import withdraw_studies
from quarry.tables import SCHEMAS


def packed(*members, **options):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED, **options) as z:
        for name, content in members:
            z.writestr(zipfile.ZipInfo(name), content)
    return out.getvalue()


def test_archives_give_all_members_or_a_reason(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archives, "PIECE", 1000)
    members = [("data/", b""), ("data/a.QDPX", b"x" * 2500), ("../../etc/Notes.txt", b"n"), ("data/a.QDPX", b""), ("ä.csv", b"1"), ("noext", b"1")]
    good = packed(*members)
    damaged = bytearray(packed(("a.txt", b"first"), ("b.txt", b"second" * 50)))
    damaged[damaged.index(b"b.txt") + 8] ^= 255
    secret = packed(("a.txt", b"first"))
    secret = secret[:6] + b"\1" + secret[7:]
    secret = secret[:secret.index(b"PK\1\2") + 8] + b"\1" + secret[secret.index(b"PK\1\2") + 9:]       # both headers say that it is encrypted
    bodies = {"good.zip": good, "same.ZIP": good, "project.qdpx": packed(("x.pdf", b"x")), "plain.txt": good, "damaged.zip": bytes(damaged),
              "secret.zip": secret, "cut.zip": good[:-30], "none.zip": packed()}
    rows = [(1, "Dryad", f"https://files.example/{n}", n, "", 1, 200, f"https://files.example/{n}", "application/zip", None, bytearray(b), T0) for n, b in bodies.items()]
    got = archives.archive_unpack(spark.createDataFrame(rows + rows[:3], FETCH_SCHEMA), str(tmp_path / "out")).collect()
    files = [m for m in members if not m[0].endswith("/")]
    kinds = [("qdpx", "qda"), ("txt", "primary"), ("qdpx", "qda"), ("csv", None), ("", "additional")]
    for name in ("good.zip", "same.ZIP"):
        own = sorted((g for g in got if g.file_name == name), key=lambda g: g.member_pos)
        assert [(g.member_pos, g.member_name, g.bytes, g.sha256) for g in own] == [
            (i, n, len(c), hashlib.sha256(c).hexdigest()) for i, (n, c) in enumerate(files)]
        assert all(g.file_type == t and c in (None, g.file_class) for g, (t, c) in zip(own, kinds))
    assert {g.file_name for g in got} == {"good.zip", "same.ZIP", "project.qdpx"} and len(got) == 11
    stored = spark.read.parquet(str(tmp_path / "out")).collect()
    assert {s.archive for s in stored if s.reason} == {hashlib.sha256(bodies[n]).hexdigest() for n in ("damaged.zip", "secret.zip", "cut.zip") if bodies[n][:2] == b"PK"}
    whole = {}
    for s in sorted((s for s in stored if not s.reason), key=lambda s: s.piece_no):
        assert s.path.startswith(f"{s.archive}/{s.member_pos}/") and ".." not in s.path.split("/")
        whole[s.archive, s.member_pos] = whole.get((s.archive, s.member_pos), b"") + bytes(s.piece)
    assert [whole[hashlib.sha256(good).hexdigest(), i] for i in range(5)] == [c for _, c in files] and len(whole) == 6


def page(*records):
    listed = "".join(f'<record><header{" status=" + chr(34) + "deleted" + chr(34) if gone else ""}><identifier>oai:example:{study}</identifier></header></record>'
                     for study, gone in records)
    return f'<OAI-PMH xmlns="http://www.openarchives.org/OAI/2.0/"><ListRecords>{listed}</ListRecords></OAI-PMH>'


def test_withdrawn_studies_leave_the_catalog(spark, tmp_path):
    def oai(run, n, body, **more):
        return response("oai", f"https://oai.example/{n}", body, run_id=run, source="FSD", page=n, **more)
    r = responses_df(spark, [
        oai(1, 1, page(("FSD1", False), ("FSD2", True), ("FSD3", True), ("none", True))),
        oai(2, 1, page(("fsd1", True), ("FSD3", True), ("FSD4", True))), oai(2, 2, page(("FSD3", False), ("FSD5", True))[:-9]),
        oai(2, 3, page(("FSD3", False))), oai(2, 4, page(("FSD6", True)), status=500)])
    names = [c.split()[0] for c in SCHEMAS["projects"].split(", ")]
    projects = [dict.fromkeys(names, "") | {"id": i, "repository_id": 11, "download_date": T0, "run_id": 1, "download_repository_folder": folder,
                                            "download_project_folder": study} for i, (study, folder) in enumerate(
        [("FSD1", "fsd"), ("fsd2", "FSD"), ("FSD3", "fsd"), ("FSD4", "dryad"), ("FSD5", "fsd"), ("FSD6", "fsd"), ("FSD1", "fsd"), ("fsd1", "fsd")])]
    files = [(1, 0, "a.zip"), (2, 0, "b.zip"), (3, 6, "a.zip"), (4, 1, "c.zip"), (5, 2, "d.zip"), (6, 99, "e.zip"), (7, 2, "FSD1")]
    tables = {"projects": spark.createDataFrame([tuple(p[n] for n in names) for p in projects], SCHEMAS["projects"]),
              "files": spark.createDataFrame([(i, p, n, "zip", None, 1) for i, p, n in files], SCHEMAS["files"]),
              "keywords": spark.createDataFrame([(1, 0, "k", 1), (2, 2, "k", 1)], SCHEMAS["keywords"])}
    stored = spark.createDataFrame([("FSD/FSD1/a.zip",), ("FSD/FSD1/a.zip",), ("FSD/FSD3/d.zip",), ("FSD/FSD1/x.zip",)], "path string")
    got = withdraw_studies(r, tables, spark.createDataFrame([(11, "FSD", "")], "repository_id int, name string, url string"), stored, str(tmp_path / "out")).collect()
    assert {tuple(g[c] for c in ("project_id", "study_number", "run_id", "files", "payloads")) for g in got} == {
        (0, "FSD1", 2, 2, 1), (6, "FSD1", 2, 1, 1), (7, "FSD1", 2, 0, 0), (1, "FSD2", 1, 1, 0)}
    left = {n: sorted(x.id for x in spark.read.parquet(f"{tmp_path}/out/{n}").collect()) for n in tables}
    assert left == {"projects": [2, 3, 4, 5], "files": [5, 6, 7], "keywords": [2]}
    assert [x.path for x in spark.read.parquet(f"{tmp_path}/out/payloads_to_delete").collect()] == ["FSD/FSD1/a.zip"]
