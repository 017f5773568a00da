"""Plain-Python versions of the parsing and harvest queries, written straight from their rules.

They read the tables with pandas and use ``json`` and ``xml.etree``; tests compare
the Spark queries with them on small table sets.
"""

from __future__ import annotations

import json
import os
import re
import xml.etree.ElementTree as ET
from urllib.parse import unquote

import pandas as pd

OPEN_MARKERS = ["cc0", "cc by", "cc-by", "creative commons", "public domain", "open data commons", "odc",
                "pddl", "odbl", "mit", "apache", "gpl"]
KEY = ["run_id", "source", "kind", "url", "keyword", "page", "attempt"]


def load(root, name):
    return pd.read_parquet(os.path.join(root, f"{name}.parquet"))


def nn(v):
    """pandas missing values as None."""
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows(df):
    return [{k: nn(v) for k, v in r.items()} for r in df.to_dict("records")]


def distinct_responses(root):
    seen, out = set(), []
    for r in rows(load(root, "responses")):
        k = tuple(r[c] for c in KEY)
        if k not in seen:
            seen.add(k)
            out.append(r)
    return out


def ok(r):
    return r["http_status"] is not None and 200 <= r["http_status"] < 400


def text(x):
    if x is None:
        return None
    if isinstance(x, str):
        return x
    if isinstance(x, bool):
        return "true" if x else "false"
    return json.dumps(x, separators=(",", ":"), sort_keys=True, ensure_ascii=False)


def jobj(body):
    try:
        v = json.loads(body)
    except (TypeError, ValueError):
        return None
    return v if isinstance(v, dict) else None


def search_items(root):
    out = []
    for r in distinct_responses(root):
        if r["kind"] != "search" or not ok(r):
            continue
        d = jobj(r["body"])
        emb = d.get("_embedded") if d else None
        items = emb.get("stash:datasets") if isinstance(emb, dict) else None
        if not isinstance(items, list):
            continue
        for pos, it in enumerate(items):
            out.append({**{k: r[k] for k in ["run_id", "url", "keyword", "keyword_rank", "page", "attempt"]},
                        "pos": pos, "obj": it})
    return out


def licence(obj):
    v = obj.get("license") if isinstance(obj, dict) else None
    if isinstance(v, str):
        return v
    if isinstance(v, dict):
        return text(v.get("uri")) or text(v.get("name")) or ""
    return ""


def is_open(lic):
    low = (lic or "").lower()
    return any(m in low for m in OPEN_MARKERS)


def list_text(v):
    if isinstance(v, list):
        return "; ".join(text(e) for e in v if e is not None)
    if v is None or isinstance(v, dict):
        return ""
    return text(v)


def authors(v):
    if not isinstance(v, list):
        return ""
    names = [f"{text(a.get('lastName')) or ''}, {text(a.get('firstName')) or ''}".strip(", ")
             for a in v if isinstance(a, dict)]
    return "; ".join(names)


def get(obj, k):
    return obj.get(k) if isinstance(obj, dict) else None


def normalize(obj, dryad):
    ident = text(get(obj, "identifier")) or ""
    if ident.startswith("http"):
        doi = re.sub(r"^(https://doi\.org/|http://doi\.org/)", "", ident)
        doi_url = ident
    else:
        doi, doi_url = ident, ("https://doi.org/" + ident if ident else "")
    links = get(obj, "_links")
    href = text(get(get(links, "self"), "href")) or ""
    self_url = "" if not href else (href if href.startswith("http") else dryad + href)
    lic = licence(obj)
    return {"doi": doi, "source_url": self_url or doi_url, "project_title": text(get(obj, "title")) or "",
            "project_description": text(get(obj, "abstract")) or text(get(obj, "description")) or "",
            "publication_date": text(get(obj, "publicationDate")) or text(get(obj, "lastModificationDate")) or "",
            "authors": authors(get(obj, "authors")), "keywords": list_text(get(obj, "keywords")),
            "subject_area": list_text(get(obj, "fieldOfScience")), "license": lic,
            "license_url": lic if lic.startswith("http") else ""}


def dryad_url(root):
    r = load(root, "repositories")
    return r[r["name"] == "Dryad"]["url"].max()


def dataset_normalize(root):
    d = dryad_url(root)
    return [{**{k: i[k] for k in ["run_id", "url", "attempt", "pos", "keyword", "keyword_rank", "page"]},
             **normalize(i["obj"], d), "obj": i["obj"]} for i in search_items(root) if is_open(licence(i["obj"]))]


def split_strip(s):
    return [p.strip() for p in (s or "").split(";") if p.strip()]


def keyword_rows(root):
    return [{"run_id": r["run_id"], "url": r["url"], "attempt": r["attempt"], "pos": r["pos"], "kw_pos": k,
             "keyword": w} for r in dataset_normalize(root) for k, w in enumerate(split_strip(r["keywords"]))]


def norm_licence(t):
    if t is None:
        return None
    s = t.strip().lower()
    m = re.search(r"(\d+\.\d+)", s)
    v = " " + m.group(1) if m else ""
    if "cc0" in s or "public domain" in s:
        return "CC0"
    for name in ["cc by-nc-nd", "cc by-nc-sa", "cc by-nc", "cc by-nd", "cc by-sa"]:
        if name in s:
            return name.upper() + v
    if "cc by" in s or "cc-by" in s:
        return "CC BY" + v
    for k, out in [("odbl", "ODbL"), ("odc-by", "ODC-By"), ("pddl", "PDDL")]:
        if k in s:
            return out
    return t


def settled(root, kinds):
    """request_outcome over distinct attempts 1..3."""
    groups = {}
    for r in distinct_responses(root):
        if r["kind"] in kinds and r["attempt"] is not None and 1 <= r["attempt"] <= 3:
            groups.setdefault(tuple(r[c] for c in KEY[:-1]), []).append(r)
    out = []
    for k, atts in groups.items():
        dec = sorted((a for a in atts if a["http_status"] is not None and
                      (a["http_status"] < 400 or a["http_status"] in (404, 410))), key=lambda a: a["attempt"])
        d = dec[0] if dec else None
        good = d is not None and d["http_status"] < 400
        out.append({**dict(zip(KEY[:-1], k)), "keyword_rank": min(a["keyword_rank"] for a in atts),
                    "decided_attempt": d["attempt"] if d else None, "ok": good, "body": d["body"] if good else None})
    return out


def usable(body):
    d = jobj(body)
    emb = d.get("_embedded") if d else None
    items = emb.get("stash:datasets") if isinstance(emb, dict) else None
    return isinstance(items, list) and any(is_open(licence(i)) for i in items)


def prefix(pages, start, max_page=None):
    out, p = [], start
    while p in pages and (max_page is None or p <= max_page):
        out.append(p)
        p += 1
    return out


def search_page_cutoff(root, max_pages=50):
    per = {}
    for s in settled(root, ["search"]):
        key = (s["run_id"], s["keyword"])
        per.setdefault(key, {"rank": s["keyword_rank"], "pages": set()})
        per[key]["rank"] = min(per[key]["rank"], s["keyword_rank"])
        if s["ok"] and usable(s["body"]):
            per[key]["pages"].add(s["page"])
    return [{"run_id": k[0], "keyword": k[1], "keyword_rank": v["rank"], "page": p}
            for k, v in per.items() for p in prefix(v["pages"], 1, max_pages)]


def first_seen_dedup(root, max_pages=50):
    kept = {(c["run_id"], c["keyword"], c["page"]) for c in search_page_cutoff(root, max_pages)}
    recs = [r for r in dataset_normalize(root) if (r["run_id"], r["keyword"], r["page"]) in kept]
    best, out = {}, []
    for r in recs:
        key = r["doi"] or r["source_url"]
        if not key:
            out.append(r)
            continue
        o = (r["keyword_rank"], r["page"], r["pos"])
        k = (r["run_id"], key)
        if k not in best or o < best[k][0]:
            best[k] = (o, r)
    out += [v[1] for v in best.values()]
    return [{"run_id": r["run_id"], "keyword_rank": r["keyword_rank"], "page": r["page"], "pos": r["pos"],
             "query_string": r["keyword"], "doi": r["doi"], "source_url": r["source_url"], "url": r["url"],
             "attempt": r["attempt"], "obj": r["obj"]} for r in out]


def surrogate_ids(root):
    rows_ = sorted(first_seen_dedup(root), key=lambda r: (r["run_id"], r["keyword_rank"], r["page"], r["pos"]))
    p = load(root, "projects")
    base = int(p["id"].max()) if len(p) else 0
    return [{"run_id": r["run_id"], "keyword_rank": r["keyword_rank"], "page": r["page"], "pos": r["pos"],
             "id": base + i + 1} for i, r in enumerate(rows_)]


def local(tag):
    return tag.rsplit("}", 1)[-1] if isinstance(tag, str) else ""


def parse_xml(body):
    if body is None:
        return None
    try:
        return ET.fromstring(body)
    except ET.ParseError:
        return None


def child(el, name):
    for c in el:
        if local(c.tag) == name:
            return c
    return None


DC = ["title", "creator", "subject", "description", "date", "language", "identifier", "rights"]


def oai_records(root):
    out = []
    for r in distinct_responses(root):
        if r["kind"] != "oai" or not ok(r):
            continue
        x = parse_xml(r["body"])
        if x is None or child(x, "error") is not None:
            continue
        lr = child(x, "ListRecords")
        if lr is None:
            continue
        recs = [c for c in lr if local(c.tag) == "record"]
        for pos, rec in enumerate(recs):
            h, m = child(rec, "header"), child(rec, "metadata")
            dc = child(m, "dc") if m is not None else None
            if h is None or m is None or dc is None or h.get("status") == "deleted":
                continue
            hid = child(h, "identifier")
            row = {"run_id": r["run_id"], "url": r["url"], "attempt": r["attempt"], "page": r["page"], "pos": pos,
                   "header_id": (hid.text or "") if hid is not None else None}
            for n in DC:
                row[n] = [(c.text or "") for c in dc if local(c.tag) == n]
            out.append(row)
    return out


def oai_page_audit(root):
    out = []
    for r in distinct_responses(root):
        if r["kind"] != "oai":
            continue
        x = parse_xml(r["body"])
        err = child(x, "error") if x is not None else None
        lr = child(x, "ListRecords") if x is not None else None
        tok = child(lr, "resumptionToken") if lr is not None else None
        t = (tok.text or "").strip() if tok is not None else ""
        size = None
        if tok is not None and tok.get("completeListSize") is not None:
            try:
                size = int(tok.get("completeListSize"))
            except ValueError:
                size = None
        out.append({"run_id": r["run_id"], "url": r["url"], "attempt": r["attempt"], "page": r["page"],
                    "http_status": r["http_status"], "parsed": x is not None,
                    "error_code": err.get("code") if err is not None else None, "token": t or None,
                    "list_size": size,
                    "records": len([c for c in lr if local(c.tag) == "record"]) if lr is not None else 0})
    return out


def strip_list(vals):
    return [v.strip() for v in vals if v.strip()]


def dublin_core_flatten(root):
    out = []
    for r in oai_records(root):
        rights = " | ".join(strip_list(r["rights"]))
        dates = strip_list(r["date"])
        out.append({"run_id": r["run_id"], "url": r["url"], "attempt": r["attempt"], "pos": r["pos"],
                    "source": "FSD", "project_title": "; ".join(strip_list(r["title"])),
                    "authors": "; ".join(strip_list(r["creator"])), "keywords": "; ".join(strip_list(r["subject"])),
                    "subject_area": "; ".join(strip_list(r["subject"])),
                    "language": "; ".join(strip_list(r["language"])),
                    "project_description": " ".join(strip_list(r["description"])),
                    "license": rights or "Unknown", "publication_date": dates[0] if dates else ""})
    return out


def study(s):
    m = re.search(r"FSD\d+", s or "", re.I)
    return m.group(0).upper() if m else ""


def identifier_resolve(root, marker="fsd.example", base="https://services.fsd.example"):
    out = []
    for r in oai_records(root):
        ids = strip_list(r["identifier"])
        dois = [i for i in ids if "doi.org" in i]
        doi = re.sub(r"^(https://doi\.org/|http://doi\.org/)", "", dois[-1]) if dois else ""
        st = next((study(i) for i in ids if study(i)), "") or study(r["header_id"])
        links = [i for i in ids if "doi.org" not in i and i.startswith("http")]
        home = [i for i in links if marker in i]
        url = home[-1] if home else (links[0] if links else (f"{base}/catalogue/{st}?lang=en" if st else ""))
        out.append({"run_id": r["run_id"], "url": r["url"], "attempt": r["attempt"], "pos": r["pos"],
                    "doi": doi, "source_url": url, "study_number": st})
    return out


SHOWING = re.compile(r"Showing\s+(\d+)\s*/\s*(\d+)")
LINK = re.compile(r"/catalogue/(FSD\d+)\?", re.I)


def catalogue_last(body):
    m = SHOWING.search(body or "")
    return m is None or int(m.group(1)) >= int(m.group(2))


def oai_token(body):
    x = parse_xml(body)
    lr = child(x, "ListRecords") if x is not None else None
    tok = child(lr, "resumptionToken") if lr is not None else None
    t = (tok.text or "").strip() if tok is not None else ""
    return t or None


def harvest_page_cutoff(root):
    out = []
    for kind, start in (("catalogue", 0), ("oai", 1)):
        per = {}
        for s in settled(root, [kind]):
            if s["ok"]:
                last = catalogue_last(s["body"]) if kind == "catalogue" else oai_token(s["body"]) is None
                d = per.setdefault(s["run_id"], {})
                d[s["page"]] = d.get(s["page"], False) or last
        for run, pages in per.items():
            for p in prefix(set(pages), start):
                out.append({"run_id": run, "kind": kind, "page": p, "is_last": pages[p]})
                if pages[p]:
                    break
    return out


def open_study_set(root):
    kept = {(c["run_id"], c["page"]) for c in harvest_page_cutoff(root) if c["kind"] == "catalogue"}
    runs = {s["run_id"] for s in settled(root, ["catalogue"])}
    seq = {}
    for s in sorted(settled(root, ["catalogue"]), key=lambda s: (s["run_id"], s["page"])):
        if s["ok"] and (s["run_id"], s["page"]) in kept:
            for m in LINK.findall(s["body"] or ""):
                lst = seq.setdefault(s["run_id"], [])
                if m.upper() not in lst:
                    lst.append(m.upper())
    out = []
    for run in runs:
        lst = seq.get(run) or ["FSD3892", "FSD3847"]
        out += [{"run_id": run, "study_number": st, "rank": i} for i, st in enumerate(lst)]
    return out


def access_class_enrich(root):
    opened = {(o["run_id"], o["study_number"]) for o in open_study_set(root)}
    flat = {(r["run_id"], r["url"], r["attempt"], r["pos"]): r for r in dublin_core_flatten(root)}
    out = []
    for i in identifier_resolve(root):
        k = (i["run_id"], i["url"], i["attempt"], i["pos"])
        a = (i["run_id"], i["study_number"]) in opened
        out.append({"run_id": i["run_id"], "url": i["url"], "attempt": i["attempt"], "pos": i["pos"],
                    "study_number": i["study_number"], "access_class": "A" if a else "B",
                    "license": "CC BY 4.0" if a else flat[k]["license"],
                    "license_url": "https://creativecommons.org/licenses/by/4.0/" if a else "",
                    "query_string": "oai-pmh:data_kind:Qualitative"})
    return out


def oai_token_chain(root):
    nodes = {}
    for s in settled(root, ["oai"]):
        m = re.search(r"[?&]resumptionToken=([^&#]*)", s["url"])
        nodes[(s["run_id"], s["url"])] = {**s, "in": unquote(m.group(1)) if m else None,
                                          "token": oai_token(s["body"]) if s["ok"] else None}
    out = []
    for run in {k[0] for k in nodes}:
        ns = [n for k, n in nodes.items() if k[0] == run]
        starts = sorted((n for n in ns if n["in"] is None), key=lambda n: (n["page"], n["url"]))
        if not starts:
            continue
        cur, hop, seen = starts[0], 0, set()
        while cur is not None and cur["url"] not in seen:
            seen.add(cur["url"])
            out.append({"run_id": run, "url": cur["url"], "page": cur["page"], "hop": hop, "token": cur["token"]})
            nxt = sorted((n for n in ns if cur["token"] is not None and n["in"] == cur["token"]),
                         key=lambda n: (n["page"], n["url"]))
            cur, hop = (nxt[0] if nxt else None), hop + 1
    return out


def listing_elements(root):
    d = dryad_url(root)
    out = []
    for r in distinct_responses(root):
        if r["kind"] != "files" or not ok(r):
            continue
        body = jobj(r["body"])
        emb = body.get("_embedded") if body else None
        items = emb.get("stash:files") if isinstance(emb, dict) else None
        if not isinstance(items, list):
            continue
        for pos, el in enumerate(items):
            name = (text(get(el, "path")) or text(get(el, "name"))) or None
            links = get(el, "_links")
            href = next((h for h in (text(get(get(links, n), "href")) for n in
                                     ["stash:file-download", "stash:download", "self"]) if h), "")
            url = "" if not href else (href if href.startswith("http") else d + href)
            ftype = name.rsplit(".", 1)[-1].lower() if name and "." in name else ""
            out.append({"run_id": r["run_id"], "url": r["url"], "attempt": r["attempt"], "file_pos": pos,
                        "file_name": name, "file_url": url, "file_type": ftype,
                        "status": "FAILED_SERVER_UNRESPONSIVE"})
    return out


def response_validation(root):
    groups = {}
    for r in rows(load(root, "responses")):
        k = tuple(r[c] for c in KEY)
        g = groups.setdefault(k, {"r": r, "n": 0})
        g["n"] += 1
    out = []
    for k, g in groups.items():
        r = g["r"]
        s, kind = r["http_status"], r["kind"]
        if s is None:
            v = "transport_error"
        elif s >= 400:
            v = "http_error"
        elif kind not in ("search", "version", "versions", "files", "oai", "catalogue"):
            v = "unknown_kind"
        elif (kind in ("search", "version", "versions", "files") and jobj(r["body"]) is None) or \
                (kind == "oai" and parse_xml(r["body"]) is None):
            v = "unparseable"
        else:
            v = "ok"
        late = (r["landed_at"] - r["fetched_at"]).total_seconds() > 3600
        out.append({**dict(zip(KEY, k)), "copies": g["n"], "verdict": v, "late": late})
    return out


def person_rows(root):
    return [{"run_id": r["run_id"], "url": r["url"], "attempt": r["attempt"], "pos": r["pos"], "person_pos": k,
             "name": w, "role": "AUTHOR"} for r in dataset_normalize(root) for k, w in enumerate(split_strip(r["authors"]))]


def author_format(root):
    return [{"run_id": i["run_id"], "url": i["url"], "attempt": i["attempt"], "pos": i["pos"],
             "authors": authors(get(i["obj"], "authors"))} for i in search_items(root)]


def doi_normalize(root):
    out = {}
    for i in search_items(root):
        ident = get(i["obj"], "identifier")
        if not isinstance(ident, str) or ident == "":
            continue
        if ident.startswith("http"):
            doi, url = re.sub(r"^(https://doi\.org/|http://doi\.org/)", "", ident), ident
        else:
            doi, url = ident, "https://doi.org/" + ident
        from urllib.parse import quote
        out[ident] = {"identifier": ident, "doi": doi, "doi_url": url, "doi_encoded": quote(doi, safe="")}
    return list(out.values())


def file_rows(root):
    return [{"run_id": r["run_id"], "url": r["url"], "attempt": r["attempt"], "file_pos": r["file_pos"],
             "file_name": r["file_name"] or "", "file_type": r["file_type"] or "", "status": r["status"]}
            for r in listing_elements(root) if r["file_name"]]


def study_file_rows(root, base="https://services.fsd.example"):
    opened = {(o["run_id"], o["study_number"]) for o in open_study_set(root)}
    out = []
    for i in identifier_resolve(root):
        st = i["study_number"] or study(i["source_url"])
        if not st:
            continue
        a = (i["run_id"], st) in opened
        out.append({"run_id": i["run_id"], "url": i["url"], "attempt": i["attempt"], "pos": i["pos"],
                    "study_number": st, "file_name": st + ".zip", "file_type": "zip",
                    "status": "FAILED_LOGIN_REQUIRED",
                    "file_url": f"{base}/catalogue/download?lang=en&study_language=en" if a else "",
                    "file_url_referrer": f"{base}/catalogue/{st}?tab=download&lang=en&study_language=en" if a else ""})
    return out


def license_normalize(root):
    texts = {t for t in load(root, "licenses")["license"].tolist() if nn(t) is not None}
    texts |= {licence(i["obj"]) for i in search_items(root)}
    return [{"license_raw": t, "license_norm": norm_licence(t)} for t in texts]


def term_yield(root):
    cut = search_page_cutoff(root)
    kept = {(c["run_id"], c["keyword"], c["page"]) for c in cut}
    terms = {}
    for r in distinct_responses(root):
        if r["kind"] == "search":
            k = (r["run_id"], r["keyword"])
            terms[k] = min(terms.get(k, r["keyword_rank"]), r["keyword_rank"])
    first = first_seen_dedup(root)
    out = []
    for (run, kw), rank in terms.items():
        out.append({"run_id": run, "keyword": kw, "keyword_rank": rank,
                    "pages_read": sum(1 for c in cut if (c["run_id"], c["keyword"]) == (run, kw)),
                    "open_hits": sum(1 for r in dataset_normalize(root)
                                     if (r["run_id"], r["keyword"], r["page"]) in kept and r["keyword"] == kw
                                     and r["run_id"] == run),
                    "new_projects": sum(1 for f in first if f["run_id"] == run and f["query_string"] == kw)})
    return out



def file_listing_resolve(root):
    from urllib.parse import quote
    d = dryad_url(root)
    api = d + "/api/v2"
    settled_ = {(x["run_id"], x["kind"], x["url"]): x for x in settled(root, ["version", "versions", "files"])}

    def ok(run, kind, url):
        x = settled_.get((run, kind, url))
        return x is not None and x["ok"]

    def absolute(h):
        return "" if not h else (h if h.startswith("http") else d + h)

    out = []
    for r in first_seen_dedup(root):
        if not r["doi"]:
            continue
        run, links = r["run_id"], get(r["obj"], "_links")
        enc = quote(r["doi"], safe="")
        found = None
        u1 = absolute(text(get(get(links, "stash:files"), "href")))
        if u1 and ok(run, "files", u1):
            found = (1, u1)
        if found is None:
            v = absolute(text(get(get(links, "stash:version"), "href")))
            if v and ok(run, "version", v):
                body = jobj(settled_[(run, "version", v)]["body"])
                u2 = absolute(text(get(get(get(body, "_links"), "stash:files"), "href")))
                if u2 and ok(run, "files", u2):
                    found = (2, u2)
        if found is None:
            vs = f"{api}/datasets/{enc}/versions"
            if ok(run, "versions", vs):
                body = jobj(settled_[(run, "versions", vs)]["body"])
                lst = get(get(body, "_embedded"), "stash:versions")
                first = lst[0] if isinstance(lst, list) and lst else None
                u3 = absolute(text(get(get(get(first, "_links"), "stash:files"), "href")))
                if u3 and ok(run, "files", u3):
                    found = (3, u3)
        if found is None:
            u4 = f"{api}/datasets/{enc}/files"
            if ok(run, "files", u4):
                found = (4, u4)
        if found:
            out.append({"run_id": run, "url": r["url"], "attempt": r["attempt"], "pos": r["pos"],
                        "route": found[0], "listing_url": found[1]})
    return out


def source_union(root):
    dois = {(i["run_id"], i["url"], i["attempt"], i["pos"]): i["doi"] for i in identifier_resolve(root)}
    out = [{"source": "Dryad", "source_rank": 0, "run_id": f["run_id"], "url": f["url"], "pos": f["pos"],
            "study_number": "", "doi": f["doi"]} for f in first_seen_dedup(root)]
    out += [{"source": "FSD", "source_rank": 1, "run_id": a["run_id"], "url": a["url"], "pos": a["pos"],
             "study_number": a["study_number"], "doi": dois[(a["run_id"], a["url"], a["attempt"], a["pos"])]}
            for a in access_class_enrich(root)]
    return out


def harvest_summary(root):
    """Per run and source: deduplicated projects, listed files and open (class A) studies."""
    out = {}
    listings = {}
    decided = {(x["run_id"], x["url"]): x["decided_attempt"] for x in settled(root, ["files"]) if x["ok"]}
    for e in listing_elements(root):
        if e["file_name"] and decided.get((e["run_id"], e["url"])) == e["attempt"]:
            listings.setdefault((e["run_id"], e["url"]), []).append(e)
    json_files = {}
    for r in file_listing_resolve(root):
        json_files[r["run_id"]] = json_files.get(r["run_id"], 0) + len(listings.get((r["run_id"], r["listing_url"]), []))
    for f in first_seen_dedup(root):
        k = (f["run_id"], "Dryad")
        out.setdefault(k, {"projects": 0, "files": json_files.get(f["run_id"], 0), "open_studies": 0})
        out[k]["projects"] += 1
    kept = {(c["run_id"], c["page"]) for c in harvest_page_cutoff(root) if c["kind"] == "oai"}
    oai_decided = {(x["run_id"], x["url"]): x["decided_attempt"] for x in settled(root, ["oai"]) if x["ok"]}
    classes = {(a["run_id"], a["url"], a["attempt"], a["pos"]): a for a in access_class_enrich(root)}
    for r in oai_records(root):
        if (r["run_id"], r["page"]) not in kept or oai_decided.get((r["run_id"], r["url"])) != r["attempt"]:
            continue
        a = classes[(r["run_id"], r["url"], r["attempt"], r["pos"])]
        k = (r["run_id"], "FSD")
        row = out.setdefault(k, {"projects": 0, "files": 0, "open_studies": 0})
        row["projects"] += 1
        row["open_studies"] += a["access_class"] == "A"
        row["files"] += 1 if a["study_number"] else 0
    return [{"run_id": k[0], "source": k[1], **v} for k, v in out.items()]
