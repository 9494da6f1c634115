"""Plain-Python statements of what the queries return, row by row, for brute-force comparison."""

from __future__ import annotations

import json
import re

import pyarrow.parquet as pq

FIELDS = ("category", "index", "unique_id", "title", "description", "follower_count", "tag_list",
          "is_image_or_video", "image_src", "downloaded", "save_location")
TEXT = tuple(f for f in FIELDS if f not in ("index", "downloaded"))
BATCH = ("index", "category", "description", "downloaded", "follower_count", "image_src", "is_image_or_video",
         "save_location", "tag_list", "title", "unique_id")
STREAM = ("index", "unique_id", "category", "title", "description", "tag_list", "downloaded", "follower_count",
          "is_image_or_video", "image_src", "save_location")
PLACEHOLDERS = {"title": "No Title Data Available", "description": "No description available Story format",
                "follower_count": "User Info Error", "image_src": "Image src error",
                "tag_list": "N,o, ,T,a,g,s, ,A,v,a,i,l,a,b,l,e"}
I32 = (-(2**31), 2**31 - 1)
I64 = (-(2**63), 2**63 - 1)


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def _reject_constants(x):
    raise ValueError(x)


def loads(text: str):
    """Strict JSON; raises ValueError for anything that is not one JSON value."""
    return json.loads(text, parse_constant=_reject_constants)


def lenient(s, bounds=I32):
    if s is None:
        return None
    s = s.strip(" \t\n\r\f\v")
    m = re.fullmatch(r"([+-]?[0-9]+)(\.[0-9]*)?", s)
    if m:
        v = int(m.group(1))
        return v if bounds[0] <= v <= bounds[1] else None
    if re.fullmatch(r"[+-]?\.[0-9]*", s):
        return 0
    return None


def as_text(v):
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, int):
        return str(v)
    return json.dumps(v, separators=(",", ":"))


def message_records(value):
    """Records of one message payload: a bare object or the elements of an array, a null one being without values."""
    if value is None:
        return []
    try:
        o = loads(value.decode("utf-8", errors="replace"))
    except ValueError:
        return []
    if isinstance(o, dict):
        return [o]
    if isinstance(o, list) and all(isinstance(e, (dict, type(None))) for e in o):
        return [e or {} for e in o]
    return []


def stream_record(o: dict) -> dict:
    out = {f: as_text(o.get(f)) for f in TEXT}
    i = o.get("index")
    out["index"] = i if isinstance(i, int) and not isinstance(i, bool) and I32[0] <= i <= I32[1] else None
    out["downloaded"] = as_text(o.get("downloaded"))
    return out


def flatten(folder: str) -> list[dict]:
    rows = []
    for m in table(folder, "pin_messages"):
        for e, o in enumerate(message_records(m["value"])):
            rows.append({"partition": m["partition"], "offset": m["offset"], "element": e, "timestamp": m["timestamp"], **stream_record(o)})
    return rows


def decode_reason(value):
    if value is None:
        return "null"
    text = value.decode("utf-8", errors="replace")
    if text.strip(" \t\r\n") == "":
        return "empty"
    if message_records(value):
        return None
    try:
        o = loads(text)
    except ValueError:
        return "not_json"
    if isinstance(o, list):
        return "empty_array"
    return "not_object"


def clean_values(r: dict) -> dict:
    out = {}
    for f in TEXT:
        v = r[f]
        if f in PLACEHOLDERS and v == PLACEHOLDERS[f]:
            v = None
        out[f] = v
    if out["save_location"] is not None:
        out["save_location"] = out["save_location"].replace("Local save in ", "")
    fc = out["follower_count"]
    out["follower_count"] = lenient(fc.replace("M", "000000").replace("k", "000")) if fc is not None else None
    for f in ("index", "downloaded"):
        v = r[f]
        if isinstance(v, str):
            out[f] = lenient(v)
        else:
            out[f] = v if v is not None and I32[0] <= v <= I32[1] else None
    return out


def blanks(r: dict) -> dict:
    return {k: (None if v == "" else v) for k, v in r.items()}


def clean(records: list[dict], layout=BATCH, blanks_first=False) -> list[tuple]:
    cleaned = [clean_values(r) for r in records]
    if blanks_first:
        cleaned = [blanks(r) for r in cleaned]
    distinct = {tuple(r[f] for f in FIELDS) for r in cleaned}
    rows = [blanks(dict(zip(FIELDS, t))) for t in distinct]
    return [tuple(r[f] for f in layout) for r in rows]


def landing_records(folder: str) -> list[dict]:
    out = []
    for obj in table(folder, "landed_objects"):
        key = obj["object_key"]
        if not (key.startswith("api_data/") and key.endswith(".json")):
            continue
        for n, line in enumerate(re.split(r"\r\n|\r|\n", obj["body"]), start=1):
            out += [{"object_key": key, "last_modified": obj["last_modified"], "line": n, "element": e, **rec} for e, rec in line_records(line)]
    return out


def line_records(line: str):
    """The landing records of one line, each with its place in the line's array."""
    try:
        o = loads(line)
    except ValueError:
        return
    for e, x in [(0, o)] if isinstance(o, dict) else (list(enumerate(o)) if isinstance(o, list) else []):
        if not isinstance(x, dict):
            continue
        rec = {f: as_text(x.get(f)) for f in TEXT}
        for f in ("index", "downloaded"):
            v = x.get(f)
            if isinstance(v, bool):
                rec[f] = None
            elif isinstance(v, int):
                rec[f] = v if I64[0] <= v <= I64[1] else None
            elif isinstance(v, str):
                rec[f] = lenient(v, I64)
            else:
                rec[f] = None
        yield e, rec


def judge(text):
    """Reasons a payload fails the post contract ([] when accepted) and its typed fields."""
    if text is None:
        return ["not_json"], None
    try:
        o = loads(text)
    except ValueError:
        return ["not_json"], None
    if not isinstance(o, dict):
        return ["not_object"], None
    reasons, vals = [], {}
    for f in FIELDS:
        if f not in o:
            reasons.append(f"missing:{f}")
            continue
        v = o[f]
        if v is None:
            reasons.append(f"null:{f}")
            continue
        if f in ("index", "downloaded"):
            lo, hi = I64 if f == "index" else I32
            if isinstance(v, bool) or not isinstance(v, (int, str)):
                ok = False
            elif isinstance(v, int):
                ok = lo <= v <= hi
            else:
                ok = re.fullmatch(r"[+-]?[0-9]+", v) is not None and lo <= int(v) <= hi
            if not ok:
                reasons.append(f"type:{f}")
            else:
                vals[f] = int(v)
        else:
            if isinstance(v, bool) or not isinstance(v, (str, int, float)):
                reasons.append(f"type:{f}")
            else:
                vals[f] = as_text(v)
    return reasons, vals


def components(rows: list[dict]) -> dict[int, int]:
    parent = {r["index"]: r["index"] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = {}
    for r in rows:
        for name in ("unique_id", "image_src"):
            v = r[name]
            if v is None or v == "" or v.lower() == "image src error":
                continue
            k = (name, v)
            if k in first:
                a, b = find(first[k]), find(r["index"])
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                first[k] = r["index"]
    return {r["index"]: find(r["index"]) for r in rows}

