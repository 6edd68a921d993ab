"""A plain-Python reading of landed reports, written from the loading rules alone.

It parses every line with the standard ``csv`` module and types fields with
the rules stated for the load, so a Spark load can be compared with it.
"""

from __future__ import annotations

import csv
import datetime as dt
import math
import os
import re

import pandas as pd

CANONICAL = ["Province_State", "Country_Region", "Last_Update", "Confirmed", "Deaths", "Lat", "Long_",
             "Incident_Rate", "Case_Fatality_Ratio"]
KIND = {"Province_State": "s", "Country_Region": "s", "Last_Update": "t", "Confirmed": "i", "Deaths": "i",
        "Lat": "d", "Long_": "d", "Incident_Rate": "d", "Case_Fatality_Ratio": "d"}
TS = re.compile(r"^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?$")
INT = re.compile(r"^[+-]?[0-9]+$")
DEC = re.compile(r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$")


def strip(s):
    if s is None:
        return None
    i, j = 0, len(s)
    while i < j and ord(s[i]) <= 0x20:
        i += 1
    while j > i and ord(s[j - 1]) <= 0x20:
        j -= 1
    return s[i:j] or None


def type_value(raw, kind):
    if raw is None or kind == "s":
        return raw
    if kind == "t":
        m = TS.match(raw)
        if not m:
            return None
        try:
            return dt.datetime(*(int(g) if g else 0 for g in m.groups()))
        except ValueError:
            return None
    if kind == "i":
        if not INT.match(raw):
            return None
        v = int(raw)
        return v if -(2**31) <= v < 2**31 else None
    if DEC.match(raw):
        return float(raw)
    if raw == "NaN":
        return math.nan
    if re.match(r"^[+-]?Inf(inity)?$", raw):
        return -math.inf if raw.startswith("-") else math.inf
    return None


def report_date(name):
    m = re.search(r"([0-9]{2})-([0-9]{2})-([0-9]{4})", name)
    if not m:
        return None
    try:
        return dt.date(int(m.group(3)), int(m.group(1)), int(m.group(2)))
    except ValueError:
        return None


def counted(root, start, end):
    """Yield (file_id, line_no, report_date, {canonical: raw}) for every line a load counts."""
    files = pd.read_parquet(os.path.join(root, "report_files.parquet"))
    lines = pd.read_parquet(os.path.join(root, "report_lines.parquet"))
    layouts = pd.read_parquet(os.path.join(root, "report_layouts.parquet"))
    files["report_date"] = files["file_name"].map(report_date)
    files = files[(files.report_date >= start) & (files.report_date <= end)]
    files = files.sort_values("landed_at").groupby(["feed", "file_name"]).tail(1)
    lines = lines.drop_duplicates(["file_id", "line_no"])
    by_file = {k: g.sort_values("line_no") for k, g in lines.groupby("file_id")}
    for f in files.itertuples():
        lay = layouts[(layouts.first_date <= f.report_date)
                      & (layouts.last_date.isna() | (layouts.last_date >= f.report_date))]
        mapping = dict(zip(lay.canonical_column, lay.source_column))
        names = f.header.removeprefix("﻿").split(",")
        if any(src not in names for src in mapping.values()):
            continue
        for ln in by_file.get(f.file_id, pd.DataFrame(columns=["line_no", "line"])).itertuples():
            fields = next(csv.reader([ln.line]))
            raw = {}
            for c in CANONICAL:
                if c in mapping:
                    pos = names.index(mapping[c])
                    raw[c] = strip(fields[pos]) if pos < len(fields) else None
                else:
                    raw[c] = None
            yield f.file_id, ln.line_no, f.report_date, raw


def conform(root, start, end):
    out = []
    for _fid, _no, day, raw in counted(root, start, end):
        out.append(tuple(type_value(raw[c], KIND[c]) for c in CANONICAL) + (day,))
    return out


def quarantine(root, start, end):
    out = []
    for fid, no, _day, raw in counted(root, start, end):
        for c in CANONICAL:
            if KIND[c] != "s" and raw[c] is not None and type_value(raw[c], KIND[c]) is None:
                out.append((fid, no, c, raw[c]))
    return out
