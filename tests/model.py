"""A plain-Python model of the metering rules, for brute-force comparison.

It follows the written rules line by line with Python's ``re`` (whose
syntax agrees with Java's for the rule patterns used here) and dicts, with
no Spark at all, so that the Spark jobs can be checked against it on small
tables.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from collections import defaultdict

WRAPPER = re.compile(r"^message repeated ([0-9]+) times: \[ *(.*)\]$", re.S)
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
LINE = re.compile(
    r'^([^ ]+) - ([^ ]+) \[([0-9]{2})/(' + "|".join(MONTHS) + r')/([0-9]{4}):([0-9]{2}):([0-9]{2}):([0-9]{2}) '
    r'([+-][0-9]{4})\] "([^ ]+) ([^ ]+) ([^ ]+)" ([0-9]{3}) ([0-9]+|-) "([^"]*)" "([^"]*)"(.*)$', re.S)
STATIC = re.compile(r"\.(gif|jpg|jpeg|tiff|png|js|css|eot|ico|svg)$")
UNITS = re.compile(r"(?:^| )billing:infclen=([^ ]*)")
TOKEN = re.compile(r"(?:^| )billing:token=([^ ]*)")


def parse(line: str, strict: bool = False) -> dict:
    m = WRAPPER.match(line)
    text = m.group(2) if m else line
    m = LINE.match(text)
    out = {"reject_reason": "malformed"}
    if not m:
        return out
    g = m.groups()
    try:
        t = dt.datetime(int(g[4]), MONTHS.index(g[3]) + 1, int(g[2]), int(g[5]), int(g[6]), int(g[7]))
    except ValueError:
        return out
    rest = g[16]
    if strict and not (re.match(r"^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+$", g[0]) and g[8].startswith("+")
                       and re.search(r"(?:^| )billing:", rest)):
        return out
    u = UNITS.search(rest)
    units = int(u.group(1)) if u and re.fullmatch(r"[0-9]+", u.group(1)) else 0
    tk = TOKEN.search(rest)
    token = tk.group(1) if tk and tk.group(1) != "-" else None
    status = int(g[12])
    reason = None
    if not 200 <= status <= 299:
        reason = "status"
    elif STATIC.search(g[10]):
        reason = "static"
    return {"remote_addr": g[0], "remote_user": None if g[1] == "-" else g[1], "time_local": t,
            "utc_offset": g[8], "method": g[9], "request": g[10], "protocol": g[11], "status": status,
            "body_bytes_sent": 0 if g[13] == "-" else int(g[13]),
            "http_referer": None if g[14] == "-" else g[14],
            "http_user_agent": None if g[15] == "-" else g[15], "unit": units, "token": token,
            "reject_reason": reason}


def compile_rules(services):
    rules, fallback = [], None
    for sid, pattern in sorted(services):
        try:
            rx = re.compile(pattern)
        except re.error:
            continue
        if sid > 0:
            rules.append((sid, rx))
        elif sid == 0:
            fallback = rx
    return rules, fallback


def classify(request: str, rules, fallback):
    for sid, rx in rules:
        if rx.search(request):
            return sid
    if fallback is not None and fallback.search(request):
        return 0
    return None


def accepted(lines, services, tokens):
    """{(file, line): fact dict} for accepted lines; ``lines`` is (file, no, text) rows."""
    rules, fallback = compile_rules(services)
    by_token = {t["token"]: t for t in tokens}
    out = {}
    for f, n, text in lines:
        p = parse(text)
        if p["reject_reason"] is not None:
            continue
        sid = classify(p["request"], rules, fallback)
        if sid is None:
            continue
        tok = by_token.get(p["token"]) if p["token"] is not None else None
        tid = None
        if tok and (tok["start_date"] is None or tok["start_date"] <= p["time_local"]) and \
                (tok["end_date"] is None or p["time_local"] < tok["end_date"]):
            tid = tok["token_id"]
        out[(f, n)] = dict(p, service_id=sid, token_id=tid,
                           line_checksum=hashlib.md5(text.encode("utf-8")).hexdigest())
    return out


def starts(t: dt.datetime):
    return {"hour": t.replace(minute=0, second=0, microsecond=0),
            "day": t.replace(hour=0, minute=0, second=0, microsecond=0),
            "month": dt.datetime(t.year, t.month, 1), "year": dt.datetime(t.year, 1, 1)}


def ip_rollup(facts):
    acc = defaultdict(lambda: [0, 0, 0])
    for r in facts.values():
        for level, s in starts(r["time_local"]).items():
            for flag in ((True, False) if r["token_id"] is None else (True,)):
                for ip in (r["remote_addr"], None):
                    for sid in (r["service_id"], None):
                        a = acc[(level, s, ip, sid, flag)]
                        a[0] += 1
                        a[1] += r["unit"]
                        a[2] += r["body_bytes_sent"]
    return {k: tuple(v) for k, v in acc.items()}


def endpoint_rollup(facts, endpoints):
    acc = defaultdict(lambda: [0, 0, 0])
    for r in facts.values():
        if r["token_id"] is not None:
            continue
        hour = starts(r["time_local"])["hour"]
        for e in endpoints:
            if e["ip"] == r["remote_addr"] and e["is_active"] and e["start_date"] is not None \
                    and e["start_date"] <= hour:
                for level, s in starts(r["time_local"]).items():
                    for sid in (r["service_id"], None):
                        a = acc[(level, s, e["endpoint_id"], sid)]
                        a[0] += 1
                        a[1] += r["unit"]
                        a[2] += r["body_bytes_sent"]
    return {k: tuple(v) for k, v in acc.items()}


def token_rollup(facts):
    acc = defaultdict(lambda: [0, 0, 0])
    for r in facts.values():
        if r["token_id"] is None:
            continue
        for level, s in starts(r["time_local"]).items():
            for sid in (r["service_id"], None):
                a = acc[(level, s, r["token_id"], sid)]
                a[0] += 1
                a[1] += r["unit"]
                a[2] += r["body_bytes_sent"]
    return {k: tuple(v) for k, v in acc.items()}
