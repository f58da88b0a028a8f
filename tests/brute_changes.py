"""A plain-Python statement of the change-feed rules, row by row, for checking the Spark jobs.

It reads the landed tables with DuckDB, walks the rows in ``seq`` order and applies
each rule literally.  It is deliberately naive: no Spark, no joins, no aggregation.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import re
from decimal import Decimal

import duckdb


class Num(str):
    """A JSON number kept as the text it was written with."""


def _load(tables_dir: str, name: str) -> list[dict]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    cur = con.execute(f"SELECT * FROM read_parquet('{os.path.join(tables_dir, name + '.parquet')}')")
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def _parse(body):
    if body is None:
        return None
    try:
        return json.loads(body, parse_int=Num, parse_float=Num)
    except ValueError:
        return None


def _compact(x) -> str:
    if x is None:
        return "null"
    if isinstance(x, Num):
        return str(x)
    if isinstance(x, bool):
        return "true" if x else "false"
    if isinstance(x, str):
        return json.dumps(x, ensure_ascii=False)
    if isinstance(x, list):
        return "[" + ",".join(_compact(e) for e in x) + "]"
    return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + _compact(v) for k, v in x.items() if v is not None) + "}"


def _text(x):
    if x is None:
        return None
    if isinstance(x, Num):
        return str(x)
    if isinstance(x, str):
        return x
    return _compact(x)


def _plain(x):
    if isinstance(x, Num):
        return Decimal(x)
    if isinstance(x, dict):
        return {k: _plain(v) for k, v in x.items()}
    if isinstance(x, list):
        return [_plain(v) for v in x]
    return x


def names(s):
    if s is None:
        return None
    return [p.strip() for p in s.split(",") if p.strip()]


class Feed:
    def __init__(self, tables_dir: str):
        seen = {}
        for r in _load(tables_dir, "change_lines"):
            seen.setdefault(r["seq"], r)
        self.lines = [seen[k] for k in sorted(seen)]
        self.route_rules = _load(tables_dir, "route_rules")
        self.rule_changes = sorted(_load(tables_dir, "rule_changes"), key=lambda r: r["rule_seq"])
        self.prior = _load(tables_dir, "dim_user_prior")
        self.changes = []
        self.rejects = []
        for r in self.lines:
            o = _parse(r["body"])
            if not isinstance(o, dict):
                self.rejects.append((r["seq"], "bad_json"))
                continue
            t = o.get("type")
            if not isinstance(t, str):
                self.rejects.append((r["seq"], "no_type"))
                continue
            c = dict(seq=r["seq"], received_at=r["received_at"], body=r["body"], type=t,
                     database=o.get("database"), table=o.get("table"), data=o.get("data"))
            c["operation"] = t.replace("bootstrap-", "")
            c["data_len"] = len(_compact(c["data"])) if c["data"] is not None else None
            self.changes.append(c)

    # -- filters
    @staticmethod
    def passes(c) -> bool:
        t = c["type"]
        ins = c["database"] is not None and c["table"] is not None and "insert" in t
        upd = "update" in t and c["data"] is not None and c["data_len"] > 10
        return ins or upd

    @staticmethod
    def passes_strict(c) -> bool:
        t = c["type"]
        return (c["database"] is not None and c["table"] is not None and c["data"] is not None
                and ("insert" in t or "update" in t) and c["data_len"] > 10)

    def clean(self):
        return [c for c in self.changes if self.passes(c)]

    # -- rules
    def rules_at(self, when=None, honor_deletes=False):
        cur = {(r["source_table"], r["operate_type"]): r for r in self.route_rules}
        for ch in self.rule_changes:
            if when is not None and ch["changed_at"] > when:
                continue
            k = (ch["source_table"], ch["operate_type"])
            if ch["op"] in ("+I", "+U"):
                cur[k] = ch
            elif ch["op"] == "-D" and honor_deletes:
                cur.pop(k, None)
        return cur

    def table_key(self, c):
        return (_text(c["table"]) if c["table"] is not None else None, c["operation"])

    def routed(self, at_arrival: bool):
        final = self.rules_at()
        out = []
        for c in self.clean():
            rules = self.rules_at(c["received_at"]) if at_arrival else final
            rule = rules.get(self.table_key(c))
            if rule is not None:
                out.append((c, rule))
        return out

    @staticmethod
    def kind(rule):
        st = (rule["sink_type"] or "").lower()
        return "fact" if st == "kafka" else "dimension" if st == "hbase" else None

    def facts(self, at_arrival: bool):
        out = []
        for c, rule in self.routed(at_arrival):
            if self.kind(rule) != "fact" or not isinstance(c["data"], dict):
                continue
            cols = names(rule["sink_columns"]) or []
            kept = {k: v for k, v in c["data"].items() if k in cols and v is not None}
            out.append(dict(sink_table=rule["sink_table"], seq=c["seq"], received_at=c["received_at"],
                            value=_compact(kept)))
        return out

    # -- dimensions
    IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")

    def rule_ok(self, rule):
        cols = (names(rule["sink_columns"]) or []) + (names(rule["sink_pk"]) if rule["sink_pk"] is not None else ["id"])
        return bool(rule["sink_table"] and self.IDENT.match(rule["sink_table"])) and all(self.IDENT.match(c) for c in cols)

    def dimension_state(self, at_arrival: bool, with_prior: bool, before=None):
        state = {}
        if with_prior:
            for r in self.prior:
                state[("dim_user_info", r["id"])] = {k: v for k, v in r.items()}
        for c, rule in sorted(self.routed(at_arrival), key=lambda p: p[0]["seq"]):
            if before is not None and not c["received_at"] < before:
                continue
            if self.kind(rule) != "dimension" or not self.rule_ok(rule) or not isinstance(c["data"], dict):
                continue
            pk = names(rule["sink_pk"]) if rule["sink_pk"] is not None else ["id"]
            parts = [_text(c["data"].get(k)) for k in pk]
            if any(p is None for p in parts):
                continue
            row = state.setdefault((rule["sink_table"], ",".join(parts)), {})
            for col in names(rule["sink_columns"]) or []:
                row[col] = _text(c["data"].get(col))
        return [(t, k, col, v) for (t, k), row in state.items() for col, v in row.items()]


def utc_date(ts: dt.datetime) -> dt.date:
    return ts.astimezone(dt.timezone.utc).date()
