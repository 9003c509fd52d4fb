"""Blob jobs against a brute-force decoder written here, independently of the library's codec.

The decoder below knows only the four registered label versions and decodes each
stored blob by hand; the jobs must agree with it row for row.
"""

from __future__ import annotations

import os

import duckdb
import pytest

from compare import norm
from keyflux.plans import blob_jobs, version_jobs


class Short(Exception):
    pass


def _long(b, i):
    shift = acc = 0
    while True:
        if i >= len(b):
            raise Short()
        x = b[i]
        i += 1
        acc |= (x & 0x7F) << shift
        shift += 7
        if not x & 0x80:
            return (acc >> 1) ^ -(acc & 1), i


def _str(b, i):
    n, i = _long(b, i)
    if n < 0 or i + n > len(b):
        raise Short()
    return b[i:i + n].decode("utf-8"), i + n


def _decode(version, p):
    """(label, level_int, level_text) resolved to version 2, or a status string."""
    i = 0
    if version == 1:
        label, i = _str(p, i)
        return label, 7, None
    if version == 2:
        label, i = _str(p, i)
        idx, i = _long(p, i)
        if idx == 0:
            v, i = _long(p, i)
            return label, v, None
        if idx == 1:
            v, i = _str(p, i)
            return label, None, v
        raise Short()
    if version == 3:
        idx, i = _long(p, i)
        if idx == 0:
            label, i = _str(p, i)
            return label, 7, None
        if idx == 1:
            _long(p, i)
            return "unresolvable"
        raise Short()
    if version == 4:
        idx, i = _long(p, i)
        if idx != 0:
            raise Short()
        _, i = _str(p, i)
        label, i = _str(p, i)
        return label, 7, None
    raise AssertionError(version)


def expected_rows(base_dir, as_target=False):
    con = duckdb.connect()
    reg = {bytes(fp): v for v, fp in con.sql(
        f"SELECT version_id, fingerprint FROM '{os.path.join(base_dir, 'schema_registry.parquet')}'").fetchall()}
    out = {}
    for blob_id, body in con.sql(f"SELECT blob_id, body FROM '{os.path.join(base_dir, 'blob_store.parquet')}'").fetchall():
        body = bytes(body) if body is not None else None
        version = None
        if body is None:
            status = "null"
        elif len(body) < 36:
            status = "short"
        else:
            version = reg.get(body[4:36])
            status = "length_mismatch" if int.from_bytes(body[:4], "big") != len(body) - 4 else None
        vals = (None, None, None)
        if status is None:
            use = version if version is not None else (2 if as_target else None)
            if use is None:
                status = "unknown_writer"
            else:
                try:
                    r = _decode(use, body[36:])
                    status, vals = ("unresolvable", vals) if r == "unresolvable" else ("ok", r)
                except (Short, UnicodeDecodeError):
                    status = "undecodable"
        out[blob_id] = (version, status, *vals)
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def _got(df):
    return {r["blob_id"]: (r["version_id"], r["status"], r["label"], r["level_int"], r["level_text"])
            for r in df.collect()}


def test_blob_decode(spark, base):
    assert _got(blob_jobs.blob_decode(spark, base)) == expected_rows(base)


def test_blob_decode_as_target(spark, base):
    assert _got(blob_jobs.blob_decode_as_target(spark, base)) == expected_rows(base, as_target=True)


def test_quarantine_covers_the_rest(spark, base):
    exp = expected_rows(base)
    q = {r["blob_id"]: r["status"] for r in blob_jobs.blob_quarantine(spark, base).collect()}
    assert q == {k: v[1] for k, v in exp.items() if v[1] != "ok"}


def test_rewrite_decodes_to_the_same_values_and_is_idempotent(spark, base):
    rewritten = {r["blob_id"]: (r["rewritten"], bytes(r["body"]) if r["body"] is not None else None)
                 for r in blob_jobs.blob_rewrite(spark, base).collect()}
    exp = expected_rows(base)
    target_fp = None
    for blob_id, (ok, body) in rewritten.items():
        assert ok == (exp[blob_id][1] == "ok")
        if ok:
            assert int.from_bytes(body[:4], "big") == len(body) - 4
            target_fp = target_fp or body[4:36]
            assert body[4:36] == target_fp
            assert _decode(2, body[36:]) == exp[blob_id][2:]


def test_latest_and_level_diff(spark, base):
    exp = expected_rows(base)
    con = duckdb.connect()
    meta = {b: (o, s, t) for b, o, s, t in con.sql(
        f"SELECT blob_id, owner_key, state_name, stored_at FROM '{os.path.join(base, 'blob_store.parquet')}'").fetchall()}
    groups = {}
    for b, (o, s, t) in meta.items():
        if exp[b][1] == "ok":
            groups.setdefault((o, s), []).append((t, b))
    latest = {}
    diffs = {}
    for g, items in groups.items():
        items.sort()
        latest[g] = items[-1][1]

        def level(b):
            li, lt = exp[b][3], exp[b][4]
            if li is not None:
                return li
            if lt is not None and lt.lstrip("+-").isdigit() and lt.isascii() and lt[:1] not in " ":
                n = int(lt)
                return n if -2 ** 31 <= n < 2 ** 31 else None
            return None

        for (_, prev), (_, cur) in zip(items, items[1:]):
            a, b = level(cur), level(prev)
            diffs[cur] = None if a is None or b is None else ((a - b + 2 ** 31) % 2 ** 32) - 2 ** 31
    got_latest = {(r["owner_key"], r["state_name"]): r["blob_id"]
                  for r in blob_jobs.blob_latest_by_owner(spark, base).collect()}
    assert got_latest == latest
    got_diffs = {r["blob_id"]: r["level_diff"] for r in blob_jobs.blob_level_diff(spark, base).collect()}
    assert got_diffs == diffs


def test_encode_records_round_trip(spark, base):
    con = duckdb.connect()
    rows = {r[0]: r[1:] for r in con.sql(
        f"SELECT row_id, version_id, label, label_u, level, zone FROM '{os.path.join(base, 'versioned_rows.parquet')}'"
    ).fetchall()}
    reg = {v: bytes(fp) for v, fp in con.sql(
        f"SELECT version_id, fingerprint FROM '{os.path.join(base, 'schema_registry.parquet')}'").fetchall()}
    got = {r["row_id"]: bytes(r["body"]) for r in version_jobs.encode_records_framed(spark, base).collect()}
    for row_id, (v, label, label_u, level, zone) in rows.items():
        complete = v in (1, 2, 3, 4) and {
            1: label is not None, 2: label is not None and level is not None,
            3: label_u is not None, 4: label is not None and zone is not None}[v]
        assert (row_id in got) == complete
        if not complete:
            continue
        body = got[row_id]
        assert int.from_bytes(body[:4], "big") == len(body) - 4 and body[4:36] == reg[v]
        p = body[36:]
        if v == 1:
            assert _str(p, 0) == (label, len(p))
        elif v == 2:
            dec = _decode(2, p)
            assert norm(dec) == norm((label, level["member0"], level["member1"]))
        elif v == 3:
            idx, i = _long(p, 0)
            assert idx == (0 if label_u["member0"] is not None else 1)
        elif v == 4:
            assert _decode(4, p) == (label, 7, None)
