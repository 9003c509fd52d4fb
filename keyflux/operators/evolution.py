"""Schema evolution of storage-form rows and streams, as plain Catalyst projections.

``evolve`` resolves rows written under one Avro record version (the writer) to
another (the target), in one hop, following Avro's resolution rules:

- target fields match writer fields by name, or through the target field's aliases;
  positions and the top-level record name do not matter;
- a target field the writer lacks takes the target's declared default (no default is
  an error raised while the plan is built, naming the field);
- a writer field the target lacks is dropped;
- a plain value goes to the matching branch of a target union; a writer union's
  branch goes to the matching target branch, and a branch with no match makes the
  row *unresolvable* (reported per row, never guessed);
- int widens to long, float and double; long to float and double; float to double;
- records, arrays and maps are resolved inside, a null record stays null.

Everything is a Column expression, so the same projection runs on batch and
streaming DataFrames and stays in whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflux.functions import avro

PROMOTIONS = {
    ("int", "long"), ("int", "float"), ("int", "double"),
    ("long", "float"), ("long", "double"), ("float", "double"),
    ("string", "bytes"), ("bytes", "string"),
}


class EvolutionError(ValueError):
    pass


def _or(a: Column | None, b: Column | None) -> Column | None:
    if a is None:
        return b
    if b is None:
        return a
    return a | b


def _nn(s: list) -> list:
    return [b for b in s if b != "null"]


def _short(name: str) -> str:
    return name.rsplit(".", 1)[-1]


def _matches(w: Any, r: Any, exact: bool) -> bool:
    tw, tr = avro.type_name(w), avro.type_name(r)
    if tw in ("record", "enum", "fixed") and tw == tr:
        return _short(w["name"]) == _short(r["name"]) or _short(w["name"]) in map(_short, r.get("aliases", []))
    if tw in ("array", "map") and tw == tr:
        return True
    if tw == tr:
        return True
    return (not exact) and (tw, tr) in PROMOTIONS


def _reader_branch(w: Any, r_branches: list) -> int | None:
    for exact in (True, False):
        for i, b in enumerate(r_branches):
            if b != "null" and _matches(w, b, exact):
                return i
    return None


def literal(value: Any, s: Any) -> Column:
    """A storage-form literal Column for an Avro default value under schema ``s``."""
    dt = avro.spark_type(s)
    if isinstance(s, list):
        first = s[0]
        if first == "null" or value is None:
            return F.lit(None).cast(dt)
        nn = _nn(s)
        inner = literal(value, first)
        if len(nn) == 1:
            return inner
        j = nn.index(first)
        return F.struct(*[(inner if k == j else F.lit(None).cast(avro.spark_type(b))).alias(f"member{k}")
                          for k, b in enumerate(nn)])
    if value is None:
        return F.lit(None).cast(dt)
    t = avro.type_name(s)
    if t == "record":
        vals = value or {}
        return F.struct(*[_field_default(f, vals).alias(f["name"]) for f in s["fields"]])
    if t == "array":
        return F.array(*[literal(x, s["items"]) for x in value]).cast(dt) if value else F.array().cast(dt)
    if t == "map":
        ents = []
        for k, x in (value or {}).items():
            v = literal(x, s["values"])
            if avro.type_name(s["values"]) == "record":
                ents.append(F.struct(F.lit(k).alias("key"),
                                     *[v[f["name"]].alias(f["name"]) for f in s["values"]["fields"]]))
            else:
                ents.append(F.struct(F.lit(k).alias("key"), v.alias("value")))
        return F.array(*ents).cast(dt) if ents else F.array().cast(dt)
    return F.lit(value).cast(dt)


def _field_default(f: dict, vals: dict) -> Column:
    if f["name"] in vals:
        return literal(vals[f["name"]], f["type"])
    if "default" in f:
        return literal(f["default"], f["type"])
    raise EvolutionError(f"field {f['name']!r} has no value and no default")


def _writer_field(w_rec: dict, r_field: dict) -> dict | None:
    names = [r_field["name"], *r_field.get("aliases", [])]
    by_name = {f["name"]: f for f in w_rec["fields"]}
    for n in names:
        if n in by_name:
            return by_name[n]
    return None


def evolve_column(c: Column, w: Any, r: Any, path: str = "value") -> tuple[Column, Column | None]:
    """Resolve a storage-form column from writer schema ``w`` to reader schema ``r``.

    Returns the resolved column and a boolean Column that is true on rows that cannot
    resolve (None when every row resolves). Raises :class:`EvolutionError` while
    building the plan when the types can never resolve.
    """
    wt, rt = avro.type_name(w), avro.type_name(r)
    r_dt = avro.spark_type(r)

    if wt == "union":
        w_nn = _nn(w)
        if len(w_nn) == 1:
            return evolve_column(c, w_nn[0], r, path)
        value: Column | None = None
        err: Column | None = None
        for j, b in enumerate(w_nn):
            member = c[f"member{j}"]
            is_set = member.isNotNull()
            try:
                v, e = evolve_column(member, b, r, path)
            except EvolutionError:
                err = _or(err, is_set)
                continue
            value = F.when(is_set, v) if value is None else value.when(is_set, v)
            if e is not None:
                err = _or(err, is_set & e)
        out = value if value is not None else F.lit(None)
        return out.otherwise(F.lit(None)).cast(r_dt) if value is not None else out.cast(r_dt), err

    if rt == "union":
        r_nn = _nn(r)
        i = _reader_branch(w, r)
        if i is None:
            raise EvolutionError(f"{path}: {wt} cannot resolve to union {[avro.type_name(b) for b in r]}")
        v, e = evolve_column(c, w, r[i], path)
        if len(r_nn) == 1:
            return v, e
        j = r_nn.index(r[i])
        members = [(v if k == j else F.lit(None).cast(avro.spark_type(b))).alias(f"member{k}")
                   for k, b in enumerate(r_nn)]
        # A union without a null branch holds a null value as a struct of null members.
        return F.when(c.isNotNull(), F.struct(*members)) if "null" in r else F.struct(*members), e

    if wt == "record" and rt == "record":
        fields, err = [], None
        for rf in r["fields"]:
            wf = _writer_field(w, rf)
            if wf is None:
                if "default" not in rf:
                    raise EvolutionError(f"{path}.{rf['name']}: missing in writer and has no default")
                fields.append(literal(rf["default"], rf["type"]).alias(rf["name"]))
                continue
            v, e = evolve_column(c[wf["name"]], wf["type"], rf["type"], f"{path}.{rf['name']}")
            fields.append(v.alias(rf["name"]))
            err = _or(err, e)
        return F.when(c.isNotNull(), F.struct(*fields)), (c.isNotNull() & err) if err is not None else None

    if wt == "array" and rt == "array":
        errs: list[Column | None] = []

        def item(x: Column) -> Column:
            v, e = evolve_column(x, w["items"], r["items"], f"{path}[]")
            errs.append(e)
            return v

        out = F.transform(c, item)
        e0 = errs[0] if errs else None
        if e0 is None:
            return out, None
        bad = F.exists(c, lambda x: evolve_column(x, w["items"], r["items"], path)[1])
        return out, F.coalesce(bad, F.lit(False))

    if wt == "map" and rt == "map":
        wv, rv = w["values"], r["values"]
        w_rec, r_rec = avro.type_name(wv) == "record", avro.type_name(rv) == "record"

        def entry_value(x: Column) -> Column:
            if w_rec:
                return F.struct(*[x[f["name"]].alias(f["name"]) for f in wv["fields"]])
            return x["value"]

        def entry(x: Column) -> Column:
            v, _ = evolve_column(entry_value(x), wv, rv, f"{path}{{}}")
            if r_rec:
                return F.struct(x["key"].alias("key"), *[v[f["name"]].alias(f["name"]) for f in rv["fields"]])
            return F.struct(x["key"].alias("key"), v.alias("value"))

        _, e = evolve_column(entry_value(F.lit(None).cast(avro.map_entry_type(wv))), wv, rv, path)
        out = F.transform(c, entry)
        if e is None:
            return out, None
        bad = F.exists(c, lambda x: evolve_column(entry_value(x), wv, rv, path)[1])
        return out, F.coalesce(bad, F.lit(False))

    if wt == rt and wt in ("enum", "fixed"):
        return c, None
    if wt == rt:
        return c, None
    if (wt, rt) in PROMOTIONS:
        return c.cast(r_dt), None
    raise EvolutionError(f"{path}: {wt} cannot resolve to {rt}")


def field_column(df: DataFrame, name: str, field_type: Any) -> str:
    """The column of ``df`` that holds field ``name`` of the given Avro type.

    A table that holds several versions keeps a field under its own name, or under
    ``<name>_u`` when another version already uses the name with a different type.
    """
    want = avro.spark_type(field_type).simpleString()
    for cand in (name, f"{name}_u"):
        if cand in df.columns and df.schema[cand].dataType.simpleString() == want:
            return cand
    raise EvolutionError(f"no column holds field {name!r} as {want}")


def evolve(df: DataFrame, writer: Any, target: Any, keep: list[str] | None = None,
           error_col: str | None = None) -> DataFrame:
    """Project rows written under ``writer`` onto the fields of ``target``.

    ``keep`` columns pass through first. With ``error_col`` a boolean column marks rows
    that cannot resolve; without it such rows get null fields.
    """
    cols, err = evolve_fields(df, writer, target)
    out = [F.col(k) for k in (keep or [])]
    if error_col:
        return df.select(*out, *cols, (err if err is not None else F.lit(False)).alias(error_col))
    if err is not None:
        cols = [F.when(~err, c).alias(n) for c, n in zip(cols, [f["name"] for f in target["fields"]])]
    return df.select(*out, *cols)


def evolve_fields(df: DataFrame, writer: Any, target: Any) -> tuple[list[Column], Column | None]:
    """Target-field Columns (aliased) for rows of ``df`` written under ``writer``, and the error flag."""
    if avro.type_name(writer) != "record" or avro.type_name(target) != "record":
        raise EvolutionError("top-level schemas must be records")
    cols, err = [], None
    for rf in target["fields"]:
        wf = _writer_field(writer, rf)
        if wf is None:
            if "default" not in rf:
                raise EvolutionError(f"{rf['name']}: missing in writer and has no default")
            cols.append(literal(rf["default"], rf["type"]).alias(rf["name"]))
            continue
        src = F.col(field_column(df, wf["name"], wf["type"]))
        v, e = evolve_column(src, wf["type"], rf["type"], rf["name"])
        cols.append(v.alias(rf["name"]))
        err = _or(err, e)
    return cols, err


def convert_fields(df: DataFrame, version_col: str, versions: dict[int, Any], target: Any,
                   converters: dict[str, Callable[[Column], Column]]) -> tuple[DataFrame, dict[int, Any]]:
    """Apply the converters to the fields that versions wrote under another type than the target's.

    Returns the rows with the converted columns, and the versions as if they had written the target's types.
    """
    versions = {v: {**s, "fields": list(s["fields"])} for v, s in versions.items()}
    for rf in target["fields"]:
        if rf["name"] not in converters:
            continue
        want = avro.spark_type(rf["type"])
        for vid, schema in versions.items():
            wf = _writer_field(schema, rf)
            if wf is None or avro.spark_type(wf["type"]) == want:
                continue
            source = F.col(field_column(df, wf["name"], wf["type"]))
            free = [c for c in (rf["name"], f"{rf['name']}_u") if c not in df.columns or df.schema[c].dataType == want]
            if not free:
                raise EvolutionError(f"no column is free for the converted field {rf['name']!r}")
            others = F.col(free[0]) if free[0] in df.columns else F.lit(None)
            value = F.when(F.col(version_col) == vid, converters[rf["name"]](source)).otherwise(others)
            df = df.withColumn(free[0], value.cast(want))
            schema["fields"] = [{**rf} if f is wf else f for f in schema["fields"]]
    return df, versions


def resolves(df: DataFrame, version_col: str, versions: dict[int, Any], target: Any) -> Column:
    """Whether a row's values, written under its version, fit the target; false for unknown versions."""
    fits = F.lit(False)
    for vid, writer in versions.items():
        try:
            _, err = evolve_fields(df, writer, target)
        except EvolutionError:
            continue
        fits = F.when(F.col(version_col) == vid, ~F.coalesce(err, F.lit(False)) if err is not None else F.lit(True)).otherwise(fits)
    return fits


def unify_versions(df: DataFrame, version_col: str, versions: dict[int, Any], target: Any,
                   keep: list[str] | None = None) -> DataFrame:
    """Bring rows of several writer versions to ``target``, each in one hop from its own version.

    ``versions`` maps a version id to its parsed writer schema. Adds ``status``:
    'ok', 'unresolvable' (a value with no match in the target) or 'unknown_version'
    (a version missing from ``versions``). Rows not ok get null target fields.
    """
    names = [f["name"] for f in target["fields"]]
    per_version = {}
    for vid, w in sorted(versions.items()):
        try:
            cols, err = evolve_fields(df, w, target)
        except EvolutionError:
            cols, err = None, F.lit(True)
        per_version[vid] = (cols, err)
    vcol = F.col(version_col)
    known = vcol.isin(list(per_version))

    def chain(pick) -> Column:
        exprs = [(vcol == F.lit(v), pick(v, cols, err)) for v, (cols, err) in per_version.items()]
        out = None
        for cond, val in exprs:
            out = F.when(cond, val) if out is None else out.when(cond, val)
        return out

    err_any = chain(lambda v, cols, err: err if err is not None else F.lit(False))
    status = (F.when(~known | vcol.isNull(), F.lit("unknown_version"))
              .when(F.coalesce(err_any, F.lit(False)), F.lit("unresolvable"))
              .otherwise(F.lit("ok")))
    out_cols = []
    for i, n in enumerate(names):
        dt = avro.spark_type(target["fields"][i]["type"])
        val = chain(lambda v, cols, err, i=i: cols[i] if cols is not None else F.lit(None).cast(dt))
        out_cols.append(F.when(status == "ok", val).cast(dt).alias(n))
    return df.select(*[F.col(k) for k in (keep or [])], status.alias("status"), *out_cols)


def convert_union_to_int(c: Column, int_member: str, text_member: str) -> tuple[Column, Column]:
    """Collapse a string-or-int union to an int through its text: (value, ok).

    The int member passes as is; the text member must be sign and digits only,
    within int range. A null union, or text that is not such an integer, is not ok.
    """
    from keyflux.functions.text import parse_int_text

    from_text = parse_int_text(c[text_member])
    value = F.when(c.isNull(), F.lit(None)).when(c[int_member].isNotNull(), c[int_member]).otherwise(from_text)
    ok = c.isNotNull() & value.isNotNull()
    return value.cast(T.IntegerType()), ok
