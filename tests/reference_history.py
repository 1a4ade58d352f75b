"""Plain-Python type-2 history, written straight from the rules, to check the Spark operator."""

from __future__ import annotations


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


def _text_key(values):
    # Tuple comparison with NULL lowest.
    return tuple((0, "") if v is None else (1, v) for v in values)


def brute_scd2(rows: list[dict], keys: list[str], seq: str, untracked: list[str]) -> list[dict]:
    cols = list(rows[0].keys()) if rows else []
    untracked = [c for c in cols if (c in untracked or c == seq) and c not in keys]
    tracked = [c for c in cols if c not in keys and c not in untracked]
    loose = [c for c in untracked if c != seq]
    groups: dict[tuple, dict] = {}
    for r in rows:
        if any(r[k] is None for k in keys) or r[seq] is None:
            continue
        k = tuple(r[c] for c in keys) + (r[seq],)
        best = groups.get(k)
        cand = _text_key([_text(r[c]) for c in tracked + loose])
        if best is None or cand > _text_key([_text(best[c]) for c in tracked + loose]):
            groups[k] = r
    by_key: dict[tuple, list[dict]] = {}
    for k, r in groups.items():
        by_key.setdefault(k[:-1], []).append(r)
    out = []
    for k, rs in by_key.items():
        rs.sort(key=lambda r: r[seq])
        versions = []
        for r in rs:
            t = tuple(r[c] for c in tracked)
            if versions and versions[-1]["t"] == t:
                versions[-1]["last"] = r
            else:
                versions.append({"t": t, "first": r, "last": r})
        for i, v in enumerate(versions):
            row = {c: v["first"][c] for c in keys + tracked}
            row.update({c: v["last"][c] for c in untracked})
            row["__START_AT"] = v["first"][seq]
            row["__END_AT"] = versions[i + 1]["first"][seq] if i + 1 < len(versions) else None
            out.append(row)
    return out
