"""Match points worked out one match at a time, to check the jobs against."""

from __future__ import annotations

from collections import Counter, defaultdict

import duckdb


def read(path: str, table: str) -> list[dict]:
    found = duckdb.connect().execute(f"select * from read_parquet('{path}/{table}.parquet')")
    names = [d[0] for d in found.description]
    return [dict(zip(names, r)) for r in found.fetchall()]


def valid_tournaments(path: str) -> dict[int, tuple[str, int]]:
    rows = defaultdict(list)
    for r in read(path, "tournaments"):
        rows[r["tourn"]].append(((r["mode"] or "").strip().lower(), r["boardspersegment"] or 0))
    return {t: x[0] for t, x in rows.items() if len(x) == 1 and x[0][1] >= 1 and x[0][0] in ("bam", "imp")}


def segment_points(pairs: list[tuple[int, int]], mode: str, n: int) -> tuple[float, float, float]:
    """Home's and visitors' points of one segment, and home's count by the host in BAM."""
    home = visitors = boards = host = 0.0
    for opened, closed in pairs:
        for score in (opened, -closed):
            home += max(score, 0)
            visitors += max(-score, 0)
        edge = opened - closed
        won = (edge > 0) - (edge < 0)
        host += 1 + won
        boards += (won if abs(edge) > 10 else 0) if mode == "imp" else (-won if abs(edge) == 10 else 0)
    lead, top = abs(home - visitors), max(home, visitors)
    points = n / 2 if 3 * lead > top else 1 if top and 10 * lead >= top else 0
    points = points if home > visitors else -points
    extra = n / 2 if mode == "bam" else 0
    return boards + points + extra, -boards - points + extra, host


def match_points(path: str) -> Counter:
    """(tourn, rnd, tabl, mode, home points, visitors points) of every match."""
    valid = valid_tournaments(path)
    boards: dict = defaultdict(lambda: defaultdict(list))
    for r in read(path, "scores"):
        if r["tourn"] in valid and r["score"] is not None:
            boards[r["tourn"], r["rnd"], r["tabl"]][r["segment"], r["board"]].append((r["room"], r["score"]))
    ledger = {(r["tourn"], r["rnd"], r["tabl"]): (r["h_adj"] or 0, r["v_adj"] or 0) for r in read(path, "ledger")}
    out = Counter()
    for key, (vph, vpv) in {(r["tourn"], r["rnd"], r["tabl"]): (r["vph"], r["vpv"]) for r in read(path, "matches")}.items():
        if key[0] not in valid:
            continue
        mode, n = valid[key[0]]
        complete = [x for x in boards[key].items() if len(x[1]) == 2]
        pairs = [(dict(rooms)[1], dict(rooms)[2]) for (segment, _), rooms in complete
                 if segment == 1 and sorted(room for room, _ in rooms) == [1, 2]]
        home, visitors, host = segment_points(pairs, mode, n) if pairs else (0, 0, 0)
        bases = (host, 2 * len(pairs) - host)
        if mode == "imp":
            bases = (1.5 * n, 1.5 * n) if complete else (vph or 0, vpv or 0)
        h, v = ledger.get(key, (0, 0))
        out[(*key, mode, float(bases[0] + home + h), float(bases[1] + visitors + v))] += 1
    return out
