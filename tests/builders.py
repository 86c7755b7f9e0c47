"""Small archives built row by row for the golden and property tests.

Every tournament, match and score below is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from teamscore.sources.schemas import SCHEMAS
from teamscore.sources.tables import Tables

T0 = dt.datetime(2020, 1, 1, 12, 0)


class Archive:
    """Collects rows of the six tables and turns them into DataFrames."""

    def __init__(self):
        self.rows = {name: [] for name in SCHEMAS}

    def tournament(self, tourn, mode="IMP", n=4, name="Test Cup"):
        self.rows["tournaments"].append((tourn, name, mode, n, T0))
        return self

    def match(self, tourn, rnd=1, tabl=1, corrh=None, corrv=None, vph=None, vpv=None):
        self.rows["matches"].append((tourn, rnd, tabl, corrh, corrv, vph, vpv))
        return self

    def score(self, tourn, rnd, tabl, segment, board, room, score, mecz=1, at=T0):
        self.rows["scores"].append((tourn, rnd, tabl, segment, board, room, score, mecz, at))
        return self

    def boards(self, tourn, pairs, rnd=1, tabl=1, segment=1):
        """Board results as (open, closed) pairs; ``None`` is an empty score and
        ``"absent"`` leaves that room's row out."""
        for i, (o, c) in enumerate(pairs, start=1):
            for room, s in ((1, o), (2, c)):
                if s != "absent":
                    self.score(tourn, rnd, tabl, segment, i, room, s)
        return self

    def vp(self, tourn, dimp, vpns, vpew):
        self.rows["tabvp"].append((tourn, dimp, vpns, vpew))
        return self

    def ledger(self, tourn, rnd, tabl, h_adj, v_adj):
        self.rows["ledger"].append((tourn, rnd, tabl, h_adj, v_adj, T0))
        return self

    def change(self, change_id, tourn, rnd, tabl, old_h, new_h, old_v=0.0, new_v=0.0,
               by_engine=False, minutes=0, author="td-1", note=None):
        ts = T0 + dt.timedelta(minutes=minutes if minutes else change_id)
        self.rows["changes"].append((change_id, ts, tourn, rnd, tabl, old_h, new_h, old_v, new_v,
                                     by_engine, author, note))
        return self

    def tables(self, spark) -> Tables:
        return Tables(**{name: spark.createDataFrame(rows, SCHEMAS[name])
                         for name, rows in self.rows.items()})

    def write(self, spark, path: str) -> str:
        """Write the tables as an archive folder and return its path."""
        t = self.tables(spark)
        for name in SCHEMAS:
            getattr(t, name).coalesce(1).write.mode("overwrite").parquet(f"{path}/{name}.parquet")
        return path
