"""Rescoring jobs: recalculate tournaments, publish corrections and compute the
final match points.

A rescoring run is one plan of stacked aggregates: boards, then segments, then
matches, each combining rows map-side before its shuffle, so the shuffled data
shrinks at every level and no hot board, segment or match (or a pile of
identical rows) concentrates raw rows in one task. The settings, one row per
tournament, are joined at match grain.

Jobs that publish (``rescore_*``, ``archive_refresh``) write under
:func:`teamscore.sources.publish.output_root`, all tables of a run at once:

* ``rejections`` -- tournaments that cannot be scored, with the reason;
* ``board_results``, ``balances``, ``adjustments`` -- derived tables, for inspection;
* ``matches`` -- the matches with their new corrections (and IMP base VP);
* ``results`` -- the final points of both sides;
* ``scores``, ``tabvp`` -- IMP tournaments' scores left out of the host's count
  and their VP scales with the draw row;
* ``ledger``, ``counted_changes``, ``rejected_changes`` -- written by the jobs that fold
  the change feed.

With ``spark.teamscore.ledger`` set to ``published``, rescoring starts from the ledger
that the last such run published instead of the archive's own, and an edit counted
there is not counted again.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from teamscore.functions.scoring import not_equal_null_safe
from teamscore.operators import boards as B
from teamscore.operators import ledger as L
from teamscore.operators import matches as M
from teamscore.operators import segments as S
from teamscore.operators import settings as ST
from teamscore.sources.publish import cut_lineage, output_root, publish, read_published
from teamscore.sources.schemas import MATCH_KEY
from teamscore.sources.tables import Tables, read_tables

ARCHIVE_COLUMNS = ["tourn", "rnd", "tabl", "corrh", "corrv", "vph", "vpv", "mode"]
RESULT_COLUMNS = ["tourn", "rnd", "tabl", "mode", "home_points", "visitors_points"]

# Moment used by the as-of jobs when no time is given.
DEFAULT_AS_OF = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
# Start of the window used by the incremental job when no time is given.
DEFAULT_SINCE = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
# End of the first run's data in the two runs of ledger_carryover.
DEFAULT_CARRY = dt.datetime(2024, 7, 3, tzinfo=dt.timezone.utc)
# Entries may reach the archive so long after they were made.
LATENESS = dt.timedelta(days=7)

# Session setting: rescoring starts from the "archive" ledger (default) or the "published" one.
LEDGER_CONF = "spark.teamscore.ledger"


def restrict(t: Tables, tourns: DataFrame) -> Tables:
    """The archive restricted to the tournaments listed in ``tourns``."""
    keep = tourns.select("tourn").distinct()
    return Tables(**{name: getattr(t, name).join(keep, "tourn", "left_semi")
                     for name in ("tournaments", "scores", "matches", "tabvp", "changes",
                                  "ledger")})


def only_tournament(t: Tables, tourn: int) -> Tables:
    """The archive cut down to one tournament; the filter reaches every scan."""
    cond = F.col("tourn") == F.lit(tourn).cast("long")
    return Tables(**{name: getattr(t, name).where(cond)
                     for name in ("tournaments", "scores", "matches", "tabvp", "changes",
                                  "ledger")})


def rescored_matches(t: Tables, ledger: DataFrame, valid: DataFrame,
                     mode: Column | None = None, boards: DataFrame | None = None) -> DataFrame:
    """Every distinct match of the tournaments in ``valid`` with its new
    corrections, base VP and final points (see :func:`score_matches`).
    ``boards`` is the board table of ``t.scores`` when already computed."""
    if boards is None:
        boards = B.entered_boards(t.scores)
    ms = M.match_scores(S.segment_scores(boards))
    mv = M.distinct_matches(t.matches).join(valid.select("tourn", "mode", "n"), "tourn")
    return M.score_matches(mv, ms, M.distinct_ledger(ledger), mode)


def archive_rows(scored: DataFrame) -> DataFrame:
    """Rescored matches as published: keys, new corrections and base VP, mode."""
    return scored.select("tourn", "rnd", "tabl",
                         F.col("new_corrh").alias("corrh"), F.col("new_corrv").alias("corrv"),
                         F.col("new_vph").alias("vph"), F.col("new_vpv").alias("vpv"), "mode")


def kept_ledger(spark: SparkSession, path: str, t: Tables, root: str | None = None) -> DataFrame:
    """The ledger that a rescoring run starts from (see the module's text)."""
    if spark.conf.get(LEDGER_CONF, "archive") == "published":
        published = read_published(spark, root or output_root(spark, path), "ledger")
        if published is not None:
            return published
    return t.ledger


def _outputs(t: Tables, boards: DataFrame, scored: DataFrame, valid: DataFrame) -> dict[str, DataFrame]:
    """The tables that every rescoring run publishes."""
    paired = boards.where("paired").select("tourn", "rnd", "tabl", "segment", "board",
                                           "open_score", "closed_score", "diff")
    segs = cut_lineage(S.segment_scores(boards))
    imp = valid.where(F.col("mode") == "imp")
    modes = valid.select("tourn", "mode")
    imp_scores = t.scores.join(imp.select("tourn"), "tourn", "left_semi")
    imp_tabvp = t.tabvp.join(imp.select("tourn"), "tourn", "left_semi")
    return {
        "rejections": ST.settings_check(t),
        "board_results": B.board_results(paired, valid).join(modes, "tourn"),
        "balances": S.balance_points(segs, valid).join(modes, "tourn"),
        "adjustments": S.segment_adjustments(segs, valid).join(modes, "tourn"),
        "matches": archive_rows(scored),
        "results": scored.select(*RESULT_COLUMNS),
        "scores": imp_scores.withColumn("mecz", F.lit(0)).withColumn("mode", F.lit("imp")),
        "tabvp": M.draw_vp_scale(imp_tabvp, imp).withColumn("mode", F.lit("imp")),
    }


def covered_by_mode(spark: SparkSession, root: str, t: Tables, mode: str) -> DataFrame:
    """Tournaments that a run over one mode answers for: those of the mode, those that
    cannot be scored, and those published in the mode or as rejected before."""
    found = [ST.mode_settings(t.tournaments, mode).select("tourn"), ST.settings_check(t).select("tourn")]
    matches, rejected = (read_published(spark, root, x) for x in ("matches", "rejections"))
    if matches is not None:
        found.append(matches.where(F.col("mode") == mode).select("tourn"))
    if rejected is not None:
        found.append(rejected.select("tourn"))
    return reduce(DataFrame.unionByName, found).distinct()


def rescore(spark: SparkSession, path: str, mode: str | None = None,
            ledger: DataFrame | None = None, tables: Tables | None = None,
            root: str | None = None, covers: DataFrame | None = None,
            extra: dict[str, DataFrame] | None = None) -> DataFrame:
    """Rescore every valid tournament, or those of one ``mode``, and publish the outputs.

    ``ledger`` replaces the kept ledger (e.g. a freshly folded one);
    ``tables`` replaces the archive read from ``path``; ``covers`` lists the
    tournaments whose published rows the run replaces, all by default;
    ``extra`` has further tables of the run. Returns one row per
    distinct match with the published corrections, base VP, final points and
    the stored values.
    """
    t = tables if tables is not None else read_tables(spark, path)
    root = root or output_root(spark, path)
    valid = ST.valid_settings(t.tournaments)
    scores = t.scores
    if mode:
        valid = valid.where(F.col("mode") == mode)
        scores = scores.join(valid.select("tourn"), "tourn", "left_semi")
        covers = cut_lineage(covered_by_mode(spark, root, t, mode))
    boards = cut_lineage(B.entered_boards(scores))
    ledger = kept_ledger(spark, path, t, root) if ledger is None else ledger
    scored = cut_lineage(rescored_matches(t, ledger, valid, boards=boards))
    publish(spark, root, _outputs(t, boards, scored, valid) | (extra or {}), covers)
    return scored


def rescore_bam(spark: SparkSession, path: str) -> DataFrame:
    """Recalculate every valid BAM tournament and publish its corrections."""
    scored = rescore(spark, path, "bam")
    return archive_rows(scored).drop("mode")


def rescore_imp(spark: SparkSession, path: str) -> DataFrame:
    """Recalculate every valid IMP tournament: host draws forced, corrections
    and seeded base VP published."""
    scored = rescore(spark, path, "imp")
    return archive_rows(scored).drop("mode")


def rescore_archive(spark: SparkSession, path: str) -> DataFrame:
    """Rescore the whole archive, each valid tournament by its own mode."""
    return archive_rows(rescore(spark, path))


def _match_results(scored: DataFrame) -> DataFrame:
    return scored.select(*RESULT_COLUMNS)


def match_results(spark: SparkSession, path: str) -> DataFrame:
    """Final points per side of every match after rescoring."""
    t = read_tables(spark, path)
    return _match_results(rescored_matches(t, t.ledger, ST.valid_settings(t.tournaments)))


def cross_mode_results(spark: SparkSession, path: str) -> DataFrame:
    """Every match scored under both modes with its tournament's n and ledger."""
    t = read_tables(spark, path)
    valid = ST.valid_settings(t.tournaments)
    ms = M.match_scores(S.segment_scores(B.entered_boards(t.scores)))
    mv = M.distinct_matches(t.matches).join(valid.select("tourn", "mode", "n"), "tourn")
    parts = M.with_parts(mv, ms, M.distinct_ledger(t.ledger))
    bam = M.with_points(parts, F.lit("bam")).select(
        *parts.columns, F.col("home_points").alias("home_bam"),
        F.col("visitors_points").alias("visitors_bam"))
    both = M.with_points(bam, F.lit("imp")).withColumnsRenamed(
        {"home_points": "home_imp", "visitors_points": "visitors_imp"})
    differs = ((F.col("home_bam") != F.col("home_imp"))
               | (F.col("visitors_bam") != F.col("visitors_imp")))
    return both.select(*MATCH_KEY, "home_bam", "visitors_bam", "home_imp", "visitors_imp",
                       differs.alias("differs"))


def correction_diff(spark: SparkSession, path: str) -> DataFrame:
    """Matches whose corrections or base VP a rescoring run would change."""
    t = read_tables(spark, path)
    scored = rescored_matches(t, t.ledger, ST.valid_settings(t.tournaments))
    pairs = [("corrh", "new_corrh"), ("corrv", "new_corrv"), ("vph", "new_vph"),
             ("vpv", "new_vpv")]
    changed = F.lit(False)
    for old, new in pairs:
        changed = changed | not_equal_null_safe(F.col(old), F.col(new))
    return scored.where(changed).select(
        *MATCH_KEY, "mode",
        *[c for old, new in pairs for c in (F.col(old).alias(f"old_{old}"), F.col(new))])


def fold_feed(spark: SparkSession, t: Tables, root: str, covers: DataFrame | None = None,
              published: bool | None = None) -> dict[str, DataFrame]:
    """The new ``ledger`` with the feed's edits folded in, and the tables published beside it.

    ``published`` says whether to start from the published ledger; by default the
    session's setting does. Edits counted in that ledger are then left out.
    """
    valid = ST.valid_settings(t.tournaments)
    changes, prior, counted = t.changes, t.ledger, None
    if published is None:
        published = spark.conf.get(LEDGER_CONF, "archive") == "published"
    if published:
        before = read_published(spark, root, "ledger")
        counted = read_published(spark, root, "counted_changes")
        prior = prior if before is None else before
        if covers is not None:
            prior = prior.join(covers, "tourn", "left_semi")
    if counted is not None:
        changes = changes.join(counted.select("change_id"), "change_id", "left_anti")
    new = L.kept_changes(changes, valid).select("tourn", "change_id")
    if counted is not None:
        new = new.unionByName(counted if covers is None else counted.join(covers, "tourn", "left_semi"))
    return {"ledger": cut_lineage(L.ledger_update(changes, prior, valid)), "counted_changes": new,
            "rejected_changes": L.rejected_changes(t.changes, valid)}


def refresh(spark: SparkSession, path: str, tables: Tables | None = None,
            covers: DataFrame | None = None, root: str | None = None,
            published: bool | None = None) -> DataFrame:
    """Fold the change feed into the ledger (see :func:`fold_feed`), rescore with it and publish the
    new ledger with the rescored outputs. Returns the rescored matches."""
    t = tables if tables is not None else read_tables(spark, path)
    root = root or output_root(spark, path)
    folded = fold_feed(spark, t, root, covers, published)
    return rescore(spark, path, ledger=folded["ledger"], tables=t, root=root, covers=covers, extra=folded)


def _refresh_rows(scored: DataFrame) -> DataFrame:
    return scored.select("tourn", "rnd", "tabl", "mode",
                         F.col("new_corrh").alias("corrh"), F.col("new_corrv").alias("corrv"),
                         "home_points", "visitors_points")


def archive_refresh(spark: SparkSession, path: str) -> DataFrame:
    """Nightly run: new edits into the ledger, the archive rescored with it and
    final match points published."""
    return _refresh_rows(refresh(spark, path))


def touched_tournaments(t: Tables, since: dt.datetime) -> DataFrame:
    """Tournaments with a score row entered or a change made after ``since``."""
    s = F.lit(since)
    return (t.scores.where(F.col("entered_at") > s).select("tourn")
            .unionByName(t.changes.where(F.col("ts") > s).select("tourn"))
            .distinct())


def next_since(spark: SparkSession, path: str) -> dt.datetime:
    """Where the next incremental run begins: where the last one said if runs build on what was
    published before, else at ``DEFAULT_SINCE``."""
    if spark.conf.get(LEDGER_CONF, "archive") == "published":
        state = read_published(spark, output_root(spark, path), "incremental_state")
        if state is not None:
            return state.first()["next_since"].astimezone(dt.timezone.utc)
    return DEFAULT_SINCE


def rescore_incremental(spark: SparkSession, path: str, since: dt.datetime | None = None) -> DataFrame:
    """Rescore only the tournaments touched after ``since``, over all their rows,
    replacing only their published rows. The start of the next run's window is
    published as ``incremental_state``: the newest entry seen less ``LATENESS``, so that
    entries which arrive late are still found. :func:`next_since` is the default."""
    since = since or next_since(spark, path)
    t = read_tables(spark, path)
    touched = cut_lineage(touched_tournaments(t, since))
    scored = refresh(spark, path, tables=restrict(t, touched), covers=touched)
    s = F.lit(since)
    newest = (t.scores.where(F.col("entered_at") > s).select(F.col("entered_at").alias("ts"))
              .unionByName(t.changes.where(F.col("ts") > s).select("ts")).agg(F.max("ts").alias("ts")))
    state = newest.select(F.lit(None).cast("long").alias("tourn"), s.alias("since"),
                          F.greatest(s, F.col("ts") - F.lit(LATENESS)).alias("next_since"))
    publish(spark, output_root(spark, path), {"incremental_state": state})
    return _refresh_rows(scored)


def ledger_carryover(spark: SparkSession, path: str, at: dt.datetime = DEFAULT_CARRY) -> DataFrame:
    """Two nightly runs in a row: one over what was entered by ``at``, and one over
    everything that starts from the ledger the first has published. Later runs that are set to
    start from the published ledger carry it on."""
    t = read_tables(spark, path)
    root = output_root(spark, path)
    early = t.with_(scores=t.scores.where(F.col("entered_at") <= F.lit(at)),
                    changes=t.changes.where(F.col("ts") <= F.lit(at)))
    first = refresh(spark, path, tables=early, root=root, published=False)
    second = refresh(spark, path, tables=t, root=root, published=True)
    before = first.select(*MATCH_KEY, F.col("home_points").alias("home_before"),
                          F.col("visitors_points").alias("visitors_before"))
    return second.join(before, MATCH_KEY, "left").select(
        *MATCH_KEY, "mode", "h_adj", "v_adj", "home_before", "visitors_before", "home_points", "visitors_points")


def default_tournament(t: Tables) -> int:
    """The most recently started valid tournament (ties to the largest id): the
    one a director is most likely rescoring. Only the settings table is read."""
    valid = ST.valid_settings(t.tournaments).select("tourn")
    row = (t.tournaments.join(valid, "tourn")
           .orderBy(F.col("start_ts").desc(), F.col("tourn").desc()).select("tourn").first())
    return int(row["tourn"]) if row else -1


def rescore_tournament(spark: SparkSession, path: str, tourn: int | None = None) -> DataFrame:
    """Rescore one tournament on request, leaving all others untouched; by
    default the most recently started valid tournament."""
    t = read_tables(spark, path)
    tourn = default_tournament(t) if tourn is None else tourn
    covers = spark.createDataFrame([(tourn,)], "tourn bigint")
    return archive_rows(rescore(spark, path, tables=only_tournament(t, tourn), covers=covers))


def ledger_as_of_frame(t: Tables, at: dt.datetime) -> DataFrame:
    """The ledger as it stood at ``at``: the kept ledger plus the edits made by then."""
    early = t.changes.where(F.col("ts") <= F.lit(at))
    return L.ledger_update(early, t.ledger, ST.valid_settings(t.tournaments))


def match_results_as_of(spark: SparkSession, path: str,
                        at: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Final match points from the scores entered and edits made by ``at``."""
    t = read_tables(spark, path)
    scores = t.scores.where(F.col("entered_at") <= F.lit(at))
    ledger = ledger_as_of_frame(t, at)
    return _match_results(rescored_matches(t.with_(scores=scores), ledger,
                                           ST.valid_settings(t.tournaments)))
