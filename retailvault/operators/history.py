"""Versioned (slowly changing, type 2) history.

A versioned table holds one row per version of an entity: the entity's natural id
columns, optionally a surrogate key shared by all its versions, the tracked
attributes, a start (``valid_from``) and an end (``valid_to``).  The open (current)
version ends at 9999-12-31 23:59:59.

Every function here is a pure DataFrame transformation that returns the table's
next state; writing it is the caller's concern.  Window functions partition by
the entity id, so the work spreads over the cluster by entity.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailvault.functions.constants import open_end, ts_lit


@dataclass(frozen=True)
class HistorySpec:
    """How a feed becomes versions.

    ids: natural id columns of the entity.
    tracked: attribute columns whose change makes a new version.
    start/end: names of the version start and end columns.
    order: tie-break columns after ``start`` giving a total order within an entity.
    gap: interval between a version's end and the next start ("1 millisecond",
        "1 second", "1 day" or None for half-open intervals where end equals next start).
    collapse: "unchanged" drops a row equal to its predecessor (A,B,A keeps three);
        "first_state" keeps only the earliest row of each distinct state (A,B,A keeps
        two); "none" makes every row a version.
    key: surrogate key column shared by all versions of an entity, if any.
    """

    ids: tuple[str, ...]
    tracked: tuple[str, ...] = ()
    start: str = "valid_from"
    end: str = "valid_to"
    order: tuple = ()
    gap: str | None = "1 second"
    collapse: str = "unchanged"
    key: str | None = None
    extra: dict = field(default_factory=dict)


def join_ids(df: DataFrame, other: DataFrame, ids: Sequence[str], how: str) -> DataFrame:
    """Join ``df`` to ``other`` on ``ids`` with NULL equal to NULL (composite ids may have NULL
    parts).  Columns of ``other`` other than the ids are kept for non-semi joins."""
    renamed = other.select(*[F.col(c).alias(f"_rv_j_{c}") for c in ids], *[c for c in other.columns if c not in ids])
    cond = None
    for c in ids:
        part = df[c].eqNullSafe(renamed[f"_rv_j_{c}"])
        cond = part if cond is None else cond & part
    out = df.join(renamed, cond, how)
    return out if how in ("left_semi", "left_anti") else out.drop(*[f"_rv_j_{c}" for c in ids])


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def entity_window(ids: Sequence[str], order: Sequence) -> Window:
    return Window.partitionBy(*ids).orderBy(*_cols(order))


def drop_unchanged(df: DataFrame, ids: Sequence[str], order: Sequence, tracked: Sequence[str]) -> DataFrame:
    """Keep an entity's first row and every row whose tracked values differ from the previous row.

    Values are compared as a struct, so NULL equals NULL and (``ab``, ``c``) differs
    from (``a``, ``bc``).  A,B,A keeps all three rows.
    """
    state = F.struct(*[F.col(c) for c in tracked])
    prev = F.lag(state).over(entity_window(ids, order))
    flagged = df.withColumn("_rv_prev", prev)
    return flagged.filter(F.col("_rv_prev").isNull() | ~F.col("_rv_prev").eqNullSafe(state)).drop("_rv_prev")


def keep_first_state(df: DataFrame, ids: Sequence[str], order: Sequence, tracked: Sequence[str]) -> DataFrame:
    """Keep only the earliest row of each distinct tracked state of an entity (A,B,A keeps A,B).

    With column-name ordering this is a grouped ``min(struct)`` (partial aggregation, so a hot
    entity is reduced before the shuffle); other orderings use a window.
    """
    if all(isinstance(c, str) for c in order):
        return latest_by(df, [*ids, *tracked], [c for c in order if c not in (*ids, *tracked)], descending=False)
    w = Window.partitionBy(*ids, *tracked).orderBy(*_cols(order))
    return df.withColumn("_rv_rn", F.row_number().over(w)).filter("_rv_rn = 1").drop("_rv_rn")


def keep_latest(df: DataFrame, keys: Sequence, order: Sequence) -> DataFrame:
    """One row per key: the first by ``order`` (give a total order for a deterministic pick)."""
    w = Window.partitionBy(*_cols(keys)).orderBy(*_cols(order))
    return df.withColumn("_rv_rn", F.row_number().over(w)).filter("_rv_rn = 1").drop("_rv_rn")


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str], descending: bool = True) -> DataFrame:
    """One row per key: the row greatest (or least) by ``order``, remaining columns breaking ties.

    A grouped ``max(struct)`` with partial aggregation, so a hot key is reduced on the map side
    before the shuffle instead of being sorted whole in one task.  NULLs order first ascending
    and last descending, as in a sort.
    """
    keys, order = list(keys), list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    fields = [*order, *rest]
    pick = F.struct(*[F.col(c) for c in fields])
    agg = (F.max(pick) if descending else F.min(pick)).alias("_rv_pick")
    out = df.groupBy(*keys).agg(agg)
    return out.select(*keys, *[F.col(f"_rv_pick.`{c}`").alias(c) for c in fields]).select(*df.columns)


def keep_top_ties(df: DataFrame, keys: Sequence, order: Sequence) -> DataFrame:
    """Every row ranked first per key, ties kept."""
    w = Window.partitionBy(*_cols(keys)).orderBy(*_cols(order))
    return df.withColumn("_rv_rk", F.rank().over(w)).filter("_rv_rk = 1").drop("_rv_rk")


def close_intervals(
    df: DataFrame,
    ids: Sequence[str],
    start: str = "valid_from",
    end: str = "valid_to",
    gap: str | None = "1 second",
    order: Sequence = (),
    open_value: Column | None = None,
) -> DataFrame:
    """Set ``end`` to the next start of the same entity minus ``gap``; the last version stays open."""
    nxt = F.lead(F.col(start)).over(entity_window(ids, [start, *order]))
    closed = nxt - F.expr(f"INTERVAL {gap}") if gap else nxt
    return df.withColumn(end, F.coalesce(closed, open_value if open_value is not None else open_end()))


def collapse(df: DataFrame, spec: HistorySpec) -> DataFrame:
    order = [spec.start, *spec.order]
    if spec.collapse == "unchanged":
        return drop_unchanged(df, spec.ids, order, spec.tracked)
    if spec.collapse == "first_state":
        return keep_first_state(df, spec.ids, order, spec.tracked)
    return df


def build_history(df: DataFrame, spec: HistorySpec) -> DataFrame:
    """Rows (one per entity and start) to closed versions under ``spec``."""
    versions = collapse(df, spec)
    return close_intervals(versions, spec.ids, spec.start, spec.end, spec.gap, spec.order)


def current_rows(history: DataFrame, end: str = "valid_to") -> DataFrame:
    """Open versions only."""
    return history.filter(F.col(end) == open_end())


def valid_at(df: DataFrame, at, start: str = "valid_from", end: str = "valid_to", open_null: bool = False) -> DataFrame:
    """Rows whose interval contains ``at``, both ends inclusive; a NULL end is open if ``open_null``."""
    at_col = at if isinstance(at, Column) else F.lit(at).cast(df.schema[start].dataType)
    cond = F.col(start) <= at_col
    end_ok = F.col(end) >= at_col
    if open_null:
        end_ok = end_ok | F.col(end).isNull()
    return df.filter(cond & end_ok)


def touched(target: DataFrame, batch: DataFrame, ids: Sequence[str], how: str = "left_semi") -> DataFrame:
    """Target rows of entities present in ``batch`` (semi join), or absent from it (anti join)."""
    return join_ids(target, batch.select(*ids).distinct(), list(ids), how)


def archived_rows(archive: DataFrame, new_rows: DataFrame, ids: Sequence[str], start: str) -> DataFrame:
    """One archived row for each entity and start: where rows differ, one of the new ones (the greatest) corrects the others."""
    rest = [c for c in archive.columns if c not in (*ids, start)]
    row = F.struct(*rest)
    both = archive.withColumn("_rv_new", F.lit(False)).unionByName(new_rows.select(*archive.columns).withColumn("_rv_new", F.lit(True)))
    sets = both.groupBy(*ids, start).agg(F.collect_set(F.when(~F.col("_rv_new"), row)).alias("_rv_all"),
                                         F.collect_set(F.when(F.col("_rv_new"), row)).alias("_rv_some"))
    corrected = F.coalesce(F.array_max(F.array_intersect("_rv_all", "_rv_some")), F.array_max("_rv_all"), F.array_max("_rv_some"))
    picked = sets.select(*ids, start, F.when(F.size("_rv_all") == 1, F.get("_rv_all", F.lit(0))).otherwise(corrected).alias("_rv_row"))
    return picked.select(*ids, start, *[F.col(f"_rv_row.`{c}`").alias(c) for c in rest]).select(*archive.columns)


def rebuild_versions(
    target: DataFrame,
    new_rows: DataFrame,
    spec: HistorySpec,
    columns: Sequence[str],
    archive: DataFrame | None = None,
    builder=None,
    finish=None,
    above: int | None = None,
) -> DataFrame:
    """Merge new (possibly late) rows into a history by rebuilding each touched entity.

    Only entities present in ``new_rows`` are rewritten; the others pass through
    unchanged.  A touched entity is rebuilt from ``archive`` (all its rows, new ones
    included) when given, which recovers repeats that collapsing removed; otherwise
    from its stored versions plus the new rows.  Either way a row older than the
    current version lands in order instead of overlapping closed history, and
    replaying the same rows changes nothing.  With ``spec.key`` set, known entities
    keep their key and new ones are numbered above the stored maximum.  A new row at the start of a
    stored version corrects that version, so an entity never has two versions with one start.
    ``builder`` replaces ``build_history`` (for example with the skew-safe build).  ``finish`` adds
    to the rebuilt rows what the table holds beside ``columns``, such as looked-up keys.  ``target`` may be
    the touched part of a table; ``above`` is then the whole table's greatest key.
    """
    cols = list(columns)
    ids = list(spec.ids)
    touched_ids = new_rows.select(*ids).distinct()
    untouched = join_ids(target, touched_ids, ids, "left_anti")
    if archive is not None:
        candidates = archived_rows(join_ids(archive, touched_ids, ids, "left_semi").select(*cols), new_rows, ids, spec.start)
    else:
        stored = join_ids(target, touched_ids, ids, "left_semi").select(*cols)
        stored = join_ids(stored, new_rows.select(*ids, spec.start).distinct(), [*ids, spec.start], "left_anti")
        candidates = stored.unionByName(new_rows.select(*cols)).distinct()
    rebuilt = (builder or build_history)(candidates, spec)
    if spec.key:
        from retailvault.operators.keys import assign_entity_keys, max_key

        above = max_key(target, spec.key) if above is None else above
        known = join_ids(target.select(*ids, spec.key), touched_ids, ids, "left_semi")  # the other keys are not needed
        rebuilt = assign_entity_keys(rebuilt, ids, spec.key, existing=known, above=above)
    if finish:
        rebuilt = finish(rebuilt)
    return untouched.unionByName(rebuilt.select(*untouched.columns))


def scd2_merge(
    target: DataFrame,
    changes: DataFrame,
    ids: Sequence[str],
    start: str = "valid_from",
    end: str = "valid_to",
    gap: str = "1 second",
    updated: str | None = None,
    run_ts: str | None = None,
) -> DataFrame:
    """Close each changed entity's open versions and insert every staged row.

    An open version of an entity in ``changes`` whose start is before the entity's
    earliest staged start ends at that staged start minus ``gap`` (and its update
    time becomes ``run_ts``).  Staged rows are inserted open.  A staged row whose
    (id, start) already exists corrects that version in place (its end is kept), so
    replaying the same merge changes nothing and a re-sent correction leaves one version.
    """
    ids = list(ids)
    keys = [*ids, start]
    first_start = changes.groupBy(*ids).agg(F.min(start).alias("_rv_first"))
    flagged = join_ids(target, first_start, ids, "left")
    closes = (F.col(end) == open_end()) & F.col("_rv_first").isNotNull() & (F.col(start) < F.col("_rv_first"))
    new_end = F.col("_rv_first") - F.expr(f"INTERVAL {gap}") if gap else F.col("_rv_first")
    closed = flagged.withColumn(end, F.when(closes, new_end).otherwise(F.col(end)))
    if updated:
        closed = closed.withColumn(updated, F.when(closes, ts_lit(run_ts)).otherwise(F.col(updated)))
    closed = closed.drop("_rv_first").select(*target.columns)
    staged = changes.select(*closed.columns)
    kept = join_ids(closed, staged.select(*keys), keys, "left_anti")
    existing_end = closed.select(*keys, F.col(end).alias("_rv_end"))
    placed = join_ids(staged, existing_end, keys, "left").withColumn(end, F.coalesce(F.col("_rv_end"), F.col(end))) \
        .select(*closed.columns)
    return kept.unionByName(placed)


def upsert_versions(
    target: DataFrame,
    versions: DataFrame,
    ids: Sequence[str],
    start: str = "valid_from",
    end: str = "valid_to",
    updated: str = "updated_at",
    run_ts: str | None = None,
) -> DataFrame:
    """Upsert on (id, start): a match changes only end and update time, and only if the end differs.

    Unmatched incoming versions are inserted with update time ``run_ts``.
    """
    keys = [*ids, start]
    inc = versions.select(*keys, F.col(end).alias("_rv_end"), *[F.col(c).alias(f"_rv_in_{c}") for c in target.columns if c not in keys and c not in (end, updated)])
    joined = target.withColumn("_rv_t", F.lit(True)).join(inc, keys, "full")
    matched_change = F.col("_rv_t").isNotNull() & F.col("_rv_end").isNotNull() & ~F.col(end).eqNullSafe(F.col("_rv_end"))
    run = ts_lit(run_ts)
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.col(c))
        elif c == end:
            out.append(F.when(F.col("_rv_t").isNull() | matched_change, F.col("_rv_end")).otherwise(F.col(end)).alias(end))
        elif c == updated:
            out.append(F.when(F.col("_rv_t").isNull() | matched_change, run).otherwise(F.col(updated)).alias(updated))
        else:
            out.append(F.when(F.col("_rv_t").isNull(), F.col(f"_rv_in_{c}")).otherwise(F.col(c)).alias(c))
    return joined.select(*out)


def load_snapshot(target: DataFrame | None, batch: DataFrame, spec: HistorySpec, columns: Sequence[str],
                  archive: DataFrame | None = None, finish=None) -> DataFrame:
    """Merge an extract or snapshot into a history with a change test against the current version.

    A batch row becomes a version only if its tracked values differ from the entity's
    previous row (its current version, or the previous row of the same batch); the
    previous version then ends ``spec.gap`` before it.  New entities get keys above the
    stored maximum, known ones keep theirs.  Loading the same batch again changes nothing.  Give the ``archive``
    of all rows, this batch included, if rows can arrive late: a late B between two stored rows A
    then gives A, B, A.  ``finish`` adds looked-up columns to new and rebuilt versions.
    """
    from retailvault.operators.keys import assign_entity_keys

    if target is None:
        # Dealt by entity once, for the distinct rows and for the windows after it.
        history = build_history(batch.select(*columns).repartition(*spec.ids).distinct(), spec)
        history = assign_entity_keys(history, list(spec.ids), spec.key) if spec.key else history
        return finish(history) if finish else history
    return rebuild_versions(target, batch, spec, columns, archive=archive, finish=finish)


def load_in_runs(rows: DataFrame, runs: Sequence[Column], spec: HistorySpec, columns: Sequence[str], path: str, finish=None,
                 run_times: Sequence[str] | None = None) -> DataFrame:
    """The stored table after several runs, each merged into what the last one left.

    ``rows`` has one row for each entity and start; ``runs`` says which rows each run brings.  The rows so far
    are the archive from which touched entities are rebuilt, so rows that arrive late find their place.
    ``run_times`` adds insert and update times; a version keeps the insert time of the run that first stored it.
    """
    from retailvault.operators.shape import stamp_audit
    from retailvault.sources.tables import write_stage

    rows = write_stage(rows, f"{path}/archive")
    table, so_far, version = None, F.lit(False), [*spec.ids, spec.start]
    for number, run in enumerate(runs):
        so_far = so_far | run
        stored = table.drop("inserted_at", "updated_at") if run_times and table else table
        loaded = load_snapshot(stored, rows.filter(run), spec, columns, archive=rows.filter(so_far).select(*columns), finish=finish)
        if run_times:
            loaded = stamp_audit(join_ids(loaded, table.select(*version, "inserted_at"), version, "left") if table else loaded, run_times[number])
        table = write_stage(loaded, f"{path}/run{number + 1}")
    return table


def insert_missing(target: DataFrame, rows: DataFrame, on: Sequence[str]) -> DataFrame:
    """Insert-only merge: add rows whose ``on`` id is absent from the target."""
    return target.unionByName(rows.join(target.select(*on), on=list(on), how="left_anti").select(*target.columns))


def patch_current(target: DataFrame, fixes: DataFrame, on: Sequence[str], cols: Sequence[str], guard: Column | None = None,
                  end: str = "valid_to") -> DataFrame:
    """Correct ``cols`` of open rows in place from ``fixes`` (one row per ``on``); no new versions.

    Only open rows matching ``guard`` change, and only where a fix exists.
    """
    fx = fixes.select(*on, *[F.col(c).alias(f"_rv_fix_{c}") for c in cols]).withColumn("_rv_hit", F.lit(True))
    joined = target.join(fx, list(on), "left")
    cond = (F.col(end) == open_end()) & F.col("_rv_hit").isNotNull()
    if guard is not None:
        cond = cond & guard
    for c in cols:
        joined = joined.withColumn(c, F.when(cond, F.col(f"_rv_fix_{c}")).otherwise(F.col(c)))
    return joined.select(*target.columns)


def restate_from(target: DataFrame, links: DataFrame, ids: Sequence[str], cols: Sequence[str], run_ts: str,
                 start: str = "valid_from", end: str = "valid_to", gap: str = "1 second") -> DataFrame:
    """Copy each linked entity's current version as a new version at ``run_ts`` carrying the new
    ``cols`` from ``links``; the old version closes ``gap`` earlier."""
    new_vals = links.select(*ids, *[F.col(c).alias(f"_rv_new_{c}") for c in cols])
    current = target.filter(F.col(end) == open_end()).join(new_vals, list(ids))
    copies = current
    for c in cols:
        copies = copies.withColumn(c, F.col(f"_rv_new_{c}"))
    copies = copies.withColumn(start, ts_lit(run_ts)).withColumn(end, open_end()).select(*target.columns)
    return scd2_merge(target, copies, ids, start, end, gap)


# ---------------------------------------------------------------------------------------------
# Skew-safe versions for feeds whose entities can be hot (one entity holding a large share of
# all rows).  A window partitioned by entity sends a hot entity to one task; here every entity
# is split by the day of its rows' starts, the window runs per (entity, day), and each day's edge
# row is carried into the neighbouring day as a synthetic row, so the result is unchanged.


def _neighbour_by_segment(df: DataFrame, ids: Sequence[str], order: Sequence[str], value: Column, kind: str,
                          out: str) -> DataFrame:
    """Add ``out``: ``value`` of the previous (``kind='prev'``) or next row of the same entity in
    ``order``, computed per (entity, day of ``order[0]``) with the day edges carried across."""
    ids, order = list(ids), list(order)
    prev = kind == "prev"
    d = (df.withColumn("_rv_seg", F.to_date(F.col(order[0]))).withColumn("_rv_val", value)
         .withColumn("_rv_rank", F.lit(1)).withColumn("_rv_carry", F.lit(False)))
    pick = F.struct(*[F.col(c) for c in order], F.col("_rv_val").alias("_rv_val"))
    edges = d.groupBy(*ids, "_rv_seg").agg((F.max(pick) if prev else F.min(pick)).alias("_rv_edge"))
    gw = Window.partitionBy(*ids).orderBy("_rv_seg")
    step = F.lead if prev else F.lag
    carry = (edges.withColumn("_rv_has", step(F.lit(1)).over(gw).isNotNull())
             .withColumn("_rv_target", step("_rv_seg").over(gw)).filter("_rv_has")
             .select(*ids, F.col("_rv_target").alias("_rv_seg"), F.col("_rv_edge._rv_val").alias("_rv_val"),
                     F.lit(0 if prev else 2).alias("_rv_rank"), F.lit(True).alias("_rv_carry")))
    both = d.unionByName(carry, allowMissingColumns=True)
    w = Window.partitionBy(*ids, "_rv_seg").orderBy("_rv_rank", *order)
    fn = F.lag if prev else F.lead
    res = both.withColumn(out, fn("_rv_val").over(w)).filter(~F.col("_rv_carry"))
    return res.drop("_rv_seg", "_rv_val", "_rv_rank", "_rv_carry")


def build_history_skew_safe(df: DataFrame, spec: HistorySpec) -> DataFrame:
    """``build_history`` that spreads each entity over as many tasks as it has days.

    Ties are ordered by column names (``spec.order``).  The input is materialised once because
    several steps read it.
    """
    from retailvault.session import materialize

    df = materialize(df)
    order = [spec.start, *spec.order]
    state = F.struct(*[F.col(c) for c in spec.tracked])
    if spec.collapse == "unchanged":
        flagged = _neighbour_by_segment(df, spec.ids, order, state, "prev", "_rv_prev")
        df = flagged.filter(F.col("_rv_prev").isNull() | ~F.col("_rv_prev").eqNullSafe(state)).drop("_rv_prev")
    elif spec.collapse == "first_state":
        df = keep_first_state(df, spec.ids, order, spec.tracked)
    closed = _neighbour_by_segment(df, spec.ids, order, F.col(spec.start), "next", "_rv_next")
    nxt = F.col("_rv_next")
    end = nxt - F.expr(f"INTERVAL {spec.gap}") if spec.gap else nxt
    return closed.withColumn(spec.end, F.coalesce(end, open_end())).drop("_rv_next")
