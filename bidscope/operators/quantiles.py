"""Exact order statistics and quantiles without sorting or one big buffer.

Spark's exact `percentile` merges a count of every distinct value into a
single buffer, which does not hold for high-cardinality doubles at scale, and
a global sort or an unpartitioned `row_number` funnels everything through one
task. Instead, the k-th smallest value of a column is found by narrowing:

1. `percentile_approx` proposes a value bracket around the wanted rank;
2. one aggregation counts, exactly, the values below and inside the bracket
   (and estimates how many distinct values lie inside), proving that the
   bracket contains the rank;
3. once the bracket holds few distinct values, their (value, count) pairs are
   collected, checked against a hard cap, and the rank is read off.

Every step is a distributed aggregation with partial (map-side) combine; the
driver only ever sees a bounded number of candidate values. Many targets (for
example two quantiles of four columns) are resolved together, one scan per
step. Quantiles take a scan that counts and sketches, a verifying scan and a
collecting scan; each further narrowing step divides the bracket by roughly
the sketch accuracy. Ranks among few values are read off at once.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidscope.functions.expressions import nan_to_null

DEFAULT_ACCURACY = 10_000
DEFAULT_MAX_CANDIDATES = 20_000
MAX_STEPS = 16


@dataclass(eq=False)
class _Target:
    expr: Column
    kind: str  # "double" or "bigint"
    ranks: list[int]
    n: int
    lo: float | int | None = None
    hi: float | int | None = None
    below: int = 0
    m: int = 0
    distinct: int | None = None
    delta: float = 0.0
    cand: tuple | None = None
    values: dict[int, float | int] = field(default_factory=dict)
    less: dict[int, int] = field(default_factory=dict)
    freq: dict[int, int] = field(default_factory=dict)

    @property
    def open_ranks(self) -> list[int]:
        return [r for r in self.ranks if r not in self.values]

    @property
    def done(self) -> bool:
        return not self.open_ranks


def _in_bracket(t: _Target, lo=None, hi=None) -> Column:
    lo = t.lo if lo is None else lo
    hi = t.hi if hi is None else hi
    cond = t.expr.isNotNull()
    if lo is not None:
        cond = cond & (t.expr >= F.lit(lo))
    if hi is not None:
        cond = cond & (t.expr <= F.lit(hi))
    return cond


def _fractions(t: _Target) -> tuple[float, float]:
    f_lo = (min(t.open_ranks) - t.below) / max(t.m, 1)
    f_hi = (max(t.open_ranks) + 1 - t.below) / max(t.m, 1)
    return max(0.0, f_lo - t.delta), min(1.0, f_hi + t.delta)


def _approx_step(df: DataFrame, targets: list[_Target], accuracy: int) -> None:
    """Propose a value bracket per target from an approximate quantile sketch."""
    aggs = []
    for i, t in enumerate(targets):
        v = F.when(_in_bracket(t), t.expr)
        aggs.append(F.percentile_approx(v, list(_fractions(t)), accuracy).alias(f"p{i}"))
    row = df.agg(*aggs).collect()[0]
    for i, t in enumerate(targets):
        p = row[f"p{i}"]
        t.cand = None if p is None or p[0] is None else (p[0], p[1])


def _next_up(t: _Target, v):
    return math.nextafter(float(v), math.inf) if t.kind == "double" else int(v) + 1


def _next_down(t: _Target, v):
    return math.nextafter(float(v), -math.inf) if t.kind == "double" else int(v) - 1


def _verify_step(df: DataFrame, targets: list[_Target]) -> None:
    """Count exactly around each proposed bracket and keep it if it holds the ranks.

    Ranks that fall on a run of copies of either end value are resolved at
    once; the bracket then excludes both ends, so a value held by many rows
    cannot stall the narrowing.
    """
    aggs = []
    live = [t for t in targets if t.cand is not None]
    for i, t in enumerate(live):
        a, b = t.cand
        inside = _in_bracket(t, a, b)
        aggs += [
            F.count_if(t.expr.isNotNull() & (t.expr < F.lit(a))).alias(f"lt{i}"),
            F.count_if(inside).alias(f"in{i}"),
            F.count_if(t.expr == F.lit(a)).alias(f"ea{i}"),
            F.count_if(t.expr == F.lit(b)).alias(f"eb{i}"),
            F.approx_count_distinct(F.when(inside, t.expr)).alias(f"d{i}"),
        ]
    if not aggs:
        return
    row = df.agg(*aggs).collect()[0]
    for i, t in enumerate(live):
        a, b = t.cand
        t.cand = None
        below, m = int(row[f"lt{i}"]), int(row[f"in{i}"])
        ranks = t.open_ranks
        if not (below <= min(ranks) and max(ranks) < below + m):
            t.delta = min(1.0, max(t.delta * 4, 1e-12))
            continue
        eq_a, eq_b = int(row[f"ea{i}"]), int(row[f"eb{i}"])
        for r in ranks:
            if r < below + eq_a:
                t.values[r], t.less[r], t.freq[r] = a, below, eq_a
            elif a != b and r >= below + m - eq_b:
                t.values[r], t.less[r], t.freq[r] = b, below + m - eq_b, eq_b
        if a == b:
            continue
        t.lo, t.hi = _next_up(t, a), _next_down(t, b)
        t.below, t.m = below + eq_a, m - eq_a - eq_b
        t.distinct = max(int(row[f"d{i}"]) - 2, 0)


def _collect_step(df: DataFrame, targets: list[_Target], max_candidates: int) -> list[_Target]:
    """Read the ranks off the bracket's (value, count) pairs; return targets that overflowed."""
    failed: list[_Target] = []
    for kind in ("double", "bigint"):
        group = [t for t in targets if t.kind == kind]
        if not group:
            continue
        structs = [
            F.when(_in_bracket(t), F.struct(F.lit(i).alias("t"), t.expr.cast(kind).alias("v")))
            for i, t in enumerate(group)
        ]
        pairs = (
            df.select(F.explode(F.filter(F.array(*structs), lambda s: s.isNotNull())).alias("s"))
            .select("s.t", "s.v")
            .groupBy("t", "v")
            .count()
        )
        cap = max_candidates * len(group)
        rows = pairs.limit(cap + 1).collect()
        if len(rows) > cap:
            failed += group
            continue
        by_target: dict[int, list[tuple]] = {}
        for r in rows:
            by_target.setdefault(r["t"], []).append((r["v"], r["count"]))
        for i, t in enumerate(group):
            pairs_i = sorted(by_target.get(i, []))
            if len(pairs_i) > max_candidates:
                failed.append(t)
                continue
            cum = t.below
            wanted = sorted(t.open_ranks)
            j = 0
            for v, c in pairs_i:
                before = cum
                cum += c
                while j < len(wanted) and wanted[j] < cum:
                    t.values[wanted[j]] = v
                    t.less[wanted[j]] = before
                    t.freq[wanted[j]] = c
                    j += 1
            if j < len(wanted):
                raise RuntimeError("rank selection lost rows between two scans of the same input")
    return failed


def _resolve(df: DataFrame, targets: list[_Target], accuracy: int, max_candidates: int) -> None:
    for t in targets:
        t.delta = 3.0 / accuracy
    pending = [t for t in targets if not t.done]
    steps = 0
    while pending:
        steps += 1
        if steps > MAX_STEPS:
            raise RuntimeError("rank selection did not converge")
        ready = [
            t
            for t in pending
            if t.m <= max_candidates or (t.distinct is not None and t.distinct <= 0.9 * max_candidates)
        ]
        failed = _collect_step(df, ready, max_candidates) if ready else []
        for t in failed:
            t.distinct = None
            if t.m <= max_candidates:
                t.m = max_candidates + 1
        narrow = [t for t in pending if not t.done and (t not in ready or t in failed)]
        if narrow:
            _approx_step(df, narrow, accuracy)
            _verify_step(df, narrow)
        pending = [t for t in pending if not t.done]


def _kind(df: DataFrame, expr: Column) -> str:
    dtype = df.select(expr.alias("v")).schema["v"].dataType.typeName()
    return "double" if dtype in ("double", "float", "decimal") else "bigint"


def _quantile_ranks(q: float, n: int) -> list[int]:
    if n == 0:
        return []
    pos = q * (n - 1)
    k = int(math.floor(pos))
    return sorted({k, min(k + 1, n - 1)})


def _interpolate(q: float, n: int, values: Mapping[int, float]) -> float | None:
    if n == 0:
        return None
    pos = q * (n - 1)
    k = int(math.floor(pos))
    lo = float(values[k])
    hi = float(values[min(k + 1, n - 1)])
    frac = pos - k
    if frac == 0.0 or lo == hi:
        return lo
    return lo + (hi - lo) * frac


def select_ranks(
    df: DataFrame,
    exprs: Sequence[Column],
    ranks: Sequence[Sequence[int]],
    counts: Sequence[int],
    accuracy: int = DEFAULT_ACCURACY,
    max_candidates: int = DEFAULT_MAX_CANDIDATES,
) -> list[dict[int, tuple]]:
    """The values at the given zero-based ranks of each expression's non-NULL values.

    `counts[i]` must be the number of non-NULL values of `exprs[i]`; every rank
    must lie below it. Returns, per expression, a map from rank to a tuple
    (value, number of values less than it, number of values equal to it).
    """
    groups: list[list[_Target]] = []
    for e, rs, n in zip(exprs, ranks, counts):
        if any(r < 0 or r >= n for r in rs):
            raise ValueError(f"rank out of range 0..{n - 1}: {list(rs)}")
        kind = _kind(df, e)
        # One target per run of consecutive ranks: a bracket narrows around
        # nearby ranks, not around ranks spread over the whole range.
        runs: list[list[int]] = []
        for r in sorted(set(rs)):
            if runs and r == runs[-1][-1] + 1:
                runs[-1].append(r)
            else:
                runs.append([r])
        groups.append([_Target(expr=e, kind=kind, ranks=run, n=n, m=n) for run in runs])
    _resolve(df, [t for g in groups for t in g], accuracy, max_candidates)
    return [{r: (t.values[r], t.less[r], t.freq[r]) for t in g for r in t.ranks} for g in groups]


def exact_quantiles(
    df: DataFrame,
    columns: Mapping[str, Column],
    probs: Sequence[float],
    accuracy: int = DEFAULT_ACCURACY,
    max_candidates: int = DEFAULT_MAX_CANDIDATES,
) -> dict[str, list[float | None]]:
    """Linearly interpolated quantiles (position `q * (n - 1)`) of each column's non-NULL values."""
    exprs = {name: nan_to_null(c.cast("double")) for name, c in columns.items()}
    # One scan counts the values and proposes the first brackets.
    slack = 3.0 / accuracy
    near = [max(0.0, q - slack) for q in probs] + [min(1.0, q + slack) for q in probs]
    counts = [F.count(e).alias(f"n{i}") for i, e in enumerate(exprs.values())]
    sketches = [F.percentile_approx(e, near, accuracy).alias(f"p{i}") for i, e in enumerate(exprs.values())]
    row = df.agg(*counts, *sketches).collect()[0]
    targets = {}
    for i, (name, e) in enumerate(exprs.items()):
        n, p = int(row[f"n{i}"]), row[f"p{i}"]
        for k, q in enumerate(probs):
            t = _Target(expr=e, kind="double", ranks=_quantile_ranks(q, n), n=n, m=n, delta=slack)
            t.cand = (p[k], p[k + len(probs)]) if n else None
            targets[(name, q)] = t
    _verify_step(df, [t for t in targets.values() if not t.done])
    _resolve(df, list(targets.values()), accuracy, max_candidates)
    return {
        name: [_interpolate(q, targets[(name, q)].n, targets[(name, q)].values) for q in probs]
        for name in columns
    }


def approx_quantiles(
    df: DataFrame,
    columns: Mapping[str, Column],
    probs: Sequence[float],
    accuracy: int = DEFAULT_ACCURACY,
) -> dict[str, list[float | None]]:
    """Linearly interpolated quantiles from a count and a sketch; rank error at most n / accuracy.

    The count tells which two neighbours to ask the sketch for, so that small
    inputs get their exact quantiles.
    """
    exprs = {name: nan_to_null(c.cast("double")) for name, c in columns.items()}
    counts = df.agg(*(F.count(e).alias(name) for name, e in exprs.items())).collect()[0].asDict()
    ranks = {name: sorted({r for q in probs for r in _quantile_ranks(q, n)}) for name, n in counts.items() if n}
    aggs = [F.percentile_approx(exprs[name], [(r + 0.5) / counts[name] for r in rs], accuracy).alias(name) for name, rs in ranks.items()]
    row = df.agg(*aggs).collect()[0] if aggs else {}
    found = {name: dict(zip(rs, row[name])) for name, rs in ranks.items()}
    return {name: [_interpolate(q, n, found[name]) if n else None for q in probs] for name, n in counts.items()}
