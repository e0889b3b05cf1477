"""Functional dependencies as plain values, and the set arithmetic that
chooses fragment columns.

Everything here reasons over column names only (a handful of columns and
dependencies), so it runs on the Spark driver while building plans; no data
row is touched.  Column lists are always kept in the table's column order.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from collections.abc import Iterator


@dataclass(frozen=True)
class FD:
    """``lhs -> rhs``: rows equal on ``lhs`` are equal on ``rhs``."""

    lhs: tuple[str, ...]
    rhs: tuple[str, ...]

    @staticmethod
    def of(lhs, rhs) -> "FD":
        lhs = tuple(lhs) if not isinstance(lhs, str) else (lhs,)
        rhs = tuple(rhs) if not isinstance(rhs, str) else (rhs,)
        return FD(lhs, rhs)

    def nontrivial(self) -> "FD":
        """Drop right-side columns that are also on the left."""
        return FD(self.lhs, tuple(c for c in self.rhs if c not in self.lhs))

    def columns(self) -> tuple[str, ...]:
        return self.lhs + tuple(c for c in self.rhs if c not in self.lhs)


@dataclass(frozen=True)
class FDSpec:
    """A declared dependency set for one table, with its declared key."""

    fds: tuple[FD, ...]
    key: tuple[str, ...] = field(default_factory=tuple)


def ordered(names, columns) -> list[str]:
    """``names`` in the order of ``columns`` (the table's column order)."""
    wanted = set(names)
    return [c for c in columns if c in wanted]


def check_names(fds, columns, key=()) -> None:
    """Raise ``ValueError`` before any job runs if a name is not a column."""
    known = set(columns)
    for i, fd in enumerate(fds, start=1):
        if not fd.lhs:
            raise ValueError(f"dependency {i} has an empty left side")
        unknown = [c for c in fd.lhs + fd.rhs if c not in known]
        if unknown:
            raise ValueError(f"dependency {i} names unknown columns {unknown}")
    unknown = [c for c in key if c not in known]
    if unknown:
        raise ValueError(f"key names unknown columns {unknown}")


def closure(attrs, fds) -> frozenset[str]:
    """Every column that ``attrs`` determines under ``fds``."""
    result = set(attrs)
    changed = True
    while changed:
        changed = False
        for fd in fds:
            if set(fd.lhs) <= result and not set(fd.rhs) <= result:
                result |= set(fd.rhs)
                changed = True
    return frozenset(result)


def is_superkey(attrs, columns, fds) -> bool:
    return set(columns) <= closure(attrs, fds)


def candidate_keys(columns, fds) -> list[tuple[str, ...]]:
    """Minimal column sets whose closure is every column, smallest first.

    Columns on no right side belong to every key, so the search starts from
    them and only adds the others.
    """
    columns = list(columns)
    on_right = {c for fd in fds for c in fd.rhs if c not in fd.lhs}

    def shrink(attrs: set[str]) -> frozenset[str]:
        for c in reversed(ordered(attrs & on_right, columns)):
            if is_superkey(attrs - {c}, columns, fds):
                attrs = attrs - {c}
        return frozenset(attrs)

    keys = [shrink(set(columns))]
    for key in keys:  # grows: exchanging a right side for its left side leads to other keys
        for fd in fds:
            trial = set(fd.lhs) | (key - set(fd.rhs))
            if trial <= set(columns) and not any(k <= trial for k in keys):
                keys.append(shrink(trial))
    place = lambda key: [i for i, c in enumerate(columns) if c in key and c in on_right]
    return [tuple(ordered(k, columns)) for k in sorted(keys, key=lambda k: (len(k), place(k)))]


def smallest_part(attrs, goal, columns, fds) -> tuple[str, ...]:
    """``attrs`` without every column, later ones first, that it doesn't need to
    determine ``goal``."""
    kept = ordered(attrs, columns)
    for c in reversed(list(kept)):
        rest = [x for x in kept if x != c]
        if set(goal) <= closure(rest, fds):
            kept = rest
    return tuple(kept)


def in_some_key(part, columns, fds) -> bool:
    """Whether a candidate key holds all columns of ``part``, found without listing the keys.

    A superkey that needs each column of ``part`` can be reduced to such a key. If other
    columns determine one of them, every such superkey lacks some of those others."""
    part, seen = set(part), set()

    def search(attrs: frozenset[str]) -> bool:
        if attrs in seen or not is_superkey(attrs, columns, fds):
            return False
        seen.add(attrs)
        for c in ordered(part, columns):
            if c in closure(attrs - {c}, fds):
                cause = set(smallest_part(attrs - {c}, [c], columns, fds))
                return any(search(attrs - {x}) for x in ordered(cause - part, columns))
        return True

    return search(frozenset(columns))


def project_fds(fds, columns) -> Iterator[FD]:
    """Dependencies that hold on a fragment with ``columns``.

    Declared dependencies that lie inside the fragment come first, in
    declared order; then every other smallest subset that determines a fragment
    column (implied dependencies a fragment can still break), by size and column order.
    """
    cols = list(columns)
    inside = set(cols)
    seen: set[frozenset[str]] = set()
    for fd in fds:
        if set(fd.lhs) <= inside:
            rhs = [c for c in ordered(closure(fd.lhs, fds), cols) if c not in fd.lhs]
            if rhs:
                yield FD(tuple(ordered(fd.lhs, cols)), tuple(rhs))
                seen.add(frozenset(fd.lhs))
    implied = {lhs for c in cols for lhs in _determinants(c, cols, fds)}
    place = {c: i for i, c in enumerate(cols)}
    for lhs in sorted(implied, key=lambda lhs: (len(lhs), [place[c] for c in lhs])):
        if frozenset(lhs) not in seen:
            yield FD(lhs, tuple(c for c in ordered(closure(lhs, fds), cols) if c not in lhs))


def _determinants(column: str, columns, fds) -> set[tuple[str, ...]]:
    """Every smallest set of other ``columns`` that determines ``column``."""
    found: set[tuple[str, ...]] = set()
    trials, seen = [frozenset(columns) - {column}], set()
    for attrs in trials:  # grows: another set must lack a column of each that was found
        if attrs not in seen and column in closure(attrs, fds):
            found.add(part := smallest_part(attrs, [column], columns, fds))
            trials += [attrs - {c} for c in part]
        seen.add(attrs)
    return found


def minimal_cover(fds, columns) -> list[FD]:
    """A minimal cover: single-column right sides, no extraneous left
    columns, no redundant dependency; declared order is kept."""
    unit = []
    for fd in fds:
        for c in fd.rhs:
            if c not in fd.lhs:
                unit.append(FD(tuple(ordered(fd.lhs, columns)), (c,)))
    reduced = []
    for fd in unit:
        lhs = list(fd.lhs)
        for c in list(lhs):
            if len(lhs) > 1:
                trial = [x for x in lhs if x != c]
                if fd.rhs[0] in closure(trial, unit):
                    lhs = trial
        reduced.append(FD(tuple(lhs), fd.rhs))
    deduped = []
    for fd in reduced:
        if fd not in deduped:
            deduped.append(fd)
    result = list(deduped)
    for fd in deduped:
        others = [g for g in result if g != fd]
        if fd.rhs[0] in closure(fd.lhs, others):
            result = others
    return result


def bcnf_schemas(columns, fds) -> list[tuple[str, ...]]:
    """Split ``columns`` until every fragment is in BCNF.

    The first dependency (declared order, then implied ones by size) whose
    left side X is not a superkey of a fragment R splits R into ``X+ ∩ R``
    and ``R - (X+ - X)``; both parts are split again.  Fragments come out in
    the order they are finished, the remainder last.
    """
    columns = list(columns)
    out: list[tuple[str, ...]] = []

    def split(frag: list[str]) -> None:
        for fd in project_fds(fds, frag):
            if not is_superkey(fd.lhs, frag, fds):
                left = ordered(set(fd.lhs) | set(fd.rhs), frag)
                right = [c for c in frag if c not in fd.rhs]
                split(left)
                split(right)
                return
        if tuple(frag) not in out:
            out.append(tuple(frag))

    split(columns)
    return out


def is_part_of_key(attrs, columns, fds) -> bool:
    """Whether ``attrs`` is a proper part of some candidate key."""
    return not is_superkey(attrs, columns, fds) and in_some_key(attrs, columns, fds)


def second_nf_schemas(columns, fds) -> list[tuple[str, ...]]:
    """Move everything each part of a key determines into its own fragment.

    Parts are the declared left sides that are proper parts of a candidate key, in
    declared order, then the smallest parts of a key that determine further columns. Each
    fragment holds the part and those columns outside all keys that it determines and no
    smaller part does; the key table, holding every column not moved, comes last.
    """
    columns = list(columns)
    key = smallest_part(columns, columns, columns, fds)
    others = [c for c in columns if not in_some_key([c], columns, fds)]
    parts: list[tuple[str, ...]] = []
    for fd in fds:
        lhs = tuple(ordered(fd.lhs, columns))
        if lhs not in parts and is_part_of_key(lhs, columns, fds):
            parts.append(lhs)
    for c in others:
        part = smallest_part(key, [c], columns, fds)
        if len(part) < len(key) and not any(c in closure(p, fds) for p in parts):
            parts.append(part)
    frags: list[tuple[str, ...]] = []
    moved: set[str] = set()
    for i, part in enumerate(parts):
        found = closure(part, fds)
        elsewhere = set().union(*[closure(p, fds) for k, p in enumerate(parts)
                                  if set(p) < set(part) or k < i and closure(p, fds) == found])
        dep = [c for c in others if c in found and c not in elsewhere]
        if dep:
            frags.append(tuple(ordered(set(part) | set(dep), columns)))
            moved |= set(dep)
    frags.append(tuple(c for c in columns if c not in moved))
    return frags


def third_nf_schemas(columns, fds) -> list[tuple[str, ...]]:
    """3NF synthesis: one fragment per left side of a minimal cover, with
    its right sides; a key fragment when none holds a key; fragments inside
    another are dropped.  Left sides come in declared order."""
    columns = list(columns)
    cover = minimal_cover(fds, columns)
    groups: dict[tuple[str, ...], list[str]] = {}
    for fd in cover:
        groups.setdefault(fd.lhs, []).extend(fd.rhs)
    frags = [tuple(ordered(set(lhs) | set(rhs), columns)) for lhs, rhs in groups.items()]
    if not any(is_superkey(f, columns, fds) for f in frags):
        frags.append(smallest_part(columns, columns, columns, fds))
    kept = []
    for f in frags:
        if not any(set(f) < set(g) for g in frags) and f not in kept:
            kept.append(f)
    covered = {c for f in kept for c in f}
    leftover = [c for c in columns if c not in covered]
    if leftover:
        kept[-1] = tuple(ordered(set(kept[-1]) | set(leftover), columns))
    return kept


def lost_dependencies(fds, schemas) -> list[FD]:
    """Declared dependencies no fragment holds whole (a BCNF split can lose
    some); they can then only be checked by joining fragments."""
    lost = []
    for fd in fds:
        if not any(set(fd.columns()) <= set(s) for s in schemas):
            lost.append(fd)
    return lost
