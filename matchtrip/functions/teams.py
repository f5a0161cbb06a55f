"""Repair of team arrays whose names were split at every lower-case 'v'.

The listing site's fixture titles were split at each ``v`` (as in "A v B"),
so names containing the letter arrive in pieces: ``Li``, ``erpool``.  The
repair is a left-to-right fold, written with Spark's ``aggregate`` so it
runs as a native expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Name starts that end right before a lower-case 'v' in the known team names;
# an element equal to one of these is glued to the next element with a 'v'.
SPLIT_FRAGMENTS = ("Ala", "Bayer Le", "Co", "E", "GD Cha", "Ju", "Le Ha", "Li", "Slo", "Wol")


def _probe(x: Column) -> Column:
    """The element itself, or its trimmed second '-' piece when it has a hyphen."""
    return F.when(F.instr(x, "-") > 0, F.trim(F.get(F.split(x, "-"), 1))).otherwise(x)


def repair_teams(c: str | Column, fragments=SPLIT_FRAGMENTS) -> Column:
    """Rejoin split team names.

    * An array of exactly two elements is returned unchanged, case included.
    * Otherwise scan left to right.  When an element's probe is a known
      fragment and a next element exists, emit ``element + 'v' + next`` and
      skip the next one; otherwise emit the element.  Everything emitted is
      lower-cased.
    """
    teams = F.col(c) if isinstance(c, str) else c
    frags = F.array(*[F.lit(f) for f in fragments])
    indexed = F.transform(
        teams,
        lambda x, i: F.struct(
            x.alias("x"),
            F.get(teams, i + 1).alias("nxt"),
            (i + 1 < F.size(teams)).alias("has_next"),
        ),
    )
    start = F.struct(
        F.array().cast("array<string>").alias("out"), F.lit(False).alias("skip")
    )

    def step(acc: Column, e: Column) -> Column:
        glue = F.array_contains(frags, _probe(e["x"])) & e["has_next"]
        return (
            F.when(acc["skip"], F.struct(acc["out"].alias("out"), F.lit(False).alias("skip")))
            .when(
                glue,
                F.struct(
                    F.concat(acc["out"], F.array(F.lower(F.concat(e["x"], F.lit("v"), e["nxt"])))).alias("out"),
                    F.lit(True).alias("skip"),
                ),
            )
            .otherwise(
                F.struct(
                    F.concat(acc["out"], F.array(F.lower(e["x"]))).alias("out"),
                    F.lit(False).alias("skip"),
                )
            )
        )

    folded = F.aggregate(indexed, start, step, lambda acc: acc["out"])
    return F.when(F.size(teams) == 2, teams).otherwise(folded)


def has_both_teams(c: str | Column, team_a: str, team_b: str, ignore_case: bool = False) -> Column:
    """True when some element equals ``team_a`` and some element equals ``team_b``."""
    teams = F.col(c) if isinstance(c, str) else c
    if ignore_case:
        low = F.transform(teams, lambda x: F.lower(x))
        return F.array_contains(low, team_a.lower()) & F.array_contains(low, team_b.lower())
    return F.array_contains(teams, team_a) & F.array_contains(teams, team_b)
