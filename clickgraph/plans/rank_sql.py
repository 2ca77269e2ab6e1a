"""Reference SQL for the PageRank variants, unrolled round by round (DuckDB dialect).

``rank_rounds`` writes the CTEs ``<p>0 .. <p>N`` of one variant over a CTE ``ge``
holding ``(g, src, dst, weight)``, where ``g`` separates independent graphs.  These
statements are the independent statement of each variant's formula that the tests
compare the Spark jobs against.
"""

from __future__ import annotations

D = "CAST(0.85 AS DOUBLE)"


def rank_support(prefix: str = "") -> str:
    """CTEs shared by all variants: degrees, shares, source and page counts."""
    p = prefix
    return f""",
{p}deg AS (SELECT g, src, count(*) AS outdeg, sum(weight) AS outw FROM ge GROUP BY g, src),
{p}shu AS (SELECT ge.g, ge.src, ge.dst, 1.0 / d.outdeg AS share FROM ge JOIN {p}deg d USING (g, src)),
{p}shw AS (SELECT ge.g, ge.src, ge.dst,
                 CASE WHEN d.outw = 0 THEN 0.0 ELSE ge.weight / d.outw END AS share
          FROM ge JOIN {p}deg d USING (g, src)),
{p}srcn AS (SELECT g, count(*) AS s FROM {p}deg GROUP BY g),
{p}pg AS (SELECT g, page, bool_or(o) AS has_out FROM (
            SELECT g, src AS page, true AS o FROM ge UNION ALL SELECT g, dst, false FROM ge)
          GROUP BY g, page),
{p}pn AS (SELECT g, count(*) AS n FROM {p}pg GROUP BY g)"""


def rank_rounds(variant: str, rounds: int, name: str = "r", dangling: str = "drop", prefix: str = "") -> str:
    """CTEs ``name0 .. name<rounds>`` with columns ``g, page, rank``."""
    p = prefix
    share = f"{p}shw" if variant == "weighted" else f"{p}shu"
    if variant == "textbook":
        first = f"SELECT g, page, 1.0 / n AS rank FROM {p}pg JOIN {p}pn USING (g)"
    else:
        first = f"SELECT DISTINCT g, src AS page, CAST(1.0 AS DOUBLE) AS rank FROM ge"
    parts = [f"{name}0 AS ({first})"]
    for k in range(1, rounds + 1):
        prev = f"{name}{k - 1}"
        recv = (
            f"SELECT s.g, s.dst AS page, sum(r.rank * s.share) AS recv FROM {share} s "
            f"JOIN {prev} r ON s.g = r.g AND s.src = r.page GROUP BY s.g, s.dst"
        )
        if variant == "uniform":
            body = f"SELECT g, page, (1 - {D}) + {D} * recv AS rank FROM ({recv})"
        elif variant == "weighted":
            body = f"SELECT t.g, t.page, (1 - {D}) / c.s + {D} * t.recv AS rank FROM ({recv}) t JOIN {p}srcn c USING (g)"
        else:
            extra, join = "", ""
            if dangling == "redistribute":
                extra = f" + {D} * coalesce(dm.m, 0.0) / c.n"
                join = (
                    f" LEFT JOIN (SELECT r.g, sum(r.rank) AS m FROM {prev} r JOIN {p}pg q USING (g, page) "
                    f"WHERE NOT q.has_out GROUP BY r.g) dm USING (g)"
                )
            body = (
                f"SELECT q.g, q.page, (1 - {D}) / c.n + {D} * coalesce(t.recv, 0.0){extra} AS rank "
                f"FROM {p}pg q JOIN {p}pn c USING (g) LEFT JOIN ({recv}) t USING (g, page){join}"
            )
        parts.append(f"{name}{k} AS ({body})")
    return ",\n" + ",\n".join(parts)


def graph_rank_sql(edges_prefix: str, ge: str, variant: str, rounds: int = 10, dangling: str = "drop") -> str:
    """``edges_prefix`` (a WITH clause ending in a CTE), the graph CTE and the rounds."""
    return edges_prefix + f",\nge AS ({ge})" + rank_support() + rank_rounds(variant, rounds, dangling=dangling)
