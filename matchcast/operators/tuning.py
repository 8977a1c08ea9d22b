"""How well other settings of the xG estimate would have done on past matches.

The estimate blends two teams' form over their latest results. Both the number of results
and the weight of a side's own attack are settings; this measures the mean error of each
combination. One pass gives a team's form for every length at once, and the weights are
aggregates over the same joined rows, so the results are sorted and joined once, not once
for each setting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchcast.operators.form import HOME_BONUS, forms_before
from matchcast.operators.matches import CURRENT_MATCHES_CTE, results_of
from matchcast.session import run_folder
from matchcast.settings import RunSettings
from matchcast.sources.staging import materialize

LONGEST_FORM = 10
ATTACK_PERCENTAGES = range(0, 101, 10)


def estimate_errors(matches: DataFrame, settings: RunSettings) -> DataFrame:
    """Mean absolute errors of the xG estimate for each form length and attack weight.

    Always one row per setting; the errors are null without results that have both xG.
    Results from before the first xG cannot change any form, so they are left out of the sort.
    """
    results = materialize(results_of(matches), run_folder(matches.sparkSession, "tuning_results"))
    first_xg = results.filter("home_xg is not null and away_xg is not null").agg(F.min("datetime"))
    known = forms_before(results.filter(F.col("datetime") >= first_xg.scalar()), settings,
                         range(1, LONGEST_FORM + 1), with_xg=True)
    by_length = known.select("home_xg", "away_xg", F.posexplode(F.arrays_zip("home_forms", "away_forms"))).select(
        "home_xg", "away_xg", "pos", *[F.col(f"col.{side}_forms.form_{way}").alias(f"{side}_{way}")
                                       for side in ("home", "away") for way in ("for", "against")])

    def errors(pct: int) -> Column:
        attack, defence = F.lit(pct / 100), F.lit((100 - pct) / 100)
        home = F.col("home_for") * attack + F.col("away_against") * defence + F.lit(HOME_BONUS)
        away = F.col("away_for") * attack + F.col("home_against") * defence
        return F.struct(F.lit(pct).alias("attack_pct"), F.avg(F.abs(home - F.col("home_xg"))).alias("mae_home"),
                        F.avg(F.abs(away - F.col("away_xg"))).alias("mae_away"))

    measured = by_length.groupBy((F.col("pos") + 1).alias("n")).agg(
        F.count("*").alias("results"), F.array(*map(errors, ATTACK_PERCENTAGES)).alias("errors"))
    measured = measured.select("n", "results", F.inline("errors"))
    every = matches.sparkSession.range(1, LONGEST_FORM + 1).select(
        F.col("id").cast("int").alias("n"), F.explode(F.array(*map(F.lit, ATTACK_PERCENTAGES))).alias("attack_pct"))
    return every.join(measured, ["n", "attack_pct"], "left").select(
        "n", "attack_pct", F.coalesce("results", F.lit(0)).cast("bigint").alias("results"), "mae_home", "mae_away")


def best_setting(errors: DataFrame) -> tuple[int, int] | None:
    """Form length and attack weight with the least mean of both errors; None without results."""
    first = errors.filter("results > 0").orderBy(F.col("mae_home") + F.col("mae_away"), "n", "attack_pct").first()
    return first and (first.n, first.attack_pct)


# DuckDB statement of the errors: each side beside its ten latest earlier results.
ESTIMATE_ERRORS_SQL = f"""WITH {CURRENT_MATCHES_CTE},
sides AS (
  SELECT match_id, league, datetime, 'home' AS venue, home_team AS team, home_xg AS xf, away_xg AS xa
  FROM matches WHERE is_result
  UNION ALL SELECT match_id, league, datetime, 'away', away_team, away_xg, home_xg FROM matches WHERE is_result),
earlier AS (
  SELECT s.match_id, s.venue, e.xf, e.xa,
    row_number() OVER (PARTITION BY s.match_id, s.venue ORDER BY e.datetime DESC, e.match_id DESC) AS back
  FROM sides s JOIN sides e ON e.league = s.league AND e.team = s.team AND e.datetime < s.datetime),
form AS (
  SELECT n, match_id, venue, avg(xf) AS f, avg(xa) AS a FROM earlier JOIN range(1, 11) lengths(n) ON back <= n
  WHERE xf IS NOT NULL AND xa IS NOT NULL GROUP BY n, match_id, venue),
known AS (SELECT * FROM matches WHERE is_result AND home_xg IS NOT NULL AND away_xg IS NOT NULL),
settings AS (SELECT n, 10 * tenth AS pct FROM range(1, 11) lengths(n), range(0, 11) weights(tenth)),
estimates AS (
  SELECT s.n, pct, home_xg, away_xg,
    (coalesce(h.f, 1.5) * pct + coalesce(w.a, 1.5) * (100 - pct)) / 100 + 0.3 AS home,
    (coalesce(w.f, 1.5) * pct + coalesce(h.a, 1.5) * (100 - pct)) / 100 AS away
  FROM settings s LEFT JOIN known k ON true
  LEFT JOIN form h ON h.n = s.n AND h.match_id = k.match_id AND h.venue = 'home'
  LEFT JOIN form w ON w.n = s.n AND w.match_id = k.match_id AND w.venue = 'away')
SELECT CAST(n AS INTEGER) AS n, CAST(pct AS INTEGER) AS attack_pct, count(home_xg) AS results,
  avg(abs(home - home_xg)) AS mae_home, avg(abs(away - away_xg)) AS mae_away
FROM estimates GROUP BY n, pct"""
