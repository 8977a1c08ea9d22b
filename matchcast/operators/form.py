"""Team form and expected-goal estimates for fixtures.

Form is each team's mean xG for and against over its latest results. The
latest-N step is a window ranked per (league, team); Spark plans it with a
per-partition group limit before the shuffle, so at most N rows per team and
map task cross the network however many matches a team has played. Form is
aggregated once and then joined to fixtures twice (home and away side),
instead of scanning history per fixture.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchcast.operators.matches import CURRENT_MATCHES_CTE, results_of, team_sides
from matchcast.settings import RunSettings

# Weights that blend a side's attacking form with the opponent's defensive form.
ATTACK_WEIGHT = 0.6
DEFENCE_WEIGHT = 0.4
# Added to the home side's estimate.
HOME_BONUS = 0.3
# xG has one decimal; sums run in this exact type so the order of addition
# never changes a mean.
XG_SUM_TYPE = "decimal(18,6)"
# The same sums as whole numbers of millionths.
XG_UNITS = 1_000_000


def last_n_matches(matches: DataFrame, settings: RunSettings) -> DataFrame:
    """Each team's N latest results, newest first (rn 1..N), venue and season ignored.

    Ties on kickoff go to the higher match_id.
    """
    sides = team_sides(results_of(matches))
    order = Window.partitionBy("league", "team").orderBy(
        F.col("datetime").desc(), F.col("match_id").desc())
    return (sides.withColumn("rn", F.row_number().over(order))
            .filter(F.col("rn") <= settings.form_matches)
            .select("league", "team", "rn", "match_id", "datetime", "xg_for", "xg_against"))


def teams_in_matches(matches: DataFrame) -> DataFrame:
    """(league, team) pairs named by any current match, result or fixture."""
    return (matches.select("league", F.explode(F.array("home_team", "away_team")).alias("team"))
            .distinct())


def recent_form(matches: DataFrame, settings: RunSettings) -> DataFrame:
    """Mean xG for and against over each team's latest results.

    The N latest results are taken first and only then are those missing
    either xG dropped; form never reaches further back. `used` counts the
    results that remain; with none, both means take the default.
    """
    latest = last_n_matches(matches, settings)
    usable = F.col("xg_for").isNotNull() & F.col("xg_against").isNotNull()
    form = latest.groupBy("league", "team").agg(
        F.count_if(usable).cast("int").alias("used"),
        F.sum(F.when(usable, F.col("xg_for").cast(XG_SUM_TYPE))).alias("sum_for"),
        F.sum(F.when(usable, F.col("xg_against").cast(XG_SUM_TYPE))).alias("sum_against"),
    )
    default = F.lit(settings.form_default)
    teams = teams_in_matches(matches)
    return (teams.join(form, ["league", "team"], "left")
            .select(
                "league", "team",
                F.coalesce(F.col("used"), F.lit(0)).alias("used"),
                F.coalesce(F.col("sum_for").cast("double") / F.col("used"), default)
                .alias("form_for"),
                F.coalesce(F.col("sum_against").cast("double") / F.col("used"), default)
                .alias("form_against"),
            ))


def blend_xg(home_for, home_against, away_for, away_against):
    """Home and away xG estimates from both teams' form."""
    home = home_for * F.lit(ATTACK_WEIGHT) + away_against * F.lit(DEFENCE_WEIGHT) + F.lit(HOME_BONUS)
    away = away_for * F.lit(ATTACK_WEIGHT) + home_against * F.lit(DEFENCE_WEIGHT)
    return home, away


def attach_estimates(fixtures: DataFrame, form: DataFrame, settings: RunSettings) -> DataFrame:
    """Replace the fixtures' xG with estimates from the form table.

    A team absent from `form` gets the default form. The form table holds one
    row per team, so Spark broadcasts it when its measured size is small and
    falls back to a shuffled join otherwise.
    """
    cols = ["league", "team", "form_for", "form_against"]
    home_form = form.select(*cols).toDF("league", "home_team", "home_for", "home_against")
    away_form = form.select(*cols).toDF("league", "away_team", "away_for", "away_against")
    default = F.lit(settings.form_default)
    joined = (fixtures.drop("home_xg", "away_xg")
              .join(home_form, ["league", "home_team"], "left")
              .join(away_form, ["league", "away_team"], "left"))
    home, away = blend_xg(F.coalesce("home_for", default), F.coalesce("home_against", default),
                          F.coalesce("away_for", default), F.coalesce("away_against", default))
    return (joined.withColumns({"home_xg": home, "away_xg": away})
            .drop("home_for", "home_against", "away_for", "away_against"))


def estimate_xg(matches: DataFrame, settings: RunSettings) -> DataFrame:
    """Every fixture with xG estimated from one snapshot of team form."""
    form = recent_form(matches, settings)
    fixtures = matches.filter(~F.col("is_result"))
    return attach_estimates(fixtures, form, settings)


def _last_n_sql(n: int) -> str:
    return f"""WITH {CURRENT_MATCHES_CTE},
sides AS (
  SELECT league, home_team AS team, match_id, datetime, home_xg AS xg_for, away_xg AS xg_against
  FROM matches WHERE is_result
  UNION ALL
  SELECT league, away_team, match_id, datetime, away_xg, home_xg FROM matches WHERE is_result),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY league, team ORDER BY datetime DESC, match_id DESC) AS rn
  FROM sides),
last_n AS (SELECT * FROM ranked WHERE rn <= {n}),
form AS (
  SELECT league, team,
    count(*) FILTER (WHERE xg_for IS NOT NULL AND xg_against IS NOT NULL) AS used,
    sum(CAST(xg_for AS DECIMAL(18, 6))) FILTER (WHERE xg_for IS NOT NULL AND xg_against IS NOT NULL) AS sum_for,
    sum(CAST(xg_against AS DECIMAL(18, 6))) FILTER (WHERE xg_for IS NOT NULL AND xg_against IS NOT NULL) AS sum_against
  FROM last_n GROUP BY league, team),
teams AS (
  SELECT DISTINCT league, team FROM (
    SELECT league, home_team AS team FROM matches UNION ALL SELECT league, away_team FROM matches)),
team_form AS (
  SELECT t.league, t.team, CAST(coalesce(f.used, 0) AS INTEGER) AS used,
    coalesce(CAST(f.sum_for AS DOUBLE) / f.used, 1.5::DOUBLE) AS form_for,
    coalesce(CAST(f.sum_against AS DOUBLE) / f.used, 1.5::DOUBLE) AS form_against
  FROM teams t LEFT JOIN form f ON t.league = f.league AND t.team = f.team)"""


# DuckDB reference statements of the form reports.
LAST_N_MATCHES_SQL = _last_n_sql(5) + """
SELECT league, team, CAST(rn AS INTEGER) AS rn, match_id, datetime, xg_for, xg_against FROM last_n"""

RECENT_FORM_SQL = _last_n_sql(5) + """
SELECT league, team, used, form_for, form_against FROM team_form"""

ESTIMATED_XG_SQL = _last_n_sql(5) + """
SELECT m.match_id, m.league, m.home_team, m.away_team,
  coalesce(h.form_for, 1.5::DOUBLE) * 0.6::DOUBLE + coalesce(a.form_against, 1.5::DOUBLE) * 0.4::DOUBLE
    + 0.3::DOUBLE AS home_xg,
  coalesce(a.form_for, 1.5::DOUBLE) * 0.6::DOUBLE + coalesce(h.form_against, 1.5::DOUBLE) * 0.4::DOUBLE
    AS away_xg
FROM matches m
LEFT JOIN team_form h ON h.league = m.league AND h.team = m.home_team
LEFT JOIN team_form a ON a.league = m.league AND a.team = m.away_team
WHERE NOT m.is_result"""

STORED_FIXTURES_SQL = f"""WITH estimates AS ({ESTIMATED_XG_SQL}), {CURRENT_MATCHES_CTE}
SELECT match_id, m.league, season_start, datetime, m.home_team, m.away_team, e.home_xg, e.away_xg
FROM estimates e JOIN matches m USING (match_id)"""


def form_guide(matches: DataFrame, settings: RunSettings) -> DataFrame:
    """Each team's latest results as a form string, newest first, with their points.

    'W', 'D' or 'L' per result from the team's side; points are 3 per win and
    1 per draw over those results.
    """
    sides = team_sides(results_of(matches))
    order = Window.partitionBy("league", "team").orderBy(
        F.col("datetime").desc(), F.col("match_id").desc())
    latest = (sides.withColumn("rn", F.row_number().over(order))
              .filter(F.col("rn") <= settings.form_matches))
    letter = (F.when(F.col("goals_for") > F.col("goals_against"), "W")
              .when(F.col("goals_for") == F.col("goals_against"), "D").otherwise("L"))
    points = F.when(letter == "W", 3).when(letter == "D", 1).otherwise(0)
    grouped = latest.groupBy("league", "team").agg(
        F.sort_array(F.collect_list(F.struct("rn", letter.alias("r")))).alias("seq"),
        F.sum(points).cast("long").alias("points"))
    return grouped.select("league", "team",
                          F.array_join(F.transform("seq", lambda x: x["r"]), "").alias("form"),
                          "points")


FORM_GUIDE_SQL = _last_n_sql(5).replace(
    "SELECT league, home_team AS team, match_id, datetime, home_xg AS xg_for, away_xg AS xg_against",
    "SELECT league, home_team AS team, match_id, datetime, home_xg AS xg_for, away_xg AS xg_against, "
    "home_goals AS gf, away_goals AS ga").replace(
    "SELECT league, away_team, match_id, datetime, away_xg, home_xg FROM matches WHERE is_result",
    "SELECT league, away_team, match_id, datetime, away_xg, home_xg, away_goals, home_goals "
    "FROM matches WHERE is_result") + """
SELECT league, team,
  string_agg(CASE WHEN gf > ga THEN 'W' WHEN gf = ga THEN 'D' ELSE 'L' END, '' ORDER BY rn) AS form,
  CAST(sum(CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END) AS BIGINT) AS points
FROM last_n GROUP BY league, team"""


def form_history(matches: DataFrame, settings: RunSettings) -> DataFrame:
    """Each team's form after every one of its results, for form lines by season.

    Form after a result applies the snapshot rule of `recent_form` to the
    team's N results up to and including it: seasons are crossed, results
    missing either xG are dropped after the N are taken, and no usable result
    gives the default. A team's last row therefore equals its current form.
    `matchday` numbers the team's results within the season (1 = first);
    results at the same kickoff follow match_id, then away before home.

    A team plays some dozens of matches a season, so its history is small and one sort by team
    serves all windows.
    """
    sides = team_sides(results_of(matches)).select(
        "league", "team", "season_start", "match_id", "datetime", "venue", "xg_for", "xg_against")
    own = Window.partitionBy("league", "team").orderBy("datetime", "match_id", "venue")
    recent = own.rowsBetween(1 - settings.form_matches, Window.currentRow)
    usable = F.col("xg_for").isNotNull() & F.col("xg_against").isNotNull()
    windows = sides.select(
        "league", "team", "season_start", "match_id", "datetime", F.row_number().over(own).alias("at"),
        F.count_if(usable).over(recent).cast("int").alias("used"),
        *[F.sum(F.when(usable, F.col(f"xg_{side}").cast(XG_SUM_TYPE))).over(recent).alias(f"sum_{side}")
          for side in ("for", "against")])
    first = F.min("at").over(Window.partitionBy("league", "team", "season_start"))
    default = F.lit(settings.form_default)
    return windows.select(
        "league", "season_start", "team", (F.col("at") - first + 1).cast("int").alias("matchday"),
        "match_id", "datetime", "used",
        *[F.coalesce(F.try_divide(F.col(f"sum_{side}").cast("double"), F.col("used")), default).alias(f"form_{side}")
          for side in ("for", "against")])


def _form_history_sql(n: int) -> str:
    return f"""WITH {CURRENT_MATCHES_CTE},
sides AS (
  SELECT league, season_start, home_team AS team, match_id, datetime, 'home' AS venue,
         home_xg AS xg_for, away_xg AS xg_against
  FROM matches WHERE is_result
  UNION ALL
  SELECT league, season_start, away_team, match_id, datetime, 'away', away_xg, home_xg
  FROM matches WHERE is_result),
windows AS (
  SELECT *,
    count(*) FILTER (WHERE xg_for IS NOT NULL AND xg_against IS NOT NULL) OVER recent AS used,
    sum(CAST(xg_for AS DECIMAL(18, 6))) FILTER (WHERE xg_for IS NOT NULL AND xg_against IS NOT NULL)
      OVER recent AS sum_for,
    sum(CAST(xg_against AS DECIMAL(18, 6))) FILTER (WHERE xg_for IS NOT NULL AND xg_against IS NOT NULL)
      OVER recent AS sum_against,
    row_number() OVER (PARTITION BY league, team, season_start ORDER BY datetime, match_id, venue)
      AS matchday
  FROM sides
  WINDOW recent AS (PARTITION BY league, team ORDER BY datetime, match_id, venue
                      ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW))
SELECT league, season_start, team, CAST(matchday AS INTEGER) AS matchday, match_id, datetime,
  CAST(used AS INTEGER) AS used,
  coalesce(CAST(sum_for AS DOUBLE) / nullif(used, 0), 1.5::DOUBLE) AS form_for,
  coalesce(CAST(sum_against AS DOUBLE) / nullif(used, 0), 1.5::DOUBLE) AS form_against
FROM windows"""


# DuckDB reference statement of the form history (five results per window).
FORM_HISTORY_SQL = _form_history_sql(5)


def forms_before(matches: DataFrame, settings: RunSettings, lengths: Sequence[int],
                 with_xg: bool = False) -> DataFrame:
    """Every result with both teams' form before its day, for each number of results in `lengths`.

    The rule of `recent_form`, applied to the team's results of earlier days. `home_forms` and
    `away_forms` hold a (form_for, form_against) for each length. One sort by team gives the
    running sums, and the form over n results is the difference of two of them; a second
    exchange brings a match's sides together. With `with_xg`, results missing either xG still
    count among a team's latest, but are not returned and take no part in that exchange.
    """
    sides = team_sides(results_of(matches))
    own = Window.partitionBy("league", "team").orderBy("datetime", "match_id", "venue")
    day = Window.partitionBy("league", "team", "datetime").orderBy("match_id", "venue")
    so_far = own.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    usable = F.col("xg_for").isNotNull() & F.col("xg_against").isNotNull()

    def total(xg: str) -> Column:
        exact = (F.col(xg).cast(XG_SUM_TYPE) * XG_UNITS).cast("long")
        return F.coalesce(F.sum(F.when(usable, exact)).over(so_far), F.lit(0))

    sums = sides.withColumn("sums", F.struct(
        F.count_if(usable).over(so_far).alias("used"), total("xg_for").alias("for"), total("xg_against").alias("against")))
    counters = ("used", "for", "against")
    none = F.struct(*[F.lit(0).cast("long").alias(c) for c in counters])

    def before(results: int) -> Column:
        return F.coalesce(F.lag("sums", results + 1).over(own), none)

    # One array for each counter: neighbours in it are alike, which makes the second exchange smaller.
    forms = sums.withColumn("forms", F.struct(*[
        F.array(*[before(0)[c] - before(n)[c] for n in lengths]).alias(c) for c in counters]))
    forms = forms.withColumn("forms", F.first("forms").over(day))
    default = F.lit(settings.form_default)

    def means(forms: str) -> Column:
        totals = F.col(forms)
        return F.transform(totals["used"], lambda used, at: F.struct(*[
            F.coalesce(F.try_divide(totals[c][at] / XG_UNITS, used), default).alias(f"form_{c}") for c in ("for", "against")]))

    both = Window.partitionBy("match_id").orderBy("venue")
    returned = forms.filter(usable) if with_xg else forms
    away = returned.withColumn("home", F.lead("forms").over(both)).filter("venue = 'away'")
    return away.select(
        "match_id", "league", "season_start", "datetime",
        F.col("xg_against").alias("home_xg"), F.col("xg_for").alias("away_xg"),
        F.col("goals_against").alias("home_goals"), F.col("goals_for").alias("away_goals"),
        means("home").alias("home_forms"), means("forms").alias("away_forms"))


def pre_match_estimates(matches: DataFrame, settings: RunSettings) -> DataFrame:
    """Every result with the xG estimate that its fixture would have had before its day."""
    results = forms_before(matches, settings, [settings.form_matches])
    home, away = F.col("home_forms")[0], F.col("away_forms")[0]
    est_home, est_away = blend_xg(home["form_for"], home["form_against"], away["form_for"], away["form_against"])
    return results.select(
        "match_id", "league", "season_start", "datetime", est_home.alias("est_home_xg"), est_away.alias("est_away_xg"),
        "home_xg", "away_xg", "home_goals", "away_goals")


# DuckDB statement of the pre-match estimates: each side beside all its earlier results.
PRE_MATCH_ESTIMATES_SQL = f"""WITH {CURRENT_MATCHES_CTE},
sides AS (
  SELECT match_id, league, datetime, 'home' AS venue, home_team AS team, home_xg AS xf, away_xg AS xa
  FROM matches WHERE is_result
  UNION ALL SELECT match_id, league, datetime, 'away', away_team, away_xg, home_xg FROM matches WHERE is_result),
earlier AS (
  SELECT s.match_id, s.venue, e.xf, e.xa FROM sides s
  JOIN sides e ON e.league = s.league AND e.team = s.team AND e.datetime < s.datetime
  QUALIFY row_number() OVER (PARTITION BY s.match_id, s.venue ORDER BY e.datetime DESC, e.match_id DESC) <= 5),
form AS (
  SELECT match_id, venue, CAST(sum(CAST(xf AS DECIMAL(18, 6))) AS DOUBLE) / count(*) AS f,
    CAST(sum(CAST(xa AS DECIMAL(18, 6))) AS DOUBLE) / count(*) AS a
  FROM earlier WHERE xf IS NOT NULL AND xa IS NOT NULL GROUP BY match_id, venue)
SELECT m.match_id, league, season_start, datetime,
  coalesce(h.f, 1.5::DOUBLE) * 0.6::DOUBLE + coalesce(w.a, 1.5::DOUBLE) * 0.4::DOUBLE + 0.3::DOUBLE AS est_home_xg,
  coalesce(w.f, 1.5::DOUBLE) * 0.6::DOUBLE + coalesce(h.a, 1.5::DOUBLE) * 0.4::DOUBLE AS est_away_xg,
  home_xg, away_xg, home_goals, away_goals
FROM matches m LEFT JOIN form h ON h.match_id = m.match_id AND h.venue = 'home'
LEFT JOIN form w ON w.match_id = m.match_id AND w.venue = 'away' WHERE is_result"""
