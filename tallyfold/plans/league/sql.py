"""DuckDB reference SQL for the league queries and extracts. Not optimized for scale."""

from tallyfold.functions.sql import rounded_ratio
from tallyfold.sources.sql import LANDED_MATCHES, ORDER_BY_LATEST

TOP_FLIGHT_MATCHES = "SELECT * FROM league_matches WHERE division = 'D1' AND season BETWEEN 2000 AND 2016"
DECIDED_MATCHES = "SELECT * FROM league_matches WHERE home_team <> away_team AND result_code IN ('H', 'A', 'D')"


def explode_by_team(matches_sql: str) -> str:
    """Build a subquery with two rows per match in `matches_sql`: one for the home team and one for the away team."""
    venue_queries = (
        f"""
        SELECT *, {venue}_team AS team, '{venue}' AS venue, {venue}_goals::BIGINT AS scored,
               {opponent_venue}_goals::BIGINT AS conceded,
               if(result_code = '{win_code}', 1, 0) AS won, if(result_code = '{loss_code}', 1, 0) AS lost,
               if(result_code = 'D', 1, 0) AS tied
        FROM ({matches_sql})
        """
        for venue, opponent_venue, win_code, loss_code in (
            ("home", "away", "H", "A"),
            ("away", "home", "A", "H"),
        )
    )
    return f"({' UNION ALL '.join(venue_queries)})"


MATCH_OUTCOMES = f"""
    SELECT *, if(result_code = 'H', 1, 0) AS home_team_win, if(result_code = 'A', 1, 0) AS away_team_win,
           if(result_code = 'D', 1, 0) AS game_tie
    FROM ({TOP_FLIGHT_MATCHES}) WHERE season <= 2010
"""

VENUE_RECORDS = f"""
    SELECT league, season, team, venue, sum(scored)::BIGINT AS goals_scored, sum(conceded)::BIGINT AS goals_conceded,
           sum(won)::BIGINT AS wins, sum(lost)::BIGINT AS losses, sum(tied)::BIGINT AS ties
    FROM {explode_by_team(TOP_FLIGHT_MATCHES)} GROUP BY ALL
"""

HOME_RECORDS = f"SELECT * EXCLUDE (venue) FROM ({VENUE_RECORDS}) WHERE venue = 'home'"

AWAY_RECORDS = f"SELECT * EXCLUDE (venue) FROM ({VENUE_RECORDS}) WHERE venue = 'away'"

FULL_STANDINGS = f"""
    SELECT league, season, team,
           h.goals_scored + a.goals_scored AS total_goals_scored,
           h.goals_conceded + a.goals_conceded AS total_goals_conceded,
           h.wins + a.wins AS total_wins, h.losses + a.losses AS total_losses, h.ties + a.ties AS total_ties,
           3 * total_wins + total_ties AS total_points, total_goals_scored - total_goals_conceded AS goal_difference,
           {rounded_ratio("100 * total_wins", "total_wins + total_losses + total_ties", 5, 2)} AS win_percent,
           (rank() OVER (PARTITION BY league, season ORDER BY total_points DESC, goal_difference DESC NULLS LAST))::INT
               AS team_rank
    FROM ({HOME_RECORDS}) h JOIN ({AWAY_RECORDS}) a USING (league, season, team)
"""

DELIVERY_JOB = f"""
    WITH delivered AS (
        SELECT * REPLACE (coalesce(result_code, 'ADH'[2 + sign(home_goals::BIGINT - away_goals)]) AS result_code)
        FROM ({LANDED_MATCHES}) JOIN (SELECT file_name, line_no, landed_at FROM csv_lines) USING (file_name, line_no)
        WHERE division || season || home_team || away_team IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY league, division, season, home_team, away_team {ORDER_BY_LATEST}) = 1
    ),
    merged AS (
        FROM delivered UNION ALL BY NAME
        FROM league_matches ANTI JOIN delivered USING (league, division, season, home_team, away_team)
    ),
    venues AS (
        SELECT league, season, team, venue, sum(3 * won + tied) AS points, sum(scored) - sum(conceded) AS margin
        FROM {explode_by_team("FROM merged WHERE division = 'D1'")} GROUP BY ALL
    ),
    ranked AS (
        SELECT league, season, team, (h.points + a.points)::BIGINT AS total_points,
               (h.margin + a.margin)::BIGINT AS goal_difference,
               (rank() OVER (PARTITION BY league, season ORDER BY total_points DESC, goal_difference DESC NULLS LAST))
                   ::INT AS team_rank
        FROM venues h JOIN venues a USING (league, season, team) WHERE h.venue = 'home' AND a.venue = 'away'
    )
    SELECT *, team_rank >= max(team_rank) OVER (PARTITION BY league, season) - 1 AS relegated,
           (SELECT team_rank FROM ranked p WHERE (p.league, p.team) = (r.league, r.team) AND p.season + 1 = r.season)
               AS previous_rank,
           (SELECT count(*) FROM ranked p
            WHERE (p.league, p.team) = (r.league, r.team) AND p.season <= r.season AND p.team_rank = 1) AS titles
    FROM ranked r SEMI JOIN (FROM delivered WHERE division = 'D1') USING (league, season)
"""

CHAMPIONS = f"""
    SELECT *, count(*) OVER (PARTITION BY league, team) AS titles
    FROM ({FULL_STANDINGS}) WHERE team_rank = 1 AND season <= 2010
"""

MOST_TITLES = f"SELECT DISTINCT ON (league) league, team, titles FROM ({CHAMPIONS}) ORDER BY titles DESC, team"

SEASON_TABLE = f"SELECT * FROM ({FULL_STANDINGS}) WHERE season = 2009"

SEASON_SIZES = f"SELECT league, season, max(team_rank) AS max_rank FROM ({FULL_STANDINGS}) GROUP BY ALL"

RELEGATED = f"""
    SELECT * FROM ({FULL_STANDINGS}) JOIN ({SEASON_SIZES}) USING (league, season) WHERE team_rank >= max_rank - 1
"""

TITLE_RACE_GAPS = f"""
    WITH ranked AS ({FULL_STANDINGS})
    SELECT DISTINCT league, season, a.team, a.total_points - b.total_points AS gap_1_2,
           a.total_points - c.total_points AS gap_1_3, a.total_points - d.total_points AS gap_1_4
    FROM ranked a JOIN ranked b USING (league, season) JOIN ranked c USING (league, season)
    JOIN ranked d USING (league, season)
    WHERE a.team_rank = 1 AND b.team_rank = 2 AND c.team_rank = 3 AND d.team_rank = 4
"""

TIGHTEST_SEASONS = f"SELECT DISTINCT ON (league) * FROM ({TITLE_RACE_GAPS}) ORDER BY gap_1_2, gap_1_3, gap_1_4, season"

TABLE_PROGRESSION = f"""
    WITH games AS (FROM {explode_by_team(TOP_FLIGHT_MATCHES)} WHERE match_date IS NOT NULL)
    SELECT *, (rank() OVER (PARTITION BY league, season, match_date ORDER BY points DESC, goal_difference DESC))::INT
        AS team_rank
    FROM (
        SELECT league, season, as_of AS match_date, team, count(*) FILTER (games.match_date <= as_of) AS played,
               sum(if(games.match_date <= as_of, 3 * won + tied, 0))::BIGINT AS points,
               sum(if(games.match_date <= as_of, coalesce(scored, 0) - coalesce(conceded, 0), 0))::BIGINT
                   AS goal_difference
        FROM (SELECT DISTINCT league, season, match_date AS as_of FROM games) JOIN games USING (league, season)
        WHERE team IS NOT NULL GROUP BY league, season, as_of, team
    )
"""

_GOALS_BY_MONTH = """
    SELECT league, season, month(match_date)::INT AS month_num,
           sum(m.home_goals)::BIGINT AS home_goals, sum(m.away_goals)::BIGINT AS away_goals,
           (sum(m.home_goals) + sum(m.away_goals))::BIGINT AS total_goals_scored
"""

MONTHLY_GOALS = f"{_GOALS_BY_MONTH} FROM league_matches m GROUP BY ALL"

MONTH_HISTOGRAM = f"""
    WITH months AS (FROM ({MONTHLY_GOALS}) WHERE season = 2013 AND month_num IS NOT NULL),
    spans AS (
        SELECT league, if(count(*) = 1, 0.5, 0) AS margin, min(month_num) - margin AS low,
               max(month_num) + margin AS high
        FROM months GROUP BY league
    ),
    bins AS (
        SELECT league, bin_no, (low + (high - low) * (bin_no - 1) * 0.1)::DECIMAL(4,1) AS bin_low,
               (low + (high - low) * bin_no * 0.1)::DECIMAL(4,1) AS bin_high
        FROM (SELECT *, unnest(range(1, 11))::INT AS bin_no FROM spans)
    )
    SELECT bins.*, count(month_num) AS month_count,
           sum(coalesce(home_goals, 0) + coalesce(away_goals, 0))::BIGINT AS goals
    FROM bins LEFT JOIN months
        ON months.league = bins.league AND month_num >= bin_low AND (month_num < bin_high OR bin_no = 10)
    GROUP BY ALL
"""

PEAK_MONTHS = f"""
    SELECT league, season, month_num, monthname(make_date(2000, month_num, 1)) AS month_name,
           home_goals, away_goals, total_goals_scored
    FROM ({_GOALS_BY_MONTH} FROM ({TOP_FLIGHT_MATCHES}) m WHERE match_date IS NOT NULL GROUP BY ALL)
    QUALIFY total_goals_scored = max(total_goals_scored) OVER (PARTITION BY league, season)
"""

BEST_MONTH = f"""
    SELECT DISTINCT ON (league) league, month_num, month_name, count(*) AS peak_seasons
    FROM ({PEAK_MONTHS}) GROUP BY ALL ORDER BY peak_seasons DESC, month_num
"""

ANALYSIS_JOB = f"""
    SELECT league, titled.team AS top_team, tight.season AS tightest_season, tight.team AS tightest_winner,
           month_name AS best_month
    FROM (SELECT DISTINCT league FROM ({TOP_FLIGHT_MATCHES}))
    LEFT JOIN ({MOST_TITLES}) titled USING (league) LEFT JOIN ({TIGHTEST_SEASONS}) tight USING (league)
    LEFT JOIN ({BEST_MONTH}) USING (league)
"""

MONTH_SCORING_RATES = f"""
    SELECT league, month(match_date)::INT AS month_num, count(*) AS match_count,
           (sum(home_goals) + sum(away_goals)) / count(*) AS goals_per_match,
           100 * count(*) FILTER (result_code = 'D') / count(*) AS tie_percent,
           (rank() OVER (PARTITION BY league ORDER BY goals_per_match DESC, tie_percent))::INT AS watch_rank
    FROM ({TOP_FLIGHT_MATCHES}) WHERE match_date IS NOT NULL AND home_goals IS NOT NULL AND away_goals IS NOT NULL
    GROUP BY league, month_num
"""

FESTIVAL_EFFECT = """
    SELECT league, count(*) FILTER (inside) AS festival_matches, count(*) FILTER (NOT inside) AS other_matches,
           avg(goals) FILTER (inside) AS festival_goals_per_match,
           avg(goals) FILTER (NOT inside) AS other_goals_per_match,
           avg(home_win) FILTER (inside) AS festival_home_win_percent,
           avg(home_win) FILTER (NOT inside) AS other_home_win_percent
    FROM (SELECT league, strftime(match_date, '%m-%d') BETWEEN '09-16' AND '10-03' AS inside,
                 home_goals::BIGINT + away_goals AS goals, if(result_code = 'H', 100, 0) AS home_win
          FROM league_matches WHERE division = 'D1')
    WHERE inside IS NOT NULL AND goals IS NOT NULL GROUP BY ALL
"""

HEAD_TO_HEAD = f"""
    SELECT league, team_a, team_b, count(*) AS match_count,
           count(*) FILTER (winner = team_a) AS team_a_wins, count(*) FILTER (winner = team_b) AS team_b_wins,
           count(*) FILTER (winner IS NULL) AS ties,
           coalesce(sum(if(home_team = team_a, home_goals, away_goals)), 0)::BIGINT AS team_a_goals,
           coalesce(sum(if(home_team = team_b, home_goals, away_goals)), 0)::BIGINT AS team_b_goals,
           max(match_date) AS last_match_date
    FROM (SELECT *, least(home_team, away_team) AS team_a, greatest(home_team, away_team) AS team_b,
                 CASE result_code WHEN 'H' THEN home_team WHEN 'A' THEN away_team END AS winner
          FROM ({DECIDED_MATCHES}))
    GROUP BY ALL
"""

UNBEATEN_RUNS = f"""
    WITH days AS (
        SELECT league, team, match_date, max(lost) AS beaten
        FROM {explode_by_team(DECIDED_MATCHES)} WHERE match_date IS NOT NULL GROUP BY ALL
    ),
    numbered AS (
        SELECT *, row_number() OVER (PARTITION BY league, team ORDER BY match_date)
                  - row_number() OVER (PARTITION BY league, team, beaten ORDER BY match_date) AS run
        FROM days
    )
    SELECT DISTINCT ON (league, team)
           league, team, count(*) AS match_days, min(match_date) AS first_date, max(match_date) AS last_date
    FROM numbered WHERE beaten = 0 GROUP BY league, team, run ORDER BY match_days DESC, first_date
"""

FIXTURE_AUDIT = """
    SELECT league, division, season, count(*) AS match_rows,
           list_unique(list(home_team) || list(away_team))::BIGINT AS teams,
           teams * (teams - 1) - count(DISTINCT fixture) AS missing_fixtures,
           count(fixture) - count(DISTINCT fixture) AS repeated_rows,
           count(*) FILTER (fixture IS NULL OR match_date IS NULL OR goal_sign IS NULL OR code_sign IS NULL)
               AS incomplete_rows,
           count(*) FILTER (goal_sign <> code_sign) AS conflicting_rows
    FROM (SELECT *, if(home_team <> away_team, [home_team, away_team], NULL) AS fixture,
                 sign(home_goals::BIGINT - away_goals) AS goal_sign,
                 CASE result_code WHEN 'H' THEN 1 WHEN 'D' THEN 0 WHEN 'A' THEN -1 END AS code_sign
          FROM league_matches)
    GROUP BY league, division, season
"""

# Reference SQL for the extracts.

MATCHES_WITH_GOALS = (
    "SELECT * FROM league_matches WHERE home_goals <> 0 OR away_goals <> 0"
)

MATCHES_FOR_EXPORT = """
    SELECT league, division AS "Div", season AS "Season", match_date AS "Date", home_team AS "HomeTeam",
           away_team AS "AwayTeam", home_goals AS "FTHG", away_goals AS "FTAG", result_code AS "FTR"
    FROM league_matches
"""

FIXTURE_CALENDAR = "SELECT league, match_date, count(*) AS match_count FROM league_matches GROUP BY ALL"

MATCH_MARGINS = """
    SELECT league, match_date, home_team, away_team,
           home_goals::BIGINT + away_goals AS goals, home_goals::BIGINT - away_goals AS home_margin
    FROM league_matches
"""

RESULTS_BY_GOALS = """
    SELECT league, match_date, home_team, away_team, result_code,
           ['A', 'D', 'H'][sign(home_goals::BIGINT - away_goals) + 2] AS code_by_goals
    FROM league_matches
"""

MATCH_COUNTS = """
    SELECT league, division, season, count(*) AS match_rows, count(result_code) AS coded_rows
    FROM league_matches GROUP BY ALL
"""

RESULT_SPLIT = """
    SELECT league, count(*) FILTER (result_code = 'H') AS home_wins, count(*) FILTER (result_code = 'D') AS ties,
           count(*) FILTER (result_code = 'A') AS away_wins
    FROM league_matches GROUP BY ALL
"""

GOAL_RECORDS = """
    SELECT league, season, max(home_goals::BIGINT + away_goals) AS most_goals FROM league_matches GROUP BY ALL
"""

MATCHES_BY_MONTH = """
    SELECT league, monthname(match_date) AS month_name, count(*) AS match_count FROM league_matches GROUP BY ALL
"""

HOME_ADVANTAGE = f"""
    SELECT league, season, team, 3 * h.wins + h.ties AS home_points, 3 * a.wins + a.ties AS away_points
    FROM ({HOME_RECORDS}) h JOIN ({AWAY_RECORDS}) a USING (league, season, team)
"""

RANK_CHANGES = f"""
    SELECT league, season, team, team_rank, lag(team_rank) OVER years - team_rank AS places_gained
    FROM ({FULL_STANDINGS}) WINDOW years AS (PARTITION BY league, team ORDER BY season)
    QUALIFY lag(season) OVER years = season - 1
"""

ATTACK_RANKING = f"""
    SELECT league, season, team, total_goals_scored,
           (rank() OVER (PARTITION BY league, season ORDER BY total_goals_scored DESC NULLS LAST))::INT AS attack_rank
    FROM ({FULL_STANDINGS})
"""

HONOURS = f"SELECT league, team, count(*) AS titles FROM ({FULL_STANDINGS}) WHERE team_rank = 1 GROUP BY ALL"
