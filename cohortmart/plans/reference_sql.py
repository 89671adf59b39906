"""Reference SQL (DuckDB dialect) stating what the reports compute.

Each constant is a self-contained query over views named after the raw
tables (members, therapy_sessions, satisfaction_surveys, city_weights,
city_locations, life_stages, care_conditions), written directly from the
load rules with plain window functions. Tests run them in DuckDB and
compare the Spark results row for row. Run DuckDB with ``TimeZone = 'UTC'``.
"""

from __future__ import annotations

# Shared building blocks: the cleaned users, sessions, surveys and outcomes.
STRIP = "regexp_replace({0}, '^\\s+|\\s+$', '', 'g')"


def _strip(col: str) -> str:
    return STRIP.format(col)


def _u(tag: str, keys: str) -> str:
    """Keyed uniform draw: first 13 hex digits of md5('42|tag|keys') over 2^52."""
    return f"(('0x' || substr(md5('42|{tag}|' || {keys}), 1, 13))::BIGINT / 4503599627370496.0)"


CLEAN_USERS_CTE = f"""
latest_member AS (
  SELECT * FROM members QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC) = 1
),
users AS (
  SELECT user_id,
    CASE WHEN age BETWEEN 1 AND 120 THEN age END AS age,
    NULLIF({_strip('city')}, '') AS city,
    upper(NULLIF({_strip('state')}, '')) AS state,
    married, has_children, hometown_living,
    CASE WHEN life_stage_id IN (SELECT life_stage_id FROM life_stages) THEN life_stage_id END AS life_stage_id,
    CASE WHEN condition_id IN (SELECT condition_id FROM care_conditions) THEN condition_id END AS condition_id,
    CASE WHEN location_id IN (SELECT location_id FROM city_locations) THEN location_id END AS location_id,
    enrolled_on
  FROM latest_member
)"""

CLEAN_SESSIONS_CTE = """
latest_record AS (
  SELECT * FROM therapy_sessions QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY recorded_at DESC) = 1
),
valid_record AS (
  SELECT * FROM latest_record
  WHERE user_id IN (SELECT user_id FROM members)
    AND session_date BETWEEN DATE '2023-01-01' AND DATE '2026-12-31'
    AND session_number BETWEEN 1 AND 16
    AND (pgic_score IS NULL OR pgic_score BETWEEN 1 AND 7)
),
chosen_record AS (
  SELECT * FROM valid_record
  QUALIFY row_number() OVER (PARTITION BY user_id, session_number ORDER BY recorded_at, session_id) = 1
),
sessions AS (
  SELECT row_number() OVER (ORDER BY user_id, session_number) AS session_id,
         session_id AS source_session_id, user_id, session_date AS date_id, session_number, pain_relief, pgic_score
  FROM chosen_record
)"""

CLEAN_SURVEYS_CTE = f"""
surveys AS (
  SELECT survey_id, user_id, submitted_at,
    CASE WHEN satisfaction_score BETWEEN 0.0 AND 10.0 THEN satisfaction_score END AS satisfaction_score,
    lower(NULLIF({_strip('channel')}, '')) AS channel,
    NULLIF({_strip('comment')}, '') AS comment
  FROM satisfaction_surveys WHERE user_id IN (SELECT user_id FROM members)
)"""

OUTCOMES_CTE = """
latest_score AS (
  SELECT user_id, satisfaction_score FROM surveys WHERE satisfaction_score IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY submitted_at DESC, survey_id DESC) = 1
),
done AS (
  SELECT user_id, max(session_number) AS total_sessions_completed, max(date_id) AS program_end_date
  FROM sessions GROUP BY user_id HAVING max(session_number) = 16
),
outcomes AS (
  SELECT row_number() OVER (ORDER BY d.user_id) AS outcome_id, d.user_id, d.total_sessions_completed,
         l.satisfaction_score, d.program_end_date
  FROM done d LEFT JOIN latest_score l USING (user_id)
)"""

SUMMARY_CTE = """
summary AS (
  SELECT user_id, count(*) AS n_sessions, max(session_number) AS last_session, max(date_id) AS last_date,
         min(CASE WHEN pain_relief THEN session_number END) AS first_relief,
         arg_max_null(pgic_score, session_number) AS last_score
  FROM sessions GROUP BY user_id
),
user_summary AS (
  SELECT u.*, s.n_sessions, s.last_session, s.last_date, s.first_relief, s.last_score,
         coalesce(s.last_session = 16, false) AS completed
  FROM users u LEFT JOIN summary s USING (user_id)
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


_US = _with(CLEAN_USERS_CTE, CLEAN_SESSIONS_CTE, SUMMARY_CTE)
_ALL = _with(CLEAN_USERS_CTE, CLEAN_SESSIONS_CTE, CLEAN_SURVEYS_CTE, OUTCOMES_CTE, SUMMARY_CTE)

# ---------------------------------------------------------------- loads

INGEST_MEMBERS_SQL = _with(CLEAN_USERS_CTE) + "SELECT * FROM users"
INGEST_SESSIONS_SQL = _with(CLEAN_SESSIONS_CTE) + "SELECT * FROM sessions"
INGEST_SURVEYS_SQL = _with(CLEAN_SURVEYS_CTE) + "SELECT * FROM surveys"
MEMBER_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT ON (user_id, updated_at) * FROM members)
SELECT user_id, updated_at AS valid_from,
  lead(updated_at) OVER (PARTITION BY user_id ORDER BY updated_at) AS valid_to,
  lead(updated_at) OVER (PARTITION BY user_id ORDER BY updated_at) IS NULL AS is_current,
  age, city, state, married, has_children, hometown_living, life_stage_id, condition_id, location_id
FROM v"""
LOAD_LIFE_STAGES_SQL = "SELECT life_stage_id, life_stage_name, description FROM life_stages"
LOAD_CONDITIONS_SQL = "SELECT condition_id, condition_name, condition_category FROM care_conditions"
LOAD_LOCATIONS_SQL = f"""
SELECT location_id, {_strip('city')} AS city, {_strip('state')} AS state,
  coalesce(NULLIF({_strip('country')}, ''), 'United States') AS country, latitude, longitude
FROM city_locations"""
BACKFILL_USER_LOCATIONS_SQL = _with(CLEAN_USERS_CTE) + f"""
SELECT u.user_id, coalesce(l.location_id, u.location_id) AS location_id
FROM users u LEFT JOIN city_locations l
  ON lower(u.city) = lower({_strip('l.city')}) AND lower(u.state) = lower({_strip('l.state')})"""

MEMBER_LOCATION_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT ON (user_id, updated_at) * FROM members),
linked AS (
  SELECT v.user_id, v.updated_at AS valid_from,
    lead(v.updated_at) OVER (PARTITION BY v.user_id ORDER BY v.updated_at) AS valid_to,
    lead(v.updated_at) OVER (PARTITION BY v.user_id ORDER BY v.updated_at) IS NULL AS is_current,
    v.city, v.state, v.location_id AS recorded_location_id,
    coalesce(l.location_id, v.location_id) AS linked_location_id
  FROM v LEFT JOIN city_locations l
    ON lower({STRIP_V_CITY}) = lower({STRIP_L_CITY}) AND lower({STRIP_V_STATE}) = lower({STRIP_L_STATE})
)
SELECT *, coalesce(linked_location_id IS DISTINCT FROM
    lag(linked_location_id) OVER (PARTITION BY user_id ORDER BY valid_from), false)
  AND row_number() OVER (PARTITION BY user_id ORDER BY valid_from) > 1 AS location_changed
FROM linked""".format(
    STRIP_V_CITY=_strip("v.city"), STRIP_L_CITY=_strip("l.city"),
    STRIP_V_STATE=_strip("v.state"), STRIP_L_STATE=_strip("l.state"),
)

CALENDAR_SQL = """
SELECT d::DATE AS date_id, year(d)::INT AS year, quarter(d)::INT AS quarter, month(d)::INT AS month,
  rpad(strftime(d, '%B'), 9, ' ') AS month_name, weekofyear(d)::INT AS week,
  rpad(strftime(d, '%A'), 9, ' ') AS day_of_week, isodow(d) IN (6, 7) AS is_weekend
FROM generate_series(DATE '{start}', DATE '{end}', INTERVAL 1 DAY) t(d)"""
BUILD_CALENDAR_SQL = CALENDAR_SQL.format(start="2023-01-01", end="2025-12-31")
EXTEND_CALENDAR_SQL = CALENDAR_SQL.format(start="2023-01-01", end="2026-12-31")

# ---------------------------------------------------------------- outcomes

BUILD_OUTCOMES_SQL = _with(CLEAN_SESSIONS_CTE, CLEAN_SURVEYS_CTE, OUTCOMES_CTE) + "SELECT * FROM outcomes"
LIMIT_OUTCOMES_QUOTA_SQL = _with(CLEAN_USERS_CTE, CLEAN_SESSIONS_CTE, CLEAN_SURVEYS_CTE, OUTCOMES_CTE) + """
SELECT * FROM outcomes WHERE outcome_id <= (SELECT floor(75 * count(*) / 100) FROM users)"""
ADD_END_DATE_FOREIGN_KEY_SQL = _with(CLEAN_SESSIONS_CTE, CLEAN_SURVEYS_CTE, OUTCOMES_CTE) + """
SELECT outcome_id, user_id, program_end_date FROM outcomes
WHERE program_end_date IS NOT NULL AND program_end_date NOT BETWEEN DATE '2023-01-01' AND DATE '2026-12-31'"""
LATEST_MEMBER_SATISFACTION_SQL = _with(CLEAN_SURVEYS_CTE) + """
SELECT user_id, arg_max(survey_id, (submitted_at, survey_id)) AS survey_id, max(submitted_at) AS submitted_at,
  arg_max(satisfaction_score, (submitted_at, survey_id)) AS satisfaction_score, count(*) AS answers
FROM surveys WHERE satisfaction_score IS NOT NULL GROUP BY user_id"""

# ---------------------------------------------------------------- cohort reports

COMPLETION_RATE_SQL = _US + """
SELECT condition_id, count(*) AS users, coalesce(sum(n_sessions), 0) AS sessions,
  count(*) FILTER (WHERE last_session = 16) AS completers,
  (count(*) FILTER (WHERE last_session = 16))::DOUBLE / count(*) AS completion_rate
FROM user_summary GROUP BY condition_id"""
DROPOUT_CURVE_SQL = _US + """,
g AS (SELECT condition_id, max(last_session) AS top FROM user_summary WHERE last_session IS NOT NULL GROUP BY condition_id),
grid AS (SELECT condition_id, n FROM g, range(1, top + 1) r(n))
SELECT grid.condition_id, grid.n::INT AS session_number,
  (SELECT count(*) FROM user_summary s WHERE s.condition_id IS NOT DISTINCT FROM grid.condition_id AND s.last_session >= grid.n) AS reached,
  (SELECT count(*) FROM user_summary s WHERE s.condition_id IS NOT DISTINCT FROM grid.condition_id AND s.last_session = grid.n) AS stopped
FROM grid"""
RELIEF_BY_SESSION_SQL = _US + """
SELECT condition_id, count(*) AS users, count(*) FILTER (WHERE first_relief <= 9) AS relieved,
  (count(*) FILTER (WHERE first_relief <= 9))::DOUBLE / count(*) AS rate
FROM user_summary GROUP BY condition_id"""
RELIEF_BY_SESSION_BY_LIFE_STAGE_SQL = _US + """,
cell AS (
  SELECT life_stage_id, condition_id, count(*) AS users, count(*) FILTER (WHERE first_relief <= 9) AS relieved
  FROM user_summary GROUP BY life_stage_id, condition_id
),
stage AS (
  SELECT life_stage_id, count(*) FILTER (WHERE first_relief <= 9)::DOUBLE / count(*) AS stage_rate
  FROM user_summary GROUP BY life_stage_id
)
SELECT c.life_stage_id, c.condition_id, c.users, c.relieved, c.relieved::DOUBLE / c.users AS rate,
  s.stage_rate, c.relieved::DOUBLE / c.users - s.stage_rate AS difference
FROM cell c JOIN stage s ON c.life_stage_id IS NOT DISTINCT FROM s.life_stage_id"""
FINAL_SCORE_RATE_SQL = _US + """
SELECT condition_id, count(*) AS users, count(*) FILTER (WHERE last_score >= 5) AS at_least_t,
  (count(*) FILTER (WHERE last_score >= 5))::DOUBLE / count(*) AS rate
FROM user_summary GROUP BY condition_id"""
SCORE_TREND_SQL = _with(CLEAN_USERS_CTE, CLEAN_SESSIONS_CTE) + """
SELECT u.condition_id, s.session_number, count(*) AS sessions, count(s.pgic_score) AS scored,
  avg(s.pgic_score)::DOUBLE AS mean_score
FROM sessions s JOIN users u USING (user_id) GROUP BY u.condition_id, s.session_number"""
SATISFACTION_SUMMARY_SQL = _with(CLEAN_SESSIONS_CTE, CLEAN_SURVEYS_CTE, OUTCOMES_CTE) + """
SELECT satisfaction_score, count(*) AS outcomes, count(*)::DOUBLE / (SELECT count(*) FROM outcomes) AS share,
  (SELECT avg(satisfaction_score::DOUBLE) FROM outcomes) AS mean_satisfaction
FROM outcomes GROUP BY satisfaction_score"""
POPULATION_MIX_SQL = _with(CLEAN_USERS_CTE) + """
SELECT ls.life_stage_name, cc.condition_name, count(*) AS users,
  count(*)::DOUBLE / (SELECT count(*) FROM users) AS share, min(u.age) AS min_age, max(u.age) AS max_age
FROM users u LEFT JOIN life_stages ls USING (life_stage_id) LEFT JOIN care_conditions cc USING (condition_id)
GROUP BY ls.life_stage_name, cc.condition_name"""
RELIEF_TIME_DISTRIBUTION_SQL = _US + """
SELECT condition_id, first_relief::INT AS first_relief_session, count(*) AS users
FROM user_summary WHERE first_relief IS NOT NULL GROUP BY ALL"""
ENROLLMENT_COHORT_COMPLETION_SQL = _US + """
SELECT date_trunc('month', enrolled_on)::DATE AS cohort_month, count(*) AS users,
  count(*) FILTER (WHERE completed) AS completers, (count(*) FILTER (WHERE completed))::DOUBLE / count(*) AS rate
FROM user_summary GROUP BY ALL"""
WEEKLY_SESSION_VOLUME_SQL = _with(CLEAN_SESSIONS_CTE) + """
SELECT date_trunc('week', date_id)::DATE AS week_start, count(*) AS sessions, count(DISTINCT user_id) AS active_users,
  count(*) FILTER (WHERE isodow(date_id) IN (6, 7)) AS weekend_sessions
FROM sessions GROUP BY ALL"""
_PAIRS = """,
pairs AS (
  SELECT b.user_id, b.session_number, a.pgic_score AS from_score, b.pgic_score AS to_score,
         date_diff('day', a.date_id, b.date_id) AS gap
  FROM sessions a JOIN sessions b ON a.user_id = b.user_id AND b.session_number = a.session_number + 1
)"""
SCORE_TRANSITION_MATRIX_SQL = _with(CLEAN_SESSIONS_CTE) [:-1] + _PAIRS + """
SELECT from_score, to_score, count(*) AS transitions,
  count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY from_score) AS probability
FROM pairs WHERE from_score IS NOT NULL AND to_score IS NOT NULL GROUP BY from_score, to_score"""
SESSION_GAP_STATS_SQL = _with(CLEAN_SESSIONS_CTE)[:-1] + _PAIRS + """
SELECT session_number, count(*) AS pairs, avg(gap)::DOUBLE AS mean_gap_days,
  count(*) FILTER (WHERE gap < 0) AS backwards, count(*) FILTER (WHERE gap = 0) AS same_day
FROM pairs GROUP BY session_number"""
RELIEF_SURVIVAL_CURVE_SQL = _US + """,
grid AS (SELECT DISTINCT condition_id, n FROM user_summary, range(1, 17) r(n) WHERE last_session IS NOT NULL),
counts AS (
  SELECT g.condition_id, g.n,
    (SELECT count(*) FROM user_summary s WHERE s.condition_id IS NOT DISTINCT FROM g.condition_id
       AND s.last_session >= g.n AND (s.first_relief IS NULL OR s.first_relief >= g.n)) AS at_risk,
    (SELECT count(*) FROM user_summary s WHERE s.condition_id IS NOT DISTINCT FROM g.condition_id
       AND s.last_session IS NOT NULL AND s.first_relief = g.n) AS events
  FROM grid g
)
SELECT condition_id, n::INT AS session_number, at_risk, events,
  exp(sum(ln(greatest(CASE WHEN at_risk > 0 THEN 1 - events::DOUBLE / at_risk ELSE 1 END, 1e-300)))
      OVER (PARTITION BY condition_id ORDER BY n)) AS survival
FROM counts"""
MEMBER_PROGRESS_SQL = _US + """
SELECT user_id, coalesce(n_sessions, 0) AS sessions, last_session, last_date, first_relief AS first_relief_session,
  last_score, completed FROM user_summary"""
TOP_CITIES_BY_MEMBERS_SQL = _US + """
SELECT lower(trim(city)) AS city, count(*) AS users, count(*) FILTER (WHERE completed) AS completers,
  row_number() OVER (ORDER BY count(*) DESC, lower(trim(city)))::INT AS rank
FROM user_summary WHERE city IS NOT NULL GROUP BY 1 ORDER BY users DESC, city LIMIT 10"""
SCORE_CHANGE_SQL = _with(CLEAN_SESSIONS_CTE) + """
SELECT user_id, arg_min(pgic_score, session_number) AS first_score, arg_max(pgic_score, session_number) AS last_score,
  arg_max(pgic_score, session_number) - arg_min(pgic_score, session_number) AS change,
  arg_max(pgic_score, session_number) > arg_min(pgic_score, session_number) AS improved
FROM sessions WHERE pgic_score IS NOT NULL GROUP BY user_id HAVING count(*) >= 2"""
SCORE_IMPROVEMENT_BY_CONDITION_SQL = _with(CLEAN_USERS_CTE, CLEAN_SESSIONS_CTE) + """,
per_member AS (
  SELECT user_id, arg_max(pgic_score, session_number) - arg_min(pgic_score, session_number) AS change
  FROM sessions WHERE pgic_score IS NOT NULL GROUP BY user_id HAVING count(*) >= 2
)
SELECT u.condition_id, u.life_stage_id, count(*) AS members, avg(p.change::DOUBLE) AS mean_change,
  (count(*) FILTER (WHERE p.change >= 2))::DOUBLE / count(*) AS improved_share
FROM per_member p JOIN users u USING (user_id) GROUP BY u.condition_id, u.life_stage_id"""
COMPLETER_TIME_TO_FINISH_SQL = _with(CLEAN_USERS_CTE, CLEAN_SESSIONS_CTE) + """,
done AS (
  SELECT user_id, date_diff('day', min(date_id), max(date_id)) AS days
  FROM sessions GROUP BY user_id HAVING max(session_number) = 16
),
ranked AS (
  SELECT u.condition_id, d.days, cume_dist() OVER (PARTITION BY u.condition_id ORDER BY d.days) AS cd
  FROM done d JOIN users u USING (user_id)
)
SELECT condition_id, count(*) AS completers, min(days) AS min_days,
  min(days) FILTER (WHERE cd >= 0.25) AS p25_days, min(days) FILTER (WHERE cd >= 0.5) AS median_days,
  min(days) FILTER (WHERE cd >= 0.75) AS p75_days, max(days) AS max_days, avg(days::DOUBLE) AS mean_days
FROM ranked GROUP BY condition_id"""
RETENTION_BY_WEEK_SQL = _with(CLEAN_SESSIONS_CTE) + """,
s AS (SELECT user_id, date_id, min(date_id) OVER (PARTITION BY user_id) AS start FROM sessions),
w AS (SELECT user_id, date_trunc('month', start)::DATE AS cohort_month,
             floor(date_diff('day', start, date_id) / 7)::INT AS week_index FROM s)
SELECT cohort_month, week_index, count(DISTINCT user_id) AS active_users,
  (SELECT count(DISTINCT user_id) FROM w w2 WHERE w2.cohort_month = w.cohort_month) AS cohort_users
FROM w GROUP BY cohort_month, week_index"""
SURVEY_CHANNEL_SATISFACTION_SQL = _with(CLEAN_USERS_CTE, CLEAN_SURVEYS_CTE) + """
SELECT s.channel, u.condition_id, count(*) AS surveys, count(DISTINCT s.user_id) AS members,
  count(s.satisfaction_score) AS scored, avg(s.satisfaction_score::DOUBLE) AS mean_satisfaction
FROM surveys s JOIN users u USING (user_id) GROUP BY s.channel, u.condition_id"""
SURVEY_RESPONSE_RATE_SQL = _ALL + """,
answered AS (SELECT DISTINCT user_id FROM surveys)
SELECT condition_id, count(*) FILTER (WHERE completed) AS completers,
  count(*) FILTER (WHERE completed AND a.user_id IS NOT NULL) AS responders,
  count(*) FILTER (WHERE NOT completed AND a.user_id IS NOT NULL) AS other_responders,
  CASE WHEN count(*) FILTER (WHERE completed) > 0 THEN
    (count(*) FILTER (WHERE completed AND a.user_id IS NOT NULL))::DOUBLE / count(*) FILTER (WHERE completed) END AS response_rate
FROM user_summary u LEFT JOIN answered a USING (user_id) GROUP BY condition_id"""
RELIEF_EVENT_FLAGS_SQL = _with(CLEAN_SESSIONS_CTE) + """
SELECT user_id, session_number,
  coalesce(session_number = min(CASE WHEN pain_relief THEN session_number END) OVER (PARTITION BY user_id), false) AS first_relief
FROM sessions"""
LOCATION_COMPLETION_SQL = _US + f""",
linked AS (
  SELECT u.*, coalesce(l.location_id, u.location_id) AS linked_location
  FROM user_summary u LEFT JOIN city_locations l
    ON lower(u.city) = lower({_strip('l.city')}) AND lower(u.state) = lower({_strip('l.state')})
)
SELECT k.linked_location AS location_id, cl.state, count(*) AS users,
  count(*) FILTER (WHERE completed) AS completers, count(*) FILTER (WHERE first_relief IS NOT NULL) AS relieved,
  (count(*) FILTER (WHERE completed))::DOUBLE / count(*) AS completion_rate,
  (count(*) FILTER (WHERE first_relief IS NOT NULL))::DOUBLE / count(*) AS relief_rate
FROM linked k LEFT JOIN city_locations cl ON cl.location_id = k.linked_location GROUP BY k.linked_location, cl.state"""
LIFE_STAGE_OUTCOMES_SQL = _ALL + """
SELECT u.life_stage_id, count(*) AS users, count(*) FILTER (WHERE u.last_score >= 5) AS final_at_least_5,
  count(o.user_id) AS outcomes, avg(o.satisfaction_score::DOUBLE) AS mean_satisfaction
FROM user_summary u LEFT JOIN outcomes o USING (user_id) GROUP BY u.life_stage_id"""
SESSION_CALENDAR_ENRICHMENT_SQL = _with(CLEAN_USERS_CTE, CLEAN_SESSIONS_CTE) + """
SELECT s.session_id, s.user_id, s.date_id, year(s.date_id)::INT AS year, quarter(s.date_id)::INT AS quarter,
  weekofyear(s.date_id)::INT AS week, isodow(s.date_id) IN (6, 7) AS is_weekend, u.condition_id
FROM sessions s LEFT JOIN users u USING (user_id)"""
LATE_ARRIVAL_REPORT_SQL = f"""
SELECT lower({_strip('source')}) AS source, count(*) AS records,
  count(*) FILTER (WHERE date_diff('day', session_date, recorded_at::DATE) > 1) AS late,
  count(*) FILTER (WHERE date_diff('day', session_date, recorded_at::DATE) < 0) AS early,
  max(date_diff('day', session_date, recorded_at::DATE))::INT AS max_lag_days
FROM therapy_sessions WHERE session_date IS NOT NULL GROUP BY 1"""

PROGRAMME_KPIS_SQL = _ALL + """
SELECT count(*) AS users, coalesce(sum(n_sessions), 0) AS sessions, count(*) FILTER (WHERE completed) AS completers,
  count(o.user_id) AS outcomes, (count(*) FILTER (WHERE completed))::DOUBLE / count(*) AS completion_rate,
  (count(*) FILTER (WHERE first_relief <= 9))::DOUBLE / count(*) AS relief_by_session_rate,
  (count(*) FILTER (WHERE last_score >= 5))::DOUBLE / count(*) AS final_score_rate,
  avg(o.satisfaction_score::DOUBLE) AS mean_satisfaction
FROM user_summary u LEFT JOIN outcomes o USING (user_id)"""

# ---------------------------------------------------------------- feed quality

DEDUPE_REPORT_SQL = """
WITH t AS (SELECT *, recorded_at::DATE AS day FROM therapy_sessions),
copies AS (
  SELECT day, count(*) AS c FROM t
  GROUP BY session_id, user_id, session_date, session_number, condition_id, pain_relief, pgic_score,
           recorded_at, source, note, day
),
pairs AS (SELECT DISTINCT session_id, recorded_at, day FROM t),
firsts AS (
  SELECT session_id, recorded_at, day, user_id, session_number FROM t
  QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY recorded_at) = 1
),
doubles AS (
  SELECT day FROM firsts WHERE user_id IS NOT NULL AND session_number IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id, session_number ORDER BY recorded_at, session_id) > 1
),
days AS (SELECT DISTINCT day FROM t)
SELECT d.day,
  (SELECT count(*) FROM t WHERE t.day = d.day) AS records,
  coalesce((SELECT sum(c - 1) FROM copies WHERE copies.day = d.day), 0)::BIGINT AS redeliveries,
  (SELECT count(*) FROM pairs p WHERE p.day = d.day
     AND p.recorded_at > (SELECT min(recorded_at) FROM pairs q WHERE q.session_id = p.session_id)) AS corrections,
  (SELECT count(*) FROM doubles x WHERE x.day = d.day) AS double_submissions
FROM days d"""
QUARANTINE_SUMMARY_SQL = """
WITH rec AS (
  SELECT * FROM therapy_sessions QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY recorded_at DESC) = 1
),
r AS (
  SELECT *, CASE
    WHEN user_id IS NULL THEN 'null_user'
    WHEN user_id NOT IN (SELECT user_id FROM members) THEN 'unknown_user'
    WHEN session_date IS NULL OR session_date NOT BETWEEN DATE '2023-01-01' AND DATE '2026-12-31' THEN 'bad_date'
    WHEN session_number IS NULL OR session_number NOT BETWEEN 1 AND 16 THEN 'bad_session_number'
    WHEN pgic_score IS NOT NULL AND pgic_score NOT BETWEEN 1 AND 7 THEN 'bad_score' END AS reason
  FROM rec
),
v AS (
  SELECT row_number() OVER (PARTITION BY user_id, session_number ORDER BY recorded_at, session_id) AS rn
  FROM r WHERE reason IS NULL
)
SELECT reason, count(*) AS records FROM (
  SELECT reason FROM r WHERE reason IS NOT NULL
  UNION ALL SELECT CASE WHEN rn = 1 THEN 'kept' ELSE 'duplicate_step' END FROM v
) GROUP BY reason"""

SESSION_SOURCE_QUALITY_SQL = _with(CLEAN_SESSIONS_CTE) + f""",
t AS (SELECT *, lower({_strip('source')}) AS src FROM therapy_sessions),
pair AS (SELECT src, session_id, recorded_at, count(*) AS copies FROM t GROUP BY ALL),
first_at AS (SELECT session_id, min(recorded_at) AS first_at FROM t GROUP BY session_id),
latest AS (
  SELECT src, session_id FROM t
  QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY recorded_at DESC NULLS LAST, src DESC NULLS LAST) = 1
),
a AS (SELECT src, sum(copies) AS records, sum(copies - 1) AS redelivered FROM pair GROUP BY src),
b AS (SELECT p.src, count(*) AS corrected FROM pair p JOIN first_at f USING (session_id)
      WHERE p.recorded_at > f.first_at GROUP BY p.src),
c AS (SELECT src, count(*) AS latest_records,
        count(*) FILTER (WHERE NOT EXISTS (
          SELECT 1 FROM sessions s WHERE s.source_session_id IS NOT DISTINCT FROM latest.session_id)) AS rejected
      FROM latest GROUP BY src),
d AS (SELECT src, count(*) FILTER (WHERE date_diff('day', session_date, recorded_at::DATE) > 1) AS late FROM t GROUP BY src)
SELECT a.src AS source, a.records::BIGINT AS records, a.redelivered::BIGINT AS redelivered,
  coalesce(b.corrected, 0) AS corrected, coalesce(c.latest_records, 0) AS latest_records,
  coalesce(c.rejected, 0) AS rejected, d.late,
  coalesce(c.rejected, 0)::DOUBLE / coalesce(c.latest_records, 0) AS rejected_share,
  d.late::DOUBLE / a.records AS late_share
FROM a
LEFT JOIN b ON a.src IS NOT DISTINCT FROM b.src
LEFT JOIN c ON a.src IS NOT DISTINCT FROM c.src
LEFT JOIN d ON a.src IS NOT DISTINCT FROM d.src"""

CHECK_SESSION_PRIMARY_KEY_SQL = """
SELECT session_id, count(*) AS rows FROM therapy_sessions GROUP BY session_id
HAVING count(*) > 1 OR session_id IS NULL"""
CHECK_SESSION_NUMBER_UNIQUE_SQL = """
WITH ids AS (SELECT * FROM therapy_sessions QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY recorded_at DESC) = 1)
SELECT user_id, session_number, count(*) AS records FROM ids
WHERE user_id IS NOT NULL AND session_number IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""
CHECK_SESSION_MEMBER_ORPHANS_SQL = """
SELECT user_id, count(*) AS records FROM therapy_sessions
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM members) GROUP BY user_id"""
CHECK_SESSION_CALENDAR_ORPHANS_SQL = """
SELECT session_date, count(*) AS records FROM therapy_sessions
WHERE session_date IS NOT NULL AND session_date NOT BETWEEN DATE '2023-01-01' AND DATE '2026-12-31' GROUP BY ALL"""
CHECK_LEGACY_CONDITION_SQL = _with(CLEAN_USERS_CTE) + """,
stored AS (
  SELECT * FROM therapy_sessions WHERE condition_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY recorded_at DESC) = 1
)
SELECT s.session_id, s.user_id, s.condition_id AS session_condition_id, u.condition_id AS member_condition_id
FROM stored s JOIN users u USING (user_id) WHERE u.condition_id IS NOT NULL AND u.condition_id <> s.condition_id"""
CHECK_SURVEY_USER_UNIQUE_SQL = """
SELECT user_id, count(*) AS surveys, min(submitted_at) AS first_submitted, max(submitted_at) AS last_submitted
FROM satisfaction_surveys WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1"""
CLAMP_SESSION_SCORES_SQL = """
SELECT session_id, recorded_at, CASE WHEN pgic_score IS NULL THEN 7 ELSE greatest(1, least(7, pgic_score)) END AS clamped_score
FROM therapy_sessions"""
CONFORM_MEMBER_SCHEMA_SQL = """
SELECT user_id, updated_at, 'city' AS column_name, city AS raw_value FROM members WHERE length(rtrim(city, ' ')) > 100
UNION ALL
SELECT user_id, updated_at, 'state', state FROM members WHERE length(rtrim(state, ' ')) > 50"""
DROP_LEGACY_CONDITION_SQL = """
SELECT session_id, user_id, session_date, session_number, pain_relief, pgic_score, recorded_at, source, note
FROM therapy_sessions"""
WAREHOUSE_INTEGRITY_REPORT_SQL = """
SELECT 'members.user_id pk' AS constraint_name, user_id::VARCHAR AS key_value, count(*) AS rows
FROM members GROUP BY user_id HAVING count(*) > 1 OR user_id IS NULL
UNION ALL
SELECT 'therapy_sessions.session_id pk', session_id::VARCHAR, count(*) FROM therapy_sessions
GROUP BY session_id HAVING count(*) > 1 OR session_id IS NULL
UNION ALL
SELECT 'therapy_sessions.user_id,session_number unique', user_id::VARCHAR || '|' || session_number::VARCHAR, count(*)
FROM therapy_sessions WHERE user_id IS NOT NULL AND session_number IS NOT NULL
GROUP BY user_id, session_number HAVING count(*) > 1
UNION ALL
SELECT 'members.life_stage_id fk', life_stage_id::VARCHAR, count(*) FROM members
WHERE life_stage_id IS NOT NULL AND life_stage_id NOT IN (SELECT life_stage_id FROM life_stages) GROUP BY life_stage_id
UNION ALL
SELECT 'members.condition_id fk', condition_id::VARCHAR, count(*) FROM members
WHERE condition_id IS NOT NULL AND condition_id NOT IN (SELECT condition_id FROM care_conditions) GROUP BY condition_id
UNION ALL
SELECT 'members.location_id fk', location_id::VARCHAR, count(*) FROM members
WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT location_id FROM city_locations) GROUP BY location_id
UNION ALL
SELECT 'therapy_sessions.user_id fk', user_id::VARCHAR, count(*) FROM therapy_sessions
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM members) GROUP BY user_id"""

# ---------------------------------------------------------------- draws and sampling

_IDS = "ids AS (SELECT DISTINCT user_id FROM members)\n"
_UID = "user_id::VARCHAR"
DRAW_UNIFORM_SQL = f"WITH {_IDS}SELECT user_id, {_u('a', _UID)} AS u FROM ids"
DRAW_INT_SQL = f"WITH {_IDS}SELECT user_id, (1 + floor({_u('stage', _UID)} * 6))::INT AS stage FROM ids"
DRAW_BOOL_SQL = f"""WITH {_IDS}SELECT user_id, {_u('married', _UID)} > 0.45 AS married,
  {_u('children', _UID)} > 0.40 AS has_children, {_u('hometown', _UID)} > 0.55 AS hometown_living FROM ids"""
DRAW_BANDED_AGE_SQL = f"""WITH {_IDS}, s AS (SELECT user_id, (1 + floor({_u('stage', _UID)} * 6))::INT AS stage, {_u('age', _UID)} AS ua FROM ids),
b AS (SELECT * FROM (VALUES (1, 18, 35), (2, 22, 35), (3, 23, 36), (4, 40, 49), (5, 50, 59), (6, 60, 74)) v(stage, lo, hi))
SELECT user_id, stage, (lo + floor(ua * (hi - lo + 1)))::INT AS age FROM s JOIN b USING (stage)"""
DRAW_MIXTURE_RELIEF_SQL = _with(CLEAN_USERS_CTE) + f"""
SELECT user_id, (CASE
  WHEN condition_id = 1 AND {_u('r1', _UID)} < 0.60 THEN 4 + floor({_u('r1v', _UID)} * 8)
  WHEN condition_id = 2 AND {_u('r2', _UID)} < 0.67 THEN 5 + floor({_u('r2v', _UID)} * 5)
  WHEN condition_id = 2 THEN 10 + floor({_u('r2w', _UID)} * 7)
  WHEN condition_id = 3 AND {_u('r3', _UID)} < 0.55 THEN 6 + floor({_u('r3v', _UID)} * 8) END)::INT AS relief_session
FROM users"""
DRAW_DECIMAL_SATISFACTION_SQL = f"""WITH {_IDS}SELECT user_id, (CASE
  WHEN {_u('s10', _UID)} < 0.25 THEN 10.0 WHEN {_u('s9', _UID)} < 0.75 THEN 9.0 WHEN {_u('s8', _UID)} < 0.90 THEN 8.0
  ELSE round(6 + {_u('s', _UID)} * 2, 1) END)::DECIMAL(3,1) AS satisfaction_score FROM ids"""
DRAW_DATE_OFFSET_SQL = _with(CLEAN_SESSIONS_CTE) + f"""
SELECT user_id, session_number,
  (DATE '2023-01-01' + (floor({_u('d', "user_id::VARCHAR || '|' || session_number::VARCHAR")} * 600) + 2 * session_number)::INT) AS drawn_date
FROM sessions"""
RANDOM_RANK_MEMBERS_SQL = f"WITH {_IDS}SELECT user_id, row_number() OVER (ORDER BY {_u('rank', _UID)}, user_id) AS position FROM ids"
SHUFFLE_MEMBERS_SQL = f"WITH {_IDS}SELECT user_id, row_number() OVER (ORDER BY {_u('shuffle', _UID)}, user_id) AS position FROM ids"
SAMPLE_EXACT_MEMBERS_SQL = f"""WITH {_IDS}SELECT user_id, position FROM (
  SELECT user_id, row_number() OVER (ORDER BY {_u('sample', _UID)}, user_id) AS position FROM ids) WHERE position <= 1000"""
ASSIGN_COMPLETER_QUOTA_SQL = f"""WITH {_IDS}SELECT user_id,
  row_number() OVER (ORDER BY {_u('quota', _UID)}, user_id) <= (SELECT floor(75 * count(*) / 100) FROM ids) AS completer FROM ids"""
REPLICATE_CITIES_SQL = "SELECT city, state, c::INT AS copy FROM city_weights, range(1, 26) r(c)"
EXPAND_WEIGHTED_CITIES_SQL = "SELECT city, state, w, c::INT AS copy FROM city_weights, range(1, w * 55 + 1) r(c) WHERE w >= 1"
_POOL_KEY = "coalesce(city, '') || '|' || coalesce(state, '') || '|' || c::VARCHAR"
SAMPLE_WEIGHTED_CITIES_SQL = f"""
SELECT position, city, state, copy FROM (
  SELECT row_number() OVER (ORDER BY {_u('pool', _POOL_KEY)}, city NULLS FIRST, state NULLS FIRST, c) AS position,
         city, state, c::INT AS copy
  FROM city_weights, range(1, w * 55 + 1) r(c) WHERE w >= 1
) WHERE position <= 10000"""
EXPAND_MEMBER_STEPS_SQL = _US + """
SELECT user_id, n::INT AS step FROM user_summary, range(1, least(last_session, 16) + 1) r(n)
WHERE last_session >= 1"""

CHANNEL_OUTCOME_BIAS_SQL = _with(CLEAN_USERS_CTE, CLEAN_SESSIONS_CTE) + f"""
SELECT lower({_strip('r.source')}) AS channel, u.condition_id, count(*) AS sessions, avg(s.pgic_score)::DOUBLE AS mean_score,
  count(*) FILTER (s.pain_relief)::DOUBLE / NULLIF(count(s.pain_relief), 0) AS relief_share
FROM sessions s JOIN latest_record r ON r.session_id = s.source_session_id JOIN users u ON u.user_id = s.user_id GROUP BY 1, 2"""
ACTIVE_PROGRAMMES_PER_DAY_SQL = _with(CLEAN_USERS_CTE, CLEAN_SESSIONS_CTE) + """,
span AS (SELECT condition_id, min(date_id) AS a, max(date_id) AS b FROM sessions JOIN users USING (user_id) GROUP BY user_id, condition_id),
day AS (SELECT range::DATE AS date_id FROM range(DATE '2023-01-01', DATE '2027-01-01', INTERVAL 1 DAY))
SELECT d.date_id, c.condition_id, count(*) FILTER (d.date_id BETWEEN a AND b) AS active,
  count(*) FILTER (d.date_id = a) AS started, count(*) FILTER (d.date_id = b) AS ended
FROM day d CROSS JOIN (SELECT DISTINCT condition_id FROM users) c
LEFT JOIN span s ON s.condition_id IS NOT DISTINCT FROM c.condition_id GROUP BY 1, 2"""
SESSION_MEMBER_AS_OF_SQL = _with(CLEAN_SESSIONS_CTE) + """
SELECT s.source_session_id, s.user_id, s.date_id, m.updated_at AS valid_from, m.city, m.state, m.life_stage_id, m.condition_id, m.location_id
FROM sessions s JOIN members m USING (user_id)
QUALIFY row_number() OVER (PARTITION BY s.source_session_id ORDER BY m.updated_at < s.date_id + 1 DESC,
  CASE WHEN m.updated_at < s.date_id + 1 THEN -epoch_us(m.updated_at) ELSE epoch_us(m.updated_at) END) = 1"""
APPEND_SESSION_YEARS_SQL = _with(CLEAN_SESSIONS_CTE) + """
SELECT row_number() OVER (ORDER BY year(date_id), user_id, session_number) AS session_id,
  source_session_id, user_id, date_id, session_number, pain_relief, pgic_score
FROM sessions"""

# ---------------------------------------------------------------- protection, planning and exchange

ASSIGN_TRIAL_ARMS_SQL = _with(CLEAN_USERS_CTE) + f""",
total AS (SELECT count(*) AS n, 25 * count(*) // 100 AS places FROM users),
shares AS (
  SELECT life_stage_id, condition_id, any_value(t.places) AS places,
    any_value(t.places) * count(*) // any_value(t.n) AS base, any_value(t.places) * count(*) % any_value(t.n) AS rest
  FROM users, total t GROUP BY 1, 2
),
quotas AS (
  SELECT *, base + (row_number() OVER (ORDER BY rest DESC, life_stage_id NULLS LAST, condition_id NULLS LAST)
                    <= places - sum(base) OVER ())::INT AS quota FROM shares
)
SELECT u.user_id, u.life_stage_id, u.condition_id,
  row_number() OVER (PARTITION BY u.life_stage_id, u.condition_id ORDER BY {_u('trial', 'u.user_id')}, u.user_id) <= q.quota AS trial
FROM users u JOIN quotas q
  ON u.life_stage_id IS NOT DISTINCT FROM q.life_stage_id AND u.condition_id IS NOT DISTINCT FROM q.condition_id"""

LINK_MISSPELT_CITIES_SQL = _with(CLEAN_USERS_CTE) + f""",
near AS (
  SELECT u.user_id, l.location_id, levenshtein(lower({_strip('u.city')}), lower({_strip('l.city')})) AS distance
  FROM users u JOIN (SELECT DISTINCT location_id, city, state FROM city_locations) l
    ON u.state IS NULL OR lower({_strip('u.state')}) = lower({_strip('l.state')})
),
taken AS (
  SELECT user_id, min(location_id) AS location_id, min(distance) AS distance FROM
    (SELECT * FROM near WHERE distance <= 2 QUALIFY distance = min(distance) OVER (PARTITION BY user_id))
  GROUP BY user_id HAVING count(*) = 1
)
SELECT u.user_id, coalesce(t.location_id, u.location_id) AS location_id, t.distance FROM users u LEFT JOIN taken t USING (user_id)"""

ERASE_INACTIVE_MEMBERS_SQL = _with(CLEAN_SESSIONS_CTE, CLEAN_SURVEYS_CTE, OUTCOMES_CTE) + """,
activity AS (
  SELECT user_id, updated_at AS seen, 1 AS m, 0 AS s, 0 AS a FROM members
  UNION ALL SELECT user_id, recorded_at, 0, 1, 0 FROM therapy_sessions
  UNION ALL SELECT user_id, submitted_at, 0, 0, 1 FROM satisfaction_surveys
)
SELECT user_id, max(seen) AS last_activity, sum(m) AS member_rows, sum(s) AS session_rows, sum(a) AS survey_rows,
  (SELECT count(*) FROM sessions x WHERE x.user_id = activity.user_id) AS loaded_sessions,
  (SELECT count(*) FROM outcomes x WHERE x.user_id = activity.user_id) AS loaded_outcomes
FROM activity WHERE user_id IS NOT NULL GROUP BY user_id HAVING max(seen) < TIMESTAMPTZ '2024-01-01 00:00:00+00'"""


def _earlier(table: str, ctes: tuple, before: str = "TIMESTAMPTZ '2025-01-01 00:00:00+00'") -> str:
    """A table as loaded from the raw rows written before a point in time."""
    raw = [f"{name} AS (SELECT * FROM main.{name} WHERE {at} < {before})" for name, at in (
        ("members", "updated_at"), ("therapy_sessions", "recorded_at"), ("satisfaction_surveys", "submitted_at"))]
    return f"({_with(*raw, *ctes)}SELECT * FROM {table})"


def _changes(table: str, name: str, ctes: tuple, columns: list[str], number: str = "NULL::INT") -> str:
    keys = "a.user_id = b.user_id" + (" AND a.session_number = b.session_number" if number != "NULL::INT" else "")
    differing = ", ".join(f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in sorted(columns))
    return f"""
SELECT '{name}' AS table_name, coalesce(a.user_id, b.user_id) AS user_id, {number} AS session_number,
  CASE WHEN a.user_id IS NULL THEN 'insert' WHEN b.user_id IS NULL THEN 'delete' ELSE 'update' END AS change,
  CASE WHEN a.user_id IS NOT NULL AND b.user_id IS NOT NULL THEN concat_ws(',', {differing}) END AS changed_columns
FROM {_earlier(table, ctes)} a FULL JOIN ({_with(*ctes)}SELECT * FROM {table}) b ON {keys}"""


PUBLISH_WAREHOUSE_CHANGES_SQL = "SELECT * FROM (" + " UNION ALL ".join([
    _changes("users", "dim_users", (CLEAN_USERS_CTE,), [
        "age", "city", "state", "married", "has_children", "hometown_living", "life_stage_id", "condition_id", "location_id", "enrolled_on"]),
    _changes("sessions", "fact_sessions", (CLEAN_SESSIONS_CTE,), ["source_session_id", "date_id", "pain_relief", "pgic_score"],
             "coalesce(a.session_number, b.session_number)"),
    _changes("outcomes", "fact_program_outcomes", (CLEAN_SESSIONS_CTE, CLEAN_SURVEYS_CTE, OUTCOMES_CTE), [
        "total_sessions_completed", "satisfaction_score", "program_end_date"]),
]) + ") WHERE changed_columns IS DISTINCT FROM ''"

REFERENCE_SQL = {
    "ingest_members": INGEST_MEMBERS_SQL,
    "ingest_sessions": INGEST_SESSIONS_SQL,
    "ingest_surveys": INGEST_SURVEYS_SQL,
    "member_history": MEMBER_HISTORY_SQL,
    "load_life_stages": LOAD_LIFE_STAGES_SQL,
    "load_conditions": LOAD_CONDITIONS_SQL,
    "load_locations": LOAD_LOCATIONS_SQL,
    "backfill_user_locations": BACKFILL_USER_LOCATIONS_SQL,
    "member_location_history": MEMBER_LOCATION_HISTORY_SQL,
    "build_calendar": BUILD_CALENDAR_SQL,
    "extend_calendar": EXTEND_CALENDAR_SQL,
    "build_outcomes": BUILD_OUTCOMES_SQL,
    "limit_outcomes_quota": LIMIT_OUTCOMES_QUOTA_SQL,
    "add_end_date_foreign_key": ADD_END_DATE_FOREIGN_KEY_SQL,
    "latest_member_satisfaction": LATEST_MEMBER_SATISFACTION_SQL,
    "completion_rate": COMPLETION_RATE_SQL,
    "dropout_curve": DROPOUT_CURVE_SQL,
    "relief_by_session": RELIEF_BY_SESSION_SQL,
    "relief_by_session_by_life_stage": RELIEF_BY_SESSION_BY_LIFE_STAGE_SQL,
    "final_score_rate": FINAL_SCORE_RATE_SQL,
    "score_trend": SCORE_TREND_SQL,
    "satisfaction_summary": SATISFACTION_SUMMARY_SQL,
    "population_mix": POPULATION_MIX_SQL,
    "relief_time_distribution": RELIEF_TIME_DISTRIBUTION_SQL,
    "enrollment_cohort_completion": ENROLLMENT_COHORT_COMPLETION_SQL,
    "weekly_session_volume": WEEKLY_SESSION_VOLUME_SQL,
    "score_transition_matrix": SCORE_TRANSITION_MATRIX_SQL,
    "session_gap_stats": SESSION_GAP_STATS_SQL,
    "relief_survival_curve": RELIEF_SURVIVAL_CURVE_SQL,
    "member_progress": MEMBER_PROGRESS_SQL,
    "top_cities_by_members": TOP_CITIES_BY_MEMBERS_SQL,
    "score_change": SCORE_CHANGE_SQL,
    "completer_time_to_finish": COMPLETER_TIME_TO_FINISH_SQL,
    "score_improvement_by_condition": SCORE_IMPROVEMENT_BY_CONDITION_SQL,
    "retention_by_week": RETENTION_BY_WEEK_SQL,
    "survey_response_rate": SURVEY_RESPONSE_RATE_SQL,
    "survey_channel_satisfaction": SURVEY_CHANNEL_SATISFACTION_SQL,
    "relief_event_flags": RELIEF_EVENT_FLAGS_SQL,
    "location_completion": LOCATION_COMPLETION_SQL,
    "life_stage_outcomes": LIFE_STAGE_OUTCOMES_SQL,
    "session_calendar_enrichment": SESSION_CALENDAR_ENRICHMENT_SQL,
    "late_arrival_report": LATE_ARRIVAL_REPORT_SQL,
    "programme_kpis": PROGRAMME_KPIS_SQL,
    "dedupe_report": DEDUPE_REPORT_SQL,
    "quarantine_summary": QUARANTINE_SUMMARY_SQL,
    "session_source_quality": SESSION_SOURCE_QUALITY_SQL,
    "check_session_primary_key": CHECK_SESSION_PRIMARY_KEY_SQL,
    "check_session_number_unique": CHECK_SESSION_NUMBER_UNIQUE_SQL,
    "check_session_member_orphans": CHECK_SESSION_MEMBER_ORPHANS_SQL,
    "check_session_calendar_orphans": CHECK_SESSION_CALENDAR_ORPHANS_SQL,
    "check_legacy_condition": CHECK_LEGACY_CONDITION_SQL,
    "check_survey_user_unique": CHECK_SURVEY_USER_UNIQUE_SQL,
    "clamp_session_scores": CLAMP_SESSION_SCORES_SQL,
    "conform_member_schema": CONFORM_MEMBER_SCHEMA_SQL,
    "drop_legacy_condition": DROP_LEGACY_CONDITION_SQL,
    "warehouse_integrity_report": WAREHOUSE_INTEGRITY_REPORT_SQL,
    "draw_uniform": DRAW_UNIFORM_SQL,
    "draw_int": DRAW_INT_SQL,
    "draw_bool": DRAW_BOOL_SQL,
    "draw_banded_age": DRAW_BANDED_AGE_SQL,
    "draw_mixture_relief": DRAW_MIXTURE_RELIEF_SQL,
    "draw_decimal_satisfaction": DRAW_DECIMAL_SATISFACTION_SQL,
    "draw_date_offset": DRAW_DATE_OFFSET_SQL,
    "random_rank_members": RANDOM_RANK_MEMBERS_SQL,
    "shuffle_members": SHUFFLE_MEMBERS_SQL,
    "sample_exact_members": SAMPLE_EXACT_MEMBERS_SQL,
    "assign_completer_quota": ASSIGN_COMPLETER_QUOTA_SQL,
    "replicate_cities": REPLICATE_CITIES_SQL,
    "expand_weighted_cities": EXPAND_WEIGHTED_CITIES_SQL,
    "sample_weighted_cities": SAMPLE_WEIGHTED_CITIES_SQL,
    "expand_member_steps": EXPAND_MEMBER_STEPS_SQL,
    "channel_outcome_bias": CHANNEL_OUTCOME_BIAS_SQL,
    "active_programmes_per_day": ACTIVE_PROGRAMMES_PER_DAY_SQL,
    "session_member_as_of": SESSION_MEMBER_AS_OF_SQL,
    "append_session_years": APPEND_SESSION_YEARS_SQL,
    "assign_trial_arms": ASSIGN_TRIAL_ARMS_SQL,
    "link_misspelt_cities": LINK_MISSPELT_CITIES_SQL,
    "erase_inactive_members": ERASE_INACTIVE_MEMBERS_SQL,
    "publish_warehouse_changes": PUBLISH_WAREHOUSE_CHANGES_SQL,
}
