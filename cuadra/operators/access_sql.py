"""Reference SQL (DuckDB dialect) for the access-log queries.

Tests run these in DuckDB (session time zone UTC) and compare them with the
Spark results; the library never executes them.
"""

from __future__ import annotations

_UNIQUE = "(SELECT DISTINCT * FROM access_log)"

_CLASS = """CASE
  WHEN starts_with(path, '/static/') OR starts_with(path, '/favicon.ico') THEN 'static'
  WHEN path = '/panel-gestion/login/' OR starts_with(path, '/api/v1/auth/login/')
       OR starts_with(path, '/api/v1/auth/refresh/') OR starts_with(path, '/dashboard/login/') THEN 'auth'
  WHEN starts_with(path, '/api/v1/jobs/') OR starts_with(path, '/api/v1/upload/')
       OR starts_with(path, '/dashboard/upload/') THEN 'upload'
  WHEN starts_with(path, '/dashboard/') THEN 'dashboard'
  ELSE 'api' END"""

_LIMITS = """(VALUES ('auth', 5, 60, 1800), ('upload', 20, 60, 180), ('dashboard', 600, 60, 30), ('api', 200, 60, 60))
  AS l(class, "limit", window_s, block_s)"""

REQUEST_CLASS_SQL = f"""
SELECT request_id, path, c.class, l."limit"::INTEGER AS "limit", l.window_s::INTEGER AS window_s,
       l.block_s::INTEGER AS block_s
FROM (SELECT *, {_CLASS} AS class FROM {_UNIQUE}) c LEFT JOIN {_LIMITS} USING (class)"""

RATE_LIMIT_WINDOWS_SQL = f"""
SELECT c.class, client_ip, date_trunc('minute', timezone('UTC', ts)) AS window_start,
       date_trunc('minute', timezone('UTC', ts)) + INTERVAL 1 MINUTE AS window_end, count(*) AS n,
       any_value(l."limit")::INTEGER AS "limit"
FROM (SELECT *, {_CLASS} AS class FROM {_UNIQUE}) c JOIN {_LIMITS} USING (class)
GROUP BY c.class, client_ip, window_start, window_end HAVING count(*) > any_value(l."limit")"""

AUDIT_RECORDS_SQL = f"""
SELECT request_id, ts, action,
       CASE WHEN status_code >= 500 THEN 'error' WHEN status_code >= 400 THEN 'warning'
            WHEN action IN ('AUTH_LOGIN', 'PASSWORD_CHANGE', 'TENANT_SWITCH') THEN 'info' ELSE 'debug' END
         AS severity,
       method, path, status_code, duration_ms, client_ip, coalesce(left(user_agent, 200), 'unknown') AS user_agent,
       user_id, tenant_header AS tenant_id
FROM (
  SELECT *, CASE
    WHEN starts_with(path, '/api/v1/auth/login/') THEN 'AUTH_LOGIN'
    WHEN starts_with(path, '/api/v1/auth/logout/') THEN 'AUTH_LOGOUT'
    WHEN starts_with(path, '/api/v1/auth/refresh/') THEN 'AUTH_REFRESH'
    WHEN starts_with(path, '/api/v1/users/me/password/') THEN 'PASSWORD_CHANGE'
    WHEN starts_with(path, '/api/v1/users/me/switch-tenant/') THEN 'TENANT_SWITCH'
    WHEN starts_with(path, '/api/v1/jobs/') THEN 'JOB_ACCESS'
    WHEN status_code >= 400 THEN 'ERROR_RESPONSE' END AS action
  FROM {_UNIQUE})
WHERE action IS NOT NULL"""

PERIOD_PARAM_CHECK_SQL = f"""
SELECT request_id, raw, regexp_full_match(raw, '\\d{{4}}-(0[1-9]|1[0-2])') AS valid,
       CASE WHEN regexp_full_match(raw, '\\d{{4}}-(0[1-9]|1[0-2])') THEN strptime(raw || '-01', '%Y-%m-%d')::DATE END
         AS period_date
FROM (
  SELECT request_id,
         substr(list_filter(string_split(query_string, '&'), lambda x: starts_with(x, 'period='))[1], 8) AS raw
  FROM {_UNIQUE} WHERE query_string IS NOT NULL)
WHERE raw IS NOT NULL"""

LATENCY_COUNTS_SQL = f"""
SELECT {_CLASS} AS class, timezone('UTC', ts)::DATE AS day, count(*) AS n, count(*) FILTER (WHERE duration_ms > 500) AS over_500
FROM {_UNIQUE} GROUP BY ALL"""

RATE_LIMIT_STREAM_SQL = f"""
SELECT c.class, client_ip, date_trunc('minute', timezone('UTC', ts)) AS window_start,
       date_trunc('minute', timezone('UTC', ts)) + INTERVAL 1 MINUTE AS window_end, count(*) AS n,
       any_value(l."limit")::INTEGER AS "limit"
FROM (SELECT *, {_CLASS} AS class FROM {_UNIQUE} WHERE logged_at - ts <= INTERVAL 10 MINUTE) c
JOIN {_LIMITS} USING (class)
GROUP BY c.class, client_ip, window_start, window_end HAVING count(*) > any_value(l."limit")"""
