"""DuckDB SQL equivalents of the ``operations`` queries."""

from shoplake.queries.common_sql import nan_as_null, number, text, whole

PROCESS_WITH_DEAD_LETTERS = """
    WITH tried AS (
        SELECT DISTINCT arrival_no, id, try_cast(items_json AS JSON) AS items,
               CASE WHEN id IS NULL OR customer_id IS NULL OR total_amount IS NULL THEN 'validation failed'
                    WHEN json_type(items) IS DISTINCT FROM 'ARRAY' THEN 'cannot parse items' END AS error_message
        FROM shop_orders
    )
    SELECT arrival_no, id, error_message IS NULL AS succeeded,
           if(succeeded, json_array_length(items), NULL)::INT AS items_count, error_message,
           CASE error_message WHEN 'validation failed' THEN 'validation_error'
                WHEN 'cannot parse items' THEN 'transformation_error' END AS category
    FROM tried
"""

DEAD_LETTER_BACKLOG = """
    SELECT entity_type, error_type, count(*) AS letter_count, count(*) FILTER (attempts >= 3) AS exhausted_count,
           min(failed_at) AS oldest, max(failed_at) AS newest,
           last(letter_id ORDER BY failed_at, letter_id) AS newest_letter_id
    FROM dead_letters WHERE source_system = 'SHOP' GROUP BY 1, 2
"""

DEAD_LETTER_REPLAY = f"""
    WITH judged AS (
        SELECT *, {whole("parsed", "id")} AS id,
               CASE WHEN source_system <> 'SHOP' THEN 'skipped'
                    WHEN entity_type NOT IN ('orders', 'customers', 'products') THEN 'skipped'
                    WHEN attempts >= 3 THEN 'exhausted'
                    WHEN id NOTNULL AND CASE entity_type
                        WHEN 'orders'
                            THEN {whole("parsed", "customer_id")} NOTNULL AND {number("parsed", "total_amount")} NOTNULL
                        WHEN 'customers' THEN {text("parsed", "email")} NOTNULL
                        ELSE {number("parsed", "price")} NOTNULL AND {text("parsed", "name")} NOTNULL END
                    THEN 'recovered' ELSE 'failed' END AS outcome
        FROM (SELECT *, try_cast(record AS JSON) AS parsed FROM dead_letters)
    )
    SELECT letter_id, entity_type, outcome, attempts + (outcome IN ('recovered', 'failed'))::INT AS attempts,
           if(outcome = 'recovered', id, NULL) AS record_id, outcome <> 'recovered' AS in_queue
    FROM judged
"""

CLASSIFY_ERRORS = """
    SELECT error_id, logged_at, error_type, coalesce(severity, 'medium') AS severity,
           CASE WHEN category IS NOT NULL THEN category
                WHEN regexp_matches(error_message, 'connection|timeout|network', 'i') THEN 'network_error'
                WHEN regexp_matches(error_message, 'auth|token', 'i') THEN 'authentication_error'
                WHEN regexp_matches(error_message, 'validation|schema|invalid', 'i') THEN 'validation_error'
                WHEN regexp_matches(error_message, 'database|sql', 'i') THEN 'database_error'
                WHEN regexp_matches(error_message, 'transform|parse|convert', 'i') THEN 'transformation_error'
                ELSE 'unknown_error' END AS category,
           coalesce(context.operation, 'unknown') AS operation
    FROM error_log
"""

ERROR_SUMMARY = f"""
    WITH buckets AS (
        SELECT 'total' AS breakdown, 'all' AS bucket
        UNION ALL SELECT 'severity', unnest(['low', 'medium', 'high', 'critical'])
        UNION ALL SELECT 'category', unnest(['network_error', 'authentication_error', 'validation_error',
                                             'database_error', 'transformation_error', 'unknown_error', 'api_error'])
    ),
    placed AS (
        SELECT error_id, unnest(['total', 'severity', 'category']) AS breakdown,
               unnest(['all', severity, category]) AS bucket
        FROM ({CLASSIFY_ERRORS})
    )
    SELECT breakdown, bucket, count(error_id) AS error_count
    FROM buckets LEFT JOIN placed USING (breakdown, bucket) GROUP BY 1, 2
"""

RECENT_ERRORS = """
    SELECT (row_number() OVER (ORDER BY logged_at, error_id))::INT AS list_position,
           error_id, logged_at, error_type, error_message, coalesce(severity, 'medium') AS severity
    FROM (SELECT * FROM error_log ORDER BY logged_at DESC, error_id DESC LIMIT 10)
"""

REQUEST_STATS = f"""
    WITH measured AS (
        SELECT DISTINCT request_id, endpoint, record_count,
               {nan_as_null("duration_seconds")} AS duration, {nan_as_null("memory_mb")} AS memory,
               CASE WHEN duration > 0 THEN record_count / duration WHEN duration <= 0 THEN 0 * record_count END AS speed
        FROM request_log WHERE success
    )
    SELECT endpoint, count(*) AS pages_analyzed, sum(record_count)::BIGINT AS total_records,
           sum(duration) AS total_duration, avg(duration) AS avg_duration,
           min(duration) AS min_duration, max(duration) AS max_duration,
           avg(speed) AS avg_throughput, min(speed) AS min_throughput, max(speed) AS max_throughput,
           avg(memory) AS avg_memory_mb, sum(memory) AS total_memory_mb
    FROM measured GROUP BY 1
"""

DAILY_USAGE = """
    SELECT warehouse_name, start_time::DATE AS usage_date, count(*) AS run_count, sum(credits_used) AS total_credits
    FROM run_log WHERE start_time >= '2024-12-25 02:00:00' GROUP BY 1, 2
"""

SLOWEST_RUNS = """
    SELECT (row_number() OVER (ORDER BY duration_seconds DESC, run_id))::INT AS slow_rank,
           run_id, job_name, start_time, duration_seconds, status, records_processed
    FROM (SELECT *, date_diff('microsecond', start_time, end_time) / 1000000 AS duration_seconds FROM run_log)
    WHERE start_time >= '2024-12-25 02:00:00' AND duration_seconds > 10
    QUALIFY slow_rank <= 20
"""

RUN_ALERTS = f"""
    WITH traffic AS (
        SELECT run_id, count(*) AS requests, count(*) FILTER (NOT success) AS failed,
               max({nan_as_null("memory_mb")}) AS memory,
               bool_or(NOT success AND regexp_matches(error, 'auth|token', 'i')) AS refused
        FROM (SELECT DISTINCT * FROM request_log) GROUP BY 1
    ),
    checked AS (
        SELECT run_id, job_name,
               unnest(['duration', 'error_rate', 'volume_drop', 'memory', 'failed_requests', 'authentication'])
                   AS alert_name,
               unnest(['warning', 'warning', 'warning', 'warning', 'critical', 'critical']) AS alert_level,
               unnest([end_time > start_time + INTERVAL 60 MINUTE, failed > 0.05 * requests,
                       records_processed < usual / 2, memory > 1024, failed > 10, refused]) AS raised
        FROM (SELECT *, avg(records_processed) OVER (PARTITION BY job_name) AS usual FROM run_log)
        LEFT JOIN traffic USING (run_id)
    )
    SELECT run_id, alert_name, alert_level, job_name FROM checked WHERE raised
"""
